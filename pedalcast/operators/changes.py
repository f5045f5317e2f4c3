"""Merging a change feed into a keyed table, latest change wins.

A change is ``(change_id, customer_id, op, first_name, last_name, email,
changed_at)``; re-delivered rows repeat the whole change.  Order between changes
of one customer is ``(changed_at, change_id)``, so arrival order does not matter.

A table's state is one row per key: the change that its row comes from, or the
delete that removed it.  Merging adds new changes to the old state and takes the
latest of each key again.  So a merge is idempotent, and late, older changes that
arrive in a later run don't overwrite newer state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import utc_date
from pedalcast.schema import CUSTOMER_COLUMNS, CUSTOMERS_DDL

STATE_COLUMNS = (*CUSTOMER_COLUMNS, "changed_at", "change_id", "deleted")
STATE_DDL = f"{CUSTOMERS_DDL}, changed_at TIMESTAMP, change_id BIGINT, deleted BOOLEAN"
HISTORY_DDL = f"{CUSTOMERS_DDL}, valid_from TIMESTAMP, valid_to TIMESTAMP"


def as_states(changes: DataFrame) -> DataFrame:
    """Each change as the state it leads to; ``deleted`` marks a delete (op compared ignoring case)."""
    return changes.withColumn("deleted", F.lower("op") == "delete").select(*STATE_COLUMNS)


def latest(states: DataFrame) -> DataFrame:
    """The winning state per customer: latest ``changed_at``, then largest ``change_id``.

    A state without a time, of a row that no change has led to, is older than all changes.
    The aggregate folds each input partition first, so a customer with a third of the
    feed costs one row per partition in the shuffle."""
    best = F.max(F.struct("changed_at", "change_id", "deleted", *CUSTOMER_COLUMNS[1:])).alias("w")
    return states.groupBy("customer_id").agg(best).select("customer_id", *(f"w.{c}" for c in STATE_COLUMNS[1:]))


def merge_statement(table: str, changes: str) -> str:
    """``MERGE INTO`` a table of states, in one commit of a format that has it, from a view of :func:`latest` ones."""
    newer = "struct(c.changed_at, c.change_id) > struct(t.changed_at, t.change_id)"
    return (
        f"MERGE INTO {table} t USING {changes} c ON t.customer_id = c.customer_id "
        f"WHEN MATCHED AND (t.change_id IS NULL OR {newer}) THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
    )


def history(changes: DataFrame) -> DataFrame:
    """Every version of every customer: its values, ``valid_from`` and ``valid_to``.

    A version ends with the customer's next change, a delete included; the current one has a
    null ``valid_to``.  Of changes with equal time the one with the largest id counts.

    The next change is looked up within the same UTC day, and else in a list of each
    customer's days with their first change, so no task holds all changes of a busy customer.
    """
    latest = F.max(F.struct("change_id", "op", "first_name", "last_name", "email")).alias("w")
    counting = changes.groupBy("customer_id", "changed_at").agg(latest).withColumn("_day", utc_date("changed_at"))
    days = counting.groupBy("customer_id", "_day").agg(F.min("changed_at").alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy("customer_id").orderBy("_day")).alias("_next_day")
    next_change = F.lead("changed_at").over(Window.partitionBy("customer_id", "_day").orderBy("changed_at"))
    return (
        counting.withColumn("_next", next_change)
        .join(days.select("customer_id", "_day", next_day), ["customer_id", "_day"])
        .where(F.lower("w.op") != "delete")
        .select(
            "customer_id", "w.first_name", "w.last_name", "w.email",
            F.col("changed_at").alias("valid_from"), F.coalesce("_next", "_next_day").alias("valid_to"),
        )
    )
