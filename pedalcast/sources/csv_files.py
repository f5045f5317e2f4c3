"""Reading trip CSV files from storage as numbered lines.

Spark splits a large text file into blocks read by different tasks, so a line's
position in its file is not known to the task reading it.  Each task's lines are
numbered within its block; per-block line counts are then summed in block order
for each file (one small row per block) and added back, which gives every line
its exact 0-based position without moving the lines themselves.

A quoted field can hold line breaks, so a line may begin inside a record, and
whether it does depends on all quotes before it.  Each block is therefore summed
up for both cases, that it begins outside quotes and that it begins inside them;
putting the blocks of a file in order then tells which case holds for each.
Files can be cut anywhere: the records and their numbers stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, line_no, line`` for every line of the CSV files at ``paths``;
    ``line_no`` 0 is the header.  A missing path raises an error; an empty file
    gives no lines.  Lines must not contain line breaks inside quoted fields."""
    raw = (
        spark.read.text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    # The id grows by one per line within a task, and a block is read by one task.
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["file_name", "_block"])
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first")).cast("bigint")
    # A byte-order mark at the start of a file is not part of the first header name.
    line = F.when(line_no == 0, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    return numbered.select("file_name", line_no.alias("line_no"), line.alias("line"))


def read_csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, line_no, line, complete`` for every record of the CSV files at ``paths``.

    ``line`` is the record's whole text, without the LF or CRLF that ends it; breaks inside
    quotes stay.  ``line_no`` counts records, 0 is the header, so all that takes the lines of
    :func:`read_csv_lines` takes these as well.  ``complete`` is false for a last record that
    has no line end yet.  An empty line is a record; an empty file gives none.  A quote that
    is never closed makes one record of the rest of its file.
    """
    text = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
    )
    odd = (F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))) % 2
    so_far = Window.partitionBy("file_name", "_block").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    # 1 inside quotes and 0 outside, before and after each line, if the block begins outside.
    after = (F.sum(odd).over(so_far) % 2).cast("int")
    lines = text.select("*", after.alias("_after"), ((after + odd) % 2).cast("int").alias("_before")).select(
        "*", *(F.count_if(F.col("_before") == state).over(so_far).alias(f"_starts_{state}") for state in (0, 1))
    )
    blocks = _block_facts(lines)
    placed = lines.join(blocks, ["file_name", "_block"])
    starts = F.when(F.col("_inside") == 0, F.col("_starts_0")).otherwise(F.col("_starts_1"))
    placed = placed.withColumn("line_no", F.col("_first") + starts - 1)
    one_line = (F.col("_before") == F.col("_inside")) & (F.col("_after") == F.col("_inside"))
    keys = ["file_name", "line_no", "_last", "_open_end", "_tail"]
    pieces = F.array_sort(F.collect_list(F.struct("_block", "_place", "line")))
    joined = placed.where(~one_line).groupBy(*keys).agg(F.array_join(F.transform(pieces, lambda x: x["line"]), "\n").alias("line"))
    records = placed.where(one_line).select(*keys, "line").unionByName(joined)
    complete = (F.col("line_no") < F.col("_last")) | ~F.col("_open_end")
    without_cr = (
        F.when(complete & F.endswith("line", F.lit("\r")), F.expr("left(line, char_length(line) - 1)"))
        .when(~complete, F.concat("line", "_tail")).otherwise(F.col("line"))
    )
    # A byte-order mark at the start of a file is not part of the first header name.
    line = F.when(F.col("line_no") == 0, F.regexp_replace(without_cr, "^\ufeff", "")).otherwise(without_cr)
    return records.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), line.alias("line"), complete.alias("complete"))


def _block_facts(lines: DataFrame) -> DataFrame:
    """Per block, whether it begins inside quotes and how many records begin before it; per file,
    its last record, whether that has no line end, and the line break that an open quote took from it."""
    blocks = lines.groupBy("file_name", "_block").agg(
        F.max_by("_after", "_place").alias("_turns"), F.max("_size").alias("_size"), F.sum(F.octet_length("line") + 1).alias("_bytes"),
        *(F.count_if(F.col("_before") == state).alias(f"_n_{state}") for state in (0, 1)),
    )
    file = Window.partitionBy("file_name")
    before = file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_inside", (F.coalesce(F.sum("_turns").over(before), F.lit(0)) % 2).cast("int"))
    blocks = blocks.withColumn("_n", F.when(F.col("_inside") == 0, F.col("_n_0")).otherwise(F.col("_n_1")))
    ends_inside = F.sum("_turns").over(file) % 2 == 1
    # Lines and their breaks make up the file, but for a byte-order mark of 3 bytes that Spark skips.
    no_break = (F.sum("_bytes").over(file) - F.col("_size")).isin(1, -2)
    return blocks.select(
        "file_name", "_block", "_inside", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"),
        (F.sum("_n").over(file) - 1).alias("_last"), (ends_inside | no_break).alias("_open_end"),
        F.when(ends_inside & ~no_break, F.lit("\n")).otherwise(F.lit("")).alias("_tail"),
    )
