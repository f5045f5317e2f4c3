"""Repairs against a search through all edits, and conversations longer than the search's window."""

import hashlib
import random
import re

import pytest

from pedalcast.llm.conversation_repair import Repair, fault_of, repair_reports, repaired_turns

SCHEMA = "note string, conv_id long, turn long, role string, text string"
LEGAL = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """The best of all edits of at most two insertions a gap: (cost, letters, repaired turns)."""
    seen, options = set(), [(0, "", ())]
    for role, text in turns:
        fault = fault_of(text, (role, text) in seen)
        seen.add((role, text))
        grown = []
        for cost, letters, kept in inserted(options):
            grown.append((cost + 4, letters + "D", kept))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                grown.append((cost, letters + "K", (*kept, (role, text))))
                grown += [(cost + 3, letters + "R", (*kept, (name, text))) for name in NAMES.values()]
        options = [x for x in grown if beginning(x[2])]
    return min((x for x in inserted(options) if LEGAL.fullmatch("".join(role[:1] or "-" for role, _ in x[2]))), key=lambda x: x[:2])


def inserted(options):
    more = [(c + 3, s + "I", (*k, (name, ""))) for c, s, k in options for name in NAMES.values()]
    twice = [(c + 3, s + "I", (*k, (name, ""))) for c, s, k in more for name in NAMES.values()]
    return [x for x in [*options, *more, *twice] if beginning(x[2])]


def beginning(kept):
    initials = "".join(role[:1] or "-" for role, _ in kept)
    return any(LEGAL.fullmatch(initials + rest) for rest in ("", "a", "ua"))


def report(turns):
    cost, letters, kept = cheapest(turns)
    return cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()


def test_equals_a_search_through_all_edits(spark):
    rng, rows, expected = random.Random(3), [], {}
    # Made-up turns with every kind of fault.
    for conv in range(250):
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "cut", " \n", "Well?"])) for _ in range(rng.randint(1, 5))]
        expected[conv] = report(turns)
        rows += [("x", conv, i, *turn) for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_reports(frame).collect()}
    assert found == expected
    texts = {}
    for r in sorted(repaired_turns(frame).collect(), key=lambda r: (r.conv_id, r.place)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(texts.get(c, [])).encode()).hexdigest() == expected[c][2] for c in expected)


@pytest.mark.parametrize("pattern", ["ua", "uu", "sa", "aau", "ssuua", "s"])
def test_window_size_does_not_matter(pattern):
    def run(room):
        edits = []
        repair = Repair(lambda *edit: edits.append(edit), room)
        for i in range(700):
            role = {"u": "user", "a": "assistant", "s": "system"}[pattern[i % len(pattern)]]
            repair.add(role, str(i), i % 11 == 0, i % 7 == 0)
        return repair.close(), edits

    assert run(8) == run(64) == run(4096)


def test_faults_gaps_and_nulls(spark):
    rows = [
        ("", 1, None, "user", "First."), ("", 1, 4, "user", "Hm."), ("", 1, 4, "user", "Hm."), ("", 1, 7, None, None), ("", 1, 7, "assistant", "cut"),
        ("", None, None, "user", "Alone."), ("", None, None, "assistant", "No."), ("", 2, None, None, None),
    ]
    found = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 4)
    assert found[None].gaps == 0 and found[None].audit == "IKKI"  # as cheap as RR, and first in order
    assert (found[2].blank, found[2].audit, found[2].cost, found[2].repaired_sha256) == (1, "D", 4, hashlib.sha256().hexdigest())
    assert repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []
