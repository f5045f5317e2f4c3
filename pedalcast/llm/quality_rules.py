"""Quality rules that are learned from labelled texts and read like written ones.

Each text is summed up by a few counts, and a rule is a conjunction of thresholds on their ratios,
such as ``symbols_a_word > 0.31 and repeated_words <= 0.4``. The list of rules is learned by
sequential covering: a rule is grown on two thirds of the texts by the condition that gains most,
pruned on the last third by dropping its last conditions, and the texts that it covers are set
aside before the next rule is learned. The first rule that holds decides; texts that no rule covers
are kept. The list becomes one ordered conditional expression, which Spark evaluates by itself.

Null and empty texts have zero counts and ratios. Without labels of both kinds no rule is learned.
Labels that are null or belong to no text are passed over; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.word_hashes import mix, word_hashes

#: Labelled texts that rules are learned from at most, chosen by a hash of their keys.
MAX_LABELLED = 20_000
#: Words that a repeated window has.
WINDOW = 5
SYMBOLS = "#*$%&|<>"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_echoes", "n_capitals", "n_digits", "n_marks",
)
_CONTINUED = np.arange(128, 192)
_CLASSES = np.zeros((256, 5), np.int64)
for _i, _bytes in enumerate((b" \t\n\v\f\r", SYMBOLS.encode(), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?")):
    _CLASSES[list(_bytes), _i] = 1
_SPACES = b" \t\v\f\r"


def _per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text[values], minlength=n)


def count_texts(texts: list[str | None]) -> np.ndarray:
    """One row of COUNTS for each text."""
    bodies = [(text or "").encode() for text in texts]
    rows = np.zeros((len(bodies), len(COUNTS)), np.int64)
    for i, body in enumerate(bodies):
        by_byte = np.bincount(np.frombuffer(body, np.uint8), minlength=256)
        spaces, symbols, capitals, digits, marks = by_byte @ _CLASSES
        lines = [line for line in body.split(b"\n") if line.strip(_SPACES)]
        rows[i, 1:4] = len(body) - by_byte[_CONTINUED].sum() - spaces, symbols, len(lines) - len(set(lines))
        rows[i, 5], rows[i, 7:] = len(lines), (capitals, digits, marks)
    done = 0
    for counts, _, words in word_hashes(bodies):
        n = len(counts)
        text = np.repeat(np.arange(n), counts)
        rows[done : done + n, 0] = counts
        # The text's number goes into each hash, so equal hashes are equal words of one text.
        own = mix(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        rows[done : done + n, 6] = _per_text(np.flatnonzero(own[1:] == own[:-1]), text, n)
        if len(own) >= WINDOW:
            size = len(own) - WINDOW + 1
            windows = np.zeros(size, np.uint64)
            for i in range(WINDOW):
                windows = mix(windows * np.uint64(31) + own[i : i + size])
            inside = np.flatnonzero(text[:size] == text[WINDOW - 1 :])
            _, group, often = np.unique(windows[inside], return_inverse=True, return_counts=True)
            steps = np.zeros(len(own) + 1, np.int64)
            repeated = inside[often[group] > 1]
            np.add.at(steps, repeated, 1)
            np.add.at(steps, repeated + WINDOW, -1)
            rows[done : done + n, 4] = _per_text(np.flatnonzero(np.cumsum(steps[:-1]) > 0), text, n)
        done += n
    return rows


def counts_of(text: Column) -> Column:
    """A struct of COUNTS: words, their code points, symbols, lines equal to an earlier one, words in
    windows that occur twice or more, lines with a word, words equal to the one before them, capitals,
    digits and punctuation marks."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [count_texts(texts.iloc[i : i + 500].to_list()) for i in range(0, len(texts), 500)]
            yield pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64), columns=list(COUNTS))

    return counts(text)


#: What rules may ask for: a name, and the counts whose ratio it is. None of them rises or falls with
#: a text's length alone, as the share of distinct words would.
RATIOS = {
    "chars_a_word": ("word_chars", "n_words"),
    "symbols_a_word": ("n_symbols", "n_words"),
    "marks_a_word": ("n_marks", "n_words"),
    "digits_a_char": ("n_digits", "word_chars"),
    "capitals_a_char": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "echoed_words": ("n_echoes", "n_words"),
    "words_a_line": ("n_words", "n_lines"),
}


def ratio(name: str, counts: Column) -> Column:
    part, whole = RATIOS[name]
    return counts[part] / F.greatest(counts[whole], F.lit(1))


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def holds(self, table: np.ndarray) -> np.ndarray:
        values = table[:, list(RATIOS).index(self.name)]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covered(rule: Rule, table: np.ndarray) -> np.ndarray:
    held = np.ones(len(table), bool)
    for condition in rule:
        held &= condition.holds(table)
    return held


def _best_condition(table: np.ndarray, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition that gains most: bad texts kept, times the rise in the information of their share."""
    p0, n0 = bad.sum(), len(bad)
    best: tuple[float, Condition | None] = (1e-9, None)
    for i, name in enumerate(RATIOS):
        order = np.argsort(table[:, i], kind="stable")
        values = table[order, i]
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
        if not len(cuts):
            continue
        below = np.cumsum(bad[order])[cuts - 1]
        for above, p, n in ((False, below, cuts), (True, p0 - below, n0 - cuts)):
            gain = p * (np.log2(np.maximum(p, 1e-12) / n) - np.log2(p0 / n0))
            at = int(np.argmax(gain))
            if gain[at] > best[0]:
                best = float(gain[at]), Condition(name, above, float((values[cuts[at] - 1] + values[cuts[at]]) / 2))
    return best


def grow(table: np.ndarray, bad: np.ndarray, longest: int = 6) -> Rule:
    """Add conditions until the rule covers bad texts only."""
    rule: Rule = ()
    while len(rule) < longest and bad.any() and not bad.all():
        _, condition = _best_condition(table, bad)
        if condition is None:
            break
        rule, held = (*rule, condition), condition.holds(table)
        table, bad = table[held], bad[held]
    return rule


def prune(rule: Rule, table: np.ndarray, bad: np.ndarray) -> tuple[Rule, float]:
    """Cut off last conditions that other texts don't bear out; also gives the share of bad texts covered."""
    best: tuple[float, Rule] = (-2.0, rule)
    for length in range(1, len(rule) + 1):
        held = covered(rule[:length], table)
        p, n = (held & bad).sum(), (held & ~bad).sum()
        worth = (p - n) / (p + n) if p + n else -1.0
        if worth > best[0]:
            best = worth, rule[:length]
    # Of conditions that ask for the same in different strictness, the last one is the strictest.
    return tuple({(c.name, c.above): c for c in best[1]}.values()), (best[0] + 1) / 2


def learn_rules(table: np.ndarray, bad: np.ndarray, seed: int = 0, precision: float = 0.9, longest_list: int = 30) -> list[Rule]:
    """Cover the bad texts rule by rule, while rules are right for such a share of the texts they prune by."""
    chance, rules = np.random.default_rng(seed), []
    while bad.any() and not bad.all() and len(rules) < longest_list:
        growing = chance.random(len(bad)) < 2 / 3
        rule = grow(table[growing], bad[growing])
        if not rule:
            break
        rule, right = prune(rule, table[~growing], bad[~growing])
        held = covered(rule, table)
        if right < precision or not (held & bad).any():
            break
        rules.append(rule)
        table, bad = table[~held], bad[~held]
    return rules


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn from the texts of ``docs`` that ``labels`` call good (1) or bad (0), ``max_labelled`` of them at most."""
    judged = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), (F.col(label) == 0).alias("_bad"))
    chosen = judged.distinct().orderBy(F.xxhash64("_key"), "_key", "_bad").limit(max_labelled)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    counted = texts.select("_key", "_bad", counts_of(F.col("_text")).alias("counts"))
    rows = counted.select("_key", "_bad", *(ratio(name, F.col("counts")).alias(name) for name in RATIOS)).toPandas()
    rows = rows.sort_values(["_key", "_bad", *RATIOS])
    return learn_rules(rows[list(RATIOS)].to_numpy(float), rows["_bad"].to_numpy(bool))


def verdict(rules: list[Rule], counts: Column) -> Column:
    """True where no rule covers the text: the list as one conditional expression."""
    kept = F.lit(True)
    for rule in reversed(rules):
        held = F.lit(True)
        for condition in rule:
            value = ratio(condition.name, counts)
            held = held & (value > condition.threshold if condition.above else value <= condition.threshold)
        kept = F.when(held, F.lit(False)).otherwise(kept)
    return kept
