"""Language spans of mixed-language text, and a text's main language.

Each word (a run of letters) gets a score per language from the letter sequences in it, learned
from labelled texts. The script of its letters narrows the languages first: only those that were
seen in that script compete. The Viterbi path over the words, which pays a penalty to switch,
labels spans; the language with the most letters in its spans is the text's own.

A null text, or one without letters, has the language ``und``, score 0 and no spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letter sequences are hashed into this many counters per language, so a model's size is fixed.
BUCKETS = 1 << 16
#: What a switch of language costs, in nats.
SWITCH = 12.0
#: A language competes for a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Characters that are scored at a time.
CHARS_AT_ONCE = 500_000

#: First code points of stretches of the character table, each mostly of one script (or group).
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Devanagari
    0x0980,  # other scripts of South and South-East Asia
    0x10A0,  # Georgian
    0x1100,  # Korean letters
    0x1200,  # Ethiopic and others
    0x1E00,  # more Latin
    0x1F00,  # more Greek
    0x2000,  # signs
    0x3040,  # Japanese syllables
    0x3400,  # Chinese characters
    0xA000,  # others
    0xAC00,  # Korean syllables
    0xD7B0,  # others
])


@cache
def _kinds() -> np.ndarray:
    """1 for code points that are letters, 2 for marks on them, and 0 for others; no letter is beyond the table."""
    return np.array(["LM".find(unicodedata.category(chr(c))[0]) + 1 for c in range(0x40000)], np.uint8)


def _in_words(codes: np.ndarray) -> np.ndarray:
    """Which characters belong to a word: letters, and marks behind them."""
    kind = _kinds()[np.minimum(codes, 0x3FFFF)]
    if not (kind == 2).any():
        return kind == 1
    place = np.arange(len(codes))
    last_letter, last_gap = (np.maximum.accumulate(np.where(kind == k, place, -1)) for k in (1, 0))
    return (kind > 0) & (last_letter > last_gap)


@dataclass(frozen=True)
class _Words:
    doc: np.ndarray  #: the text that each word is in
    start: np.ndarray  #: its first character there
    length: np.ndarray  #: its letters
    script: np.ndarray  #: the script of its first letter
    slots: np.ndarray  #: where its letter sequences begin in ``grams``
    grams: np.ndarray  #: bucket of the 2, 3 and 4 characters up to each letter, and to the word's end


def _words(texts: list[str]) -> _Words:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), "<u4").astype(np.int64)
    letter = _in_words(codes)
    before = np.r_[False, letter[:-1]]
    first = np.flatnonzero(letter & ~before)
    ends = np.flatnonzero(~letter & before)
    used = np.flatnonzero(letter | before)
    codes = np.where(letter, codes, 32)
    slots = np.searchsorted(used, first)
    inside = np.arange(len(used)) - np.repeat(slots, np.diff(np.r_[slots, len(used)]))
    grams, total = [], codes[used]
    for back in (1, 2, 3):
        # One blank stands before the word and nothing before that.
        earlier = np.where(inside >= back, codes[np.maximum(used - back, 0)], np.where(inside == back - 1, 32, 0))
        total = total * 0x9E3779B1 + earlier
        mixed = (total ^ (total >> 29)).astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
        grams.append((mixed >> np.uint64(48)).astype(np.int32))
    bounds = np.cumsum(lengths)
    doc = np.searchsorted(bounds, first, side="right")
    script = np.searchsorted(SCRIPT_STARTS, codes[first], side="right") - 1
    return _Words(doc, first - (bounds - lengths)[doc], ends - first, script, slots, np.array(grams).reshape(3, -1))


def _pieces(texts: list[str | None]) -> Iterator[list[str]]:
    """Stretches of ``texts`` of about CHARS_AT_ONCE characters."""
    size, some = 0, []
    for i, text in enumerate(texts):
        some.append((text or "").lower())
        size += len(some[-1])
        if size >= CHARS_AT_ONCE or i == len(texts) - 1:
            yield some
            size, some = 0, []


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  #: by language and bucket
    scripts: np.ndarray  #: by script and language: whether the language competes

    def word_scores(self, words: _Words) -> np.ndarray:
        found = np.zeros((len(words.slots), len(self.languages)), np.float32)
        for i, table in enumerate(self.scores if len(words.slots) else ()):
            found[:, i] = np.add.reduceat(table[words.grams[0]] + table[words.grams[1]] + table[words.grams[2]], words.slots)
        allowed = self.scripts[words.script]
        return np.where(allowed | ~allowed.any(1, keepdims=True), found, found.min(1, initial=0, keepdims=True) - 4 * SWITCH)

    def label(self, texts: list[str | None]) -> pd.DataFrame:
        """Main language, score and spans of each text. Of languages with equally many letters, the first by name."""
        return pd.concat([self._label(some) for some in _pieces(texts)] or [self._label([])], ignore_index=True)

    def _label(self, texts: list[str]) -> pd.DataFrame:
        words = _words(texts)
        doc, begin, length = words.doc, words.start, words.length
        path = viterbi(self.word_scores(words), np.bincount(doc, minlength=len(texts)))
        letters = np.bincount(doc * len(self.languages) + path, length, len(texts) * len(self.languages)).reshape(len(texts), -1)
        known = letters.any(1)
        names = np.array([*self.languages, "und"], dtype=object)
        opens = np.flatnonzero(np.r_[True, (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])]) if len(path) else np.zeros(0, np.int64)
        closes = np.r_[opens[1:], len(path)][: len(opens)] - 1
        cuts = np.searchsorted(doc[opens], np.arange(len(texts) + 1))
        tops = np.where(known, letters.argmax(1), len(self.languages))
        table = pd.DataFrame({"lang": names[tops], "score": letters.max(1) / np.maximum(letters.sum(1), 1)})
        spans = names[path[opens]], begin[opens], begin[closes] + length[closes]
        for name, values in zip(("span_lang", "span_start", "span_end"), spans):
            table[name] = pd.Series([values[a:b] for a, b in zip(cuts, cuts[1:])], dtype=object)
        return table


def viterbi(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best label of every word, for texts that follow each other with ``lengths`` words.

    All texts take a step together, the longest first, so that the work per step is one array
    operation over the texts that are still going.
    """
    order = np.argsort(-lengths, kind="stable")
    first, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    switched, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    for step, n in enumerate(active):
        at, state = first[:n] + step, best[:n]
        if step:
            source[at] = top = state.argmax(1)
            jump = state[np.arange(n), top][:, None] - SWITCH
            switched[at] = state < jump
            np.maximum(state, jump, out=state)
        state += scores[at]
    path, label = np.zeros(len(scores), np.int64), best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        path[at] = now = label[:n]
        label[:n] = np.where(switched[at, now], source[at], now)
    return path


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every text of ``docs`` that has a language.

    Counts are summed by Spark; the result has BUCKETS counters per language, whatever the input.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                own = total.setdefault(name, np.zeros(BUCKETS + len(SCRIPT_STARTS), np.int64))
                for some in _pieces(texts.tolist()):
                    words = _words(some)
                    own[:BUCKETS] += np.bincount(words.grams.ravel(), minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(words.script, words.length, len(SCRIPT_STARTS)).astype(np.int64)
        for name, own in total.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": name, "bucket": seen, "n": own[seen]})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique()) or ["und"]
    table = np.zeros((len(languages), BUCKETS + len(SCRIPT_STARTS)))
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).astype(int), counts["bucket"].astype(int)] = counts["n"]
    grams, letters = table[:, :BUCKETS] + 0.1, table[:, BUCKETS:]
    # The sequences of 2, 3 and 4 characters overlap, so each counts as a third.
    scores = np.log(grams / grams.sum(1, keepdims=True)) / 3
    scripts = letters.T >= np.maximum(letters.sum(1) * SCRIPT_SHARE, 1)
    return LanguageModel(languages, scores.astype(np.float32), scripts)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct per text: ``lang``, ``score`` (the language's share of the letters) and its spans.

    ``span_lang``, ``span_start`` and ``span_end`` list the spans in order, by character.
    """

    @F.pandas_udf("lang string, score double, span_lang array<string>, span_start array<long>, span_end array<long>")
    def labels(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.label(texts.tolist())

    return labels(text)
