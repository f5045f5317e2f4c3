"""Removal of long passages that repeat earlier text, by relative Lempel-Ziv factors.

The corpus is cut into reference blocks in key order. Every block indexes its passages of
``window`` words by hash; the index is spread over tasks by hash, so each document meets every
reference block without a pair of blocks ever being compared. A document is then factored from
left to right: a factor runs on as long as each next passage is found in the same earlier block.
Where one factor ends and another begins, the passages across the boundary are looked up like
any other, so only words inside a repeated passage go. What the factors cover is cut out.

"Earlier" means a smaller key, or the same document further left. Null keys come first. A null
text has no words. Rows that repeat a key are ordered by their text; equal rows are ordered as
they come, and all but the first lose what repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.llm.word_hashes import run_hashes, word_hashes

#: Text in a reference block, and passages in a part of the index, on average: what one task holds.
BLOCK_BYTES = 12_000_000
PART_PASSAGES = 2_000_000
#: Texts that are encoded and hashed at a time.
TEXTS_AT_ONCE = 200
#: Keys sampled per block to place the borders between blocks.
SAMPLE = 50


def _passages(texts: pd.Series, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For stretches of ``texts`` in turn: words per text, each word's first byte in it, and each passage's first word and hash."""
    done = 0
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        some = [b"" if x is None else x.encode() for x in texts.iloc[start : start + TEXTS_AT_ONCE]]
        for counts, places, hashes in word_hashes(some):
            room = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
            at = np.flatnonzero(room >= window)
            yield counts, places.astype(np.int32), (at + done).astype(np.int32), run_hashes(hashes, at, at + window)
            done += len(hashes)


def passage_hashes(texts: pd.Series, window: int) -> np.ndarray:
    """The distinct hashes of all passages in ``texts``, in order."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *(x for *_, x in _passages(texts, window))])
    hashes.sort()
    return hashes[_opens(hashes)]


def _opens(ordered: np.ndarray) -> np.ndarray:
    """Where a new value begins among sorted ones."""
    opens = np.ones(len(ordered), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    return opens


def _alike(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``values``, the number of the distinct value at each place of that order, and where each distinct value stands first.

    np.unique tells the same, but takes several times the memory.
    """
    order = np.argsort(values)
    opens = _opens(values[order])
    order = order.astype(np.int32)
    which = np.cumsum(opens, dtype=np.int32)
    which -= 1
    return order, which, np.minimum.reduceat(order, np.flatnonzero(opens)) if len(order) else order


def first_blocks(hashes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``hashes`` also stand earlier, and for each of those the block (of ``blocks``, one per hash) where it stands first."""
    order, which, first = _alike(hashes)
    place = np.empty(len(order), np.int32)
    place[order] = first[which]
    repeated = place < np.arange(len(place), dtype=np.int32)
    return repeated, blocks[place[repeated]]


def _sources(hashes: np.ndarray, found: pd.DataFrame, block: int) -> np.ndarray:
    """For each passage of a block the first block that has it earlier, or -1.

    ``found`` has a row per part of the index, and tells which of the distinct passages, in order, earlier blocks have.
    """
    order, which, first = _alike(hashes)
    known, at = np.full(len(first), -1, np.int32), 0
    for n, repeated, sources in zip(found["n"], found["repeated"], found["sources"]):
        known[at : at + n][np.unpackbits(np.frombuffer(repeated, np.uint8), count=n).astype(bool)] = np.frombuffer(sources, np.int32)
        at += n
    ordered = known[which]
    ordered[(ordered < 0) & (order != first[which])] = block
    source = np.empty_like(ordered)
    source[order] = ordered
    return source


def factors(texts: pd.Series, window: int, found: pd.DataFrame, block: int) -> tuple[np.ndarray, ...]:
    """Words per text and each word's first byte in it; first word, end and source block of each factor."""
    parts = [np.zeros(0, np.int64), *[np.zeros(0, np.int32)] * 2, np.zeros(0, np.uint64)], *_passages(texts, window)
    counts, offsets, first_words, hashes = (np.concatenate(x) for x in zip(*parts))
    del parts
    source = _sources(hashes, found, block)
    del hashes
    # Factors: repeated passages that start at successive words and share their source.
    hit = np.flatnonzero(source >= 0)
    first_words, source = first_words[hit], source[hit]
    opens = np.flatnonzero(np.r_[True, (np.diff(first_words) != 1) | (np.diff(source) != 0)][: len(hit)])
    closes = np.r_[opens[1:], len(hit)][: len(opens)] - 1
    return counts, offsets, first_words[opens].astype(np.int64), first_words[closes].astype(np.int64) + window, source[opens]


def _borders(docs: DataFrame, key: str, text: str) -> tuple[np.ndarray, int]:
    """Keys that cut the corpus into blocks of about BLOCK_BYTES, and the bytes of all texts."""
    n, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text))).first()
    blocks = -(-(size or 0) // BLOCK_BYTES)
    every = max(1, n // max(1, SAMPLE * blocks))
    keys = docs.select(key).where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(every)) == 0)).toPandas()[key]
    keys = np.sort(keys.to_numpy())
    return keys[[len(keys) * i // blocks for i in range(1, blocks)]] if len(keys) else keys, size or 0


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from its texts, and what was found.

    A word goes if any passage of ``window`` words around it also starts earlier in the corpus as
    it was before anything was cut. Kept words keep the white space after them, and untouched
    texts stay as they are. Added columns (which replace columns of the same names): ``n_words``,
    ``n_removed``, and the factors as ``factor_start``, ``factor_words`` and ``factor_block``.
    """
    added = {"n_words": T.LongType(), "n_removed": T.LongType(), **{f"factor_{x}": T.ArrayType(T.IntegerType()) for x in ("start", "words", "block")}}
    docs = docs.drop(*added)
    borders, size = _borders(docs, key, text)
    parts = max(1, size // 6 // PART_PASSAGES)  # a word and its space take about six bytes
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    @F.pandas_udf("int")
    def block_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            found = np.zeros(len(keys), np.int32)
            known = keys.notna().to_numpy()
            found[known] = np.searchsorted(borders, keys[known].to_numpy(borders.dtype), side="right")
            yield pd.Series(found)

    def index(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = passage_hashes(rows[text], window)
        # Only parts that get a passage are visited, however many there are.
        part = np.searchsorted(edges, hashes, side="right")
        first = np.flatnonzero(_opens(part))
        cells = [x.tobytes() for x in np.split(hashes, first[1:])] if len(part) else []
        return pd.DataFrame({"part": part[first], "block": group[0], "hashes": cells})

    def look_up(group: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        """For each block's passages, whether an earlier block has them, and the first that does."""
        cells = cells.sort_values("block", ignore_index=True)
        lengths = cells["hashes"].map(len).to_numpy() // 8
        blocks = np.repeat(cells["block"].to_numpy(np.int32), lengths)
        repeated, sources = first_blocks(np.frombuffer(b"".join(cells["hashes"]), np.uint64), blocks)
        repeated = np.split(repeated, np.cumsum(lengths)[:-1])
        sources = np.split(sources, np.cumsum([x.sum() for x in repeated])[:-1])
        return pd.DataFrame({
            "block": cells["block"], "part": group[0], "n": lengths,
            "repeated": [np.packbits(x).tobytes() for x in repeated], "sources": [x.tobytes() for x in sources],
        })

    names = docs.columns

    def cut(group: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_block").sort_values([key, text], na_position="first", kind="stable", ignore_index=True)
        counts, offsets, start, end, source = factors(rows[text], window, found.sort_values("part"), group[0] or 0)
        depth = np.zeros(len(offsets) + 1, np.int32)
        np.add.at(depth, start, 1)
        np.add.at(depth, end, -1)
        gone = np.cumsum(depth, dtype=np.int32)[:-1] > 0
        bounds = np.r_[0, np.cumsum(counts)]
        cuts = np.searchsorted(start, bounds)
        gone_before = np.zeros_like(depth)
        np.cumsum(gone, out=gone_before[1:])
        removed = np.diff(gone_before[bounds])
        kept = list(rows[text])
        for i in np.flatnonzero(removed):
            a, b, whole = bounds[i], bounds[i + 1], kept[i].encode()
            turns = np.flatnonzero(np.diff(np.r_[True, gone[a:b], True]))  # kept stretches start and end here
            places = np.r_[offsets[a:b], len(whole)]
            kept[i] = b"".join(whole[places[x] : places[y]] for x, y in zip(turns[::2], turns[1::2])).decode()
        rows[text], rows["n_words"], rows["n_removed"] = kept, counts, removed
        columns = (start - np.repeat(bounds[:-1], np.diff(cuts)), end - start, source)
        for name, values in zip(("factor_start", "factor_words", "factor_block"), columns):
            rows[name] = pd.Series([values[a:b].astype(np.int32) for a, b in zip(cuts, cuts[1:])], dtype=object)
        return rows[[*names, *added]]

    # Both uses below need the texts dealt out by block, so Spark shuffles them once.
    blocks = docs.withColumn("_block", block_of(key))
    cells = blocks.select(key, text, "_block").groupBy("_block").applyInPandas(index, "part int, block int, hashes binary")
    found = cells.groupBy("part").applyInPandas(look_up, "block int, part int, n int, repeated binary, sources binary")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(k, v) for k, v in added.items())])
    return blocks.groupBy("_block").cogroup(found.groupBy("block")).applyInPandas(cut, schema)
