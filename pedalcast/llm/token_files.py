"""Token-id files: concatenated ids with Elias-Fano coded document boundaries.

A set of token files is a folder of Parquet files whose rows are blocks of whole documents in
ascending key order. A block holds

* ``ids``: the ids of its documents, end to end, as little-endian unsigned 16- or 32-bit integers;
* ``low``, ``high``, ``select``: the n + 1 document boundaries in Elias-Fano code, about
  ``2 + log2(ids / documents)`` bits each, with the place of every 64th one bit for direct access;
* ``keys``: the documents' keys, and ``part``, ``first``: where the block stands.

Spark's own writer commits the files, so a lost executor leaves no half-written file behind,
and any storage that Spark reaches can hold them. Null texts are empty texts; an empty text
still has its end id. Rows that repeat a key are all kept, ordered by a hash of their texts.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A block closes at this many ids (a longer document has a block to itself).
BLOCK_IDS = 2_000_000
#: Distinct words whose ids a Python worker remembers, from task to task, before it starts afresh.
CACHED_WORDS = 600_000
SELECT_EVERY = 64
#: ASCII punctuation that closes a word, after an ASCII letter or digit or a Latin-1 letter (in UTF-8).
_CLOSING = re.compile(
    rb"[!-/:-@\[-`{-~](?:(?<=[a-zA-Z0-9].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))[!-/:-@\[-`{-~]*(?=\s|\Z)"
)
#: First bytes of combining marks, which capitals and small letters may take up differently.
_MARKS = re.compile(rb"[\xcc\xcd]")


class Boundaries:
    """Elias-Fano code of a rising sequence of whole numbers, with direct access to each."""

    def __init__(self, low_bits: int, count: int, low: bytes, high: bytes, select: bytes):
        self.low_bits, self.count = low_bits, count
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.select = np.frombuffer(select, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        """``values``: not falling, from 0 up."""
        values, n = values.astype(np.int64), len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(
            low_bits, n, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(), places[::SELECT_EVERY].astype("<u4").tobytes(),
        )

    def _lows(self, first: int, last: int) -> np.ndarray:
        bits = np.arange(first * self.low_bits, last * self.low_bits)
        found = (self.low[bits >> 3] >> (bits & 7)) & 1
        return found.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((places - np.arange(self.count)) << self.low_bits) + self._lows(0, self.count)

    def __getitem__(self, i: int) -> int:
        """Value ``i``: a search for its one bit from the nearest sampled one."""
        at = int(self.select[i // SELECT_EVERY])
        ahead, byte = i % SELECT_EVERY, at >> 3
        ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[at & 7 :]) + at
        while len(ones) <= ahead:
            ahead, byte = ahead - len(ones), byte + 1
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little")) + 8 * byte
        return int((int(ones[ahead]) - i) << self.low_bits) + int(self._lows(i, i + 1)[0])


class _WordIds(dict):
    """Ids of single words in UTF-8. The tokenizer must drop white space, so that words don't interact."""

    def __init__(self, tokenizer_json: str, width: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.width = Tokenizer.from_str(tokenizer_json), width
        self.tokenizer.encode_special_tokens = True
        whole, word, closing = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("Word1'S.,", "word1's", ".,"))
        #: Whether the tokenizer ignores case and keeps closing punctuation apart.
        self.separable = whole == word + closing

    def simplify(self, text: str) -> bytes:
        """The text in UTF-8 with fewer different words and the same ids."""
        data = text.encode()
        if not self.separable:
            return data
        return _CLOSING.sub(rb" \g<0>", data if _MARKS.search(data) else data.lower())

    def learn(self, texts: list[bytes]) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
        new = [word for word in {word for text in texts for word in text.split()} if word not in self]
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            encoded = self.tokenizer.encode_batch_fast([word.decode() for word in some], add_special_tokens=False)
            self.update((word, array(self.width, e.ids).tobytes()) for word, e in zip(some, encoded))


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str, width: str) -> _WordIds:
    return _WordIds(tokenizer_json, width)


def _block(part: int, first: int, keys: list, ids: list[bytes], width: int) -> pd.DataFrame:
    ends = np.cumsum([0, *map(len, ids)]) // width
    bounds = Boundaries.encode(ends)
    return pd.DataFrame({
        "part": [part], "first": [first], "n_ids": [int(ends[-1])], "width": [width], "keys": [keys], "ids": [b"".join(ids)],
        "low_bits": [bounds.low_bits], "low": [bounds.low.tobytes()], "high": [bounds.high.tobytes()], "select": [bounds.select.tobytes()],
    })


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text", vocabulary: int = 1 << 16
) -> None:
    """Encode every document, add ``end_id`` to each, and write the ids to ``path`` by rising key.

    ``tokenizer_json`` is the tokenizer's definition; it must treat words apart (drop white
    space). Ids take two bytes if ``vocabulary`` allows, else four.
    """
    width = 2 if vocabulary <= 1 << 16 else 4
    end = np.array([end_id], f"<u{width}").tobytes()
    key_type = docs.schema[key].dataType

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(tokenizer_json, {2: "H", 4: "I"}[width])
        part, first, size, keys, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = [words.simplify(text) for text in batch["text"].iloc[start : start + 500]]
                words.learn(some)
                for doc_key, body in zip(batch["key"].iloc[start : start + 500], some):
                    encoded = b"".join([*map(words.__getitem__, body.split()), end])
                    if keys and size + len(encoded) > BLOCK_IDS * width:
                        yield _block(part, first, keys, ids, width)
                        first, size, keys, ids = first + size // width, 0, [], []
                    keys.append(None if pd.isna(doc_key) else doc_key)
                    ids.append(encoded)
                    size += len(encoded)
        if keys:
            yield _block(part, first, keys, ids, width)

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("width", T.IntegerType()), T.StructField("keys", T.ArrayType(key_type)), T.StructField("ids", T.BinaryType()),
        T.StructField("low_bits", T.IntegerType()), T.StructField("low", T.BinaryType()), T.StructField("high", T.BinaryType()),
        T.StructField("select", T.BinaryType()),
    ])
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    ordered.mapInPandas(encode, schema).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document in the files: ``key, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    blocks = spark.read.parquet(path)
    key_type = blocks.schema["keys"].dataType.elementType
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote a file: always small enough to order and to broadcast.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                ends = Boundaries(b.low_bits, len(b.keys) + 1, b.low, b.high, b.select).all()
                ids = np.frombuffer(b.ids, f"<u{b.width}")
                for at in range(0, len(b.keys), 2_000):
                    some = range(at, min(at + 2_000, len(b.keys)))
                    yield pd.DataFrame({
                        "key": pd.Series([b.keys[i] for i in some], dtype=object),
                        "start": b.part_start + b.first + ends[some.start : some.stop],
                        "n_tokens": np.diff(ends[some.start : some.stop + 1]),
                        "ids": [ids[ends[i] : ends[i + 1]].astype("<u4").tobytes() for i in some],
                    })

    schema = T.StructType([
        T.StructField("key", key_type), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])
    return blocks.join(F.broadcast(parts), "part").mapInPandas(split, schema).withColumnRenamed("key", key)
