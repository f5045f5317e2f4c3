"""Near-duplicate groups by SimHash fingerprints and one-wildcard segment variants.

Two 64-bit fingerprints within ``radius`` bits are found without comparing all pairs: cut into
``radius // 2 + 1`` segments, at least one segment differs by one bit or none. Each segment is
therefore indexed once per bit with that bit left out, and an equality join on these variants
meets every such pair; the full distance is then checked. Equal fingerprints are joined as one,
so groups of copies cost nothing however large they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.components import connected_components
from pedalcast.session import ensure_checkpoint_dir

#: Shingles whose bits are counted at a time, so that long texts need no more memory.
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    A bit is 1 if over half of the shingles' hashes have it. Words end at ASCII white space and
    are compared without regard to ASCII case. Fewer words than a shingle count as one shingle;
    a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        size = min(SHINGLES_AT_ONCE, count - start)
        shingles = map(b" ".join, zip(*(words[start + i : start + i + size] for i in range(min(shingle, len(words))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint`` of every row."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(x, shingle) for x in texts], dtype="int64")

    return docs.select(F.col(key), of(F.col(text)).alias("fingerprint"))


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints in ``fingerprint`` at most ``radius`` bits apart."""
    segments = radius // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    without = [
        (start, (1 << (end - start)) - 1 & ~(1 << bit)) for start, end in zip(edges, edges[1:]) for bit in range(end - start)
    ]
    variants = F.array(*(
        F.struct(F.lit(i).alias("variant"), F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit(mask)).alias("rest"))
        for i, (start, mask) in enumerate(without)
    ))
    index = distinct.select("fingerprint", F.inline(variants))
    a, b = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    # Spark takes the index for as small as the fingerprints it is made from, and would broadcast it.
    return a.join(b.hint("merge"), ["variant", "rest"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int, radius: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that links of at most ``radius`` bits reach, the row's
    own included. Null keys are not counted among the smallest; a group of null keys only has
    a null id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, key, text).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    linked = connected_components(links(distinct.select("fingerprint"), radius))
    groups = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
