"""A hierarchical Pitman-Yor language model over a whole corpus.

Every word is a customer in the restaurant of its context, which is the word before it. All
context restaurants share one parent: opening a table there sends a customer to the parent, where
each distinct word has a table. What the parent has not seen is one event, "some new word". Gibbs
sweeps reseat the customers, and predictions average over samples.

The counts are dealt out by word, so that a task holds a word's counts in all contexts and with
them its customers at the parent. A context's tables are spread over many tasks: after each round
every task sends its share to the part that holds the context as a word, and gets the sum back.
A word that occurs once after another has one table there, so only the others are reseated.

Counts cover the whole input and are summed per batch of texts before they move, so frequent words
cost no more than rare ones. Words end at ASCII white space and are compared without regard to
ASCII case; each text ends with an end token, which is also the context of a text's first word. A
null or empty text is that token alone. An empty corpus knows no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.word_hashes import mix, word_hashes
from pedalcast.session import early_shuffle_cleanup, work_dir

ROUNDS, SWEEPS, SAMPLES = 3, 3, 5
STRENGTH = 1.0
#: Text in a block to score, and counts in a part of the model, on average: what one task holds.
BLOCK_BYTES = 12_000_000
PART_PAIRS = 1_000_000
#: Texts are scored in up to so many turns, each with the shuffles of its own blocks alone, and so many blocks at least.
TURNS, TURN_BLOCKS = 3, 8

_END = np.uint64(0xA0761D6478BD642F)
_TABLE = "part int, names binary, totals binary, ones binary, one_contexts binary, sizes binary, contexts binary, counts binary"
_FACTS = ("tokens", "words", "pairs_once", "pairs_twice", "words_once", "words_twice")
_SENT = "part int, sender int, names binary, tables binary, total double"


def _distinct(values: np.ndarray) -> np.ndarray:
    """Like np.unique, whose hash table takes ten times as long on millions of numbers."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def token_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens per text, the distinct tokens' hashes, and the places there of each token and the one before it."""
    sizes, places, known = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for counts, _, hashes in word_hashes([(x or "").encode() for x in texts], caseless=True):
        sizes.append(counts + 1)
        # Only the distinct tokens of each stretch are looked up among all.
        place, distinct = pd.factorize(np.insert(hashes, np.cumsum(counts), _END))
        places.append(place.astype(np.int32))
        known.append(distinct)
    names = _distinct(np.concatenate(known))
    word = np.concatenate([np.searchsorted(names, x).astype(np.int32)[place] for x, place in zip(known, places)])
    return np.concatenate(sizes), names, word, np.roll(word, 1)  # the last token is an end


def _numbered(names: np.ndarray, word: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One number per pair, in order of the word and then of the one before it."""
    return np.multiply(word, len(names), dtype=np.int64) + before


def reseat(customers: np.ndarray, open_weight: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat each dish's customers anew: tables, and the log weight of the seating.

    With n customers at t tables, the next opens one with weight ``open_weight`` against
    ``n - discount * t``. From 50 customers on, lots of a fiftieth share one chance, so that the
    steps grow with the logarithm of the customers.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order], open_weight[order]
    tables, log_weight, seated = np.ones(len(order)), np.zeros(len(order)), 1
    while active := int(np.searchsorted(-left, -seated, side="left")):
        lot = np.minimum(max(1, seated // 50), left[:active] - seated)
        total = weight[:active] + seated - discount * tables[:active]
        tables[:active] += rng.binomial(lot, weight[:active] / total)
        log_weight[:active] += lot * np.log(total)
        seated += max(1, seated // 50)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return tables[back], log_weight[back]


@dataclass(frozen=True)
class PitmanYor:
    """What all tasks share: its size does not depend on the corpus."""

    path: str  #: where counts, seats and tables are, a row per part
    parts: int
    tokens: int
    words: int
    discounts: tuple[float, float]  #: of contexts and of their parent
    tables: float  #: in all contexts

    def new_word(self) -> float:
        """The parent's chance of a word that it has not seen."""
        return (STRENGTH + self.discounts[1] * self.words) / (STRENGTH + self.tables)

    def known_word(self, customers: np.ndarray) -> np.ndarray:
        """The parent's chance of words with so many customers there."""
        return np.maximum(customers - self.discounts[1], 1e-3) / (STRENGTH + self.tables)


def _values(cells: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(cells), kind)


def _packed(contexts: np.ndarray) -> bytes:
    """Contexts in less space, as most are frequent words: each distinct one once, and the place of every one.

    The places' bytes are apart, lowest first, since the high ones are zero and compress to nothing."""
    distinct, places = np.unique(contexts, return_inverse=True)
    return np.uint64(len(distinct)).tobytes() + distinct.tobytes() + places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(cell: bytes) -> np.ndarray:
    size = int(np.frombuffer(cell, np.uint64, 1)[0])
    places = np.frombuffer(cell, np.uint8, offset=8 + 8 * size).reshape(4, -1)
    return np.frombuffer(cell, np.uint64, size, 8)[np.ascontiguousarray(places.T).view("<u4").ravel()]


def _contexts(cells: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(_unpacked, cells)])


def _cells(edges: np.ndarray, names: np.ndarray, by_name: dict[str, np.ndarray], by_pair: dict[str, np.ndarray] | None = None) -> pd.DataFrame:
    """Sorted names and what belongs to them, cut by part; ``by_pair`` has ``by_name["sizes"]`` values per name.

    ``contexts`` are packed."""
    cuts = np.searchsorted(names, edges)
    split = {k: np.split(x, cuts) for k, x in {"names": names, **by_name}.items()}
    if by_pair:
        ends = np.concatenate([[0], np.cumsum(by_name["sizes"], dtype=np.int64)])[cuts]
        split |= {k: np.split(x, ends) for k, x in by_pair.items()}
    filled = [i for i, x in enumerate(split["names"]) if len(x)]
    return pd.DataFrame({"part": filled, **{k: [_packed(x[i]) if k == "contexts" else x[i].tobytes() for i in filled] for k, x in split.items()}})


def _edges(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def _count(docs: DataFrame, text: str, edges: np.ndarray) -> DataFrame:
    """Per part, its words and how often each follows which context; those that do so once are apart."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, names, word, before = token_pairs(batch["text"].tolist())
            pairs, counts = np.unique(_numbered(names, word, before), return_counts=True)
            sizes = np.bincount(pairs // max(len(names), 1), minlength=len(names)).astype(np.int32)
            yield _cells(edges, names, {"sizes": sizes}, {"contexts": names[pairs % max(len(names), 1)], "counts": counts.astype(np.int32)})

    def merge(group: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        words = np.repeat(_values(cells["names"], np.uint64), _values(cells["sizes"], np.int32))
        contexts = _contexts(cells["contexts"])
        order = np.lexsort((contexts, words))
        words, contexts = words[order], contexts[order]
        first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])])
        counts = np.add.reduceat(_values(cells["counts"], np.int32)[order], first, dtype=np.int64)
        (names, word), contexts, once = np.unique(words[first], return_inverse=True), contexts[first], counts == 1
        kinds = np.bincount(word)  # contexts per word: its customers at the parent, at least
        columns = [
            names, np.bincount(word, counts).astype(np.int64), np.bincount(word[once], minlength=len(names)).astype(np.int32), _packed(contexts[once]),
            np.bincount(word[~once], minlength=len(names)).astype(np.int32), _packed(contexts[~once]), counts[~once],
        ]
        facts = [counts.sum(), len(names), once.sum(), (counts == 2).sum(), (kinds == 1).sum(), (kinds == 2).sum()]
        return pd.DataFrame([[group[0], *(x if isinstance(x, bytes) else x.tobytes() for x in columns), *map(int, facts)]])

    cells = docs.select(F.col(text).alias("text")).mapInPandas(count, "part int, names binary, sizes binary, contexts binary, counts binary")
    return cells.groupBy("part").applyInPandas(merge, ", ".join([_TABLE, *(f"{x} long" for x in _FACTS)]))


def _add_up(sent: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the tables that were sent to each context to those in ``bars``.

    Every sender gets the sums for the contexts it named; the row of sender -1 has all of a part.
    """

    def add(group: tuple, cells: pd.DataFrame, bar: pd.DataFrame) -> pd.DataFrame:
        names, at = _values(bar["names"], np.uint64), [np.frombuffer(x, np.uint64) for x in cells["names"]]
        at = [np.searchsorted(names, x) for x in at]
        tables = np.zeros(len(names)) if bar["tables"].isna().all() else _values(bar["tables"], np.float64).copy()
        for places, cell in zip(at, cells["tables"]):
            tables[places] += np.frombuffer(cell, np.float64)
        rows = [(sender, group[0], None, tables[places].tobytes(), 0.0) for sender, places in zip(cells["sender"], at)]
        return pd.DataFrame([*rows, (group[0], -1, names.tobytes(), tables.tobytes(), 0.0)])

    return sent.groupBy("part").cogroup(bars.groupBy("part")).applyInPandas(add, _SENT)


def _seat(table: DataFrame, sums: DataFrame, model: PitmanYor, samples: int) -> DataFrame:
    """Seat all customers, given the tables per context in ``sums``; without any, at one table per word.

    Each part sends its mean tables to their contexts; its row of sender -1 keeps them per count.
    """
    edges, discount = _edges(model.parts), model.discounts[0]

    def seat(group: tuple, known: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        ones, sizes, counts = _values(known["ones"], np.int32), _values(known["sizes"], np.int32), _values(known["counts"], np.int64)
        word, (contexts, context) = np.repeat(np.arange(len(sizes)), sizes), np.unique(_contexts(known["contexts"]), return_inverse=True)
        tables, mean, now = np.ones(len(counts)), np.ones(len(counts)), None
        if len(sums) and len(counts):
            rng, mean = np.random.default_rng(group[0]), np.zeros(len(counts))
            open_weight = STRENGTH + discount * _values(sums.sort_values("sender")["tables"], np.float64)[context]
            for step in range(SWEEPS + samples):
                chance = model.known_word(ones + np.bincount(word, tables, len(ones)))[word]
                new, new_weight = reseat(counts, open_weight * chance, discount, rng)
                # The lots' product of weights corrects the seating in turn to the exact conditional.
                taken = np.ones(len(counts), bool) if now is None else np.log(rng.random(len(counts))) < new_weight - now
                tables, now = np.where(taken, new, tables), np.where(taken, new_weight, new_weight if now is None else now)
                mean += tables / samples if step >= SWEEPS else 0
        cells = _cells(edges, contexts, {"tables": np.bincount(context, mean, len(contexts))}).assign(sender=group[0], total=0.0)
        own = pd.DataFrame({"part": group[0], "sender": -1, "names": [None], "tables": [mean.tobytes()], "total": float(ones.sum() + mean.sum())})
        return pd.concat([own, cells])[["part", "sender", "names", "tables", "total"]]

    known = table.select("part", "ones", "sizes", "contexts", "counts")
    return known.groupBy("part").cogroup(sums.where("sender >= 0").groupBy("part")).applyInPandas(seat, _SENT)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    with early_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fit(docs: DataFrame, text: str = "text") -> PitmanYor:
    """Count all texts of ``docs`` and seat their words."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, size // 20 // PART_PAIRS)
    edges, path = _edges(parts), work_dir(spark, "pitman-yor")
    table = _stored(_count(docs, text, edges), f"{path}/counts")
    tokens, words, *ones_twos = (x or 0 for x in table.agg(*map(F.sum, _FACTS)).first())
    discounts = tuple(min(0.95, max(0.05, one / max(one + 2 * two, 1))) for one, two in (ones_twos[:2], ones_twos[2:]))

    def send_ones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell in batch["one_contexts"]:
                names, tables = np.unique(_unpacked(cell), return_counts=True)
                yield _cells(edges, names, {"tables": tables.astype(float)}).assign(sender=0, total=0.0)

    no_tables = table.select("part", "names", F.lit(None).cast("binary").alias("tables"))
    bars = _stored(_add_up(table.select("one_contexts").mapInPandas(send_ones, _SENT), no_tables).where("sender < 0"), f"{path}/bars")
    model, sums = PitmanYor(path, parts, tokens, words, discounts, 0.0), bars
    for step in range(ROUNDS + 1):
        last = step == ROUNDS
        seats = _stored(_seat(table, sums, model, SAMPLES if last else 1), f"{path}/seats" if last else f"{path}/seats-{step}")
        model = PitmanYor(path, parts, tokens, words, discounts, seats.agg(F.sum("total")).first()[0] or 0.0)
        sums = _add_up(seats.where("sender >= 0"), bars)
    _stored(sums.where("sender < 0"), f"{path}/tables")
    return model


def _known(spark: SparkSession, model: PitmanYor) -> DataFrame:
    """Per part, the counts with their mean seats, and the tables of its words as contexts."""
    counts = spark.read.schema(_TABLE).parquet(f"{model.path}/counts")
    seats, tables = (spark.read.schema(_SENT).parquet(f"{model.path}/{x}").where("sender < 0") for x in ("seats", "tables"))
    return counts.join(seats.select("part", F.col("tables").alias("seats")), "part").join(tables.select("part", "tables"), "part")


def _pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mix(words + mix(contexts * np.uint64(0xE7037ED1A0B428DB)))


def score(docs: DataFrame, model: PitmanYor, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the log10 probability of the text and its end; ``n_known`` counts the tokens
    seen in training. ``base_score`` is the same under add-one estimates of single words.
    """
    edges, words, tokens, discount = _edges(model.parts), model.words, model.tokens, model.discounts[0]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "pitman-yor-scores")
    n_blocks = max(1, size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64(key, text), F.lit(n_blocks)).cast("int")
    # Both uses below need the texts dealt out by block, so Spark shuffles them once.
    blocks = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), block.alias("block"))

    def ask(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, names, word, before = token_pairs(rows["text"].tolist())
        pairs = _distinct(_numbered(names, word, before))
        sizes = np.bincount(pairs // len(names), minlength=len(names)).astype(np.int32)
        return _cells(edges, names, {"sizes": sizes}, {"contexts": names[pairs % len(names)]}).assign(block=group[0])

    def answer(group: tuple, asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        names, ones, sizes = _values(known["names"], np.uint64), _values(known["ones"], np.int32), _values(known["sizes"], np.int32)
        seats, word = _values(known["seats"], np.float64), np.repeat(np.arange(len(sizes)), sizes)
        # Each with a last entry for words and pairs that are not known.
        chances = np.r_[model.known_word(ones + np.bincount(word, seats, len(ones))), model.new_word()]
        totals, tables = np.r_[_values(known["totals"], np.int64), 0], np.r_[_values(known["tables"], np.float64), 0]
        once = _pair_keys(np.repeat(names, ones), _contexts(known["one_contexts"]))
        own = np.r_[np.full(len(once), 1 - discount, np.float32), (_values(known["counts"], np.int64) - discount * seats).astype(np.float32)]
        keys = np.r_[once, _pair_keys(names[word], _contexts(known["contexts"]))]
        order = np.argsort(keys)
        keys, own = keys[order], np.r_[own[order], np.float32(0)]
        del once, order, seats, word

        def places(sorted_: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            at, order = np.empty(len(wanted), np.int64), np.argsort(wanted)
            at[order] = np.searchsorted(sorted_, wanted[order])  # five times as fast in order
            return np.where(np.r_[sorted_, np.uint64(0)][at] == wanted, at, len(sorted_))

        out = []
        for row in asked.itertuples():
            wanted = np.frombuffer(row.names, np.uint64)
            at = places(names, wanted)
            pairs = _pair_keys(np.repeat(wanted, np.frombuffer(row.sizes, np.int32)), _unpacked(row.contexts))
            found = chances[at].astype(np.float32), totals[at], tables[at].astype(np.float32), own[places(keys, pairs)]
            out.append((row.block, group[0], *(x.tobytes() for x in found)))
        return pd.DataFrame(out, columns=["block", "part", "chances", "totals", "tables", "own"])

    def total(group: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        sizes, names, word, before = token_pairs(rows["text"].tolist())
        pairs, answers = _numbered(names, word, before), answers.sort_values("part")
        pair, distinct = pd.factorize(pairs)
        chances, tables, own = (_values(answers[x], np.float32).astype(float) for x in ("chances", "tables", "own"))
        own[np.argsort(distinct)] = own.copy()  # answers are in order of the pairs
        totals = _values(answers["totals"], np.int64)  # a word is as often a context as it occurs
        passed_on = STRENGTH + discount * tables
        scores = np.log10((own[pair] + passed_on[before] * chances[word]) / (STRENGTH + totals[before]))
        starts, counts = np.cumsum(sizes) - sizes, totals[word]
        return pd.DataFrame({
            "key": rows["key"], "n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((counts + 1) / (tokens + words + 1)), starts), "score": np.add.reduceat(scores, starts),
        })

    kind, turns, paths = docs.schema[key].dataType.simpleString(), min(TURNS, max(1, n_blocks // TURN_BLOCKS)), []
    for turn in range(turns):
        some = blocks.where(F.col("block") % turns == turn)
        asked = some.groupBy("block").applyInPandas(ask, "part int, names binary, sizes binary, contexts binary, block int")
        answers = asked.groupBy("part").cogroup(_known(spark, model).groupBy("part")).applyInPandas(
            answer, "block int, part int, chances binary, totals binary, tables binary, own binary"
        )
        scored = some.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
            total, f"key {kind}, n_tokens long, n_known long, base_score double, score double"
        )
        paths.append(f"{folder}/{turn}")
        _stored(scored, paths[-1])
    return spark.read.schema(scored.schema).parquet(*paths).withColumnRenamed("key", key)
