"""Documents that contain items of a benchmark, in whatever order.

An item leaks into a document when most of its words stand there in long
common pieces.  Greedy string tiling finds the pieces: take the longest
common run of words that are still free in both texts, mark it, and repeat
until no run of ``PIECE`` words is left.  Pieces may come in any order and
with other text between them, which a comparison of whole passages misses.

Common runs grow from shared seeds, rolling hashes of ``PIECE`` words.  The
benchmark goes to the documents in blocks of bounded size, one pass over the
corpus for each, so no document is shuffled, however common a passage is, and
a benchmark of any size fits.

Edge cases: words are runs of letters and digits without case; NULL and empty
texts match nothing; items of fewer than ``PIECE`` words are too short to
tell and match nothing; repeated items are reported one by one; an empty
benchmark leaves every document clean; texts of any length are searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.llm.words import lettered, run_codes, words_of

#: Shortest common piece in words.
PIECE = 5
#: An item leaks when pieces cover this share of its words.
COVERAGE = 0.6
#: Most bytes of benchmark text that go to the documents at once.
BLOCK_BYTES = 8_000_000

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("covered", T.IntegerType()), T.StructField("n_words", T.IntegerType()),
]))


@dataclass
class Seeds:
    """Runs of ``PIECE`` words in one text: the places where they start, in
    order, and their hashes."""

    at: np.ndarray
    code: np.ndarray

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``n`` seeds in a row, and the hash of each such run."""
        start = np.flatnonzero(self.at[n - 1 :] - self.at[: len(self.at) - n + 1] == n - 1)
        return self.at[start], run_codes(self.code, start, n)

    def longest(self) -> int:
        edges = np.flatnonzero(np.diff(self.at) != 1) + 1
        return int(np.diff(np.concatenate([[0], edges, [len(self.at)]])).max())

    def without(self, start: int, length: int) -> Seeds:
        """The seeds that share no word with a marked run of words."""
        free = (self.at + PIECE <= start) | (self.at >= start + length)
        return Seeds(self.at[free], self.code[free])


def _common(doc: Seeds, item: Seeds, n: int) -> tuple[int, int] | None:
    """Where the first common run of ``n`` seeds starts in both texts."""
    (doc_at, doc_runs), (item_at, item_runs) = doc.runs(n), item.runs(n)
    hits = np.flatnonzero(np.isin(doc_runs, item_runs))
    if not len(hits):
        return None
    return int(doc_at[hits[0]]), int(item_at[np.flatnonzero(item_runs == doc_runs[hits[0]])[0]])


def tiles(doc: Seeds, item: Seeds) -> list[tuple[int, int, int]]:
    """Greedy tiling: (place in document, place in item, length in words) of the
    common pieces, longest first, the earliest of equally long ones.

    The longest common run is found by halving the range of its length and
    comparing rolling hashes of runs that long, so work and memory follow the
    texts' lengths, however often they repeat the same words.
    """
    found = []
    while len(doc.at) and len(item.at):
        low, high, best = 0, min(doc.longest(), item.longest()), None
        n = high  # most items stand in a document as a whole
        while low < high:
            place = _common(doc, item, n)
            if place:
                low, best = n, place
            else:
                high = n - 1
            n = (low + high + 1) // 2
        if not best:
            break
        length = low + PIECE - 1
        found.append((*best, length))
        doc, item = doc.without(best[0], length), item.without(best[1], length)
    return found


class _Block:
    """The seeds of some benchmark items, sorted for lookup."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = ids
        self.n_words = np.zeros(len(ids), np.int64)
        seeds, items, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for words in words_of(pa.array(texts, pa.string()), lettered(digits=True), lower=True):
            bounds = words.bounds()
            self.n_words[words.first_row : words.first_row + words.n_rows] = np.diff(bounds)
            at, codes = words.sequences(PIECE)
            seeds.append(codes)
            items.append(words.row[at])
            places.append(at - bounds[words.row[at] - words.first_row])
        order = np.argsort(np.concatenate(seeds), kind="stable")
        self.seeds, self.items, self.places = (np.concatenate(x)[order] for x in (seeds, items, places))

    def leaks(self, texts: pa.Array, coverage: float) -> list[list[dict]]:
        """For each text the items that leak into it."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for words in words_of(texts, lettered(digits=True), lower=True):
            at, codes = words.sequences(PIECE)
            low = np.searchsorted(self.seeds, codes)
            hit = np.flatnonzero((low < len(self.seeds)) & (self.seeds[np.minimum(low, len(self.seeds) - 1)] == codes))
            if not len(hit):
                continue
            row = words.row[at[hit]]
            for one in np.split(hit, np.flatnonzero(np.diff(row)) + 1):
                # Each different seed of the text is looked up once.
                first = low[one][np.unique(codes[one], return_index=True)[1]]
                many = np.searchsorted(self.seeds, self.seeds[first], "right") - first
                pick = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                pick = pick[np.lexsort((self.places[pick], self.items[pick]))]
                for group in np.split(pick, np.flatnonzero(np.diff(self.items[pick])) + 1):
                    number = self.items[group[0]]
                    n = int(self.n_words[number])
                    # Seeds that cannot cover enough need no tiling.
                    if min(n, len(group) * PIECE) < coverage * n:
                        continue
                    item = Seeds(self.places[group], self.seeds[group])
                    shared = one[np.isin(codes[one], item.code)]
                    covered = sum(length for _, _, length in tiles(Seeds(at[shared], codes[shared]), item))
                    if covered >= coverage * n:
                        out[words.row[at[one[0]]]].append({"item_id": self.ids[number], "covered": covered, "n_words": n})
        return out


def _searched(block: _Block, coverage: float, text_at: int, kept: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("covered", pa.int32()), ("n_words", pa.int32())]))
        for batch in batches:
            leaks = pa.array(block.leaks(batch.column(text_at), coverage), kind)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), leaks], names=[*(batch.schema.names[i] for i in kept), "_leaks"]
            )

    return run


def with_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` with ``_leaks``: the benchmark items that each text contains,
    how many of their words it covers and how many they have."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + 2 * total // BLOCK_BYTES
    columns = docs.columns
    found = docs.withColumn("_leaks", F.array().cast(LEAKS))
    for number in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).orderBy("item_id").collect()
        if not rows:
            continue
        block = _Block([r["item_id"] for r in rows], [r["text"] for r in rows])
        earlier = found.withColumnRenamed("_leaks", "_before")
        schema = T.StructType([*earlier.schema.fields, T.StructField("_leaks", LEAKS)])
        found = earlier.mapInArrow(
            _searched(block, coverage, columns.index("text"), list(range(len(schema) - 1))), schema
        ).select(*[F.col(f"`{c}`") for c in columns], F.concat("_before", "_leaks").alias("_leaks"))
    return found


def keep_clean(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents into which no benchmark item leaks."""
    # Own columns get other names on the way, so that none can clash.
    names = {c: c if c == "text" else f"own{i}" for i, c in enumerate(docs.columns)}
    held = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items()))
    clean = with_leaks(held, benchmark, coverage).where(F.size("_leaks") == 0)
    return clean.select(*(F.col(name).alias(c) for c, name in names.items()))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document and benchmark item that leaks into it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = with_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", F.explode("_leaks").alias("leak"))
    return leaks.select("doc_id", "leak.*", (F.col("leak.covered") / F.col("leak.n_words")).alias("coverage"))
