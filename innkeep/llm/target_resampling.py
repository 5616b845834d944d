"""Drawing the documents of a corpus that resemble a target collection.

Every run of one or two words falls into one of a fixed number of buckets by the
CRC-32 of its bytes.  A bucket's gain says how much commoner it is in the target
texts than in the corpus, and a document's weight is the mean gain of its runs,
read from an array of gains that has the same size for every corpus.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, with chances in proportion to their importance.  The noise comes from
a hash of the document's id, so that reruns agree.

The lowest sum drawn is found without sorting the corpus: a quantile sketch gives
a bracket around it, exact counts of what lies outside confirm or widen that
bracket, and only the rows inside are sorted.

Edge cases: words are runs of ASCII letters, digits and anything beyond ASCII,
without case for A-Z; a text without words (NULL, empty) has weight 0; a
document without an id gets no noise, hence no score, and is never drawn;
rows that repeat an id have the same noise and are ranked by their texts; long
texts are read whole; other columns are ignored; an empty corpus gives an empty
result, and without target texts each document counts as unlike them as its
words are common.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.words import Words, lettered, words_of
from innkeep.session import cut_lineage

BUCKETS = 10_000
#: Gains, weights and scores are whole thousandths.
UNIT = 1000
#: Documents with fewer words are not drawn.
MIN_WORDS = 20
#: Per cent of the other documents that is drawn.
PERCENT = 25
SEED = 7
#: Rank error of the quantile sketch, as a share of the rows.
SKETCH_ERROR = 1e-3
#: A bracket of at most this many rows is sorted; a wider one is narrowed again.
SORTED_ROWS = 100_000

_BYTEWISE = 48  # longer words are hashed one by one


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte, without the inversions at both ends."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _continued(state: np.ndarray, words: Words, which: np.ndarray) -> np.ndarray:
    """CRC states after the bytes of the words ``which`` have followed."""
    start, length = words.start[which], words.end[which] - words.start[which]
    state = state.copy()
    order = np.argsort(-length, kind="stable")
    long = int(np.searchsorted(-length[order], -_BYTEWISE))
    for i in order[:long]:
        text = words.data[start[i] : start[i] + length[i]].tobytes()
        state[i] = zlib.crc32(text, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    order = order[long:]
    start, length, moving = start[order], length[order], state[order]
    for place in range(int(length[0]) if len(length) else 0):
        n = int(np.searchsorted(-length, -place))
        part = moving[:n]
        moving[:n] = _CRC[(part ^ words.data[start[:n] + place]) & 0xFF] ^ (part >> 8)
    state[order] = moving
    return state


def run_buckets(words: Words, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of one or two consecutive words, the two
    joined by a space."""
    n = len(words.code)
    after = _continued(np.full(n, 0xFFFFFFFF, np.uint32), words, np.arange(n))
    first = np.flatnonzero(words.row[1:] == words.row[:-1])
    spaced = _CRC[(after[first] ^ 32) & 0xFF] ^ (after[first] >> 8)
    pairs = _continued(spaced, words, first + 1)
    codes = np.concatenate([after, pairs]) ^ np.uint32(0xFFFFFFFF)
    return np.concatenate([words.row, words.row[first]]), (codes % buckets).astype(np.int64)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in, the number of a task's runs in each bucket out."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for words in words_of(batch.column("text"), lettered(digits=True), lower=True):
            counts += np.bincount(run_buckets(words)[1], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    out = np.zeros(BUCKETS, np.int64)
    counted = texts.select("text").mapInArrow(_bucket_counts, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed shares in target and corpus."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(UNIT * math.log((int(t) + 1) * all_corpus / ((int(s) + 1) * all_target)))
        for s, t in zip(corpus, target, strict=True)
    ], np.int64)


def _weighted(gain: np.ndarray):
    """A mapInArrow function: documents in, their number of runs and weight out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, weights = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for words in words_of(batch.column("text"), lettered(digits=True), lower=True):
                row, bucket = run_buckets(words)
                order = np.argsort(row, kind="stable")
                used, first, n = np.unique(row[order], return_index=True, return_counts=True)
                if len(used):
                    counts[used] = n
                    weights[used] = np.add.reduceat(gain[bucket[order]], first) // n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts), pa.array(weights)],
                names=["doc_id", "text_key", "n_features", "weight"],
            )

    return run


def _noise(seed: int) -> Column:
    """Gumbel noise of a document, from the first 32 bits of a hash of its id."""
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(head, 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-UNIT * F.log(-F.log(chance)))


def _bracket(rows: DataFrame, column: str, n: int, size: int) -> tuple[int, int, int, int]:
    """Two values with the ``n``-th smallest of ``size`` rows between them, how many
    rows lie below, and how many inside, both ends included."""
    margin = 2 * SKETCH_ERROR
    while True:
        ends = [max(n / size - margin, 0.0), min(n / size + margin, 1.0)]
        low, high = rows.agg(F.percentile_approx(column, ends, round(1 / SKETCH_ERROR))).first()[0]
        below, inside = rows.agg(F.count_if(F.col(column) < low), F.count_if(F.col(column).between(low, high))).first()
        if below < n <= below + inside:
            return low, high, below, inside
        margin *= 4


def smallest(rows: DataFrame, column: str, n: int) -> tuple[int, int] | None:
    """The ``n``-th smallest value, from 1, of a column of whole numbers without
    NULLs, and how many rows have a smaller one; None without so many rows."""
    rows, size, before = rows.select(column), rows.count(), 0
    if not 0 < n <= size:
        return None
    while True:
        low, high, below, inside = _bracket(rows, column, n - before, size)
        if low < high and inside == size > SORTED_ROWS:
            # Few values with very many rows each: quantiles get no further.
            middle = (low + high) // 2
            upto = rows.where(F.col(column) <= middle).count()
            low, high, below, inside = (low, middle, 0, upto) if n - before <= upto else (middle + 1, high, upto, size - upto)
        rows, size, before = rows.where(F.col(column).between(low, high)), inside, before + below
        if low == high:
            return low, before
        if size <= SORTED_ROWS:
            value = rows.orderBy(column).limit(n - before).agg(F.max(column)).first()[0]
            return value, before + rows.where(F.col(column) < value).count()


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    document; the rank, from 1, is NULL for those not drawn."""
    gain = gains(bucket_counts(docs), bucket_counts(target))
    weighted = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _weighted(gain), "doc_id long, text_key long, n_features long, weight long"
    )
    scored = cut_lineage(weighted.withColumn("score", F.col("weight") + _noise(seed)))
    # A text of n words has 2n - 1 runs.
    able = scored.where((F.col("n_features") >= 2 * min_words - 1) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100

    able = able.withColumn("_loss", -F.col("score"))
    found = smallest(able, "_loss", wanted)
    if not found:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    cut, above = found
    last_id, _ = smallest(able.where(F.col("_loss") == cut), "doc_id", wanted - above)
    drawn = able.where((F.col("_loss") < cut) | (F.col("_loss") == cut) & (F.col("doc_id") <= last_id))

    # Scores are whole numbers of a narrow range, so the table of their counts is small.
    counts = drawn.groupBy("_loss").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("_loss").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_loss", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_loss").orderBy("doc_id", "text_key"))
    ranked = drawn.join(counts, "_loss").withColumn("rank", (F.col("_before") + place).cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = scored.where(
        (F.col("n_features") < 2 * min_words - 1) | F.col("score").isNull() | (F.col("score") < -cut)
        | (F.col("score") == -cut) & (F.col("doc_id") > last_id)
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionByName(others.select(*columns, F.lit(None).cast("long").alias("rank")))


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the stored documents, drawn to resemble the benchmark."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
