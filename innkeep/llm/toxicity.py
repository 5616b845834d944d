"""Toxicity scores from a factorisation machine over hashed terms.

A linear model adds up words one by one.  A factorisation machine also gives
each pair of terms a weight, the product of two short vectors, and so learns
that an insult together with the mention of a group says more than both
apart, even for pairs it has seen rarely.

The model is fitted on a bounded sample of labelled documents and has a fixed
size, so that it travels to the tasks that score the corpus; documents are
not shuffled for scoring.

Edge cases: terms are runs of letters without case and their beginnings; a
text without terms (empty, NULL, digits only) gets the model's base rate;
without labelled rows every score is 0.5; repeated labels count once, toxic if
any says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.words import lettered, words_of

SLOTS = 1 << 18
FACTORS = 4
#: Bytes of a word's beginnings that count as terms besides the word, for inflected forms.
STEMS = (4, 5)
#: Most labelled documents that the model is fitted on.
TRAINING_ROWS = 20_000
#: Terms are left out of the model if toxic and other documents have them about
#: equally often: by fewer standard errors than this.
MIN_DIFFERENCE = 3.0
STEPS, BATCH, RATE, DECAY = 2_500, 256, 0.1, 1e-4
#: Documents from this score on are called toxic.
TOXIC = 0.7


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the distinct terms as (row, slot)."""
    for words in words_of(texts, lettered(), lower=True):
        row, codes = [words.row], [words.code]
        for length in STEMS:
            at, begun = words.beginnings(length)
            row.append(words.row[at])
            codes.append(begun)
        slot = (np.concatenate(codes) % np.uint64(SLOTS)).astype(np.int64)
        keys = np.unique((np.concatenate(row) - words.first_row) * SLOTS + slot)
        yield words.first_row, words.n_rows, keys // SLOTS, keys % SLOTS


@dataclass
class Machine:
    """Base value, a weight and a short vector for each slot."""

    base: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, n_rows: int, row: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Probabilities of texts given as (row, slot) of their distinct terms."""
        return 1 / (1 + np.exp(-np.clip(self.raw(n_rows, row, slot)[0], -30, 30)))

    def raw(self, n_rows: int, row: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.vectors[slot]
        sums = np.stack([np.bincount(row, vectors[:, f], n_rows) for f in range(vectors.shape[1])], 1)
        squares = np.bincount(row, (vectors**2).sum(1), n_rows)
        pairs = ((sums**2).sum(1) - squares) / 2
        return self.base + np.bincount(row, self.weights[slot], n_rows) + pairs, sums


def _telling(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Slots whose share of toxic documents differs from that of the others."""
    n_toxic, n_other = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    marks = np.repeat(toxic, [len(t) for t in texts])
    slots = np.concatenate(texts)
    bad, good = (np.bincount(slots[m], minlength=SLOTS) for m in (marks, ~marks))
    share = (bad + good) / len(texts)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_toxic + 1 / n_other))
    return (bad + good > 0) & (np.abs(bad / n_toxic - good / n_other) > MIN_DIFFERENCE * error)


def fit(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 1) -> Machine:
    """Fit a machine to documents given by their distinct slots, by stochastic
    gradient steps that shrink for terms seen often."""
    rng = np.random.default_rng(seed)
    model = Machine(0.0, np.zeros(SLOTS, np.float32), np.zeros((SLOTS, FACTORS), np.float32))
    if not len(texts):
        return model
    seen = _telling(texts, toxic > 0)
    texts = [t[seen[t]] for t in texts]
    model.vectors[seen] = rng.normal(0, 0.01, (int(seen.sum()), FACTORS))
    rate = np.clip(toxic.mean(), 0.001, 0.999)
    model.base = float(np.log(rate / (1 - rate)))
    weight_steps, vector_steps = np.full(SLOTS, 1e-2, np.float32), np.full((SLOTS, FACTORS), 1e-2, np.float32)
    for _ in range(STEPS):
        part = rng.choice(len(texts), min(BATCH, len(texts)), replace=False)
        row = np.repeat(np.arange(len(part)), [len(texts[i]) for i in part])
        slot = np.concatenate([texts[i] for i in part]).astype(np.int64)
        raw, sums = model.raw(len(part), row, slot)
        error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[part]
        used, place = np.unique(slot, return_inverse=True)
        gradient = np.bincount(place, error[row]) / len(part) + DECAY * model.weights[used]
        weight_steps[used] += gradient**2
        model.weights[used] -= RATE * gradient / np.sqrt(weight_steps[used])
        pull = error[row, None] * (sums[row] - model.vectors[slot])
        gradient = np.stack([np.bincount(place, pull[:, f]) for f in range(FACTORS)], 1) / len(part)
        gradient += DECAY * model.vectors[used]
        vector_steps[used] += gradient**2
        model.vectors[used] -= RATE * gradient / np.sqrt(vector_steps[used])
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, n_rows, row, slot in _terms(batch.column(0)):
            cuts = np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(slot.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, n_rows), lists], names=["toxic", "slots"])


def learn(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Machine:
    """Fit a machine to at most ``training_rows`` labelled documents, chosen by
    a hash of their ids; held-out documents are never among them."""
    chosen = (
        labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("text", F.col("toxic").cast("int"))
        .mapInArrow(_slots, "toxic int, slots array<int>")
        .toArrow()
    )
    slots = pa.concat_arrays(rows.column("slots").chunks) if len(rows) else None
    texts = np.split(slots.flatten().to_numpy(), np.cumsum(slots.value_lengths().to_numpy())[:-1]) if len(rows) else []
    return fit(texts, rows.column("toxic").to_numpy().astype(np.float64))


def _scored(model: Machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, n_rows, row, slot in _terms(batch.column(1)):
                scores[first : first + n_rows] = model.scores(n_rows, row, slot)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return run


def score(docs: DataFrame, model: Machine) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic."""
    return docs.select("doc_id", "text").mapInArrow(_scored(model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learned from the stored labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score(docs, learn(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
