"""Document scores from a small network that predicts every word from both sides.

The pseudo-likelihood of a text is the product of the probabilities of its
words, each given the words around it.  Fluent text scores high, word salad
low.  The network sees two words on either side and predicts the hidden word
in two steps, first its class and then which member of the class it is.  Each
of the most frequent words is a member by itself.  The others form groups by
their hash; the network predicts the group, and the word's count in the whole
corpus says how likely it is there.

Every word is counted, in a table that grows with the corpus.  The most
frequent words go to every task with their counts; the others are joined to
the table by their hash, so that no count is shared between words.

Training goes over the whole corpus.  Every task trains a copy on its own
documents; the copies' parameters are averaged by Spark, weighted by words,
and start the next round.  Only the averages, of fixed size, reach the driver.

Edge cases: words are told apart by a 64-bit hash; an unseen word counts as
half a word; NULL and empty texts have no words and the score 0; an empty
corpus leaves the network untrained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.words import mixed, spaced, words_of
from innkeep.session import cut_lineage

#: Most words whose counts every task holds; the counts of others are joined.
COMMON = 1 << 16
#: What the network tells apart: the most frequent words, and groups of the others by hash.
OWN, GROUPS = 3 << 10, 1 << 10
UNITS = OWN + GROUPS
CLASSES, WIDTH, SIDE = 64, 16, 2
MEMBERS = UNITS // CLASSES
#: Distinct words that a task collects before it passes their counts on.
HELD = 1 << 20
#: What an unseen word counts.
UNSEEN = 0.5
SCORED = ["row", "word", "times", "doc_id", "n_words", "log_likelihood"]
ROUNDS, BATCH, RATE = 2, 4096, 0.1
#: The smallest probability told from zero.
LEAST = 1e-37


@dataclass
class Words:
    """Hashes of the common words in order, their units and the logarithms of
    their counts, and the logarithm of each unit's total count."""

    codes: np.ndarray
    units: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit of each word, and its place among the common ones or -1."""
        units = OWN + (codes % np.uint64(GROUPS)).astype(np.int64)
        if not len(self.codes):
            return units, np.full(len(codes), -1)
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        common = self.codes[place] == codes
        return np.where(common, self.units[place], units), np.where(common, place, -1)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, a hash, and ``n``, its count, for every word of the corpus."""
    return docs.select("text").mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame) -> Words:
    """The most frequent words, and the totals of all units."""
    # Words of about equal count are taken together or not at all, so that nothing has to be sorted.
    level = F.floor(F.log2("n") * 8)
    chosen, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        chosen += row["count"]
        if chosen > COMMON:
            break
        least = row["level"]
    top = counts.where(level >= F.lit(least)).select("word", "n").toArrow()
    codes, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.lexsort((codes, -n))
    codes, n = codes[order], n[order]
    units = np.where(np.arange(len(codes)) < OWN, np.arange(len(codes)), OWN + (codes % np.uint64(GROUPS)).astype(np.int64))
    totals = np.zeros(UNITS)
    for group, total in counts.groupBy(F.col("word").bitwiseAND(F.lit(GROUPS - 1)).alias("group")).agg(F.sum("n")).collect():
        totals[OWN + group] = total
    np.subtract.at(totals, OWN + (codes[:OWN] % np.uint64(GROUPS)).astype(np.int64), n[:OWN])
    totals[: min(OWN, len(n))] = n[:OWN]
    order = np.argsort(codes)
    return Words(codes[order], units[order], np.log(n[order]), np.log(np.maximum(totals, UNSEEN)))


class Network:
    """Word vectors, scaled by where the word stands, summed and mapped to
    classes and to the members of each class.  Unit ``u`` is member
    ``u // CLASSES`` of class ``u % CLASSES``."""

    def __init__(self, parameters: np.ndarray):
        # The last hidden value is always one, so that its weights are the base values.
        sizes = [(UNITS + 1, WIDTH), (2 * SIDE, WIDTH), (WIDTH + 1, CLASSES), (CLASSES, WIDTH + 1, MEMBERS)]
        self.parameters = parameters.astype(np.float32)
        cuts = np.cumsum([0, *(int(np.prod(s)) for s in sizes)])
        self.parts = [self.parameters[a:b].reshape(s) for a, b, s in zip(cuts, cuts[1:], sizes, strict=False)]
        self.steps = [np.full(s, 1e-4, np.float32) for s in sizes]

    @staticmethod
    def untrained(totals: np.ndarray, seed: int = 1) -> np.ndarray:
        """Parameters that predict every unit by its count, given as a logarithm."""
        rng = np.random.default_rng(seed)
        counts = np.exp(totals).reshape(MEMBERS, CLASSES).T
        classes = counts.sum(1)
        output, inner = rng.normal(0, 0.1, (WIDTH + 1, CLASSES)), rng.normal(0, 0.1, (CLASSES, WIDTH + 1, MEMBERS))
        output[-1], inner[:, -1] = np.log(classes / classes.sum()), np.log(counts / classes[:, None])
        parts = [rng.normal(0, 0.1, (UNITS + 1) * WIDTH), np.ones(2 * SIDE * WIDTH), output.ravel(), inner.ravel()]
        return np.concatenate(parts).astype(np.float32)

    def _forward(self, around: np.ndarray, parts: list[tuple[int, slice]]) -> tuple[np.ndarray, ...]:
        """Neighbours' vectors, hidden values, and the probabilities of classes
        and of members for rows in the order of their classes."""
        vectors, places, output, inner = self.parts
        near = vectors.take(around.T, axis=0)
        hidden = np.ones((len(around), WIDTH + 1), np.float32)
        np.tanh(np.einsum("knd,kd->nd", near, places), out=hidden[:, :WIDTH])
        raw = np.empty((len(around), MEMBERS), np.float32)
        for c, part in parts:
            np.matmul(hidden[part], inner[c], out=raw[part])
        return near, hidden, _shares(hidden @ output), _shares(raw)

    def predict(self, around: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Log-probability of each unit between its neighbours."""
        order, parts = _by_class(units)
        _, _, classes, members = self._forward(around.take(order, axis=0), parts)
        rows, units = np.arange(len(units)), units[order]
        out = np.empty(len(units))
        out[order] = np.log(np.maximum(classes[rows, units % CLASSES], LEAST)) + np.log(np.maximum(members[rows, units // CLASSES], LEAST))
        return out

    def learn(self, around: np.ndarray, units: np.ndarray) -> None:
        """One gradient step towards the right units."""
        vectors, places, output, inner = self.parts
        order, parts = _by_class(units)
        around, units, rows = around.take(order, axis=0), units[order], np.arange(len(units))
        near, hidden, classes, members = self._forward(around, parts)
        # From here on these are errors.
        classes[rows, units % CLASSES] -= 1
        members[rows, units // CLASSES] -= 1
        hidden_error = classes @ output.T
        pulled = np.zeros_like(inner)
        for c, part in parts:
            hidden_error[part] += members[part] @ inner[c].T
            np.matmul(hidden[part].T, members[part], out=pulled[c])
        back = hidden_error[:, :WIDTH] * (1 - hidden[:, :WIDTH] ** 2) / np.float32(len(units))
        turns = np.einsum("knd,nd->kd", near, back)
        at = around.T.ravel().astype(np.uint16)
        order = np.argsort(at, kind="stable")
        at = at[order]
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        pulls = np.add.reduceat((back * places[:, None]).reshape(-1, WIDTH).take(order, axis=0), first, axis=0)
        # Only vectors of units that occur here change.
        used = at[first]
        own, steps = vectors[used], self.steps[0][used]
        _step(own, steps, pulls)
        vectors[used], self.steps[0][used] = own, steps
        _step(places, self.steps[1], turns)
        _step(output, self.steps[2], hidden.T @ classes / np.float32(len(units)))
        _step(inner, self.steps[3], pulled / np.float32(len(units)))


def _shares(raw: np.ndarray) -> np.ndarray:
    """Turn each row into probabilities, in place."""
    np.exp(np.minimum(raw, 80, out=raw), out=raw)
    raw /= (raw @ np.ones(raw.shape[1], np.float32))[:, None]
    return raw


def _step(part: np.ndarray, steps: np.ndarray, gradient: np.ndarray) -> None:
    steps += gradient * gradient
    gradient *= RATE
    gradient /= np.sqrt(steps)
    part -= gradient


def _by_class(units: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of the units by class, and where each class stands in it."""
    classes = (units % CLASSES).astype(np.uint8)
    cuts = np.r_[0, np.cumsum(np.bincount(classes, minlength=CLASSES))].tolist()
    parts = [(c, slice(cuts[c], cuts[c + 1])) for c in range(CLASSES) if cuts[c] < cuts[c + 1]]
    return np.argsort(classes, kind="stable"), parts


def _neighbours(units: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The units on both sides of every word; beyond a text's ends stands a
    value of its own."""
    size = len(units)
    around = np.full((size, 2 * SIDE), UNITS, np.int64)
    for k, shift in enumerate([*range(-SIDE, 0), *range(1, SIDE + 1)]):
        low, high = max(0, -shift), min(size, size - shift)
        same = row[low:high] == row[low + shift : high + shift]
        around[low:high, k] = np.where(same, units[low + shift : high + shift], UNITS)
    return around


def _hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for words in words_of(texts, spaced(), lower=True, chunk_bytes=500_000):
        yield words.row, words.code


def _summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sums of their counts."""
    code, n = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(code)
    code = code[order]
    first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
    return code[first], np.add.reduceat(n[order], first)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], names=["word", "n"])

    codes, counts, size = [], [], 0
    for batch in batches:
        for _, code in _hashed(batch.column(0)):
            if not len(code):
                continue
            code, n = np.unique(code, return_counts=True)
            codes.append(code)
            counts.append(n)
            size += len(code)
            if size > 2 * HELD:
                code, n = _summed(codes, counts)
                if len(code) > HELD:
                    yield batch_of(code, n)
                    code, n = code[:0], n[:0]
                codes, counts, size = [code], [n], len(code)
    if size:
        yield batch_of(*_summed(codes, counts))


def _training(parameters: np.ndarray, words: Words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(parameters.copy()), 0
        for batch in batches:
            for row, codes in _hashed(batch.column(0)):
                units, _ = words.look_up(codes)
                around = _neighbours(units, row)
                for first in range(0, len(units), BATCH):
                    network.learn(around[first : first + BATCH], units[first : first + BATCH])
                seen += len(units)
        if seen:
            n = len(network.parameters)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(n, dtype=np.int32)), pa.array(network.parameters * np.float64(seen)), pa.array(np.full(n, seen))],
                names=["number", "value", "words"],
            )

    return run


@dataclass
class Model:
    """The network's parameters, the common words, and the counts of all words."""

    parameters: np.ndarray
    words: Words
    counts: DataFrame


def train(docs: DataFrame, rounds: int = ROUNDS) -> Model:
    """Count the corpus' words and train the network on all of it, an equal
    part of the documents in each round."""
    counts = cut_lineage(word_counts(docs))
    words = common_words(counts)
    parameters = Network.untrained(words.totals)
    for number in range(rounds):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select("text")
        means = (
            part.mapInArrow(_training(parameters, words), "number int, value double, words long")
            .groupBy("number").agg((F.sum("value") / F.sum("words")).alias("mean")).toArrow()
        )
        parameters = parameters.copy()
        parameters[means.column("number").to_numpy()] = means.column("mean").to_numpy()
    return Model(parameters, words, counts)


def _scoring(parameters: np.ndarray, words: Words):
    """Rows of documents, and rows of their words that are not common.  A
    document's row stands at a word of its own, to be spread like the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, next_row = Network(parameters), TaskContext.get().partitionId() << 36
        for batch in batches:
            sizes, totals = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            rare_rows, rare_codes = [], []
            for row, codes in _hashed(batch.column(1)):
                units, place = words.look_up(codes)
                around = _neighbours(units, row)
                within = np.where(place < 0, 0.0, words.counts[place] if len(words.counts) else 0.0) - words.totals[units]
                for first in range(0, len(units), BATCH):
                    part = slice(first, first + BATCH)
                    each = network.predict(around[part], units[part]) + within[part]
                    totals += np.bincount(row[part], each, batch.num_rows)
                sizes += np.bincount(row, minlength=batch.num_rows)
                rare_rows.append(row[place < 0])
                rare_codes.append(codes[place < 0])
            numbers = next_row + np.arange(batch.num_rows)
            next_row += batch.num_rows
            own = mixed(numbers.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), pa.array(own), pa.array(np.zeros(len(own), np.int64)), batch.column(0), pa.array(sizes), pa.array(totals)], names=SCORED
            )
            if sum(map(len, rare_rows)):
                row, code = np.concatenate(rare_rows), np.concatenate(rare_codes)
                order = np.lexsort((code, row))
                row, code = row[order], code[order]
                first = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (row[1:] != row[:-1])])
                nothing = [pa.nulls(len(first), kind) for kind in (pa.int64(), pa.int64(), pa.float64())]
                times = np.diff(np.r_[first, len(row)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[row[first]]), pa.array(code[first].view(np.int64)), pa.array(times), *nothing], names=SCORED
                )

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_words``, the summed ``log_likelihood`` and its mean per word."""
    rows = docs.select("doc_id", "text").mapInArrow(
        _scoring(model.parameters, model.words), "row long, word long, times long, doc_id long, n_words long, log_likelihood double"
    )
    counted = rows.join(model.counts, "word", "left")
    rare = F.col("times") * F.log(F.coalesce(F.col("n").cast("double"), F.lit(UNSEEN)))
    scored = counted.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.sum(F.coalesce("log_likelihood", F.lit(0.0)) + rare).alias("log_likelihood"),
    )
    return scored.drop("row").withColumn("mean_log_likelihood", F.col("log_likelihood") / F.greatest("n_words", F.lit(1)))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every stored document under a model of them all."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, train(docs))
