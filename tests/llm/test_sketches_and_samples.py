"""Sketched near-duplicates, resampling towards a target and vector clusters,
held against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from innkeep.llm import sketch_dedup, target_resampling, vector_clusters
from innkeep.llm.words import spaced, words_of

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies at every distance, chains of changes, odd ones."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdéß", k=rng.randint(1, 6))) for _ in range(500)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(60)]
    base = rng.choices(vocabulary, k=200)
    out += [" ".join(base), " ".join(base).upper()] * 4
    for changes in (1, 4, 8, 11, 13, 20, 60):
        near = list(base)
        for place in rng.sample(range(200), changes):
            near[place] = rng.choice(vocabulary)
        out.append(" ".join(near))
    chain = rng.choices(vocabulary, k=120)
    for _ in range(12):
        chain = [*chain[9:], *rng.choices(vocabulary, k=9)]
        out.append(" ".join(chain))
    return [*out, None, "", " \t\n", "one", "ONE", "one two", "a b c", "der " * 700, " ".join(rng.choices(vocabulary, k=20_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "own", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, set_id string, score long").repartition(4)


@pytest.mark.parametrize(("shingle", "percent"), [(2, 80), (5, 80), (1, 60)])
def test_sketched_groups_match_brute_force(docs, texts, shingle, percent):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(own[i : i + shingle]) for i in range(len(own) - shingle + 1)} or ({tuple(own)} if own else set())

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = sketch_dedup.near_duplicate_groups(docs, percent, shingle).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)
    }


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    for size, common in ((12, 8), (150, 120), (4_000, 3_000)):
        agreed = []
        for _ in range(60):
            codes = rng.integers(0, 2**64, 2 * size - common, dtype=np.uint64)
            row = np.repeat([0, 1], size)
            both = sketch_dedup.sketches(row, np.concatenate([codes[:size], codes[-size:]]), 2)
            assert (both != np.uint64(2**64 - 1)).all()
            agreed.append((both[0] == both[1]).mean())
        similarity = common / (2 * size - common)
        assert np.mean(agreed) == pytest.approx(similarity, abs=0.04)
        assert np.std(agreed) < 2 * (similarity * (1 - similarity) / sketch_dedup.BANDED) ** 0.5


def test_groups_without_ids_or_rows(spark):
    schema = "doc_id long, text string"
    assert sketch_dedup.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (2, "a b c"), (2, "a b c"), (1, "a b c"), (None, "x y z"), (None, None), (7, None)]
    found = sketch_dedup.near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert Counter(tuple(r) for r in found) == Counter(
        [(None, 1, 1, False), (2, 1, 1, False), (2, 1, 1, False), (1, 1, 1, True), (None, 1, None, True), (None, 0, None, True), (7, 0, 7, True)]
    )


def test_runs_fall_into_the_bucket_of_their_checksum():
    texts = ["ab c" + "d" * 70 + " é1", None, "", "x" * 49 + "y", "one two", "A-b"]
    found = []
    for words in words_of(pa.array(texts), spaced()):
        row, bucket = target_resampling.run_buckets(words)
        found += zip(row.tolist(), bucket.tolist(), strict=True)
    expected = [
        (i, zlib.crc32(run.encode()) % target_resampling.BUCKETS)
        for i, text in enumerate(texts)
        for own in [(text or "").split()]
        for run in [*own, *map(" ".join, zip(own, own[1:]))]
    ]
    assert Counter(found) == Counter(expected)


def test_resampling_matches_brute_force(spark, texts):
    target = ["one two a b c", None, texts[3], texts[4]]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        own = pattern.findall((text or "").translate(LOWER))
        return [zlib.crc32(run.encode()) % 10_000 for run in [*own, *map(" ".join, zip(own, own[1:]))]]

    own = [buckets(t) for t in texts]
    corpus, wanted = Counter(b for x in own for b in x), Counter(b for t in target for b in buckets(t))
    sizes = [sum(c.values()) + 10_000 for c in (corpus, wanted)]
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in range(10_000)]
    expected = {}
    for i, x in enumerate(own):
        weight = sum(gain[b] for b in x) // len(x) if x else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(x), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    able = sorted((i for i, x in enumerate(own) if len(x) >= 39), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[: len(able) // 4]):
        expected[i][3] = rank + 1
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, weight long")
    found = target_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r["doc_id"]: list(r)[1:] for r in found} == expected


def test_resampling_of_odd_tables(spark):
    schema, long = "doc_id long, text string", "word " * 30
    nothing = spark.createDataFrame([], schema)
    assert target_resampling.resample(nothing, nothing).count() == 0
    rows = [(1, long)] * 3 + [(None, long), (2, None), (3, "short")]
    found = target_resampling.resample(spark.createDataFrame(rows, schema), nothing, percent=67).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert {(r["doc_id"], r["score"] is None) for r in found} == {(1, False), (None, True), (2, False), (3, False)}


@pytest.mark.parametrize("values", [list(range(3_000)), [5] * 3_000, [0] * 1_500 + [9] * 1_500, [i * i % 7 for i in range(3_000)]])
def test_smallest_values_by_brackets(spark, monkeypatch, values):
    monkeypatch.setattr(target_resampling, "SORTED_ROWS", 20)
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 1_500, 1_501, 3_000):
        value = sorted(values)[n - 1]
        assert target_resampling.smallest(rows, "v", n) == (value, sum(v < value for v in values))
    assert target_resampling.smallest(rows, "v", 3_001) is None


def plain_clusters(vectors: dict[int, np.ndarray], k: int) -> tuple[dict, np.ndarray]:
    """Clusters of whole-number vectors, every distance worked out."""
    ids, all_vectors = list(vectors), np.stack(list(vectors.values()))
    now = np.stack([vectors[i] for i in sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]])
    for turn in range(4):
        distance = ((all_vectors[:, None] - now[None]) ** 2).sum(2)
        place = distance.argmin(1)
        if turn < 3:
            now = np.stack([all_vectors[place == c].sum(0) // (place == c).sum() if (place == c).any() else now[c] for c in range(len(now))])
    return dict(zip(ids, zip(place.tolist(), distance.min(1).tolist()))), now


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_match_brute_force(spark, spread):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 7))
    rows = [(i, [float(x) for x in rng.normal(centres[i % 5], spread)], "own") for i in range(400)]
    rows += [(1_000 + i, rows[3][1], "own") for i in range(50)]
    odd = [(2_000, None, ""), (2_001, [1.0] * 6, ""), (2_002, [math.nan] * 7, ""), (2_003, [None] * 7, ""), (2_004, [math.inf] * 7, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cells string").repartition(3)
    placed, centroids = vector_clusters.cluster(table, centroids=6, dimensions=7)
    expected, final = plain_clusters({i: np.floor(np.array(v) * 64).astype(np.int64) for i, v, _ in rows}, 6)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in placed.collect()} == expected
    assert (centroids == final).all()


def test_well_separated_vectors_are_placed_by_their_cells():
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (4, 8))
    values = (centres[rng.integers(0, 4, 500)] + rng.integers(-2, 3, (500, 8))).astype(np.int32)
    batch = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array([v.tobytes() for v in values])], names=["vec_id", "vector"])
    edges = np.tile(np.linspace(-70, 71, vector_clusters.CELLS + 1).astype(np.int64), (8, 1))
    [with_cells] = vector_clusters._approximated(edges)(iter([batch]))
    placing = vector_clusters.Placing(edges, centres)
    cells = np.frombuffer(b"".join(with_cells.column("cells").to_pylist()), np.uint8).reshape(500, -1)
    found = placing.nearest(cells, with_cells.column("vector"))
    assert (found == ((values[:, None] - centres[None]) ** 2).sum(2).argmin(1)).all()
    assert placing.fetched < 50


def test_few_vectors_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    placed, centroids = vector_clusters.cluster(spark.createDataFrame([], schema))
    assert placed.count() == 0 and len(centroids) == 0
    table = spark.createDataFrame([(4, [0.5, 1.0]), (4, [0.5, 1.0]), (None, [1e30, -1e30])], schema)
    placed, centroids = vector_clusters.cluster(table, dimensions=2)
    assert placed.count() == 3 and len(centroids) == 1
