"""Near-duplicate documents by short sketches of their shingle sets.

A sketch has a fixed number of coordinates, and two sets agree in a coordinate
with a chance equal to their Jaccard similarity.  Instead of one hash function
for each coordinate, shingles are thrown into bins: in every turn each shingle
of a set lands in one bin, with a value of its own for that turn, and a bin keeps
the least value of the first turn that reached it.  Large sets fill all bins in
a turn or two.  Small ones take more, and after as many turns as there are bins
each further turn fills one bin with all shingles, so that every coordinate gets
a value and the time stays near the size of the set.

Sets that agree in a whole band of coordinates are compared.  They get longer
sketches, of which a bit of every coordinate is kept; few pairs below the limit come
through these, and those that do are compared by their full sets, so that every link
is right.  A pair at the limit goes unseen with a chance near ``MISS``.

Equal sets are one set, however many documents have it.  The sets of a band are
first compared with one of them only; others meet each other only if that leaves
them in different groups.

Edge cases: a text with fewer words than a shingle has one, the whole text; NULL
and blank texts have none, are linked with nothing and are kept; repeated rows
are similar to each other, and as they have one id, all or none are kept; a group's
id is its smallest ``doc_id``, so documents without an id are kept only if
nothing with an id is similar; long texts are read whole; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.components import components
from innkeep.llm.words import Words, mixed, spaced, words_of
from innkeep.session import cut_lineage

#: Words of a shingle.
SHINGLE = 5
#: Sets are similar from this intersection per cent of the union.
PERCENT = 80
#: Coordinates of the sketches that are cut into bands, and of those that are compared.
BANDED, COMPARED = 160, 2048
#: Greatest chance to overlook a pair whose similarity is just high enough.
MISS = 1e-5
#: Standard errors by which the agreement of two sketches may fall short of the
#: similarity asked for before their sets are taken to be different.
ERRORS = 4.5
#: Keys of more than this share of all rows are looked up in a broadcast table,
#: which therefore has at most as many rows as this number.
HOT_SHARE = 10_000

_EMPTY = np.uint64(2**64 - 1)


def band_rows(percent: int) -> int:
    """Most coordinates of a band at which similar sets are still overlooked
    with a chance of at most ``MISS``."""
    def missed(rows: int) -> float:
        return (1 - (percent / 100) ** rows) ** (BANDED // rows)

    return max([rows for rows in range(1, 33) if missed(rows) <= MISS], default=1)


def shingle_sets(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of the documents, as row numbers in ascending order
    and hashes."""
    counts = np.diff(words.bounds())
    rows, codes = [], []
    for length in range(1, shingle + 1):
        if length < shingle and not (counts == length).any():
            continue
        at, code = words.sequences(length)
        row = words.row[at]
        if length < shingle:
            whole = counts[row - words.first_row] == length
            row, code = row[whole], code[whole]
        rows.append(row)
        codes.append(code)
    row, code = np.concatenate(rows), np.concatenate(codes)
    order = np.argsort(row, kind="stable")
    row, code = row[order], code[order]
    cuts = np.flatnonzero(np.diff(row)) + 1
    for low, high in zip(np.r_[0, cuts], np.r_[cuts, len(row)], strict=True):
        code[low:high].sort()
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]


def sketches(row: np.ndarray, code: np.ndarray, n_rows: int, size: int = BANDED) -> np.ndarray:
    """The sketches of ``n_rows`` sets, each with an element at least, given as
    pairs of row and element."""
    out = np.full((n_rows, size), _EMPTY)
    flat = out.reshape(-1)
    left = np.arange(n_rows)
    for turn in range(2 * size):
        value = mixed(code + np.uint64((turn + 1) * 0xD1342543DE82EF95 % 2**64))
        if turn < size:
            bins = ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            bins = turn - size
        place = row * size + bins
        free = flat[place] == _EMPTY
        np.minimum.at(flat, place[free], value[free])
        still = (out[left] == _EMPTY).any(1)
        if not still.any():
            break
        if not still.all():
            is_left = np.zeros(n_rows, bool)
            is_left[left[still]] = True
            left, on = left[still], is_left[row]
            row, code = row[on], code[on]
    return out


def _set_ids(code: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each set, for elements in the order of the sets."""
    return np.add.reduceat(mixed(code + np.repeat(sizes, sizes).astype(np.uint64)), first).view(np.int64)


def _banded(shingle: int, rows: int):
    """A mapInArrow function: documents in, the id, size and bands of their sets out."""
    weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    bands = BANDED // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), spaced(), lower=True):
                row, code = shingle_sets(words, shingle)
                used, first, sizes = np.unique(row, return_index=True, return_counts=True)
                n, place = len(used), used - words.first_row
                count, ids, keys = np.zeros(words.n_rows, np.int64), np.zeros(words.n_rows, np.int64), [None] * words.n_rows
                if n:
                    count[place], ids[place] = sizes, _set_ids(code, first, sizes)
                    sketch = sketches(np.repeat(np.arange(n), sizes), code, n)
                    sums = (sketch[:, : bands * rows].reshape(n, bands, rows) * weights).sum(2, dtype=np.uint64)
                    for i, key in zip(place, mixed(sums + np.arange(bands, dtype=np.uint64)).view(np.int64), strict=True):
                        keys[i] = key
                part = batch.slice(words.first_row, words.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(count), pa.array(ids, mask=count == 0),
                     pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "bands"],
                )

    return run


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches leave it open that two sets are similar.  Bits of
    different coordinates agree half the time."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    apart = sum(
        (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(COMPARED // 64)), start=F.lit(0)
    )
    share = (1 - percent / 100) / 2
    most = COMPARED * share + ERRORS * (COMPARED * share * (1 - share)) ** 0.5
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & (apart <= most)


def _full_sets(shingle: int):
    """A mapInArrow function: texts in, their sets and a bit of each coordinate of
    their longer sketches out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), spaced(), lower=True):
                row, code = shingle_sets(words, shingle)
                if not len(row):
                    continue
                _, first, sizes = np.unique(row, return_index=True, return_counts=True)
                sketch = sketches(np.repeat(np.arange(len(first)), sizes), code, len(first), COMPARED)
                bits = np.packbits((sketch & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                ends = pa.array(np.r_[first, len(row)].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(code, first, sizes)), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(code.view(np.int64))),
                     pa.array(list(bits), pa.list_(pa.int64()))],
                    names=["set_id", "n_shingles", "codes", "sketch"],
                )

    return run


def _similar(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose full sets are similar."""
    one, two = (full.select(F.col("set_id").alias(x), F.col("codes").alias(f"codes_{x}")) for x in "ab")
    common = F.size(F.array_intersect("codes_a", "codes_b"))
    both = pairs.join(one, "a").join(two, "b")
    return cut_lineage(both.where((100 + percent) * common >= percent * (F.size("codes_a") + F.size("codes_b"))).select("a", "b"))


def _look_up(left: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """A left join with a table of unique keys whose column ``n_rows`` says how
    many rows of ``left`` have the key.  Keys of very many rows are few, and a
    broadcast table of them keeps their rows where they are."""
    hot = F.col("n_rows") * HOT_SHARE > left.count()
    often = F.broadcast(table.where(hot).drop("n_rows"))
    seldom = left.join(often, key, "left_anti").join(table.where(~hot).drop("n_rows"), key, "left")
    return left.join(often, key).unionByName(seldom)


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document:
    the size of its set, the smallest id reachable over links of similar
    sets, and whether that is its own."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    members = cut_lineage(docs.mapInArrow(
        _banded(shingle, band_rows(percent)), "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>"
    ))
    sets = cut_lineage(members.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_rows"), F.min("text_key").alias("text_key"),
        F.first("bands").alias("bands"),
    ))

    entries = sets.select("set_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    met = cut_lineage(entries.join(shared.drop("last"), "band"))
    pairs = met.where("set_id <> first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    asked = sets.join(met.select("set_id").distinct(), "set_id").select("text_key")
    texts = docs.join(asked, "text_key", "left_semi").dropDuplicates(["text_key"]).select("text")
    full = texts.mapInArrow(_full_sets(shingle), "set_id long, n_shingles long, codes array<long>, sketch array<long>")
    full = cut_lineage(full.dropDuplicates(["set_id"]))
    looks = full.select("set_id", "n_shingles", "sketch")
    pairs = pairs.join(looks.alias("x"), F.col("a") == F.col("x.set_id")).join(
        looks.alias("y"), (F.col("b") == F.col("y.set_id")) & _may_be_similar("x", "y", percent)
    ).select("a", "b")
    links = _similar(pairs, full, percent)

    # What is left: sets of one band that are still in different groups.
    roots = components(links).withColumnRenamed("node", "set_id")
    apart = met.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    split = apart.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    apart = apart.where("set_id <> first").join(split, "band").join(looks, "set_id")
    block = F.floor(F.log("n_shingles") / F.log(F.lit(100.001 / percent)))
    apart = cut_lineage(apart.select("band", "set_id", "root", "n_shingles", "sketch", block.alias("block")))
    # Similar sets differ in size by at most one block.
    near = apart.withColumn("block", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)))
    pairs = (
        apart.alias("x").join(near.alias("y"), ["band", "block"])
        .where(F.expr("x.set_id < y.set_id and x.root <> y.root") & _may_be_similar("x", "y", percent)).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    )
    links = links.unionByName(_similar(pairs, full, percent))

    roots = components(links).withColumnRenamed("node", "set_id")
    placed = sets.select("set_id", "doc_id", "n_rows").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    placed = cut_lineage(placed)
    groups = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n_rows"))
    named = _look_up(placed.withColumnRenamed("n_rows", "n_docs"), groups, "root")
    named = cut_lineage(named.select("set_id", "component_id", F.col("n_docs").alias("n_rows")))
    ids = _look_up(members.select("doc_id", "n_shingles", "set_id"), named, "set_id")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return ids.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_sketch_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among the stored documents, by pairs of words."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=2)
