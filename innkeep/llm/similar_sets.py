"""Near-duplicate documents by the Jaccard similarity of their shingle sets.

The join is exact.  Shingles are put in one order, rare ones first, and only
the first tenth of each set is indexed: two similar sets must share a shingle
there.  The order comes from a table of shingle counts of fixed size; any
order gives right results, a good one keeps index lists short, because what
many documents share comes last and is hardly indexed at all.

Relations between sets save most of the rest:

* equal sets are one set, however many documents have it;
* an index list is cut into blocks by set size, and entries are passed over
  where the places of the shared shingle leave too little to share;
* a short profile of each set, its shingles counted by hash, bounds from below
  in how many two sets differ, so that most other pairs need no full sets;
* in each list all sets are first compared with one of them only.  A set
  found similar inherits that set's answers, so it is compared further only
  with sets outside the group found so far.

Edge cases: a text with fewer words than a shingle has one, the whole text; NULL
and blank texts have none and are linked with nothing, each a component of
its own; repeated rows are similar; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.components import components
from innkeep.llm.words import mixed, spaced, words_of
from innkeep.session import cut_lineage

#: Words of a shingle.
SHINGLE = 3
#: Sets are similar from this intersection per cent of the union.
PERCENT = 90
#: Slots of the shingle count table; its size does not depend on the corpus.
SLOTS = 1 << 20
#: Bits of the filter that names the sets to compare; its size is fixed, too.
FILTER_BITS = 1 << 24
#: Counts in a set's profile, of one byte each.
PROFILE = 256


def _sets(batch: pa.RecordBatch, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingle hashes of every text with a word."""
    for words in words_of(batch.column("text"), spaced(), lower=True):
        at, codes = words.sequences(shingle)
        bounds = words.bounds()
        cuts = np.searchsorted(at, bounds)
        for i in range(words.n_rows):
            low, high = bounds[i], bounds[i + 1]
            if high - low >= shingle:
                yield words.first_row + i, np.unique(codes[cuts[i] : cuts[i + 1]])
            elif high > low:
                short = words.code[low:high] * np.arange(3, 2 * (high - low) + 3, 2, dtype=np.uint64)
                yield words.first_row + i, mixed(np.array([short.sum(dtype=np.uint64)]))


def _set_id(codes: np.ndarray) -> int:
    total = mixed(codes + np.uint64(len(codes))).sum(dtype=np.uint64)
    return int(total.view(np.int64))


def _members_with(shingle: int):
    """A mapInArrow function: documents in, the id, size and profile of their sets out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            profiles: list[bytes | None] = [None] * batch.num_rows
            for row, codes in _sets(batch, shingle):
                sizes[row], ids[row] = len(codes), _set_id(codes)
                counts = np.bincount((codes >> np.uint64(40)).astype(np.int64) % PROFILE, minlength=PROFILE)
                profiles[row] = np.minimum(counts, 255).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(ids, mask=sizes == 0), pa.array(profiles, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "set_id", "profile"],
            )

    return run


def _slot_counts_with(shingle: int):
    """A mapInArrow function: texts in, how many shingles of a task's texts fall into each slot out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for words in words_of(batch.column("text"), spaced(), lower=True):
                codes = words.sequences(shingle)[1]
                counts += np.bincount((codes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["slot", "n"])

    return run


def _index_with(counts: np.ndarray, percent: int, shingle: int):
    """A mapInArrow function: texts in, index entries of their sets out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tokens, places, heads = [], [], []
            for _, codes in _sets(batch, shingle):
                set_id = _set_id(codes)
                if set_id in seen:
                    continue
                seen.add(set_id)
                kept = len(codes) - -(-percent * len(codes) // 100) + 1
                first = np.lexsort((codes, counts[(codes % np.uint64(SLOTS)).astype(np.int64)]))[:kept]
                tokens.append(codes[first])
                places.append(np.arange(kept, dtype=np.int32))
                heads.append((set_id, len(codes), kept))
            if heads:
                ids, sizes, repeats = (np.array(x, np.int64) for x in zip(*heads, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(ids, repeats)),
                     pa.array(np.repeat(sizes, repeats).astype(np.int32)), pa.array(np.concatenate(places))],
                    names=["token", "set_id", "size", "place"],
                )

    return run


def _filter(ids: DataFrame) -> np.ndarray:
    """A bit table of the set ids in ``ids``; others pass it by chance only."""
    place = F.pmod("set_id", F.lit(FILTER_BITS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        first = (row["part"] - 1) * len(row["bits"])
        table[first : first + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table


def _contents_in(wanted: np.ndarray, shingle: int):
    """A mapInArrow function: texts in, the wanted sets among theirs out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, sets = [], []
            for _, codes in _sets(batch, shingle):
                set_id = _set_id(codes)
                place = set_id % FILTER_BITS
                if wanted[place // 8] >> (place % 8) & 1 and set_id not in seen:
                    seen.add(set_id)
                    ids.append(set_id)
                    sets.append(codes.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["set_id", "codes"]
            )

    return run


def _close_profiles(percent: int):
    """A mapInArrow function: pairs with sizes and profiles in, those out whose
    profiles do not rule out that the sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.column("size").to_numpy()
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PROFILE).astype(np.int16)
                for c in ("profile_a", "profile_b")
            )
            apart = np.abs(one - two).sum(1, dtype=np.int64)
            near = pa.array(apart <= both + 2 * (-percent * both // (100 + percent)))
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(near), batch.column("b").filter(near)], names=["a", "b"])

    return run


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether two entries of one index list can belong to similar sets if
    theirs is the first shingle that the sets share."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return (100 + percent) * most >= percent * (size_a + size_b)


def _similar(pairs: DataFrame, docs: DataFrame, members: DataFrame, percent: int, shingle: int) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose sets are similar."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    known = members.where("set_id is not null").dropDuplicates(["set_id"])
    first = known.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("_size"), F.col("profile").alias("profile_a"))
    second = known.select(F.col("set_id").alias("b"), "n_shingles", F.col("profile").alias("profile_b"))
    profiled = pairs.join(first, "a").join(second, "b").select(
        "a", "b", (F.col("_size") + F.col("n_shingles")).alias("size"), "profile_a", "profile_b"
    )
    pairs = cut_lineage(profiled.mapInArrow(_close_profiles(percent), "a long, b long"))
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = docs.mapInArrow(_contents_in(_filter(asked), shingle), "set_id long, codes array<long>")
    sets = cut_lineage(sets.join(asked, "set_id").dropDuplicates(["set_id"]))
    both = (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("codes").alias("_a")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("codes").alias("_b")), "b")
    )
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where((100 + percent) * common >= percent * (F.size("_a") + F.size("_b"))).select("a", "b")


def _grouped(docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """``doc_id``, a hash of the text, ``n_shingles`` and ``root`` of every row:
    equal for rows reachable over links of similar sets, NULL without a set."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    docs = docs.select("text")
    members = cut_lineage(
        keyed.mapInArrow(_members_with(shingle), "doc_id long, text_key long, n_shingles long, set_id long, profile binary")
    )
    counts = np.zeros(SLOTS, np.int64)
    totals = docs.mapInArrow(_slot_counts_with(shingle), "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[totals.column("slot").to_numpy()] = totals.column("n").to_numpy()

    in_list = Window.partitionBy("token")
    lists = cut_lineage(
        docs.mapInArrow(_index_with(counts, percent, shingle), "token long, set_id long, size int, place int")
        .withColumn("first", F.min(F.struct("place", "size", "set_id")).over(in_list))
        .withColumn("_last", F.max("set_id").over(in_list))
        .withColumn("_least", F.min("set_id").over(in_list))
        .where("_least < _last")
        .drop("_least", "_last")
    )

    # Each list against its first set.
    entry = lists.select(F.struct("size", "place").alias("x"), "first", F.col("set_id").alias("a"), F.col("first.set_id").alias("b"))
    links = cut_lineage(_similar(entry.where("a <> b").where(_may_match("x", "first", percent)), docs, members, percent, shingle))
    roots = components(links)

    # What is left: sets of different groups that share an entry.
    grouped = lists.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "token", "set_id", "size", "place", F.coalesce("root", "set_id").alias("root"),
        F.floor(F.log("size") / F.log(F.lit(100 / percent))).alias("block"),
    )
    open_lists = cut_lineage(
        grouped.withColumn("_low", F.min("root").over(in_list)).withColumn("_high", F.max("root").over(in_list))
        .where("_low < _high").drop("_low", "_high")
    )
    # Similar sets differ in size by at most one block.
    near = open_lists.withColumn("block", F.explode(F.array(F.col("block"), F.col("block") - 1, F.col("block") + 1)))
    left = (
        open_lists.alias("x").join(near.alias("y"), ["token", "block"])
        .where((F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.root") != F.col("y.root")) & _may_match("x", "y", percent))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    )
    more = _similar(left, docs, members, percent, shingle)
    roots = components(links.unionByName(more))

    return members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("root", "set_id").alias("root")
    )


def similar_groups(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document: the
    smallest id among the documents reachable over links of similar sets."""
    placed = _grouped(docs, percent, shingle)
    named = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(named, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each group of similar texts: that with the smallest
    id, or any if none has an id.

    Every row is judged by its own text, also where several texts share an id.
    Of repeated rows, with the same id and text, one stays.
    """
    placed = cut_lineage(_grouped(docs, percent, shingle))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    first = placed.where("root is not null").groupBy("root").agg(F.min(place).alias("first"))
    marked = (
        placed.join(first, "root", "left").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"), F.bool_or(F.coalesce(place != F.col("first"), F.lit(False))).alias("extra"))
        .where("extra or rows > 1")
    )
    # Own columns travel in one, so that no name can clash.
    keyed = docs.select(F.struct("*").alias("own"), "doc_id", F.xxhash64("text").alias("text_key"))
    joined = keyed.join(marked, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    # Most rows occur once; only the texts of the others are shuffled.
    single = joined.where("rows is null").select("own")
    repeated = joined.where("not extra").dropDuplicates(["doc_id", "text_key"]).select("own")
    return single.unionByName(repeated).select(*(F.col("own")[c].alias(c) for c in docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among the stored documents."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
