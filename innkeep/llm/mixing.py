"""Mixing sources to target weights in disjoint, evenly mixed shards.

Documents of a source fall into blocks by a hash of their id.  The mix takes
whole blocks: each as often as the source's target asks for, a last partial
pass taking the blocks that bring the total nearest to it.  Which shard gets
how many blocks of which source is drawn by a splitting tree: the quotas of a
node are divided between its halves by a multivariate hypergeometric draw, so
that shards mix like a full shuffle would and every quota is met exactly.  A
shard's path through the tree depends on the seed alone, so each task walks
it by itself and a lost task repeats the same draw.

Only one row per block is grouped and numbered, at most ``BLOCKS`` per source
however large it is; only one row per source reaches Spark's driver.

Edge cases: a text without words (or NULL) has size 0 and follows its block;
a NULL source is a source of its own, the last; repeated rows share a block;
an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.words import WORD
from innkeep.session import cut_lineage

#: Blocks per source; a source with fewer documents has fewer.
BLOCKS = 16_384
#: Most words of a shard that is aimed at.
SHARD_WORDS = 10_000_000
#: Relative weights of the sources in the order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix relative to those of the corpus, and the most passes over a source.
SHARE, MOST_PASSES = 1.5, 2.0


def n_words(text: Column) -> Column:
    """Number of words of a text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order(source: str | None) -> tuple[bool, list[int]]:
    return source is None, [ord(c) for c in source or ""]


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share=SHARE, most=MOST_PASSES) -> dict[str | None, float]:
    """Words that the mix takes of each source.

    The total is divided by weight; what a source cannot give within ``most``
    passes goes to the others by their weights, until none is above its limit.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=_order))}
    targets, open_, left = {}, set(sizes), share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def _shard_quotas(quotas: list[int], n_shards: int, seed: int):
    """A mapInArrow function: shard numbers in, (shard, source number, blocks) out."""

    def walk(shard: int) -> np.ndarray:
        left, low, high, node = np.array(quotas, np.int64), 0, n_shards, 1
        while high - low > 1:
            middle = (low + high) // 2
            # Both halves get blocks in proportion to their shards.
            total = int(left.sum())
            first = total * (middle - low) // (high - low)
            draw = np.random.default_rng([seed, node]).multivariate_hypergeometric(left, first, method="marginals")
            if shard < middle:
                left, high, node = draw, middle, 2 * node
            else:
                left, low, node = left - draw, middle, 2 * node + 1
        return left

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts = walk(shard)
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(len(counts), shard, np.int64),
                    "source_no": np.arange(len(counts), dtype=np.int64),
                    "blocks": counts,
                })

    return run


def placements(docs: DataFrame, seed: int = 1, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with ``size`` and ``source_size`` in words, the source's
    ``target``, and ``shards``: the output shard of each copy the mix takes."""
    spark = docs.sparkSession
    sized = docs.withColumn("size", n_words(F.col("text"))).withColumn(
        "_block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))
    )
    blocks = cut_lineage(sized.groupBy("source", "_block").agg(F.sum("size").alias("words")))
    sizes = {r["source"]: int(r["n"]) for r in blocks.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    targets = source_targets(sizes)
    names = sorted(sizes, key=_order)
    sources = spark.createDataFrame(
        [(i, s, sizes[s], float(targets[s])) for i, s in enumerate(names)],
        "source_no long, source string, source_size long, target double",
    )

    # Passes over each source: whole ones, then the blocks nearest to what is left.
    order = [F.xxhash64(F.lit(seed), "_pass", "_block"), "_block"]
    within = Window.partitionBy("source_no", "_pass").orderBy(*order)
    overall = Window.partitionBy("source_no").orderBy("_pass", *order)
    passes = (
        blocks.join(sources, blocks["source"].eqNullSafe(sources["source"])).drop("source")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(int(MOST_PASSES) - 1))))
        .withColumn("_middle", F.sum("words").over(within) - F.col("words") / 2)
        .where(F.col("_middle") + F.col("_pass") * F.col("source_size") <= F.col("target"))
        .withColumn("_rank", F.row_number().over(overall))
        .select("source_no", "_block", "_pass", "_rank")
    )
    passes = cut_lineage(passes)

    taken = dict(passes.groupBy("source_no").count().collect())
    quotas = [taken.get(i, 0) for i in range(len(names))]
    n_shards = max(1, min(sum(quotas), round(sum(targets.values()) / shard_words)))
    drawn = spark.range(n_shards).mapInArrow(
        _shard_quotas(quotas, n_shards, seed), "shard long, source_no long, blocks long"
    ).where("blocks > 0")
    # Consecutive blocks of a source, in shuffled order, fill its quotas shard by shard.
    drawn = drawn.withColumn("_upto", F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard")))
    ranks = F.sequence(F.col("_upto") - F.col("blocks") + 1, F.col("_upto"))
    slots = drawn.select("source_no", "shard", F.explode(ranks).alias("_rank"))
    placed = (
        passes.join(slots.hint("merge"), ["source_no", "_rank"])  # its size is not known beforehand
        .groupBy("source_no", "_block")
        .agg(F.sort_array(F.collect_list(F.struct("_pass", "shard"))).alias("_at"))
    )
    return (
        sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
        .join(placed, ["source_no", "_block"], "left")
        .withColumn("shards", F.coalesce(F.transform("_at", lambda p: p["shard"]), F.array().cast("array<long>")))
        .drop("source_no", "_block", "_at")
    )


def mix(docs: DataFrame, seed: int = 1, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mixed corpus: every taken copy of a document with its number
    ``copy`` and its ``shard``, each shard in one partition and in random order.

    Other columns come back as they were; own columns named ``copy`` or
    ``shard`` give way to those of the mix.
    """
    read = ("doc_id", "source", "text")
    kept = [c for c in docs.columns if c not in ("copy", "shard")]
    # Held under other names, so that none clashes with a column made on the way.
    own = {c: f"_own{i}" for i, c in enumerate(kept) if c not in read}
    held = docs.select(*read, *[F.col(f"`{c}`").alias(k) for c, k in own.items()])
    copies = placements(held, seed, shard_words).select(*held.columns, F.posexplode("shards").alias("copy", "shard"))
    mixed = copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "copy", "doc_id"))
    return mixed.select(*[F.col(own.get(c, c)).alias(c) for c in kept], "copy", "shard")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each stored document the mix takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return placements(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards"
    )
