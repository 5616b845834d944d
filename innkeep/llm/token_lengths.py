"""Token totals, quantiles and truncated totals for every context limit.

All of these follow from one table: how many documents have each encoded
length.  Sums over the longer lengths give, for any limit, how many documents
exceed it and how many tokens remain when each text is cut at the limit, so
the corpus is encoded once and never sorted.

Edge cases: NULL and empty texts have length 0; repeated rows count each; an
empty table gives an empty histogram; texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vocabulary file in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How byte-pair encoders of this kind split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern above understands it.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Runs of white space from this length on are encoded apart from the text
#: around them, since the pattern looks ahead from each place in a run and
#: gives up on very long ones.
LONG_BLANK = 10_000
#: Lengths summed together before the sums over all longer ones.
BAND = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a vocabulary file: base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def token_counter(ranks: dict[bytes, int], long_blank: int = LONG_BLANK) -> Callable[[str], int]:
    """A function that counts the tokens of a text of any length.

    The pattern takes a run of white space but for its last character as one
    piece, or all of it at the end of the text, so long runs can be cut out
    there without changing a token.
    """
    import tiktoken

    make = lambda pattern: tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    split, whole = make(PATTERN), make(r"(?s:.+)")
    blanks = re.compile(BLANK + "{%d,}" % long_blank)

    def count(text: str) -> int:
        total = done = 0
        for run in blanks.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            total += len(split.encode_ordinary(text[done : run.start()])) + len(whole.encode_ordinary(text[run.start() : end]))
            done = end
        return total + len(split.encode_ordinary(text[done:]))

    return count


def _encoded_lengths(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks)
        for batch in batches:
            lengths = [count(t.as_py()) if t.is_valid else 0 for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    return run


def histogram(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``length`` in tokens and the number of documents ``n_docs`` that have it."""
    lengths = docs.select("text").mapInArrow(_encoded_lengths(ranks), "length long")
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))


def limits(lengths: DataFrame) -> DataFrame:
    """For every length in the histogram, taken as a context limit:

    ``longer_docs`` exceed it, ``share`` is the part of all documents within
    it (the limit is the quantile at this share), ``kept_tokens`` remain when
    every text is cut at it, of ``total_tokens`` in all.

    Sums run within bands of lengths and over one row per band, so no task
    holds the whole histogram.
    """
    banded = lengths.withColumn("_band", F.floor(F.col("length") / BAND)).withColumn("_tokens", F.col("length") * F.col("n_docs"))
    later = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy("_band").agg(F.sum("n_docs").alias("_docs"), F.sum("_tokens").alias("_sum")).select(
        "_band",
        F.coalesce(F.sum("_docs").over(later), F.lit(0)).alias("_docs_after"),
        F.coalesce(F.sum("_sum").over(later), F.lit(0)).alias("_tokens_after"),
    )
    totals = lengths.agg(F.sum("n_docs").alias("total_docs"), F.sum(F.col("length") * F.col("n_docs")).alias("total_tokens"))
    whole = totals.first()
    longer = Window.partitionBy("_band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = banded.join(bands, "_band").select(
        "length", "n_docs",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("_docs_after")).alias("longer_docs"),
        (F.coalesce(F.sum("_tokens").over(longer), F.lit(0)) + F.col("_tokens_after")).alias("_longer_tokens"),
    )
    total_docs, total_tokens = F.lit(whole["total_docs"] or 0).cast("long"), F.lit(whole["total_tokens"] or 0).cast("long")
    return summed.select(
        "length", "n_docs", "longer_docs",
        (1 - F.col("longer_docs") / total_docs).alias("share"),
        (total_tokens - F.col("_longer_tokens") + F.col("length") * F.col("longer_docs")).alias("kept_tokens"),
        total_tokens.alias("total_tokens"),
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Context limits of the stored documents, in the tokens of the default vocabulary."""
    from innkeep.session import cut_lineage

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return limits(cut_lineage(histogram(spark.read.parquet(f"{folder}/documents.parquet"), ranks)))
