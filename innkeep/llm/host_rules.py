"""Quality rules judged per document and per host.

A document is first held against rules on its own words.  A host (the
``source`` of a document) whose documents mostly fail is not worth keeping
even where single pages slip through, so failures are also added up by host.
A host with few documents says little by itself: its failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to them by moments.

Everything here is DataFrame expressions.  A document is read once; its
counts are written to a table beside it, and only one row per host and task
is shuffled to judge the hosts.

Edge cases: a NULL or blank text has no words and fails the word rule; a
NULL source is no host, so only the document's own rules count; repeated rows
are judged one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import fresh_folder

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: A document fails with fewer words than this ...
MIN_WORDS = 10
#: ... with more than this share of its words in repeated five-word windows ...
MAX_REPEATED_PERCENT = 20
#: ... or (counted for its host only) with more symbols per word than this.
MAX_SYMBOLS_PER_WORD = 1.0
#: A host is dropped when its shrunk share of failing documents exceeds this.
MAX_HOST_FAILURES = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words(text: Column) -> Column:
    """The words of a text in order: anything between ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def symbols(text: Column) -> Column:
    """Number of characters of a text that are in ``SYMBOLS``."""
    rest = text
    for symbol in SYMBOLS:
        rest = F.replace(rest, F.lit(symbol), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(tokens: str) -> Column:
    """Words covered by five-word windows that occur twice or more in a text.

    ``tokens`` names an array column.  Windows are compared by hash.  Most
    texts repeat none, which one pass over the hashes settles; only for the
    others are the windows sorted with their places to add up what they cover.
    """
    n_windows = F.size(tokens) - WINDOW + 1
    windows = F.arrays_zip(*[F.slice(tokens, k + 1, n_windows) for k in range(WINDOW)])
    hashes = F.transform(windows, lambda w: F.xxhash64(w))
    ranked = F.sort_array(F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i"))))

    def twins(r: Column) -> Column:
        before = F.transform(r, lambda x, k: F.struct(x["i"].alias("i"), (
            F.coalesce(F.get(r, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(r, k + 1)["h"] == x["h"], F.lit(False))
        ).alias("twice")))
        return F.sort_array(F.transform(F.filter(before, lambda x: x["twice"]), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
            lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(s["upto"], i)).alias("n"), (i + WINDOW).alias("upto")),
            lambda s: s["n"],
        )

    # A one-element array binds an intermediate array to a name, so that it is made once.
    bound = F.transform(F.array(ranked), twins)
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(F.get(F.transform(bound, covered), 0))
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the base counts of each text and whether it fails alone."""
    text = F.coalesce("text", F.lit(""))
    held = docs.withColumn("_tokens", words(text))
    counted = held.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in (*COUNTS, "base_failed")],
        F.size("_tokens").cast("long").alias("n_words"),
        F.length(F.array_join("_tokens", "")).cast("long").alias("word_chars"),
        symbols(text).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words("_tokens").cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def host_verdicts(counted: DataFrame) -> DataFrame:
    """One row per host: documents, failing ones, the shrunk failure rate and
    whether the host is dropped.

    The prior is a beta distribution with the common rate as its mean.  Its weight, in
    documents, comes from how much more the hosts differ than chance alone makes
    them; hosts count by their documents.  If they do not, all get the common rate.
    """
    fails = F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
    hosts = (
        counted.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(fails).alias("n_failed"))
    )
    n, failed = F.sum("n_docs"), F.sum("n_failed")
    rates = hosts.agg(
        (failed / n).alias("mean"),
        (F.count(F.lit(1)) - 1).alias("others"),
        (F.sum(F.col("n_failed") ** 2 / F.col("n_docs")) - failed**2 / n).alias("spread"),
        (n - F.sum(F.col("n_docs") ** 2) / n).alias("room"),
    )
    # The share of the variance that lies between hosts, by the method of moments.
    chance, room = F.col("mean") * (1 - F.col("mean")) * F.col("others"), F.col("room") - F.col("others")
    between = (F.col("spread") - chance) / (F.col("mean") * (1 - F.col("mean")) * room)
    # One row per corpus: the common rate and how many documents the prior weighs.
    usable = (F.col("mean") > 0) & (F.col("mean") < 1) & (room > 0) & (F.col("spread") > chance)
    prior = rates.select("mean", F.when(usable, F.greatest(F.lit(1.0), 1 / between - 1)).otherwise(F.lit(1e9)).alias("weight")).first()
    mean, weight = (prior["mean"], prior["weight"]) if prior and prior["mean"] is not None else (0.0, 1.0)
    rate = (F.col("n_failed") + F.lit(float(mean * weight))) / (F.col("n_docs") + F.lit(float(weight)))
    return hosts.withColumn("host_failure_rate", rate).withColumn("host_dropped", rate > MAX_HOST_FAILURES)


def judge(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``docs`` with its counts, the host's failure rate and ``kept``."""
    spark = docs.sparkSession
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("host_failure_rate", "host_dropped", "kept")]
    counted = with_counts(docs.select(*own))
    folder = fresh_folder(spark, "host-rules")
    (counted if with_text else counted.drop("text")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    hosts = host_verdicts(counted).select("source", "host_failure_rate", "host_dropped")
    kept = ~F.col("base_failed") & ~F.coalesce("host_dropped", F.lit(False))
    return counted.join(hosts, "source", "left").withColumn("kept", kept)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns as they came."""
    columns = {f"_own{i}": c for i, c in enumerate(docs.columns) if c not in ("text", "source")}
    held = docs.select("text", "source", *[F.col(f"`{c}`").alias(k) for k, c in columns.items()])
    good = judge(held).where("kept")
    names = {c: k for k, c in columns.items()}
    return good.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs, with_text=False).select("doc_id", *COUNTS, "base_failed", "kept", "source", "host_failure_rate")
