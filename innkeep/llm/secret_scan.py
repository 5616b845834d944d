"""Credentials left in documents, told from harmless strings by a random forest.

Candidates are whole values assigned to a name like ``token`` or ``password``,
whatever their length and characters, and elsewhere long runs of key characters
with a digit; most of these are card numbers, checksums, file names or identifiers.  A forest trained on labelled
findings removes these false positives.  It looks at a candidate's length and
digits, at how its characters follow one another compared with ordinary
words, at the part covered by dictionary words, at path separators, and at
the words before it.

Without reviewed findings, :func:`assigned_labels` labels candidates by how
they are written.  Values assigned to a credential's name, bearer tokens and
keys with a known prefix are secrets.  Plain numbers, UUIDs, named checksums,
parts of paths and ordinary words are harmless.  The forest learns from these
and judges all others, whose origin is unclear.

Edge cases: NULL and empty texts have no candidates; if all labelled findings
agree, nothing can be learned and only those labelled as secrets are reported; equal texts
get equal findings; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import cut_lineage

RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
DIGIT = re.compile(r"\d")
LETTERS = re.compile(r"[a-z]{2,}")
#: Values assigned to a credential's name: in quotes, or up to the next white space.
ASSIGNED = re.compile(
    r"(?:(?:token|secret|passwd|password|(?:api|access|private)[_-]?key|credentials?)[\"']?\s*[:=]\s*(?:bearer\s+)?|\bbearer\s+)"
    r"(?:\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|[\"']?([^\s\"']\S*))",
    re.IGNORECASE,
)
#: Parts of these names.  Most texts have none, which is found out faster than by the pattern.
NAME_PARTS = ("token", "secret", "passw", "key", "credential", "bearer")
#: The password of a web or database address.
IN_ADDRESS = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
#: Unquoted values that read like prose or code: a word or name, perhaps called, indexed or closed.
SPOKEN = re.compile(r"_*(?:[A-Z]?[a-z]+|[A-Z]+)(?:[A-Z][a-z]{2,}|[_.'’-][A-Za-z]+)*([\[(<)\]:|].*)?")
#: Signs after an unquoted value that belong to the text around it.
AFTER = ",;.)]}>\"'"
#: Beginnings of keys that well-known services give out.
PREFIXED = re.compile(r"(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abprs]-|sk-|sk_live_|rk_live_)[A-Za-z0-9_-]{12,}")
#: Harmless values by themselves, and what stands before harmless ones.
HARMLESS = re.compile(r"[\d/_+-]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
NAMED_HARMLESS = re.compile(r"(?:(?:sha-?\d*|md5|checksum|digest|commit|etag|uuid)[\"']?\s*[:= ]\s*[\"']?|://\S*)$", re.IGNORECASE)
#: Characters before a candidate in which its neighbouring words are looked for.
NEAR = 48
#: Words in the dictionary, and findings of each label that the classifier is fitted on.
DICTIONARY_WORDS, FINDINGS = 5_000, 10_000
#: Distinct words that a task collects before it passes their counts on.
HELD = 500_000
TREES, DEPTH = 20, 6
#: Findings from this probability on are secrets.
SECRET = 0.5

CANDIDATES = "start int, length int, shape array<double>, near array<string>, known double"


@dataclass
class Ordinary:
    """What ordinary words look like: the words themselves and how often one
    letter follows another, as a logarithm."""

    words: set[str] = field(default_factory=set)
    follows: dict[str, float] = field(default_factory=dict)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and of pairs of letters within them, added up for each task."""

    def counted(words: Counter[str]) -> pa.RecordBatch:
        pairs: Counter[str] = Counter()
        for word, n in words.items():
            for i in range(len(word) - 1):
                pairs[word[i : i + 2]] += n
        columns = [[*words, *pairs], [*words.values(), *pairs.values()], [False] * len(words) + [True] * len(pairs)]
        kinds = (pa.string(), pa.int64(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "n", "pair"])

    words: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            words.update(LETTERS.findall((text.as_py() or "").lower()))
            if len(words) > HELD:
                yield counted(words)
                words.clear()
    yield counted(words)


def ordinary_words(docs: DataFrame) -> Ordinary:
    """The most frequent words and the letter transitions of all documents."""
    counts = cut_lineage(
        docs.select("text").mapInArrow(_word_counts, "word string, n long, pair boolean").groupBy("word", "pair").agg(F.sum("n").alias("n"))
    )
    words = counts.where("not pair").orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()
    pairs = counts.where("pair").collect()
    total = sum(r["n"] for r in pairs)
    return Ordinary({r["word"] for r in words}, {r["word"]: math.log(r["n"] / total) for r in pairs})


def shape(text: str, ordinary: Ordinary) -> list[float]:
    """Numbers that describe a candidate by itself."""
    lower = text.lower()
    kinds = ["0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c for c in text]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / max(len(text) - 1, 1)
    usual = sum(ordinary.follows.get(lower[i : i + 2], -16.0) for i in range(len(lower) - 1)) / max(len(lower) - 1, 1)
    covered, at = 0, 0
    while at < len(lower):
        size = next((k for k in range(min(12, len(lower) - at), 2, -1) if lower[at : at + k] in ordinary.words), 0)
        covered += size
        at += size or 1
    digits = sum(k == "0" for k in kinds) / len(text)
    return [float(len(text)), changes, usual, covered / len(text), digits, float(text.count("/")), float(len(set(text)))]


def _places(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of every candidate, and whether it is assigned to a credential's name."""
    upto, lower = 0, text.lower()
    matches = list(ASSIGNED.finditer(text)) if any(part in lower for part in NAME_PARTS) else []
    if "://" in text:
        matches = sorted([*matches, *IN_ADDRESS.finditer(text)], key=lambda m: m.start(m.lastindex))
    for match in matches:
        start, end = match.span(match.lastindex)
        if match.lastindex == 3:
            end = start + len(text[start:end].rstrip(AFTER))
        if upto <= start < end:
            yield from _runs(text, upto, start)
            yield start, end, True
            upto = end
    yield from _runs(text, upto, len(text))


def _runs(text: str, start: int, end: int) -> Iterator[tuple[int, int, bool]]:
    for match in RUN.finditer(text, start, end):
        if DIGIT.search(match.group()) or PREFIXED.match(match.group()):
            yield *match.span(), False


def _known(text: str, start: int, end: int, assigned: bool, covered: float) -> float | None:
    """1 for a secret and 0 for a harmless value by the way it is written, None if that is unclear."""
    value = text[start:end]
    if PREFIXED.match(value):
        return 1.0
    if assigned:
        # Prose such as "password: required", code such as "token = tokens[i]".
        spoken = SPOKEN.fullmatch(value) if text[start - 1] not in "\"'" else None
        return 0.0 if spoken and (spoken.group(1) or text[start - 1].isspace() or covered == 1) else 1.0
    if HARMLESS.fullmatch(value) or NAMED_HARMLESS.search(text[max(0, start - NEAR) : start]) or covered > 0.7:
        return 0.0
    return None


def _found(ordinary: Ordinary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                for start, end, assigned in _places(text):
                    keys.append(i)
                    numbers = shape(text[start:end], ordinary)
                    rows.append({
                        "start": start, "length": end - start, "shape": numbers,
                        "near": LETTERS.findall(text[max(0, start - NEAR) : start].lower())[-3:], "known": _known(text, start, end, assigned, numbers[3]),
                    })
            kind = pa.struct([
                ("start", pa.int32()), ("length", pa.int32()), ("shape", pa.list_(pa.float64())),
                ("near", pa.list_(pa.string())), ("known", pa.float64()),
            ])
            columns = pa.array(rows, kind).flatten()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keys, pa.int64())), *columns], names=["doc_id", *kind.names])

    return run


def candidates(docs: DataFrame, ordinary: Ordinary) -> DataFrame:
    """Every candidate of every text, with what the forest looks at."""
    return docs.select("doc_id", "text").mapInArrow(_found(ordinary), f"doc_id long, {CANDIDATES}")


def assigned_labels(found: DataFrame) -> DataFrame:
    """Candidates with a first ``label`` by how they are written, NULL if that is unclear."""
    return found.withColumn("label", F.col("known"))


def _telling_words(labelled: DataFrame) -> dict[str, float]:
    """For words before findings, how much they speak for a secret."""
    seen = {0.0: Counter(), 1.0: Counter()}
    for row in labelled.select("near", "label").toLocalIterator():
        seen[row["label"]].update(set(row["near"]))
    common = (seen[0.0] + seen[1.0]).most_common(DICTIONARY_WORDS)
    return {w: math.log((seen[1.0][w] + 1) / (seen[0.0][w] + 1)) for w, n in common if n > 2}


def scored(found: DataFrame, labelled: DataFrame, findings: int = FINDINGS) -> DataFrame:
    """``found`` with ``score``, the probability of being a secret, from a
    forest trained on at most ``findings`` labelled ones of either kind."""
    order = [F.xxhash64("doc_id", "start"), "doc_id", "start"]
    parts = [labelled.where(F.col("label") == label).orderBy(*order).limit(findings) for label in (0.0, 1.0)]
    sample = cut_lineage(parts[0].unionByName(parts[1]))
    if sample.select("label").distinct().count() < 2:
        return found.withColumn("score", F.coalesce("known", F.lit(0.0)))
    words = _telling_words(sample)
    weights = found.sparkSession.createDataFrame([(words,)], "weights map<string,double>")

    def features(df: DataFrame) -> DataFrame:
        spoken = F.transform("near", lambda w: F.coalesce(F.element_at("weights", w), F.lit(0.0)))
        total = F.aggregate(spoken, F.lit(0.0), lambda a, b: a + b)
        # One row of bounded size with the words' weights goes to every task.
        return df.join(F.broadcast(weights)).withColumn("features", array_to_vector(F.concat("shape", F.array(total)))).drop("weights")

    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(features(sample))
    judged = forest.transform(features(found))
    return judged.withColumn("score", vector_to_array("probability")[1]).select(*found.columns, "score")


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, place and ``score`` of every secret in ``docs``."""
    found = cut_lineage(candidates(docs, ordinary_words(docs)))
    return scored(found, assigned_labels(found)).where(F.col("score") >= SECRET).select("doc_id", "start", "length", "score")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.

    Findings are joined by a hash of the text, so equal texts are treated
    alike and documents without an id are masked, too.
    """
    # Own columns travel in one, so that no name can clash.
    keyed = docs.select(F.struct("*").alias("own"), F.xxhash64("text").alias("key"), "text")
    found = secrets(keyed.select(F.col("key").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("key")).agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("found")
    )
    # Text between findings, then the mask, from left to right.
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))
    masked = F.aggregate(
        "found", start,
        lambda s, f: F.struct(
            F.concat(s["text"], F.col("text").substr(s["upto"] + 1, f["start"] - s["upto"]), F.lit(mask)).alias("text"),
            (f["start"] + f["length"]).alias("upto"),
        ),
        lambda s: F.concat(s["text"], F.col("text").substr(s["upto"] + 1, F.length("text"))),
    )
    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(masked)
    return keyed.join(found, "key", "left").select(*((text if c == "text" else F.col("own")[c]).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the stored documents."""
    return secrets(spark.read.parquet(f"{folder}/documents.parquet"))
