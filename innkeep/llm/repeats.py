"""Long passages repeated across documents, found as paths of a word graph.

Sequences of ``LENGTH`` consecutive words are the edges of a De Bruijn graph
whose nodes are the sequences one word shorter.  An edge is repeated in a
document when a document with a smaller id has it too.  Repeated edges that
follow one another in both texts are one path without branches and compact
into one passage with its place in both documents; the places, not the hashes
alone, say which words to remove.

Shuffling every edge by itself would move several times the corpus.  Edges
are therefore dealt out by anchor: the least hash among the short sequences
inside an edge.  Neighbouring edges mostly share their anchor, so they travel
as one row, and equal edges always meet, because they have equal anchors.
Rows arrive sorted by anchor and document; a task streams over them and keeps
the first owner of each edge of the current anchor only.

Edge cases: documents with a NULL id neither lose nor lend passages; a NULL
or empty text has no words; documents with equal ids do not repeat one
another; a document repeating itself keeps its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.words import mixed, spaced, words_of

#: Words of an edge, and of the sequences its anchor is chosen from.
LENGTH = 13
ANCHOR = 3
#: Bytes kept of an edge's hash; with the anchor's 8 they identify the edge.
HASH_BYTES = 6

RUNS = "anchor long, doc_id long, start int, edges binary"
REPEATED = "doc_id long, start int, n_edges int, first_doc long, first_start int"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) in; runs of consecutive edges with one anchor out."""
    table = spaced()
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for words in words_of(batch.column(1), table):
            at, edges = words.sequences(LENGTH)
            if not len(at):
                continue
            shorts = np.zeros(len(words.code), np.uint64)
            places, codes = words.sequences(ANCHOR)
            shorts[places] = codes
            anchor = shorts[at]
            for k in range(1, LENGTH - ANCHOR + 1):
                np.minimum(anchor, shorts[at + k], out=anchor)
            row = words.row[at]
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            heads = np.flatnonzero(new)
            offsets = np.append(heads, len(at)) * HASH_BYTES
            body = np.ascontiguousarray(edges.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            first_word = words.bounds()[row[heads] - words.first_row]
            packed = pa.Array.from_buffers(
                pa.binary(), len(heads), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(body)]
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[heads].view(np.int64)), pa.array(ids[row[heads]].astype(np.int64)),
                 pa.array((at[heads] - first_word).astype(np.int32)), packed],
                names=["anchor", "doc_id", "start", "edges"],
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by anchor and doc_id in; repeated edges out, those that
    continue one earlier text as one row."""
    open_anchor, known = None, (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, start = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        packed = batch.column(3)
        offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
        raw = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, HASH_BYTES)
        wide = np.zeros((len(raw), 8), np.uint8)
        wide[:, :HASH_BYTES] = raw
        counts = np.diff(offsets) // HASH_BYTES
        run = np.repeat(np.arange(len(counts)), counts)
        place = start[run].astype(np.int64) + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        edge = mixed(wide.view(np.uint64).ravel() ^ mixed(anchor.view(np.uint64))[run])
        owner = doc[run]

        # Edges of the anchor that was still open come first, with their owners.
        if anchor[0] != open_anchor:
            known = tuple(k[:0] for k in known)
        held = len(known[0])
        edge, owner, place = (np.concatenate([k, x]) for k, x in zip(known, (edge, owner, place), strict=True))
        _, first, inverse = np.unique(edge, return_index=True, return_inverse=True)
        last = np.concatenate([np.full(held, anchor[0]), anchor[run]])[first] == anchor[-1]
        open_anchor, known = anchor[-1], (edge[first[last]], owner[first[last]], place[first[last]])

        source = first[inverse]
        hit = np.flatnonzero(owner[source] < owner)
        if not len(hit):
            continue
        columns = owner[hit], place[hit], owner[source[hit]], place[source[hit]]
        follows = np.ones(len(hit), bool)
        follows[1:] = ~(
            (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1] + 1)
            & (columns[2][1:] == columns[2][:-1]) & (columns[3][1:] == columns[3][:-1] + 1)
        )
        heads = np.flatnonzero(follows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0][heads]), pa.array(columns[1][heads].astype(np.int32)),
             pa.array(np.diff(np.append(heads, len(hit))).astype(np.int32)),
             pa.array(columns[2][heads]), pa.array(columns[3][heads].astype(np.int32))],
            names=["doc_id", "start", "n_edges", "first_doc", "first_start"],
        )


def repeated_edges(docs: DataFrame) -> DataFrame:
    """Edges of ``docs`` that a document with a smaller id has too."""
    runs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(_runs, RUNS)
    return runs.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(_repeated, REPEATED)


def passages(edges: DataFrame) -> DataFrame:
    """Repeated edges compacted to passages: ``doc_id``, first word ``start``,
    ``n_words``, and where the same words stand in ``first_doc``.

    An edge continues a path when it begins one word after the path's last
    edge in the document and in the earlier text alike.
    """
    shift = F.col("start") - F.col("first_start")
    line = Window.partitionBy("doc_id", "first_doc", "_shift").orderBy("start")
    new = F.coalesce(F.col("start") > F.lag(F.col("start") + F.col("n_edges")).over(line), F.lit(True))
    return (
        edges.repartition("doc_id")  # serves every step from here to the join with the texts
        .withColumn("_shift", shift)
        .withColumn("_new", new.cast("int"))
        .withColumn("_path", F.sum("_new").over(line))
        .groupBy("doc_id", "first_doc", "_shift", "_path")
        .agg(F.min("start").alias("start"), (F.max(F.col("start") + F.col("n_edges")) + LENGTH - 1).alias("_end"))
        .select("doc_id", "start", (F.col("_end") - F.col("start")).alias("n_words"), "first_doc", (F.col("start") - F.col("_shift")).alias("first_start"))
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, passages) in; the text's kept words out."""
    table = spaced()
    for batch in batches:
        spans = batch.column(2).to_pylist()
        n_words, n_removed, kept_text = [], [], []
        for words in words_of(batch.column(1), table):
            bounds = words.bounds()
            for i in range(words.n_rows):
                low, high = bounds[i], bounds[i + 1]
                keep = np.ones(high - low, bool)
                for span in spans[words.first_row + i] or ():
                    keep[span["start"] : span["start"] + span["n_words"]] = False
                at = low + np.flatnonzero(keep)
                n_words.append(high - low)
                n_removed.append(high - low - len(at))
                body = words.data[words.start[low] : words.end[high - 1]].tobytes() if high > low else b""
                kept = np.array(body.split(), object)[keep] if high > low else ()
                kept_text.append(b" ".join(kept).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every
    document: its words without those in passages of earlier documents, joined
    by single spaces."""
    found = passages(repeated_edges(docs)).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("passages"))
    return (
        docs.select("doc_id", "text").join(found, "doc_id", "left").select("doc_id", "text", "passages")
        .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document once repeated passages are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

