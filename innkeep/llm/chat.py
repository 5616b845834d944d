"""Conversations as training texts, with the spans that a loss may cover.

A chat template is taken as a black box that renders a list of turns.  Where
a turn stands in the output is found by rendering the conversation one turn
longer each time: what the longer output adds is the turn's span.  A template
that changes earlier output when a turn is added, as some do with system
turns or earlier reasoning, has no such spans; that is detected and reported
instead of giving a wrong mask.

The built-in template escapes control strings inside texts, so that no turn
can pose as another one and every text can be read back as it was.

Edge cases: a NULL text or role is empty; rows that share a turn number are
ordered by role and text, and repeated rows stay; rows without a conversation
id form one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

TURN = re.compile(r"### ((?:\\.|[^\\:])*): (.*)</turn>\n", re.DOTALL)
LEARNED_ROLE = "assistant"

SPAN = "struct<start:int,end:int>"
FORMATTED = f"conv_id long, text string, turns array<{SPAN}>, loss array<{SPAN}>, rewrites boolean"


def escape(text: str) -> str:
    """Put a backslash before backslashes and the template's control strings."""
    return text.replace("\\", "\\\\").replace("### ", "\\### ").replace("</turn>", "\\</turn>")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def default_template(turns: list[Turn]) -> str:
    """Each turn as its role, its text and an end mark."""
    return "".join([f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)}</turn>\n" for role, text in turns])


def read_turn(piece: str) -> Turn:
    """Role and text of one turn of the default template's output."""
    role, text = TURN.fullmatch(piece).groups()
    return unescape(role), unescape(text)


def locate(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and each turn's span in it, or None for the
    spans if the template rewrites history."""
    text, spans = template([]), []
    for upto in range(1, len(turns) + 1):
        longer = template(turns[:upto])
        if not longer.startswith(text):
            return template(turns), None
        spans.append((len(text), len(longer)))
        text = longer
    return text, spans


def inner_span(template: Template, turns: list[Turn], number: int, span: tuple[int, int]) -> tuple[int, int]:
    """Where the text of turn ``number`` stands within the turn's span: two
    one-letter texts in its place show where the output starts to differ."""
    before, role = turns[:number], turns[number][0]
    one, two = (template([*before, (role, probe)]) for probe in "ab")
    start = next(i for i in range(span[0], len(one)) if one[i] != two[i])
    return start, span[1] - (len(one) - start - 1)


def _format_with(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        pairs = lambda spans: [{"start": a, "end": b} for a, b in spans]
        for batch in batches:
            texts, turn_spans, loss_spans, rewrites = [], [], [], []
            for rows in batch.column("turns").to_pylist():
                turns = [(row["role"], row["text"]) for row in rows]
                text, spans = locate(template, turns)
                learned = [
                    inner_span(template, turns, i, span) for i, span in enumerate(spans or ()) if turns[i][0] == LEARNED_ROLE
                ]
                texts.append(text)
                turn_spans.append(pairs(spans or ()))
                loss_spans.append(pairs(learned))
                rewrites.append(spans is None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(turn_spans, kind), pa.array(loss_spans, kind), pa.array(rewrites)],
                names=["conv_id", "text", "turns", "loss", "rewrites"],
            )

    return run


def format_conversations(conversations: DataFrame, template: Template = default_template) -> DataFrame:
    """One row per conversation: the rendered ``text``, the places of its
    ``turns``, and ``loss``, the places of the assistant's texts in it.  With
    ``rewrites`` set, the template rewrites history and both are empty."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(_format_with(template), FORMATTED)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, learned = [], []
        for text, spans, loss in zip(*(batch.column(c).to_pylist() for c in ("text", "turns", "loss")), strict=True):
            turns.append([dict(zip(("role", "text"), read_turn(text[s["start"] : s["end"]]), strict=True)) for s in spans])
            learned.append("".join([unescape(text[s["start"] : s["end"]]) for s in loss]))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.string()), batch.column("text")],
            names=["conv_id", "turns", "loss_text", "text"],
        )


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the text under the loss, read from the default template's output."""
    return formatted.mapInArrow(_read, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, text string")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of every conversation as its training text
    gives it back: role and text of each turn in a line of their own, and all
    text under the loss without anything between."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
