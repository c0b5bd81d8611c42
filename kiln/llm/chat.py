"""Format conversations with any chat template and find each turn in the result.

A template is a function from a list of (role, text) to a string; nothing else is
known of it.  Successive prefixes of a conversation are rendered.  If each result
begins with the one before, the new part is the new turn's span.  If not, the
template rewrites history, and no spans can be given.  Inside a span, the text is
found by rendering the turn with two different one-character texts: the results part
where the text begins.  The text spans of assistant turns are the loss mask.

A formatted conversation is one value, so its turns come together in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.rows import slices

Turns = Sequence[tuple[str, str]]
#: Two characters for private use, which no template treats specially.
PROBES = ("\ue000", "\ue001")
SPANS = "array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>"


def escape(text: str) -> str:
    """``text`` without the control strings ``##`` and ``</``: a backslash parts them, and precedes each backslash."""
    return re.sub(r"\\|(?<=#)#|(?<=<)/", lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def marked_turns(turns: Turns) -> str:
    """Each turn as ``### role``, a line feed, its text and ``</turn>``."""
    return "".join(f"### {escape(role).replace('\n', '\\\n')}\n{escape(text)}</turn>\n" for role, text in turns)


def read_marked_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns in the output of :func:`marked_turns`."""
    out = []
    for turn in formatted.split("</turn>\n")[:-1]:
        head = re.match(r"(?s)### ((?:[^\\\n]|\\.)*)\n", turn)
        out.append((unescape(head[1]), unescape(turn[head.end() :])))
    return out


def turn_spans(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[dict] | None]:
    """The formatted conversation and the place of each turn and its text, or None if the template rewrites history."""
    before, spans = template([]), []
    for k, (role, text) in enumerate(turns):
        now = template(turns[: k + 1])
        if not now.startswith(before):
            return template(turns), None
        probes = [template([*turns[:k], (role, probe)]) for probe in PROBES]
        head = len(commonprefix(probes))
        tail = len(probes[0]) - head - 1
        if now[:head] != probes[0][:head] or len(now) < head + tail or now[len(now) - tail :] != probes[0][head + 1 :]:
            return template(turns), None
        spans.append({"role": role, "start": len(before), "end": len(now), "text_start": head, "text_end": len(now) - tail})
        before = now
    return before, spans


def format_conversations(turns: DataFrame, template: Callable[[Turns], str] = marked_turns) -> DataFrame:
    """(conv_id, formatted, spans, rewrites_history) of each conversation.

    Turns are ordered by ``turn``, then role and text; null roles and texts are empty.
    Each row without a ``conv_id`` is a conversation of its own.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            found = [turn_spans([(t["role"], t["text"]) for t in turns], template) for turns in batch["turns"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([f for f, _ in found], pa.string()), pa.array([s or [] for _, s in found], span_type),
                 pa.array([s is None for _, s in found])], ["conv_id", "formatted", "spans", "rewrites_history"])

    span_type = pa.list_(pa.struct([("role", pa.string()), *[(n, pa.int64()) for n in ("start", "end", "text_start", "text_end")]]))
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    known, alone = turns.filter("conv_id is not null"), turns.filter("conv_id is null")
    grouped = known.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns")).union(alone.select("conv_id", F.array(row)))
    return grouped.mapInArrow(render, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, formatted string, spans {SPANS}, rewrites_history boolean")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = []
            for formatted, spans in zip(batch["formatted"].to_pylist(), batch["spans"].to_pylist()):
                found = read_marked_turns(formatted)
                loss = "".join(unescape(formatted[s["text_start"] : s["text_end"]]) for s in spans if s["role"] == "assistant")
                rows.append((len(found), digest("".join(f"{role}\n{text}\n" for role, text in found)), len(loss), digest(loss), len(formatted)))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, zip(*rows))], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = format_conversations(turns)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
