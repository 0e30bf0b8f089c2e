"""Conversations as training text, with the assistant's words marked.

The template starts every turn with ``<|role|>`` and ends it with ``<|end|>``.
Control strings inside a text get a backslash after their first character,
and backslashes are doubled, so no text can start or end a turn and every
text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.llm.chat_template import compile_template

TEMPLATE = (
    "{% for turn in turns %}<|{{ turn.role | escape }}|>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
#: Strings that mark turns here or in other common chat formats.
CONTROLS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_CONTROL = re.compile("|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|((?:(?!\|>).)*)\|>\n((?:(?!<\|).)*)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        match = _TURN.match(formatted, at)
        if not match:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(match[1]), unescape(match[2])))
        at = match.end()
    return turns


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _format(template: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "trim": str.strip})
        rows = (row for batch in batches for row in batch.to_pylist())
        done, size = [], 0

        def batch() -> pa.RecordBatch:
            ids, texts, marks = zip(*done)
            spans = [[{"start": a, "end": b} for a, b in m] for m in marks]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, _SPANS)],
                ["conv_id", "formatted", "learnt"],
            )

        for conversation, turns in groupby(rows, lambda row: row["conv_id"]):
            text, marked = render({"turns": [{"role": t["role"] or "", "text": t["text"] or ""} for t in turns]})
            done.append((conversation, text, marked))
            size += len(text)
            if size > 4 << 20:
                yield batch()
                done, size = [], 0
        if done:
            yield batch()

    return run


def format_conversations(turns: DataFrame, *, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, the ``formatted`` text, and the spans in it that a model learns (``learnt``).

    ``turns`` has a row per turn with ``conv_id``, ``turn``, ``role`` and
    ``text``.  Rows are ordered by ``turn``, equal ones by role and text; a
    null role or text is empty, and rows without a ``conv_id`` form one
    conversation.  A task holds one conversation at a time.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role"), F.col("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        _format(template), "conv_id long, formatted string, learnt array<struct<start: long, end: long>>"
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, learnt = [], []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("learnt").to_pylist()):
            turns.append([{"role": r, "text": t} for r, t in read_back(text)])
            learnt.append([unescape(text[s["start"] : s["end"]]) for s in spans])
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, kind), pa.array(learnt, pa.list_(pa.string()))],
            ["conv_id", "formatted", "turns", "learnt"],
        )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns and the learnt texts of formatted conversations, read from their text and spans."""
    return formatted.mapInArrow(
        _read, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learnt array<string>"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was read, one row each."""
    read = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
