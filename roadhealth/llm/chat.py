"""Chat transcripts rebuilt from event logs and rendered as training text with a loss mask.

A log holds one row per event of a conversation: ``delta`` appends streamed text to a message, ``edit``
replaces the message's text, and ``regenerate`` discards it so that the following deltas start afresh.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.text import text_or_empty

#: A turn reads ``<|role|>``, line feed, text, ``<|end|>``, line feed.
_OPEN, _CLOSE, _END = "<|", "|>", "<|end|>\n"
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


#: Strings that steer common chat templates, this one's marks first; none of them may reach a model from a text.
CONTROL_STRINGS = (_OPEN, _CLOSE, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")
# The first character stands before the look-ahead, so that other characters are skipped quickly.
_CONTROL = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS))


def escape(text: str) -> str:
    """The text with every control string broken up by a backslash; ``unescape`` restores it exactly."""
    return _CONTROL.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)``: the final state of every message.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation), ``message``, ``role``, ``kind`` and
    ``text``. Folding goes message by message, so a long conversation is spread over many tasks. Null texts
    are empty; events that share a ``seq`` are applied by kind, then text; a message's role is that of its
    last event.
    """
    event = F.struct("seq", "kind", text_or_empty("text").alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(0))
    return (
        logs.withColumn("last_reset", F.array_max(resets))
        .withColumn("live", F.slice("log", F.greatest("last_reset", F.lit(1)), F.size("log")))
        .select(
            "conv_id", "message", F.element_at("log", -1)["role"].alias("role"),
            F.array_join(F.transform("live", lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "").alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss)``: one training text per conversation, its messages in order.

    ``loss`` lists the code-point ranges (end exclusive) that the loss covers: the assistant's texts without
    their marks. A null role is rendered as an empty one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            formatted, loss = [], []
            for turns in batch["turns"].to_pylist():
                parts, own, at = [], [], 0
                for turn in turns:
                    head, body = f"{_OPEN}{escape(turn['role'] or '')}{_CLOSE}\n", escape(turn["text"])
                    if turn["role"] == "assistant":
                        own.append({"start": at + len(head), "end": at + len(head) + len(body)})
                    parts += [head, body, _END]
                    at += len(head) + len(body) + len(_END)
                formatted.append("".join(parts))
                loss.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(formatted, pa.string()), pa.array(loss, ranges)], ["conv_id", "formatted", "loss"]
            )

    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))
    kind = messages.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(write, f"conv_id {kind}, formatted string, loss array<struct<start:long,end:long>>")


def read_back(rendered: DataFrame) -> DataFrame:
    """Counts and digests of what a reader of the formatted text gets back: its turns and the text under the loss."""
    from hashlib import sha256

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, loss in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist(), strict=True):
                turns = parse(formatted)
                learned = "".join(unescape(formatted[r["start"] : r["end"]]) for r in loss)
                rows.append({
                    "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                    "loss_chars": len(learned),
                    "loss_sha256": sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(formatted),
                })
            columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *[pa.array([r[c] for r in rows], k) for c, k in zip(columns, kinds, strict=True)]], ["conv_id", *columns]
            )

    kind = rendered.schema["conv_id"].dataType.simpleString()
    return rendered.mapInArrow(
        summarise,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def formatted_chats(events: DataFrame) -> DataFrame:
    """The event log of conversations as formatted training texts, checked by reading them back."""
    return read_back(render(fold_events(events)))
