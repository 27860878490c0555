"""Format conversations as training text with a loss mask over the assistant's tokens.

A conversation is rendered as one string and encoded once. Control strings
are single tokens, so turns begin and end between tokens; which tokens lie in
an assistant's text follows from both lists of offsets by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.tokens import TextEncoder

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
SCHEMA = "conv_id bigint, formatted string, ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """The text without the beginning ``<|`` of a control string: one backslash more than there was parts the two."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the span of each assistant's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = (t.removesuffix(END).split(SAYS) for t in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens lie in a span, and the text spans that those tokens cover; both inputs are sorted rows of start and end."""
    spans = spans[spans[:, 1] > spans[:, 0]]
    owner = np.searchsorted(spans[:, 1], offsets[:, 0], side="right")
    inside = owner < len(spans)
    inside[inside] = offsets[inside, 1] > spans[owner[inside], 0]
    owners, first = np.unique(owner[inside], return_index=True)
    covered = offsets[inside]
    last = np.append(first[1:], len(covered)) - 1
    return inside, np.column_stack([covered[first, 0], covered[last, 1]]) if len(owners) else np.zeros((0, 2), int)


def lists(rows: list[np.ndarray]) -> pa.ListArray:
    """One list per array, without a Python object per item."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), pa.array(np.concatenate(rows)))


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per ``conv_id``: the text, its token ids, the mask, and the spans of the text under the mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow
    each other by number, then role and text; null numbers come first. Null roles and texts are empty,
    repeated turns stay, rows without a conversation id form one conversation, an empty table gives no rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file, control=[TURN, SAYS, END])
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts, ids, masks, covered = [], [], [], []
                for turns in batch.column(1).to_pylist():
                    text, spans = render([(t["role"], t["text"]) for t in turns])
                    tokens, offsets = encoder.encode_with_offsets(text)
                    mask, found = loss_mask(offsets, np.array(spans, dtype=int).reshape(-1, 2))
                    texts.append(text)
                    ids.append(tokens.view(np.int32))
                    masks.append(mask)
                    covered.append([{"start": a, "end": b} for a, b in found.tolist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts), lists(ids), lists(masks),
                     pa.array(covered, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["conv_id", "formatted", "ids", "loss_mask", "loss_spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(encode, SCHEMA)
