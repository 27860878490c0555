"""Pack tokenized documents into fixed-length training sequences with little padding.

Whole sequences are cut off long documents first. What remains of each
document is packed by first-fit decreasing: longest piece first, each into
the first sequence with room, found by descending a tournament tree of the
sequences' free lengths. Groups of randomly dealt documents are packed
independently, so memory and time per group are bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.tokens import TextEncoder

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The (bin, offset) of each length; bins hold ``capacity`` and are numbered from 0.

    The tree's leaves are the bins' free lengths and every inner node the
    larger of its two children, so the first bin with room is found from the
    root in logarithmic time.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    placed = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need, node = lengths[i], 1
        if need > capacity:
            raise ValueError(f"a piece of {need} exceeds the capacity {capacity}")
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        placed[i] = (node - leaves, capacity - free[node])
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   group_size: int = 16384, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its token ids, where it lies in its document, and its sequence and offset.

    A document's ids are its text's, then ``end_id``. ``ids`` holds them as
    little-endian unsigned 32-bit integers. ``group_size`` bounds the rests of
    documents that are packed together and with it a task's memory. A null or
    empty text is one ``end_id``; repeated rows are packed as often as they
    occur; an empty table gives no rows; other columns are ignored.
    """
    width = 4 * capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        end = np.uint32(end_id).astype("<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 40
        rests: list[tuple] = []
        out: list[tuple] = []
        held = 0

        def packed() -> list[tuple]:
            nonlocal next_sequence
            where = first_fit_decreasing([len(r[2]) // 4 for r in rests], capacity)
            rows = [(*rest, next_sequence + b, at) for rest, (b, at) in zip(rests, where)]
            next_sequence += 1 + max((b for b, _ in where), default=-1)
            rests.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "").tobytes() + end
                total = len(ids) // 4
                whole = len(ids) - len(ids) % width
                for at in range(0, whole, width):
                    out.append((doc_id, at // 4, ids[at:at + width], total, next_sequence, 0))
                    next_sequence += 1
                if whole < len(ids):
                    rests.append((doc_id, whole // 4, ids[whole:], total))
                    if len(rests) == group_size:
                        out += packed()
                held += len(ids)
                if held > 1 << 24:
                    yield _rows(out)
                    out, held = [], 0
        yield _rows(out + packed())

    spread = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
                         F.col(f"`{text_col}`").cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spread.repartition(parts).mapInArrow(pack, SCHEMA)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows)] or [[]] * 6
    doc_id, start, ids, total, sequence, offset = columns
    arrays = [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
              pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
              pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())]
    return pa.RecordBatch.from_arrays(
        arrays, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
