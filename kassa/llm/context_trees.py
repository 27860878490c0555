"""Score texts by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is eight binary decisions. For each decision and each context of up to
``DEPTH`` preceding bytes, a node counts the zeros and ones seen in training.
Its Krichevsky-Trofimov estimate is mixed with those of all longer contexts,
weighted by how well either described the training texts.

Texts are read in blocks. A block sends only its distinct byte strings, and
words, to the ranges of keys that own them; each range adds up the counts of
all blocks, computes what every string is worth and sends that back. So no
table of the whole corpus is ever in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.columns import text_of
from kassa.session import checkpoint_root

DEPTH = 5
#: Ends every text; no UTF-8 text contains this byte.
END = b"\xff"
BLOCK_BYTES = 16 << 20
#: Bytes of text whose strings are held at once.
CHUNK = 2 << 20
LONG = np.uint64


def strings_of(text: bytes) -> np.ndarray:
    """One integer per byte and the end: the preceding bytes, latest first, then the byte itself."""
    b = np.frombuffer(END * DEPTH + text + END, dtype=np.uint8).astype(LONG)
    n = len(b) - DEPTH
    out = b[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        out |= b[DEPTH - k:DEPTH - k + n] << LONG(8 * (DEPTH - k + 1))
    return out


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, the place of each given key among them, and the sums of the values."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, place, *[np.bincount(place, v, len(distinct)) for v in values]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series from 8 on."""
    shift, x = np.zeros_like(x), x.copy()
    while (small := x < 8).any():
        shift[small] += np.log(x[small])
        x[small] += 1
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1)


@dataclass
class Level:
    """The nodes of one context length; a key is the context, latest byte first, then the bits decided so far behind a 1."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    #: Log of how much better the node's own estimate described the training texts than its children did.
    favour: np.ndarray
    weighted: np.ndarray


def parents(keys: np.ndarray) -> np.ndarray:
    """The keys without the oldest byte of their contexts."""
    return keys >> LONG(16) << LONG(8) | keys & LONG(255)


def level_above(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, children: np.ndarray) -> Level:
    own = log_estimate(zeros, ones)
    return Level(keys, zeros, ones, own - children, np.logaddexp(own, children) - math.log(2))


def grow(strings: np.ndarray, counts: np.ndarray, to: int) -> tuple[np.ndarray, np.ndarray, list[tuple[Level, np.ndarray]]]:
    """Levels from the longest context down to length ``to``, each with the places of its nodes in the next.

    Also returned are the leaves that each string passes, eight per string, and its bits there.
    """
    symbol, context = strings & LONG(255), strings >> LONG(8) << LONG(8)
    path = np.concatenate([context | LONG(1 << j) | symbol >> LONG(8 - j) for j in range(8)])
    bits = np.concatenate([symbol >> LONG(7 - j) & LONG(1) for j in range(8)]).astype(np.float64)
    seen = np.tile(counts.astype(np.float64), 8)
    keys, leaf, ones, total = sum_by_key(path, seen * bits, seen)
    own = log_estimate(total - ones, ones)
    level, levels = Level(keys, total - ones, ones, np.full(len(keys), np.inf), own), []
    for _ in range(DEPTH - to):
        up, place, zeros, ones, below = sum_by_key(parents(level.keys), level.zeros, level.ones, level.weighted)
        levels.append((level, place))
        level = level_above(up, zeros, ones, below)
    return leaf, bits, [*levels, (level, np.arange(len(level.keys)))]


def log10_probabilities(strings: np.ndarray, counts: np.ndarray, top: list[Level]) -> np.ndarray:
    """For each string the log10 probability of its last byte after the others; ``top`` has the two shortest context lengths."""
    at, bits, levels = grow(strings, counts, to=2)
    last = levels[-1][0]
    for level in top:
        levels[-1] = levels[-1][0], np.searchsorted(level.keys, parents(last.keys))
        levels.append((level, np.zeros(0, dtype=np.int64)))
        last = level
    mixed = np.zeros(len(at))
    for level, place in levels:
        seen = np.where(bits > 0, level.ones[at], level.zeros[at])
        own = (seen + 0.5) / (level.zeros[at] + level.ones[at] + 1)
        share = np.exp(-np.logaddexp(0, -level.favour[at]))  # all of it at the longest context
        mixed = share * own + (1 - share) * mixed
        at = place[at] if len(place) else at
    return np.log10(mixed).reshape(8, -1).sum(axis=0)


def top_levels(nodes: DataFrame) -> list[Level]:
    """The levels of one and no context byte, from their nodes' sums; at most 2^16 rows reach the driver."""
    rows = nodes.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "children")]).orderBy("key").toPandas()
    one = level_above(rows["key"].to_numpy().astype(LONG), *[rows[c].to_numpy(dtype=float) for c in ("zeros", "ones", "children")])
    keys, _, zeros, ones, below = sum_by_key(parents(one.keys), one.zeros, one.ones, one.weighted)
    return [one, level_above(keys, zeros, ones, below)]


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=LONG, count=len(words))


class Worth:
    """What each known string is worth. A direct table answers for most; binary search finds the rest."""

    def __init__(self, keys: np.ndarray, worth: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.worth = keys[order], worth[order]
        self.shift = LONG(64 - max(10, (2 * len(keys)).bit_length()))
        self.direct = np.zeros(1 << (64 - int(self.shift)), dtype=np.int32)
        likely_last = np.argsort(self.worth)
        self.direct[self.slot(self.keys[likely_last])] = likely_last

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * LONG(0x9E3779B97F4A7C15) >> self.shift

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = self.direct[self.slot(keys)]
        other = np.nonzero(self.keys[at] != keys)[0]
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.worth[at]


def packed(values: np.ndarray) -> bytes:
    """Sorted keys or small numbers as few bytes: differences, then general compression."""
    return zstandard.compress(np.diff(values.astype(LONG), prepend=LONG(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(LONG).ravel(), dtype=LONG)


def chunks(texts: list[bytes]) -> list[list[bytes]]:
    """The texts in groups of about ``CHUNK`` bytes."""
    out, held = [[]], 0
    for t in texts:
        if held > CHUNK:
            out.append([])
            held = 0
        out[-1].append(t)
        held += len(t) + 1
    return out


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``learn`` says which rows the counts come from. Texts are taken with A-Z
    in lower case. ``score`` is the log10 probability of all bytes of the text
    and its end. ``base_score`` is that of its words, and one end, when each is drawn on its own with one
    added to every count. A null text counts as empty, an empty one has only an end; repeated rows are
    scored, and learned from, as often as they occur; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"),
                        text_of(docs, text_col).cast("binary").alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of texts, each with its distinct strings and words and their training counts, by range."""
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                held.append(batch.slice(at, 256))
                size += pa.compute.sum(pa.compute.binary_length(held[-1]["text"])).as_py()
                if size > BLOCK_BYTES:
                    yield describe(block, pa.Table.from_batches(held))
                    block, held, size = block + 1, [], 0
        if held:
            yield describe(block, pa.Table.from_batches(held))

    def describe(block: int, table: pa.Table) -> pa.RecordBatch:
        raw = [(t.lower(), w) for t, w in zip(table["text"].to_pylist(), table["learned"].to_pylist())]
        words, known, keys, counts = set(), Counter(), [], []
        for wanted in (True, False):
            for part in chunks([t for t, w in raw if w == wanted]):
                found, n = np.unique(np.concatenate([np.zeros(0, LONG), *map(strings_of, part)]), return_counts=True)
                keys.append(found)
                counts.append(n if wanted else np.zeros(len(n)))
                for t in part:
                    (known if wanted else words).update([*t.split(), b""])
        words = list(words | known.keys())
        strings, _, n = sum_by_key(np.concatenate(keys), np.concatenate(counts))
        spelled, _, m = sum_by_key(word_keys(words), np.array([known[w] for w in words], dtype=float))
        rows = [(block, "text", 0, stored(table), None)]
        for kind, values, amounts, owner in (
                ("string", strings, n, (strings >> LONG(8 * (DEPTH - 1))) * LONG(0x9E3779B97F4A7C15) >> LONG(32)),
                ("word", spelled, m, spelled >> LONG(32))):
            owner = (owner % LONG(ranges)).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            for part in np.split(order, np.nonzero(np.diff(owner[order]))[0] + 1) if len(order) else []:
                rows.append((block, kind, int(owner[part[0]]), packed(values[part]), packed(amounts[part])))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PART_TYPES)], PART_NAMES)

    parts = texts.mapInArrow(send, "block long, kind string, range int, keys binary, counts binary").checkpoint()
    strings, words = parts.where("kind = 'string'"), parts.where("kind = 'word'")

    def nodes(table: pa.Table) -> pa.Table:
        """What a range adds to the nodes of one context byte."""
        level = grow(*merged(table)[:2], to=2)[2][-1][0]
        sums = sum_by_key(parents(level.keys), level.zeros, level.ones, level.weighted)
        return pa.table({"key": sums[0].astype(np.int64), "zeros": sums[2], "ones": sums[3], "children": sums[4]})

    def tally(table: pa.Table) -> pa.Table:
        counts = merged(table)[1]
        return pa.table({"tokens": [int(counts.sum())], "distinct": [int((counts > 0).sum())]})

    top = top_levels(strings.groupBy("range").applyInArrow(nodes, "key long, zeros double, ones double, children double"))
    total = words.groupBy("range").applyInArrow(tally, "tokens long, distinct long").agg(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = (int(x or 0) for x in total)
    unseen = -math.log10(tokens + distinct + 1)

    def answer(table: pa.Table) -> pa.Table:
        """What each string or word is worth, for every block that asked."""
        keys, counts, asked = merged(table)
        worth = log10_probabilities(keys, counts, top) if table["kind"][0].as_py() == "string" else np.log10(counts + 1) + unseen
        kind = np.float32 if table["kind"][0].as_py() == "string" else np.float64
        replies = [zstandard.compress(worth[np.searchsorted(keys, a)].astype(kind).tobytes(), 1) for a in asked]
        return pa.table({"block": table["block"], "kind": table["kind"], "keys": table["keys"], "worth": pa.array(replies, pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        docs = pa.ipc.open_stream(block["keys"][0].as_py()).read_all()
        tables = {}
        for kind in ("string", "word"):
            mine = answers.filter(pa.compute.equal(answers["kind"], kind))
            width = np.float32 if kind == "string" else np.float64
            worth = [np.frombuffer(zstandard.decompress(x), width) for x in mine["worth"].to_pylist()]
            tables[kind] = Worth(np.concatenate(list(map(unpacked, mine["keys"].to_pylist()))), np.concatenate(worth))
        raw = [t.lower() for t in docs["text"].to_pylist()]
        spelled = list({w for t in raw for w in t.split()} | {b""})
        value = dict(zip(spelled, tables["word"].of(word_keys(spelled)).tolist()))
        rows = []
        for t in raw:
            drawn = np.fromiter(map(value.__getitem__, [*t.split(), b""]), dtype=float)
            own = sum(tables["string"].of(part).sum(dtype=float) for part in np.array_split(strings_of(t), len(t) // CHUNK + 1))
            rows.append((len(drawn), int((drawn > unseen + 0.1).sum()), float(drawn.sum()), float(own)))
        n, k, base, own = zip(*rows)
        return pa.table({"id": docs["id"], "learned": docs["learned"], "n_tokens": n, "n_known": k,
                         "train_tokens": [tokens] * len(n), "base_score": base, "score": own})

    answers = strings.union(words).groupBy("kind", "range").applyInArrow(answer, "block long, kind string, keys binary, worth binary")
    kind = docs.schema[id_col].dataType.simpleString()
    return parts.where("kind = 'text'").select("block", "keys").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)


PART_NAMES = ["block", "kind", "range", "keys", "counts"]
PART_TYPES = [pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.binary()]


def stored(table: pa.Table) -> bytes:
    """The table as compressed bytes."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table.combine_chunks())
    return out.getvalue().to_pybytes()


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of a range, their counts over all blocks, and the keys of each block."""
    asked = list(map(unpacked, table["keys"].to_pylist()))
    counts = list(map(unpacked, table["counts"].to_pylist()))
    keys, _, total = sum_by_key(np.concatenate(asked), np.concatenate(counts))
    return keys, total, asked
