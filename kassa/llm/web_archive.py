"""Write captured pages as WARC records, read them back, and order the captures by URL and time.

Every task writes one run of records, sorted by URL key and time. The index of
all runs is dealt to ranges of keys; each range merges its runs with a tree of
losers, so the ranges one after another give every URL's history in order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.columns import beside_group, let

BREAK = "\r\n"
HTTP = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a string or binary in base 32, five bits a letter."""
    def spelled(digits: Column) -> Column:
        letters = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
        return F.translate(F.concat(*letters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    return let(F.sha1(payload.cast("binary")), spelled)


def url_key(url: Column) -> Column:
    """The URL in the order of an index: host from the right, then path and query; no scheme, ``www`` or fragment."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?:]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(bare, r"^[^/?]*", ""))


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0) -> str:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``captured``, ``payload``) and return the capture's name.

    Of equal payloads of at least ``smallest_revisit`` bytes the one with the
    smallest id is written in full; the others become revisits that refer to
    it. Null payloads are empty ones. Every record names the capture, a random
    id that no payload can hold, which is how the reader finds where records begin.
    """
    capture = f"<urn:uuid:{uuid.uuid4()}>"
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    known = pages.select("page_id", "captured", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                         payload_digest(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    found = beside_group(known, "digest", "page_id", first_id=F.min("page_id"))
    revisit = (F.col("page_id") > F.col("first_id")) & (F.col("bytes") >= smallest_revisit)
    http = F.concat(F.lit(HTTP), F.col("bytes").cast("string"), F.lit(2 * BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        ("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    head = F.concat_ws(BREAK, F.lit(begin(capture)[:-2]), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    (found.sortWithinPartitions(url_key(F.col("url")), "captured", "page_id")
     .select(F.concat(head, F.lit(2 * BREAK), block).alias("value")).write.text(path, compression="gzip", lineSep=2 * BREAK))
    return capture


def begin(capture: str) -> str:
    return f"WARC/1.1{BREAK}WARC-Warcinfo-ID: {capture}{BREAK}"


def read_archives(spark: SparkSession, path: str, capture: str) -> DataFrame:
    """The records of a capture: id, URL, time, type, the id that a revisit refers to, payload, and the payload's size and digest.

    Size and digest are taken from the payload itself, for revisits from their headers.
    """
    lines = spark.read.text(path, lineSep=begin(capture)).where("value <> ''")
    head = F.substring_index("value", 2 * BREAK, 1)
    block = F.expr(r"substring(value, char_length(head) + 5, char_length(value) - char_length(head) - 8)")
    http = F.substring_index("block", 2 * BREAK, 1)

    def field(name: str, text: str = "head") -> Column:
        return F.regexp_extract(text, rf"(?m)^{name}: (.*?)\r?$", 1)

    response = F.col("record_type") == "response"
    return (lines.select("value", head.alias("head"), F.input_file_name().alias("run"))
            .select("head", "run", block.alias("block"))
            .select("head", "run", http.alias("http"), F.expr("substring(block, char_length(substring_index(block, '\r\n\r\n', 1)) + 5)").alias("body"),
                    field("WARC-Type").alias("record_type"))
            .select(F.regexp_extract("head", r"WARC-Record-ID: <urn:page:(-?\d+)>", 1).cast("long").alias("page_id"),
                    field("WARC-Target-URI").alias("url"), field("WARC-Date").cast("timestamp").alias("captured"), "record_type",
                    F.expr(r"try_cast(regexp_extract(head, 'WARC-Refers-To: <urn:page:(-?[0-9]+)>', 1) as bigint)").alias("refers_to"),
                    F.when(response, F.col("body")).alias("payload"),
                    F.when(response, F.octet_length("body").cast("long")).otherwise(field("Content-Length", "http").try_cast("long")).alias("payload_bytes"),
                    F.when(response, payload_digest(F.col("body"))).otherwise(F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"), "run"))


def merge_runs(runs: list[list]) -> Iterator:
    """The items of sorted lists in order, by a tree of losers.

    Each inner node holds the run that lost there; the winner at the root is
    the smallest head. After it moves on, only its own path is played again.
    """
    k = len(runs)
    heads, at = [r[0] if r else None for r in runs], [0] * k

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and (heads[a], a) <= (heads[b], b))

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not None:
        yield heads[best]
        at[best] += 1
        heads[best] = runs[best][at[best]] if at[best] < len(runs[best]) else None
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_histories(records: DataFrame) -> DataFrame:
    """The records without their payloads, ordered by URL key, time and id over all partitions.

    A URL of many captures is split by time. Null URLs and times come first.
    """
    index = records.drop("payload").withColumn("url_key", url_key(F.col("url")))
    order = ["url_key", "captured", "page_id"]
    schema = index.schema

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        keys = list(zip(*[rows[c].cast(pa.int64()).fill_null(-1 << 63).to_pylist() if c != "url_key" else rows[c].to_pylist() for c in order], range(rows.num_rows)))
        runs: dict[str, list] = {}
        for run, key in zip(rows["run"].to_pylist(), keys):
            runs.setdefault(run, []).append(key)
        yield from rows.take(pa.array([key[-1] for key in merge_runs(list(runs.values()))])).to_batches()

    return index.repartitionByRange(*order).sortWithinPartitions("run", *order).mapInArrow(merge, schema)
