"""Streaming jobs over a folder of tables.

The retained topic ``txn_messages`` is read as a stream; every row arrives
after the stream starts. Stores start from the stored tables, each stream
checkpoints under its own folder, and every function runs its stream until the
topic is drained, then returns the store's contents. Only the restart job cuts
the topic into parts first, as it needs some of it to arrive between two runs.
Working folders are fresh per run, under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from kassa import schema as S
from kassa.functions.money import line_total
from kassa.operators import documents
from kassa.session import scratch_path, use_utc
from kassa.sinks import files, transport
from kassa.sinks.store import path_exists as store_path_exists
from kassa.sources import tables
from kassa.streaming import archive, fanout, pipeline, running, totals
from kassa.streaming.source import file_messages


class StreamRun:
    """Working folders of one streaming run, and a topic that arrives part by part."""

    def __init__(self, spark: SparkSession, name: str):
        use_utc(spark)
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.landing = self.path("landing")
        self.parts: list[str] = []
        self.files_per_part = 1

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def stage(self, tables_dir: str, parts: int) -> list[str]:
        """Cut the topic into ``parts`` ranges of arrival order that ``deliver`` hands to ``source``."""
        messages = tables.read_table(self.spark, tables_dir, tables.MESSAGES)
        self.files_per_part = files.files_per_part(messages, parts)
        self.parts = files.stage_messages(messages, self.path("staged"), parts, self.files_per_part)
        return self.parts

    def deliver(self, start: int = 0, stop: int | None = None) -> int:
        """Publish the parts that hold messages; returns how many those are."""
        filled = [part for part in self.parts[start:stop] if store_path_exists(self.spark, part)]
        for part in filled:
            files.deliver(self.spark, part, self.landing, self.files_per_part)
        return len(filled)

    def source(self) -> DataFrame:
        """The delivered messages as a stream that takes one part per micro-batch."""
        return file_messages(self.spark, self.landing, max_files_per_trigger=self.files_per_part)


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's table as a stream; written as a pattern, its path may name a folder or a single file."""
    return file_messages(spark, f"{tables_dir.rstrip('/')}/{{{tables.MESSAGES}.parquet}}")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _totals_job(spark, tables_dir, grain, stored_name, as_written=False):
    run = StreamRun(spark, f"stream_{grain}_totals")
    store = totals.totals_store(spark, run.path("store"), grain, as_written)
    store.create(tables.read_table(spark, tables_dir, stored_name))
    _drain(totals.start_totals_stream(_topic(spark, tables_dir), store, grain, run.path("checkpoint"), as_written))
    return store.read()


def stream_sales_per_category_job(spark, tables_dir):
    """Category-day totals kept by a stream and upserted into the stored category totals."""
    return _totals_job(spark, tables_dir, totals.CATEGORY, tables.STORED_CATEGORY_TOTALS)


def stream_sales_per_day_job(spark, tables_dir):
    """Day totals kept by a stream and upserted into the stored day totals."""
    return _totals_job(spark, tables_dir, totals.DAY, tables.STORED_DAY_TOTALS)


def stream_sales_per_month_job(spark, tables_dir):
    """Month totals kept by a stream and upserted into the stored month totals."""
    return _totals_job(spark, tables_dir, totals.MONTH, tables.STORED_MONTH_TOTALS)


def stream_sales_per_category_as_written_job(spark, tables_dir):
    """The literal category totals as a stream: one total per category under its first date."""
    return _totals_job(spark, tables_dir, totals.CATEGORY, tables.STORED_CATEGORY_TOTALS, True)


def stream_sales_per_day_as_written_job(spark, tables_dir):
    """The literal day totals as a stream: millisecond keys, the latest updated landing on its day."""
    return _totals_job(spark, tables_dir, totals.DAY, tables.STORED_DAY_TOTALS, True)


def stream_sales_per_month_as_written_job(spark, tables_dir):
    """The literal month totals as a stream: year + month keys under their first month."""
    return _totals_job(spark, tables_dir, totals.MONTH, tables.STORED_MONTH_TOTALS, True)


def stream_search_index_job(spark, tables_dir):
    """Index contents after streaming every decoded message's document into the index."""
    run = StreamRun(spark, "stream_search_index")
    index = fanout.index_store(spark, run.path("index"))
    index.create(tables.read_index_docs(spark, tables_dir))
    out = fanout.FanOut(index=index, bulk_lines=run.path("bulk"))
    _drain(fanout.start_fanout_stream(_topic(spark, tables_dir), out, run.path("checkpoint")))
    return fanout.read_index(index)


def stream_console_print_job(spark, tables_dir):
    """Every decoded record printed to the console; returns the lines printed."""
    run = StreamRun(spark, "stream_console_print")
    out = fanout.FanOut(console_lines=run.path("lines"), print_console=True)
    _drain(fanout.start_fanout_stream(_topic(spark, tables_dir), out, run.path("checkpoint")))
    return files.read_batches(spark, run.path("lines"))


def stream_decode_rejects_job(spark, tables_dir):
    """The quarantine of rejected messages a stream builds while it keeps running."""
    run = StreamRun(spark, "stream_decode_rejects")
    out = fanout.FanOut(quarantine=run.path("quarantine"))
    _drain(fanout.start_fanout_stream(_topic(spark, tables_dir), out, run.path("checkpoint")))
    return files.read_batches(spark, run.path("quarantine"))


def stream_running_sales_by_category_job(spark, tables_dir):
    """Per-message running category totals kept by a stream."""
    run = StreamRun(spark, "stream_running_sales")
    _drain(running.start_running_stream(_topic(spark, tables_dir), run.path("out"), run.path("checkpoint")))
    return running.read_running_totals(spark, run.path("out"))


def stream_restart_totals_job(spark, tables_dir):
    """Day totals from a stream stopped midway and restarted from its checkpoint."""
    run = StreamRun(spark, "stream_restart_totals")
    run.stage(tables_dir, parts=4)
    store = totals.totals_store(spark, run.path("store"), totals.DAY)
    store.create(spark.createDataFrame([], S.DAY_TOTALS_SCHEMA))
    checkpoint = run.path("checkpoint")
    half = len(run.parts) // 2
    run.deliver(0, half)
    _drain(totals.start_totals_stream(run.source(), store, totals.DAY, checkpoint))
    run.deliver(half)
    _drain(totals.start_totals_stream(run.source(), store, totals.DAY, checkpoint))
    return store.read()


class StoppedBeforeCommit(Exception):
    """Stops a stream whose batch is written but not yet recorded as done."""


def replay_totals(run: StreamRun, store, grain: str, stop_at: int) -> list[int]:
    """Drain a totals stream that is stopped between writing batch ``stop_at`` and recording it; returns the ids of all batches written."""
    batches: list[int] = []

    def stop_once(batch_id: int) -> None:
        batches.append(batch_id)
        if batches == [*range(stop_at + 1)]:
            raise StoppedBeforeCommit(f"batch {batch_id}")

    try:
        _drain(totals.start_totals_stream(run.source(), store, grain, run.path("checkpoint"), after_write=stop_once))
    except StreamingQueryException as stopped:
        if StoppedBeforeCommit.__name__ not in str(stopped):
            raise
        _drain(totals.start_totals_stream(run.source(), store, grain, run.path("checkpoint"), after_write=stop_once))
    return batches


def stream_sales_per_category_replay_job(spark, tables_dir):
    """Category totals of a stream that wrote one micro-batch twice, with a restart in between.

    Each part of the topic is one micro-batch; the second one is replayed, or the only one.
    """
    run = StreamRun(spark, "stream_category_replay")
    run.stage(tables_dir, parts=3)
    batches = run.deliver()
    store = totals.totals_store(spark, run.path("store"), totals.CATEGORY)
    store.create(tables.read_stored_category_totals(spark, tables_dir))
    replay_totals(run, store, totals.CATEGORY, stop_at=min(1, batches - 1))
    return store.read()


def stream_topic_archive_job(spark, tables_dir):
    """The raw topic archived by day of arrival; returns the archive."""
    run = StreamRun(spark, "stream_topic_archive")
    _drain(archive.start_archive_stream(_topic(spark, tables_dir), run.path("archive"), run.path("checkpoint")))
    return archive.read_archive(spark, run.path("archive"))


def publish_and_stream_sales_job(spark, tables_dir, print_console: bool = True):
    """Publish every stored sale with a computed total, then stream the topic into empty stores; returns the transactions table."""
    run = StreamRun(spark, "publish_and_stream_sales")
    stream_published_sales(run, tables.read_stored_txns(spark, tables_dir), print_console)
    return fanout.transactions_store(spark, _stores(run).transactions).read()


def stream_published_sales(run: StreamRun, sales: DataFrame, print_console: bool = True) -> pipeline.SalesStores:
    """Publish the sales to the run's topic and drain it into the run's stores, which start empty."""
    spark = run.spark
    priced = sales.withColumn("total_amount", line_total("product_price", "product_quantity"))
    transport.write_messages(documents.at_positions(documents.publish_messages(priced)), run.landing)
    empty = {name: spark.createDataFrame([], schema) for name, schema in (
        ("transactions", S.TXN_SCHEMA), ("index", S.INDEX_SCHEMA), (totals.CATEGORY, S.CATEGORY_TOTALS_SCHEMA),
        (totals.DAY, S.DAY_TOTALS_SCHEMA), (totals.MONTH, S.MONTH_TOTALS_SCHEMA))}
    return _drain_sales(run, lambda: file_messages(spark, run.landing), empty, print_console)


def _stores(run: StreamRun) -> pipeline.SalesStores:
    return pipeline.SalesStores(
        transactions=run.path("transactions"), index=run.path("index"),
        category_totals=run.path("totals_category"), day_totals=run.path("totals_day"),
        month_totals=run.path("totals_month"), quarantine=run.path("quarantine"),
        console_lines=run.path("lines"))


def _drain_sales(run: StreamRun, messages, initial: dict[str, DataFrame], print_console: bool) -> pipeline.SalesStores:
    """Run the whole job until the topic is drained; it goes on from its checkpoints if run again."""
    stores = _stores(run)
    for query in pipeline.start_sales_job(run.spark, messages, stores, initial, run.path("checkpoints"), available_now=True, print_console=print_console):
        _drain(query)
    return stores


def sales_stream_job(spark, tables_dir, print_console: bool = True):
    """The whole streaming job; returns the transactions table once the topic is drained.

    The stores start from the stored tables; see
    :func:`kassa.streaming.pipeline.start_sales_job`.
    """
    run = StreamRun(spark, "sales_stream_job")
    stores = _drain_sales(run, lambda: _topic(spark, tables_dir), stored_tables(spark, tables_dir), print_console)
    return fanout.transactions_store(spark, stores.transactions).read()


def stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "transactions": tables.read_stored_txns(spark, tables_dir),
        "index": tables.read_index_docs(spark, tables_dir),
        totals.CATEGORY: tables.read_stored_category_totals(spark, tables_dir),
        totals.DAY: tables.read_stored_day_totals(spark, tables_dir),
        totals.MONTH: tables.read_stored_month_totals(spark, tables_dir),
    }
