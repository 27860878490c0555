"""Streams against batch: the stores a drained stream leaves equal the batch upserts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.operators import latest, totals
from kassa.plans import jobs
from kassa.sinks.store import KeyedStore
from kassa.sources import tables
from kassa.streaming import jobs as stream_jobs
from kassa.streaming import totals as stream_totals
from tests import compare


def same(a, b, columns=None):
    columns = columns or a.columns
    compare.assert_same(compare.spark_rows(a, columns), compare.spark_rows(b, columns))


@pytest.mark.parametrize("stream_name,batch_name", [
    ("stream_sales_per_category", "upsert_category_totals"),
    ("stream_sales_per_day", "upsert_day_totals"),
    ("stream_sales_per_month", "upsert_month_totals"),
    ("stream_restart_totals", "sales_per_day"),
    ("stream_decode_rejects", "decode_rejects"),
    ("stream_console_print", "console_lines"),
    ("stream_running_sales_by_category", "running_sales_by_category"),
])
def test_stream_equals_batch(spark, sf0001, stream_name, batch_name):
    got = getattr(stream_jobs, f"{stream_name}_job")(spark, sf0001)
    want = getattr(jobs, f"{batch_name}_job")(spark, sf0001)
    same(got, want, want.columns)


@pytest.mark.parametrize("grain,stored,keys", [
    (stream_totals.CATEGORY, tables.STORED_CATEGORY_TOTALS, S.CATEGORY_KEY),
    (stream_totals.DAY, tables.STORED_DAY_TOTALS, S.DAY_KEY),
    (stream_totals.MONTH, tables.STORED_MONTH_TOTALS, S.MONTH_KEY),
])
def test_stream_as_written_equals_batch(spark, sf0001, grain, stored, keys):
    name = {"category": "category", "day": "day", "month": "month"}[grain]
    got = getattr(stream_jobs, f"stream_sales_per_{name}_as_written_job")(spark, sf0001)
    computed = getattr(jobs, f"sales_per_{name}_as_written_job")(spark, sf0001)
    want = latest.upsert(tables.read_table(spark, sf0001, stored), computed, keys)
    same(got, want, want.columns)


def test_stream_search_index_equals_batch(spark, sf0001):
    got = stream_jobs.stream_search_index_job(spark, sf0001)
    want = jobs.upsert_index_documents_job(spark, sf0001)
    parse = F.from_json("source", "map<string,string>").alias("doc")
    same(got.select("id", "index", parse), want.select("id", "index", parse), ["id", "index", "doc"])
    assert got.filter(F.col("version") < 1).count() == 0


def test_whole_stream_job_equals_batch_upsert(spark, sf0001):
    got = stream_jobs.sales_stream_job(spark, sf0001, print_console=False)
    same(got, jobs.upsert_transactions_job(spark, sf0001), S.TXN_COLUMNS)


def test_replayed_batch_changes_nothing(spark, sf0001, scratch_dir):
    store = stream_totals.totals_store(spark, os.path.join(scratch_dir, "store"), stream_totals.DAY)
    store.create(tables.read_stored_day_totals(spark, sf0001))
    batch = totals.sales_per_day(jobs.decoded(spark, sf0001))
    store.write_batch(batch, 0)
    once = compare.spark_rows(store.read(), ["transaction_date", "total_sales"])
    store.write_batch(batch, 0)
    assert compare.spark_rows(store.read(), ["transaction_date", "total_sales"]) == once
    want = jobs.upsert_day_totals_job(spark, sf0001)
    compare.assert_same(once, compare.spark_rows(want, ["transaction_date", "total_sales"]))


def test_restart_without_checkpoint_is_refused(spark, sf0001, scratch_dir):
    store = KeyedStore(spark, os.path.join(scratch_dir, "store"), ["transaction_date", "total_sales"],
                       S.DAY_KEY)
    store.create(tables.read_stored_day_totals(spark, sf0001))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    store.bind_checkpoint(checkpoint)
    store.write_batch(totals.sales_per_day(jobs.decoded(spark, sf0001)), 0)
    with pytest.raises(RuntimeError, match="checkpoint"):
        store.bind_checkpoint(checkpoint)
    with pytest.raises(RuntimeError, match="kept by checkpoint"):
        store.bind_checkpoint(os.path.join(scratch_dir, "other"))


def test_index_versions_count_writes(spark, sf0001):
    got = {r["id"]: r for r in stream_jobs.stream_search_index_job(spark, sf0001).collect()}
    before = {r["id"]: r for r in tables.read_index_docs(spark, sf0001).collect()}
    written = {r["transaction_id"] for r in jobs.latest_decoded(spark, sf0001).collect()}
    for i, r in got.items():
        if i in written:
            assert r["version"] >= (before[i]["version"] + 1 if i in before else 1)
            assert json.loads(r["source"])["transactionId"] == i
        else:
            assert (r["version"], r["seq_no"], r["source"]) == (
                before[i]["version"], before[i]["seq_no"], before[i]["source"])


def test_compacted_store_reads_the_same(spark, sf0001, scratch_dir):
    from kassa.streaming import fanout
    store = fanout.transactions_store(spark, os.path.join(scratch_dir, "txns"))
    store.create(tables.read_stored_txns(spark, sf0001))
    newest = latest.latest_transactions(jobs.decoded(spark, sf0001)).withColumn(
        "_arrival", F.struct("timestamp", "partition", "offset"))
    store.write_batch(newest.filter(F.col("transaction_id") < "8"), 0)
    store.write_batch(newest, 1)
    before = compare.spark_rows(store.read(), S.TXN_COLUMNS)
    compacted = store.compact(os.path.join(scratch_dir, "txns_compacted"))
    assert compare.spark_rows(compacted.read(), S.TXN_COLUMNS) == before
    assert compacted.changes().count() == newest.count()
    with pytest.raises(RuntimeError, match="is missing"):
        compacted.bind_checkpoint(os.path.join(scratch_dir, "lost"))
    # An older version that a later batch brings does not replace a newer one.
    older = newest.withColumn("_arrival", F.struct((F.col("timestamp") - F.expr("interval 1 day")).alias("timestamp"), "partition", "offset"))
    compacted.write_batch(older.withColumn("customer_id", F.lit("old")), 2)
    assert compare.spark_rows(compacted.read(), S.TXN_COLUMNS) == before


def test_compacted_totals_stay_bound_to_their_checkpoint(spark, sf0001, scratch_dir):
    store = stream_totals.totals_store(spark, os.path.join(scratch_dir, "store"), stream_totals.DAY)
    store.create(tables.read_stored_day_totals(spark, sf0001))
    store.bind_checkpoint(os.path.join(scratch_dir, "checkpoint"))
    store.write_batch(totals.sales_per_day(jobs.decoded(spark, sf0001)), 0)
    compacted = store.compact(os.path.join(scratch_dir, "compacted"))
    with pytest.raises(RuntimeError, match="is missing"):
        compacted.bind_checkpoint(os.path.join(scratch_dir, "checkpoint"))
    with pytest.raises(RuntimeError, match="kept by checkpoint"):
        compacted.bind_checkpoint(os.path.join(scratch_dir, "other"))


def test_running_totals_survive_a_restart(spark, sf0001):
    from kassa.streaming import running as stream_running
    run = stream_jobs.StreamRun(spark, "running_restart_test")
    run.stage(sf0001, parts=4)
    out, checkpoint = run.path("out"), run.path("checkpoint")
    run.deliver(0, 1)
    stream_running.start_running_stream(run.source(), out, checkpoint).awaitTermination()
    run.deliver(1)
    stream_running.start_running_stream(run.source(), out, checkpoint).awaitTermination()
    want = jobs.running_sales_by_category_job(spark, sf0001)
    same(stream_running.read_running_totals(spark, out), want, want.columns)
    # A replayed batch repeats its rows.
    last = spark.read.parquet(run.parts[-1])
    stream_running.write_running_batch(last, 3, out)
    same(stream_running.read_running_totals(spark, out), want, want.columns)


def test_strict_stream_stops_at_a_reject(spark, sf0001):
    from kassa.streaming import fanout
    run = stream_jobs.StreamRun(spark, "strict_stream_test")
    run.stage(sf0001, parts=4)
    run.deliver()
    out = fanout.FanOut(transactions=fanout.transactions_store(spark, run.path("txns")),
                        fail_on_reject=True)
    out.transactions.create(tables.read_stored_txns(spark, sf0001))
    q = fanout.start_fanout_stream(run.source(), out, run.path("checkpoint"))
    with pytest.raises(Exception, match="rejected message"):
        q.awaitTermination()


def test_replayed_fanout_batch_writes_nothing_twice(spark, sf0001, scratch_dir):
    from kassa.operators import decode
    from kassa.streaming import fanout
    out = fanout.FanOut(quarantine=os.path.join(scratch_dir, "quarantine"),
                        transactions=fanout.transactions_store(spark, os.path.join(scratch_dir, "t")))
    out.transactions.create(tables.read_stored_txns(spark, sf0001))
    parsed = decode.parse_messages(tables.read_messages(spark, sf0001))
    fanout.deliver_batch(parsed, 3, out)
    once = (spark.read.parquet(out.quarantine).count(),
            compare.spark_rows(out.transactions.read(), S.TXN_COLUMNS))
    fanout.deliver_batch(parsed, 3, out)
    twice = (spark.read.parquet(out.quarantine).count(),
             compare.spark_rows(out.transactions.read(), S.TXN_COLUMNS))
    assert once == twice
    assert once[0] == jobs.decode_rejects_job(spark, sf0001).count()
