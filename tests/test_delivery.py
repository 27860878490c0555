"""Publishing, archiving, replaying and index repair: what is sent arrives once, in its place, and nothing else changes."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kassa import schema as S
from kassa.operators import documents, reconcile
from kassa.plans import jobs
from kassa.sinks import files, transport
from kassa.sources import tables
from kassa.streaming import fanout, totals
from kassa.streaming import jobs as stream_jobs
from kassa.streaming.source import file_messages
from tests import compare


def same(a, b, columns=None):
    columns = columns or b.columns
    compare.assert_same(compare.spark_rows(a, columns), compare.spark_rows(b, columns))


@pytest.mark.parametrize("tasks", [1, 5])
def test_offsets_have_no_gaps_and_a_key_keeps_its_partition(spark, tasks):
    keys = [None, b"", b"a", b"a", *[f"k{i}".encode() for i in range(200)]]
    messages = spark.createDataFrame([(k, b"v%d" % i) for i, k in enumerate(keys)], "key binary, value binary")
    placed = documents.at_positions(messages, topic_partitions=3, tasks=tasks).collect()
    offsets, homes = defaultdict(list), defaultdict(set)
    for r in placed:
        offsets[r["partition"]].append(r["offset"])
        homes[r["key"]].add(r["partition"])
    assert sorted(bytes(r["value"]) for r in placed) == sorted(b"v%d" % i for i in range(len(keys)))
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values()) and len(offsets) == 3
    assert all(len(p) == 1 for p in homes.values())


def test_published_sales_come_back_through_the_stream(spark, sf0001):
    run = stream_jobs.StreamRun(spark, "test_publish")
    sales = tables.read_stored_txns(spark, sf0001)
    odd = sales.limit(2).withColumns({"transaction_id": F.concat(F.lit("x"), "transaction_id"), "product_price": F.lit(None).cast("double"),
                                      "product_name": F.when(F.rand() < 2, F.lit("tea"))})
    nameless = odd.withColumns({"transaction_id": F.concat(F.lit("y"), "transaction_id"), "product_name": F.lit(None).cast("string")})
    sales = sales.union(odd.select(sales.columns)).union(nameless.select(sales.columns)).persist()
    stores = stream_jobs.stream_published_sales(run, sales, print_console=False)
    got = fanout.transactions_store(spark, stores.transactions).read().persist()
    priced = documents.line_totals(sales).select("transaction_id", F.coalesce("line_total", F.lit(0.0)).alias("total_amount"))
    want = (sales.where("product_name is not null and transaction_date is not null").drop("total_amount").join(priced, "transaction_id")
            .fillna(0, ["product_price", "product_quantity"]))
    same(got, want.select(S.TXN_COLUMNS))
    everything = got.agg(F.sum(F.col("total_amount").cast("decimal(20,2)"))).first()[0]
    for grain, path in ((totals.CATEGORY, stores.category_totals), (totals.DAY, stores.day_totals), (totals.MONTH, stores.month_totals)):
        assert totals.totals_store(spark, path, grain).read().agg(F.sum(F.col("total_sales").cast("decimal(20,2)"))).first()[0] == everything
    same(fanout.read_index(fanout.index_store(spark, stores.index)).select("id"), got.select(F.col("transaction_id").alias("id")))


def test_all_stores_of_the_stream_equal_the_batch_upserts_also_after_a_restart(spark, sf0001):
    run = stream_jobs.StreamRun(spark, "test_restart")
    run.stage(sf0001, parts=2)
    initial = stream_jobs.stored_tables(spark, sf0001)
    for part in (0, 1):
        run.deliver(part, part + 1)
        stores = stream_jobs._drain_sales(run, lambda: file_messages(spark, run.landing), initial, print_console=False)
    same(fanout.transactions_store(spark, stores.transactions).read(), jobs.upsert_transactions_job(spark, sf0001))
    for grain, path, batch in ((totals.CATEGORY, stores.category_totals, jobs.upsert_category_totals_job),
                               (totals.DAY, stores.day_totals, jobs.upsert_day_totals_job), (totals.MONTH, stores.month_totals, jobs.upsert_month_totals_job)):
        same(totals.totals_store(spark, path, grain).read(), batch(spark, sf0001))
    document = F.from_json("source", "map<string,string>").alias("document")
    same(fanout.read_index(fanout.index_store(spark, stores.index)).select("id", document), jobs.upsert_index_documents_job(spark, sf0001).select("id", document))


def test_a_batch_written_twice_counts_once(spark, sf0001):
    run = stream_jobs.StreamRun(spark, "test_replay")
    run.stage(sf0001, parts=3)
    assert run.deliver() == 3
    store = totals.totals_store(spark, run.path("store"), totals.CATEGORY)
    store.create(tables.read_stored_category_totals(spark, sf0001))
    assert stream_jobs.replay_totals(run, store, totals.CATEGORY, stop_at=1) == [0, 1, 1, 2]
    same(store.read(), jobs.upsert_category_totals_job(spark, sf0001))


def test_large_parts_of_a_topic_lie_in_many_files_and_still_make_one_batch_each(spark, sf0001, monkeypatch):
    monkeypatch.setattr(files, "MESSAGES_PER_FILE", 50)
    run = stream_jobs.StreamRun(spark, "test_large_parts")
    run.stage(sf0001, parts=3)
    most = spark.read.parquet(run.path("staged")).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert most <= 100 and run.files_per_part > 1
    assert run.deliver() == 3
    store = totals.totals_store(spark, run.path("store"), totals.CATEGORY)
    store.create(tables.read_stored_category_totals(spark, sf0001))
    assert stream_jobs.replay_totals(run, store, totals.CATEGORY, stop_at=1) == [0, 1, 1, 2]
    same(store.read(), jobs.upsert_category_totals_job(spark, sf0001))


def test_archive_holds_every_message_and_reads_one_day_alone(spark, odd_dir):
    archived = stream_jobs.stream_topic_archive_job(spark, odd_dir)
    messages = tables.read_messages(spark, odd_dir)
    same(archived, messages.withColumn("arrival_date", F.to_date("timestamp")))
    day = messages.select(F.to_date("timestamp")).first()[0]
    files = archived.where(F.col("arrival_date") == F.lit(day)).select(F.input_file_name()).distinct().collect()
    assert files and all(f"arrival_date={day}" in f[0] for f in files)


def test_index_repair_leaves_nothing_to_repair(spark, odd_dir):
    stored, index = tables.read_stored_txns(spark, odd_dir), tables.read_index_docs(spark, odd_dir)
    unreadable = index.limit(3).withColumn("source", F.lit("{"))  # made up: a damaged document
    index = index.join(unreadable.select("id"), "id", "left_anti").unionByName(unreadable).persist()
    compared = reconcile.compare_index(stored, index).persist()
    wrong = reconcile.reconcile_index_with_table(stored, index).persist()
    requests = reconcile.index_repairs(compared)
    same(requests.select("id"), wrong.select("id"))
    fixed = reconcile.repaired_index(compared).persist()
    same(fixed.select("id"), stored.select(F.col("transaction_id").alias("id")))
    assert reconcile.index_repairs(reconcile.compare_index(stored, fixed)).isEmpty()
    same(fixed.join(wrong, "id", "left_anti"), index.join(wrong, "id", "left_anti").select(fixed.columns))
    newer = fixed.alias("new").join(index.alias("old"), "id").join(wrong, "id")
    assert newer.where("new.version <= old.version").isEmpty() and fixed.where("version < 1").isEmpty()


def test_refused_requests_are_reported_and_change_nothing(spark):
    """The index is a plain function here: busy at first, it never takes the document named bad."""
    requests = spark.createDataFrame([("a", "index", '{"x":1}'), ("bad", "index", "{}"), ("gone", "delete", None)], "id string, operation string, source string").coalesce(1)
    calls = []

    def index(body: str) -> tuple[int, str]:
        calls.append(body)
        if len(calls) == 1:
            return 503, "busy"
        actions = [json.loads(line) for line in body.splitlines() if '"_id"' in line]
        status = {"bad": 400, "gone": 404}
        return 200, json.dumps({"items": [{op: {"status": status.get(a[op]["_id"], 201), "error": "no"}} for a in actions for op in a]})

    refused = transport.send_requests(requests, index, pause_seconds=0.01)
    assert [tuple(r) for r in refused.collect()] == [("bad", 400, '"no"')]


def test_a_refused_repair_keeps_the_old_document(spark, sf0001):
    stored, index = tables.read_stored_txns(spark, sf0001), tables.read_index_docs(spark, sf0001)
    compared = reconcile.compare_index(stored, index).persist()
    wrong = compared.where("status is not null").select("id")
    left = reconcile.repaired_index(compared, wrong)
    same(left, index.select(left.columns))
