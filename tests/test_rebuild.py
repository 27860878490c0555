"""The batch rebuild of all stores, and the command line."""

from __future__ import annotations

import os

from kassa import __main__ as cli
from kassa.plans import jobs, rebuild
from kassa.sources import tables
from tests import compare


def test_rebuilt_stores_equal_the_batch_jobs(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "rebuilt")
    paths = rebuild.rebuild_stores(spark, tables.read_messages(spark, sf0001),
                                   tables.read_stored_txns(spark, sf0001),
                                   tables.read_index_docs(spark, sf0001), out)
    expected = {
        "transactions": jobs.upsert_transactions_job(spark, sf0001),
        "sales_per_category": jobs.sales_per_category_job(spark, sf0001),
        "sales_per_day": jobs.sales_per_day_job(spark, sf0001),
        "sales_per_month": jobs.sales_per_month_job(spark, sf0001),
        "index": jobs.upsert_index_documents_job(spark, sf0001),
    }
    for name, want in expected.items():
        got = spark.read.parquet(paths[name])
        compare.assert_same(compare.spark_rows(got, want.columns),
                            compare.spark_rows(want, want.columns))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == jobs.decode_rejects_job(spark, sf0001).count()
    summary = {r["store"]: r["rows"] for r in rebuild.store_summary(spark, paths).collect()}
    assert summary["transactions"] == expected["transactions"].count()


def test_command_line_writes_a_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "line_totals")
    cli.main(["run", "line_totals", sf0001, "--out", out])
    want = jobs.line_totals_job(spark, sf0001)
    compare.assert_same(compare.spark_rows(spark.read.parquet(out), want.columns),
                        compare.spark_rows(want, want.columns))
    assert "sales_per_day" in cli.job_names()
