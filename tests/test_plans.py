"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from kassa.operators import latest
from kassa.plans import jobs
from kassa.sources import tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_totals_combine_map_side_and_scan_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.sales_per_day_job(spark, sf001))
    assert "partial_sum" in plan
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_latest_version_combines_map_side(spark, sf001):
    assert "partial_max_by" in plan_of(jobs.latest_transactions_job(spark, sf001))


def test_key_is_read_only_when_needed(spark, sf001):
    assert "key:binary" not in plan_of(jobs.sales_per_category_job(spark, sf001))
    assert "key:binary" in plan_of(jobs.key_id_mismatches_job(spark, sf001))


@pytest.mark.parametrize("name", ["running_sales_by_category", "running_sales_as_written",
                                  "top_customers_per_month", "reconcile_index_with_table", "totals_consistency_check"])
def test_no_pairwise_joins(spark, sf001, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_upsert_reads_the_topic_once(spark, sf001):
    plan = plan_of(latest.upsert_transactions(tables.read_stored_txns(spark, sf001), jobs.decoded(spark, sf001)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("ReadSchema: struct<value:binary") == 1


def test_running_totals_shuffle_by_range_and_key(spark, sf001):
    plan = plan_of(jobs.running_sales_by_category_job(spark, sf001))
    assert "hashpartitioning(_range" in plan
