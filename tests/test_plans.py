"""Physical plan shape: pruning, pushdown and partial aggregation before shuffles."""

from __future__ import annotations

from pyspark.sql import functions as F

from casetide.operators import facts as FX
from casetide.plans import feed, stored
from casetide.plans import ingest as I


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_reduce_before_the_shuffle(spark, sf0001):
    plan = _plan(feed.facts(spark, sf0001))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")  # partial sits below the exchange
    assert "PushedFilters: [IsNotNull(line_no), IsNotNull(line), Not(EqualTo(line_no,0))" in plan


def test_accept_filter_runs_after_one_parse(spark, sf0001):
    plan = _plan(feed.unify_reports(spark, sf0001))
    generate_at = plan.index("Generate inline")
    assert plan.index("Filter isnull(reason") < generate_at
    assert plan.count("regexp_extract_all") == 1


def test_day_snapshot_prunes_partitions(spark, sf0001, scratch):
    feed.facts(spark, sf0001).withColumn("path", F.lit(None).cast("string")).write.partitionBy(
        "report_date").parquet(f"{scratch}/facts")
    table = spark.read.schema(I.FACTS_TABLE_DDL).parquet(f"{scratch}/facts")
    plan = _plan(FX.day_documents(table, "2025-03-12"))
    assert "PartitionFilters: [isnotnull(report_date" in plan and "(report_date" in plan
    assert "seq" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stored_day_view_pushes_the_day(spark, sf0001):
    plan = _plan(stored.stored_day_view(spark, sf0001))
    assert "PushedFilters: [IsNotNull(qualifier), EqualTo(qualifier,2025-06-01)]" in plan
