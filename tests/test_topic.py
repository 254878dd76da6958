"""Topic streaming jobs: equal to the batch answer, and restarts count nothing twice."""

from __future__ import annotations

from casetide.plans import runs, topic
from casetide.plans.runs import read_facts, topic_stream
from casetide.sources import store
from casetide.streaming import jobs as S
from table_rows import rows_of


def test_topic_stream_equals_batch_facts(spark, sf0001):
    assert rows_of(runs.ingest_topic_stream(spark, sf0001)) == rows_of(topic.topic_facts(spark, sf0001))


def test_hourly_counts_survive_a_restart(spark, sf0001, scratch):
    def run():
        q = S.stream_hourly_message_counts(spark, topic_stream(spark, sf0001), f"{scratch}/landed",
                                           f"{scratch}/counts", f"{scratch}/ckpt", available_now=True)
        q.awaitTermination()

    run()
    first = rows_of(store.read_or_empty(spark, f"{scratch}/counts", S.HOURLY_DDL))
    run()
    assert rows_of(store.read_or_empty(spark, f"{scratch}/counts", S.HOURLY_DDL)) == first


def test_replayed_topic_batch_is_harmless(spark, sf0001, scratch):
    batch = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    S.upsert_topic_batch(spark, batch, f"{scratch}/facts", f"{scratch}/rejects")
    once = rows_of(read_facts(spark, f"{scratch}/facts", S.TOPIC_FACTS_DDL))
    S.upsert_topic_batch(spark, batch, f"{scratch}/facts", f"{scratch}/rejects")
    assert rows_of(read_facts(spark, f"{scratch}/facts", S.TOPIC_FACTS_DDL)) == once
    rejects = store.read_or_empty(spark, f"{scratch}/rejects", S.TOPIC_REJECTS_DDL)
    assert rejects.count() == rejects.select("topic", "partition", "offset").distinct().count()


def test_landing_keeps_each_message_once(spark, sf0001, scratch):
    def run():
        q = S.land_topic_messages(spark, topic_stream(spark, sf0001), f"{scratch}/landed", f"{scratch}/ckpt",
                                  available_now=True)
        q.awaitTermination()

    run()
    run()
    S.land_messages(spark, spark.read.parquet(f"{sf0001}/topic_messages.parquet"), f"{scratch}/landed")
    landed = store.read_or_empty(spark, f"{scratch}/landed", S.LANDED_DDL)
    source = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    assert landed.count() == source.select("topic", "partition", "offset").distinct().count()
    assert landed.select("topic", "partition", "offset").distinct().count() == landed.count()
