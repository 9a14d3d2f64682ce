"""The table store: tables are published together or not at all."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from hearthwatch.sources import TableStore


def test_publish_replaces_and_failure_keeps_previous(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.write({"core.a": spark.range(3), "core.b": spark.range(5)})
    assert (store.read("core.a").count(), store.read("core.b").count()) == (3, 5)
    store.write({"core.a": spark.range(7), "core.b": spark.range(1)})
    assert (store.read("core.a").count(), store.read("core.b").count()) == (7, 1)
    failing = spark.range(4).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write({"core.a": spark.range(100), "core.b": failing})
    assert (store.read("core.a").count(), store.read("core.b").count()) == (7, 1)


def test_a_dated_table_has_few_files_for_each_date(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    rows = spark.range(0, 3000, numPartitions=30).select("id", F.date_add(F.lit("2026-07-01"), (F.col("id") % 5).cast("int")).alias("day"))
    store.write({"dated": rows}, {"dated": "day"})
    placed = store.read("dated").select("day", F.input_file_name().alias("file"))
    files = placed.groupBy("day").agg(F.countDistinct("file").alias("files"), F.count("*").alias("n"))
    assert [(r.files, r.n) for r in files.collect()] == [(1, 600)] * 5


def test_jobs_may_publish_at_the_same_time(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda n: store.write({f"t{n}": spark.range(n)}), range(16)))
    assert [store.read(f"t{n}").count() for n in range(16)] == list(range(16))
    assert store.names() == sorted(f"t{n}" for n in range(16)) and store.superseded().isEmpty()
