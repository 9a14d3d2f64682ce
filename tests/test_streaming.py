"""Streaming jobs over files arriving in a landing folder, stopped and restarted."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from hearthwatch.plans import alerts as al

from hearthwatch.plans import warehouse as wh
from hearthwatch.plans.tables import Sources
from hearthwatch.streaming import jobs as st


def land_in_parts(spark, sources: Sources, name: str, landing: str, parts: int) -> list[str]:
    """Write a source into ``parts`` files, one folder per arrival, in table order."""
    raw = sources.raw(name).withColumn("_pos", F.monotonically_increasing_id())
    cuts = raw.approxQuantile("_pos", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    bounds = [None, *cuts, None]
    folders = []
    for i in range(parts):
        part = raw
        if bounds[i] is not None:
            part = part.where(F.col("_pos") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_pos") < bounds[i + 1])
        folder = f"{landing}/arrival-{i:03d}"
        part.drop("_pos").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_core_append_is_exactly_once_across_restarts(spark, sf_small, scratch_dir):
    s = Sources(spark, sf_small)
    landing = f"{scratch_dir}/landing"
    run = st.StreamRun(f"{scratch_dir}/run")
    land_in_parts(spark, s, "telemetry_readings", landing, 3)
    # First run reads one file per batch, is stopped early, then restarted on the same checkpoint.
    q = st.telemetry_to_core(st.read_stream(spark, f"{landing}/*", "telemetry_readings", max_files_per_trigger=1), run, available_now=False)
    q.processAllAvailable()
    q.stop()
    st.telemetry_to_core(st.read_stream(spark, f"{landing}/*", "telemetry_readings"), run).awaitTermination()
    st.telemetry_to_core(st.read_stream(spark, f"{landing}/*", "telemetry_readings"), run).awaitTermination()
    assert rows(st.read_output(spark, run)) == rows(s.readings)


def test_hourly_fact_counts_late_rows_and_survives_restart(spark, sf_small, scratch_dir):
    s = Sources(spark, sf_small)
    landing = f"{scratch_dir}/landing"
    folders = land_in_parts(spark, s, "telemetry_readings", landing, 4)
    run = st.StreamRun(f"{scratch_dir}/run")
    stream_path = f"{landing}/*"
    for _ in range(2):
        stream = st.read_stream(spark, stream_path, "telemetry_readings", max_files_per_trigger=1)
        st.hourly_fact(stream, s.devices, s.rooms, run).awaitTermination()
    assert len(folders) == 4
    expected = wh.fact_telemetry_hourly(s.readings, s.devices, s.rooms)
    assert rows(run.store(spark).read("hourly_fact")) == rows(expected)


def test_running_alert_tables_match_batch(spark, sf_small, scratch_dir):
    s = Sources(spark, sf_small)
    landing = f"{scratch_dir}/landing"
    land_in_parts(spark, s, "device_alert_logs", landing, 3)
    for keep, batch in ((st.alert_summary, al.alert_summary), (st.open_alerts, al.open_alert_backlog)):
        run = st.StreamRun(f"{scratch_dir}/run-{keep.__name__}")
        keep(st.read_stream(spark, f"{landing}/*", "device_alert_logs", max_files_per_trigger=1), run).awaitTermination()
        assert rows(run.store(spark).read(keep.__name__)) == rows(batch(s.alerts))


def test_dedupe_keeps_one_row_per_reading_id(spark, sf_small, scratch_dir):
    s = Sources(spark, sf_small)
    landing = f"{scratch_dir}/landing"
    land_in_parts(spark, s, "telemetry_readings", landing, 3)
    # Land the whole table again: every id is now re-sent later.
    land_in_parts(spark, s, "telemetry_readings", f"{landing}-again", 1)
    run = st.StreamRun(f"{scratch_dir}/run")
    st.dedupe_readings(st.read_stream(spark, f"{landing}*/*", "telemetry_readings", max_files_per_trigger=1), run).awaitTermination()
    out = st.read_output(spark, run)
    assert out.count() == s.readings.select("reading_id").distinct().count()
    assert out.select("reading_id").distinct().count() == out.count()
    assert out.subtract(s.readings).count() == 0


def test_device_last_seen_stream(spark, sf_small, scratch_dir):
    s = Sources(spark, sf_small)
    landing = f"{scratch_dir}/landing"
    land_in_parts(spark, s, "telemetry_readings", landing, 2)
    run = st.StreamRun(f"{scratch_dir}/run")
    st.device_last_seen(st.read_stream(spark, f"{landing}/*", "telemetry_readings", max_files_per_trigger=1), run).awaitTermination()
    expected = s.readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_seen"))
    assert rows(run.store(spark).read("device_last_seen")) == rows(expected)


def test_streams_read_json_arrays_and_json_lines(spark, scratch_dir):
    records = [f'{{"alert_id": "A{i}", "device_id": "D", "timestamp": "2026-07-01T00:00:0{i}Z"}}' for i in range(3)]
    for name, text in (("lines", "\n".join(records)), ("array", "[" + "\n,".join(records) + "]")):
        Path(f"{scratch_dir}/{name}").mkdir()
        Path(f"{scratch_dir}/{name}/device_alert_logs.json").write_text(text)
        assert [r.open_alerts for r in st.stream_open_alerts(spark, f"{scratch_dir}/{name}").collect()] == [3]


def test_a_replaced_source_file_is_read_anew_and_an_unchanged_one_only_once(spark, sf_small, scratch_dir):
    s = Sources(spark, sf_small)
    folder = f"{scratch_dir}/source"
    land_in_parts(spark, s, "device_alert_logs", f"{folder}/parts", 2)
    first, second = (next(Path(f"{folder}/parts/arrival-00{i}").glob("*.parquet")) for i in range(2))
    source = Path(f"{folder}/device_alert_logs.parquet")
    source.mkdir()

    def alerts():
        return sum(r.alert_count for r in st.stream_alert_summary(spark, folder).collect())

    one, two = (spark.read.parquet(str(f)).count() for f in (first, second))
    shutil.copy(first, source / "a.parquet")
    assert (alerts(), alerts()) == (one, one)
    shutil.copy(first, source / "b.parquet")
    assert alerts() == 2 * one
    shutil.copy(second, source / "a.parquet")
    assert alerts() == one + two
    assert alerts() == one + two


def test_a_replaced_readings_file_replaces_the_streamed_rows(spark, sf_small, scratch_dir):
    readings = Sources(spark, sf_small).raw("telemetry_readings")
    for part in (readings.limit(50), readings.limit(20)):
        part.coalesce(1).write.parquet(f"{scratch_dir}/{part.count()}")
    for size in (50, 20):
        written = next(Path(f"{scratch_dir}/{size}").glob("*.parquet"))
        shutil.copy(written, f"{scratch_dir}/telemetry_readings.parquet")
        assert st.stream_telemetry_to_core(spark, scratch_dir).count() == size
