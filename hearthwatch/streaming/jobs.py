"""Streaming jobs over reading and alert files arriving in a landing location.

Sources are file streams of all-text rows, cleaned with the same rules as the
batch jobs. Stateless jobs append to a file sink, which Spark commits exactly
once per micro-batch. Running aggregates live in Spark's state store, and every
batch replaces a stored table with their current rows, so late data of any age
is counted in its own hour. The checkpoint location records progress: a stopped
job restarted on the same checkpoint resumes where it left off, neither losing
nor doubling rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthwatch.functions import hour_bucket
from hearthwatch.plans import alerts as al
from hearthwatch.plans import warehouse as wh
from hearthwatch.plans.cleaning import clean
from hearthwatch.plans.tables import Sources
from hearthwatch.plans.warehouse_jobs import default_store
from hearthwatch.session import use_utc
from hearthwatch.sources import TableStore
from hearthwatch.sources.raw import holds_array, listed_files, source_format, text_schema
from hearthwatch.streaming.sinks import DISK_STATE, keep_current, start


def landing_glob(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """A stream path matching ``<name>.<fmt>`` in a folder, whether a file or a folder of files."""
    return f"{source_dir.rstrip('/')}/{{{name}.{fmt}}}"


def read_stream(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
    arrays: bool = False,
) -> DataFrame:
    """A cleaned stream of one source's rows arriving as files under ``path``.

    JSON files hold one record per line, or one array of records each with ``arrays``.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    reader = spark.readStream.schema(text_schema(name)).format(fmt)
    if fmt == "json":
        reader = reader.options(multiLine=arrays, mode="FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean(reader.load(path), name)


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def store(self, spark: SparkSession) -> TableStore:
        return TableStore(spark, f"{self.root}/store")


# Stateless appends -----------------------------------------------------------

def telemetry_to_core(readings: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append every cleaned reading to the core readings files exactly once."""
    writer = (
        readings.writeStream.format("parquet")
        .option("checkpointLocation", run.checkpoint)
        .option("path", run.output)
        .outputMode("append")
    )
    return start(writer, available_now)


def dedupe_readings(readings: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Emit the first row of each reading id; later copies are dropped however late.

    Seen ids are kept in the checkpointed state store for the life of the
    stream; no watermark bounds them, since a copy may come at any time.
    """
    writer = (
        readings.dropDuplicates(["reading_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", run.checkpoint)
        .option("path", run.output)
        .outputMode("append")
    )
    return start(writer, available_now)


def read_output(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Committed rows of a file-sink job (only files recorded in its sink log)."""
    return spark.read.parquet(run.output)


# Running aggregates ------------------------------------------------------------

def hourly_fact(
    readings: DataFrame, devices: DataFrame, rooms: DataFrame, run: StreamRun, available_now: bool = True
) -> StreamingQuery:
    """Keep the table ``hourly_fact`` current from streamed readings and static devices and rooms."""
    partials = wh.reading_partials(readings, hour_bucket(F.col("timestamp")), "event_hour")
    pairs = wh.device_room_pairs(devices, rooms)
    store = run.store(readings.sparkSession)
    return keep_current(
        partials, store, "hourly_fact", run.checkpoint, lambda rows: wh.hourly_fact_from_partials(rows, pairs), available_now
    )


def device_last_seen(readings: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep the table ``device_last_seen`` current: per device, readings seen and the latest reading time."""
    seen = readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_seen"))
    return keep_current(seen, run.store(readings.sparkSession), "device_last_seen", run.checkpoint, available_now=available_now)


def alert_summary(alerts: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep the table ``alert_summary`` current: per security level, alerts and unresolved alerts seen."""
    store = run.store(alerts.sparkSession)
    return keep_current(al.alert_summary(alerts), store, "alert_summary", run.checkpoint, available_now=available_now)


def open_alerts(alerts: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep the table ``open_alerts`` current: per device with open alerts, how many, the oldest, and the most severe level."""
    store = run.store(alerts.sparkSession)
    return keep_current(al.open_alert_backlog(alerts), store, "open_alerts", run.checkpoint, available_now=available_now)


# Jobs over a source folder ------------------------------------------------------
# Each job streams the folder's file for its source and keeps its checkpoint
# and output in the shared folder, one location per source folder, so running
# it again resumes the same stream: files already read are not read again. A
# file replaced under its old name starts the stream anew in a location of its own.

READINGS = "telemetry_readings"
ALERTS = "device_alert_logs"


def _note_files(store: TableStore, run: str, path: str) -> bool:
    """Record the files that a run has found; return whether one recorded earlier was replaced since."""
    files = listed_files(store.spark, path)
    if store.has(f"files-{run}"):
        known = store.read(f"files-{run}")
        files = files.union(known).distinct()
        if not files.groupBy("path").count().where("count > 1").isEmpty():
            return True
    store.write({f"files-{run}": files})
    return False


@dataclass
class FolderStream:
    """One job's stream over a source folder's files, and the run that holds its progress and output."""

    spark: SparkSession
    source_dir: str
    job: str
    source: str

    def __post_init__(self) -> None:
        self.format = source_format(self.spark, self.source_dir, self.source)
        self.path = landing_glob(self.source_dir, self.source, self.format)
        self.runs = default_store(self.spark, self.source_dir, f"stream-{self.job}")
        name = self.runs.read("run").first()[0] if self.runs.has("run") else None
        if name is None or _note_files(self.runs, name, self.path):
            name = uuid.uuid4().hex
            self.runs.write({"run": self.spark.createDataFrame([(name,)], "name string")})
            _note_files(self.runs, name, self.path)
        self.name = name
        self.run = StreamRun(f"{self.runs.root}/run-{name}")

    def rows(self) -> DataFrame:
        """The source as a stream; its JSON files are all laid out like the first."""
        arrays = self.format == "json" and holds_array(self.spark, listed_files(self.spark, self.path).first().path)
        return read_stream(self.spark, self.path, self.source, self.format, arrays=arrays)

    def finish(self, query: StreamingQuery) -> None:
        """Wait for the query, then record files that arrived while it ran."""
        query.awaitTermination()
        _note_files(self.runs, self.name, self.path)


def stream_telemetry_to_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream readings into the core readings files; return what is stored."""
    stream = FolderStream(spark, source_dir, "telemetry_to_core", READINGS)
    stream.finish(telemetry_to_core(stream.rows(), stream.run))
    return read_output(spark, stream.run)


def stream_dedupe_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream readings, passing each reading id once; return the emitted rows."""
    stream = FolderStream(spark, source_dir, "dedupe_readings", READINGS)
    stream.finish(dedupe_readings(stream.rows(), stream.run))
    return read_output(spark, stream.run)


def _table(
    spark: SparkSession, source_dir: str, source: str, name: str, job: Callable[[DataFrame, StreamRun], StreamingQuery]
) -> DataFrame:
    """Run a job over a folder's source and return the table that it keeps."""
    stream = FolderStream(spark, source_dir, name, source)
    stream.finish(job(stream.rows(), stream.run))
    return stream.run.store(spark).read(name)


def stream_fact_telemetry_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the hourly fact from streamed readings and static devices and rooms."""
    s = Sources(spark, source_dir)
    return _table(spark, source_dir, READINGS, "hourly_fact", lambda rows, run: hourly_fact(rows, s.devices, s.rooms, run))


def stream_device_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep per-device reading counts and latest reading time from streamed readings."""
    return _table(spark, source_dir, READINGS, "device_last_seen", device_last_seen)


def stream_alert_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the per-level alert summary from streamed alert logs."""
    return _table(spark, source_dir, ALERTS, "alert_summary", alert_summary)


def stream_open_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the per-device open-alert backlog from streamed alert logs."""
    return _table(spark, source_dir, ALERTS, "open_alerts", open_alerts)
