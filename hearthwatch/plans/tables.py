"""Access to raw, staged and cleaned tables of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.plans.cleaning import clean
from hearthwatch.session import use_utc
from hearthwatch.sources import read_source, stage


class Sources:
    """Lazy frames over the sources in ``source_dir``.

    ``raw`` is as delivered, ``staged`` is all text with NA tokens applied to
    delimited sources, ``clean`` is typed. Every frame is a fresh plan over
    the files, so Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        use_utc(spark)
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def staged(self, name: str) -> DataFrame:
        return stage(self.raw(name), name)

    def clean(self, name: str) -> DataFrame:
        return clean(self.staged(name), name)

    # Short names for the cleaned tables.
    @property
    def customers(self) -> DataFrame:
        return self.clean("customers")

    @property
    def properties(self) -> DataFrame:
        return self.clean("home_properties")

    @property
    def rooms(self) -> DataFrame:
        return self.clean("rooms")

    @property
    def devices(self) -> DataFrame:
        return self.clean("devices")

    @property
    def firmware(self) -> DataFrame:
        return self.clean("firmware_releases")

    @property
    def tariffs(self) -> DataFrame:
        return self.clean("utility_tariffs")

    @property
    def invoices(self) -> DataFrame:
        return self.clean("invoices")

    @property
    def readings(self) -> DataFrame:
        return self.clean("telemetry_readings")

    @property
    def alerts(self) -> DataFrame:
        return self.clean("device_alert_logs")
