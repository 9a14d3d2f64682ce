"""Reading the nine raw sources and landing them as all-text staging frames.

A source is found in a folder by name, as ``<name>.parquet``, ``<name>.csv``
or ``<name>.json`` (a file or a folder of part files). CSV files have a header
each; a JSON file holds one array of records or one record per line. Files of a
source may differ in their columns and in the order of these: they are put
together by column name. Whatever the format, staging turns every column into text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of each source in delivery order.
SOURCE_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": (
        "customer_id", "first_name", "last_name", "email", "billing_tier", "signup_date",
        "account_status",
    ),
    "home_properties": (
        "property_id", "customer_id", "property_name", "property_type", "street_address",
        "city", "postal_code",
    ),
    "rooms": ("room_id", "property_id", "room_name", "floor_number", "square_footage", "hvac_zone_id"),
    "devices": (
        "device_id", "room_id", "firmware_id", "device_model", "mac_address", "serial_number",
        "hardware_status",
    ),
    "firmware_releases": (
        "firmware_id", "version_string", "release_date", "min_hardware_req", "is_critical_patch",
    ),
    "utility_tariffs": ("tariff_id", "postal_code", "rate_per_kwh", "is_peak_pricing", "effective_from"),
    "invoices": (
        "invoice_id", "customer_id", "billing_period_start", "billing_period_end", "amount_due",
        "payment_status",
    ),
    "telemetry_readings": (
        "reading_id", "device_id", "timestamp", "metric_type", "metric_value", "unit_of_measure",
    ),
    "device_alert_logs": (
        "alert_id", "device_id", "timestamp", "error_code", "security_level", "resolved_at",
    ),
}

# Delimited exports (customer and asset registers) and event feeds.
DELIMITED_SOURCES = (
    "customers", "home_properties", "rooms", "devices", "firmware_releases", "utility_tariffs",
    "invoices",
)
EVENT_SOURCES = ("telemetry_readings", "device_alert_logs")
SOURCES = DELIMITED_SOURCES + EVENT_SOURCES

# Values that mean "missing" in the delimited exports, compared exactly
# (case-sensitive, untrimmed): the empty string and the usual NA spellings.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

FORMATS = ("parquet", "csv", "json")

# Files whose first bytes are looked at together.
LOOKUPS = 16


def text_schema(name: str) -> T.StructType:
    """All-text schema of a source."""
    return T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS[name]])


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``modificationTime`` and ``length`` of every file at a path; no rows if there is nothing."""
    try:
        return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, modificationTime timestamp, length long")


def _alike(spark: SparkSession, path: str, look: Callable[[str], object]) -> dict[object, list[str]]:
    """The files at ``path`` by what ``look`` finds at their start."""
    files = sorted(r.path for r in listed_files(spark, path).where("length > 0").select("path").collect())
    with ThreadPoolExecutor(LOOKUPS) as pool:
        found = list(pool.map(look, files))
    groups = defaultdict(list)
    for key, file in zip(found, files):
        groups[key].append(file)
    return groups


def holds_array(spark: SparkSession, file: str) -> bool:
    """Whether a JSON file is one array of records, and not one record per line."""
    # Only what stands before the first record is read, however long the first line is.
    before = spark.read.text(file, lineSep="{").head(1)
    return bool(before) and "[" in before[0].value


def _read_csv(spark: SparkSession, path: str, line_breaks: bool) -> DataFrame | None:
    reader = spark.read.options(
        header=True, inferSchema=False, multiLine=line_breaks, escape='"', encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST",
    )
    by_header = _alike(spark, path, lambda file: tuple(reader.csv(file).columns))
    parts = [
        reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(files)
        for header, files in by_header.items() if header
    ]
    return _together(parts)


def _read_json(spark: SparkSession, path: str) -> DataFrame | None:
    reader = spark.read.options(primitivesAsString=True, mode="FAILFAST", encoding="UTF-8")
    by_layout = _alike(spark, path, lambda file: holds_array(spark, file))
    found = _together([reader.json(files, multiLine=array) for array, files in by_layout.items()])
    if found is None:
        return None
    nested = {f.name for f in found.schema.fields if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))}
    return found.select(*[F.to_json(_quote(c)).alias(c) if c in nested else F.col(_quote(c)) for c in found.columns])


def _together(parts: list[DataFrame]) -> DataFrame | None:
    """All rows, matched by column name; a column that a part lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None


def source_format(spark: SparkSession, source_dir: str, name: str) -> str:
    """The first format in which a folder holds a source. Raises ``FileNotFoundError`` when there is none."""
    for fmt in FORMATS:
        if not listed_files(spark, f"{source_dir.rstrip('/')}/{name}.{fmt}").isEmpty():
            return fmt
    raise FileNotFoundError(f"source {name} not found in {source_dir}")


def read_source(
    spark: SparkSession, source_dir: str, name: str, fmt: str | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read one raw source as delivered: all columns that its files have, then known ones they lack as nulls.

    Tries Parquet, CSV, then JSON unless ``fmt`` is given. Raises
    ``FileNotFoundError`` when the source is absent in every format. With
    ``line_breaks`` a CSV value may hold line breaks, and each file is read by
    one task; without, large files are split. JSON values that are objects or
    lists stay JSON text. To find all columns, JSON is read once more.
    """
    for f in (fmt,) if fmt else FORMATS:
        path = f"{source_dir.rstrip('/')}/{name}.{f}"
        try:
            if f == "parquet":
                df = spark.read.parquet(path)
            else:
                df = _read_csv(spark, path, line_breaks) if f == "csv" else _read_json(spark, path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        if df is None:
            continue
        types, known = dict(df.dtypes), SOURCE_COLUMNS.get(name, ())
        # JSON records have no order of columns, so the known ones come first.
        columns = sorted(df.columns, key=lambda c: known.index(c) if c in known else len(known)) if f == "json" else df.columns
        wanted = columns + [c for c in known if c not in types]
        if wanted == df.columns and all(t == "string" for t in types.values()):
            return df
        return df.selectExpr(
            *[
                (_quote(c) if types.get(c) == "string" else f"CAST({_quote(c)} AS STRING) AS {_quote(c)}")
                if c in types
                else f"CAST(NULL AS STRING) AS {_quote(c)}"
                for c in wanted
            ]
        )
    raise FileNotFoundError(f"source {name} not found in {source_dir}")


def _quote(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stage(df: DataFrame, name: str) -> DataFrame:
    """All-text staging frame of a raw source.

    Delimited sources get the NA tokens turned into NULL; event feeds keep
    every value as it is. Padding, case and Unicode are never changed. Each
    column is one SQL expression, so a wide table is staged in one projection.
    """
    tokens = ", ".join(_sql_text(t) for t in NULL_TOKENS)
    exprs = []
    for c in df.columns:
        text = f"CAST({_quote(c)} AS STRING)"
        if name in DELIMITED_SOURCES:
            text = f"CASE WHEN {text} IN ({tokens}) THEN NULL ELSE {text} END"
        exprs.append(f"{text} AS {_quote(c)}")
    return df.selectExpr(*exprs)


def staged_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read and stage one source."""
    return stage(read_source(spark, source_dir, name), name)
