"""A small warehouse made up for the tests, with orphans, gaps and multi-reading hours.

All readings fall on Sunday 2024-03-03 UTC. Every value is text, as the raw
sources deliver it.
"""

from __future__ import annotations

import csv
import json
from pathlib import Path

from pyspark.sql import SparkSession, types as T

from hearthwatch.sources import SOURCE_COLUMNS


def _blank(name: str, **values) -> tuple:
    return tuple(values.get(c) for c in SOURCE_COLUMNS[name])


def fixture_rows() -> dict[str, list[tuple]]:
    r = {}
    r["customers"] = [
        _blank("customers", customer_id="c1", first_name="mARY ANN", last_name="O'NEIL", email=" Kim@Example.ORG ",
               billing_tier="Basic", signup_date="03/04/2021 07:00", account_status="Active"),
        _blank("customers", customer_id="c2", first_name="bob", last_name="smith", email=None,
               billing_tier="NA", signup_date="2021-04-03", account_status="Suspended"),
    ]
    r["home_properties"] = [
        _blank("home_properties", property_id="p1", customer_id="c1", property_name=" Home ", city="Leeds", postal_code="AA1 1AA"),
        _blank("home_properties", property_id="p2", customer_id="c1", property_name="Flat", city="Leeds", postal_code=" aa1 1aa "),
        _blank("home_properties", property_id="p3", customer_id="c9", property_name="Barn", city=None, postal_code="BB2 2BB"),
    ]
    r["rooms"] = [
        _blank("rooms", room_id="r1", property_id="p1", room_name="Kitchen", floor_number="0", square_footage="100"),
        _blank("rooms", room_id="r2", property_id="p2", room_name="Lounge", floor_number=" -1", square_footage="200"),
        _blank("rooms", room_id="r3", property_id="p9", room_name="Attic", floor_number="2", square_footage="50"),
    ]
    r["firmware_releases"] = [
        _blank("firmware_releases", firmware_id="f1", version_string="v1", release_date="08/11/2024",
               min_hardware_req="Rev-A", is_critical_patch="TRUE"),
    ]
    r["devices"] = [
        _blank("devices", device_id="d1", room_id="r1", firmware_id="f1", device_model="Hub", mac_address="02:ab", serial_number=" sn1 ", hardware_status="Active"),
        _blank("devices", device_id="d2", room_id="r2", firmware_id="f9", device_model="Plug", mac_address="02-cd", serial_number="sn2", hardware_status="Offline"),
        _blank("devices", device_id="d3", room_id="r9", firmware_id="f1", device_model="Plug", mac_address=None, serial_number="sn3", hardware_status="Active"),
        _blank("devices", device_id="d4", room_id="r3", firmware_id="f1", device_model="Therm", mac_address="02:ef", serial_number="sn4", hardware_status="Active"),
    ]
    r["utility_tariffs"] = [
        _blank("utility_tariffs", tariff_id="t1", postal_code="aa1 1aa", rate_per_kwh="0.5", is_peak_pricing="false", effective_from="2024-01-01 00:00:00"),
        _blank("utility_tariffs", tariff_id="t2", postal_code="AA1 1AA", rate_per_kwh="1.0", is_peak_pricing="1", effective_from="2024-03-03 04:00:00"),
    ]
    r["invoices"] = [
        _blank("invoices", invoice_id="i1", customer_id="c1", billing_period_start="2024-03-01", billing_period_end="31/03/2024", amount_due=" 120.50", payment_status="Paid"),
        _blank("invoices", invoice_id="i2", customer_id="c1", billing_period_start="2024-03-01", billing_period_end="03/31/2024", amount_due="£45.00", payment_status="Overdue"),
    ]
    readings = [
        ("d1", "00:10", "Power_Usage", "2"),
        ("d1", "00:20", "Motion_Detected", "1"),
        ("d1", "00:40", "Motion_Detected", "1"),
        ("d1", "01:05", "Temperature", "10"),
        ("d1", "01:15", " Temperature ", "20"),
        ("d2", "01:30", "Temperature", "30"),
        ("d3", "02:00", "Power_Usage", "99"),
        ("d9", "02:00", "Power_Usage", "99"),
        ("d2", "04:00", "Power_Usage", "10"),
        ("d4", "04:30", "Temperature", "28.5"),
        ("d1", "05:00", "Temperature", "oops"),
    ]
    r["telemetry_readings"] = [
        (f"x{i}", dev, f"2024-03-03T{hm}:00Z", metric, value, "unit")
        for i, (dev, hm, metric, value) in enumerate(readings)
    ]
    r["device_alert_logs"] = [
        ("a1", "d1", "2024-03-03T00:00:00Z", "ERR_X", "Critical", "2024-03-03T01:00:00Z"),
        ("a2", "d1", "2024-03-03T00:20:00Z", "ERR_X", "Critical", None),
        ("a3", "d2", "2024-03-03T02:00:00Z", "ERR_Y", "Info", ""),
        ("a4", "d2", "2024-03-03T03:00:00Z", "ERR_Y", "Info", "None"),
    ]
    return r


def write_parquet(spark: SparkSession, folder: str, skip: tuple[str, ...] = ()) -> None:
    for name, rows in fixture_rows().items():
        if name in skip:
            continue
        schema = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS[name]])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def write_text_files(folder: str) -> None:
    """The delimited sources as CRLF CSV files and the feeds as JSON arrays."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in fixture_rows().items():
        cols = SOURCE_COLUMNS[name]
        if name in ("telemetry_readings", "device_alert_logs"):
            records = [dict(zip(cols, row)) for row in rows]
            Path(f"{folder}/{name}.json").write_text(json.dumps(records, indent=1), encoding="utf-8")
        else:
            with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as fh:
                w = csv.writer(fh, lineterminator="\r\n")
                w.writerow(cols)
                for row in rows:
                    w.writerow(["" if v is None else v for v in row])
