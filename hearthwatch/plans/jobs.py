"""Every report as a job over one source folder: ``job(spark, source_dir) -> DataFrame``.

The frames are lazy; the caller decides whether to collect, show or write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.plans import alerts as al
from hearthwatch.plans import billing as bi
from hearthwatch.plans import estimates as es
from hearthwatch.plans import quality as qa
from hearthwatch.plans import reports as rp
from hearthwatch.plans import warehouse as wh
from hearthwatch.plans.tables import Sources
from hearthwatch.sources import SOURCES


def _fact(s: Sources) -> DataFrame:
    return wh.fact_telemetry_hourly(s.readings, s.devices, s.rooms)


def _locations(s: Sources) -> DataFrame:
    return wh.dim_locations(s.rooms, s.properties)


def _pairs(s: Sources) -> DataFrame:
    return rp.matched_pairs(_fact(s), _locations(s))


# Cleaning -------------------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).customers


def clean_home_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).properties


def clean_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).rooms


def clean_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).devices


def clean_firmware_releases(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).firmware


def clean_utility_tariffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).tariffs


def clean_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).invoices


def clean_telemetry_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).readings


def clean_device_alert_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).alerts


def dedupe_telemetry_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.dedupe_telemetry_readings(Sources(spark, source_dir).readings)


# Star schema ----------------------------------------------------------------

def dim_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _locations(Sources(spark, source_dir))


def dim_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return wh.dim_devices(s.devices, s.firmware)


def located_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return wh.located_readings(s.readings, s.devices, s.rooms)


def fact_telemetry_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(Sources(spark, source_dir))


def fact_telemetry_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return wh.fact_telemetry_daily(s.readings, s.devices, s.rooms)


def warehouse_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return wh.warehouse_counts(_locations(s), wh.dim_devices(s.devices, s.firmware), _fact(s))


def property_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return wh.property_devices(s.properties, s.rooms, s.devices)


# Inventory and trends -------------------------------------------------------

def asset_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.asset_inventory(
        s.raw("customers"), s.raw("home_properties"), s.raw("devices"), s.raw("telemetry_readings")
    )


def top_postcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.top_postcodes(s.properties, s.rooms, s.devices)


def hourly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.hourly_trend(_fact(Sources(spark, source_dir)))


def hourly_trend_resampled(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.hourly_trend_resampled(hourly_trend(spark, source_dir))


def hourly_trend_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.hourly_trend_filled(hourly_trend(spark, source_dir))


def missing_trend_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.missing_trend_hours(hourly_trend(spark, source_dir))


def device_hourly_trend_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    device_trend = rp.device_hourly_trend(_fact(Sources(spark, source_dir)))
    return rp.device_hourly_trend_filled(device_trend)


def city_hourly_trend_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    city_trend = rp.city_hourly_trend(_pairs(Sources(spark, source_dir)))
    return rp.city_hourly_trend_filled(city_trend)


def device_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.device_reporting_gaps(s.readings, s.devices)


def device_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.device_last_seen(s.devices, s.readings)


def firmware_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.firmware_coverage(wh.dim_devices(s.devices, s.firmware))


def customer_asset_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.customer_asset_counts(s.customers, s.properties, s.rooms, s.devices)


def telemetry_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.telemetry_profile(Sources(spark, source_dir).readings)


def temperature_zscore_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.temperature_zscore_outliers(Sources(spark, source_dir).readings)


def conflicting_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.conflicting_readings(Sources(spark, source_dir).readings)


def room_temperature_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.room_temperature_daily(s.readings, s.devices, s.rooms)


# Energy ---------------------------------------------------------------------

def property_hourly_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.property_hourly_energy(_pairs(Sources(spark, source_dir)))


def city_daily_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.city_daily_energy(_pairs(Sources(spark, source_dir)))


def energy_cost_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.energy_cost_estimate(_pairs(s), s.tariffs)


def tariff_peak_energy_share(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.tariff_peak_energy_share(_pairs(s), s.tariffs)


def tier_energy_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.tier_energy_usage(_fact(s), s.rooms, s.properties, s.customers)


def floor_area_energy_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.floor_area_energy_intensity(_locations(s), _pairs(s))


def peak_hour_per_property(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.peak_hour_per_property(_pairs(Sources(spark, source_dir)))


def top_rooms_by_power(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.top_rooms_by_power(_pairs(Sources(spark, source_dir)))


def rolling_24h_power(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.rolling_24h_power(property_hourly_energy(spark, source_dir))


def motion_active_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.motion_active_hours(_fact(Sources(spark, source_dir)))


# Alerts ---------------------------------------------------------------------

def alert_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alert_summary(Sources(spark, source_dir).alerts)


def alert_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alert_distribution(Sources(spark, source_dir).alerts)


def alerts_per_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alerts_per_device(Sources(spark, source_dir).alerts)


def alert_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alert_daily_trend(Sources(spark, source_dir).alerts)


def alert_resolution_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alert_resolution_stats(Sources(spark, source_dir).alerts)


def top_alerting_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return al.top_alerting_devices(s.alerts, s.devices)


def error_code_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return al.error_code_by_model(s.alerts, s.devices)


def open_alert_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.open_alert_backlog(Sources(spark, source_dir).alerts)


def alert_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alert_sessions(Sources(spark, source_dir).alerts)


def device_model_health(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return al.device_model_health(s.devices, s.alerts)


def firmware_patch_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return al.firmware_patch_exposure(wh.dim_devices(s.devices, s.firmware), s.alerts)


def alerts_near_power_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return al.alerts_near_power_spikes(s.alerts, _fact(s))


# Billing --------------------------------------------------------------------

def invoice_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return bi.invoice_status_summary(Sources(spark, source_dir).invoices)


def customer_outstanding_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return bi.customer_outstanding_balance(s.invoices, s.customers)


def monthly_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return bi.monthly_billing(Sources(spark, source_dir).invoices)


def customer_signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return bi.customer_signup_cohorts(Sources(spark, source_dir).customers)


def billing_energy_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return bi.billing_energy_reconciliation(s.invoices, _fact(s), s.rooms, s.properties)


# Data quality ---------------------------------------------------------------

def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return qa.orphan_report({name: s.clean(name) for name in SOURCES})


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return qa.duplicate_keys_report({name: s.raw(name) for name in SOURCES})


def unparsed_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return qa.unparsed_values_report({t: s.staged(t) for t, _ in qa.LENIENT_COLUMNS})


def malformed_postcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.malformed_postcodes(Sources(spark, source_dir).properties)


def unmonitored_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return qa.unmonitored_rooms(s.rooms, s.properties, s.devices)


def properties_without_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return qa.properties_without_rooms(s.properties, s.rooms)


def postcode_tariff_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return qa.postcode_tariff_coverage(s.properties, s.tariffs)


# Estimates ------------------------------------------------------------------

def approx_devices_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.approx_devices_per_hour(Sources(spark, source_dir).readings)


def approx_temperature_quantiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return es.approx_temperature_quantiles_by_city(s.readings, s.devices, s.rooms, s.properties)


def approx_resolution_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return es.approx_resolution_percentiles(Sources(spark, source_dir).alerts)


# Learned reports ------------------------------------------------------------

def offline_device_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    from hearthwatch.plans import learning

    s = Sources(spark, source_dir)
    return learning.offline_device_classifier(s.devices, s.alerts, s.readings)


def device_load_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from hearthwatch.plans import learning

    return learning.device_load_profile_clusters(_fact(Sources(spark, source_dir)))


def hourly_power_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    from hearthwatch.plans import learning

    return learning.hourly_power_forecast(hourly_trend(spark, source_dir))


# Dashboards -----------------------------------------------------------------

def monitor_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    from hearthwatch.plans import dashboards

    return dashboards.monitor_dashboard(
        asset_inventory(spark, source_dir), top_postcodes(spark, source_dir), alert_summary(spark, source_dir)
    )


def analytics_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    from hearthwatch.plans import dashboards

    return dashboards.analytics_dashboard(hourly_trend_filled(spark, source_dir), alert_distribution(spark, source_dir))


# Follow-up and reconciliation ---------------------------------------------------

def error_code_followups(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.error_code_followups(Sources(spark, source_dir).alerts)


def invoice_energy_cost_check(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return bi.invoice_energy_cost_check(s.invoices, s.properties, energy_cost_estimate(spark, source_dir))


def fact_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return qa.fact_load_reconciliation(s.readings, s.devices, s.rooms, _fact(s))


def hvac_zone_temperature_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return rp.hvac_zone_temperature_spread(s.rooms, room_temperature_daily(spark, source_dir))
