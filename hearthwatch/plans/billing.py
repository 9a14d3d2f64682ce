"""Billing and customer reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatch.functions import exact_part, month_start, rest_part

# Payment statuses that leave an invoice open.
OPEN_STATUSES = ("Overdue", "Failed")
PAID = "Paid"


def invoice_status_summary(invoices: DataFrame) -> DataFrame:
    """Per payment status as delivered: invoices, unreadable amounts and total due."""
    amount = F.col("amount_due")
    return (
        invoices.groupBy("payment_status")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_if(amount.isNull()).alias("unreadable_amounts"),
            F.sum(amount).alias("amount_due"),
        )
        .orderBy(F.col("invoices").desc(), F.col("payment_status").asc_nulls_last())
    )


def customer_outstanding_balance(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with overdue or failed invoices: how many, the amount, tier and status."""
    open_ = (
        invoices.where(F.col("payment_status").isin(*OPEN_STATUSES))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("open_invoices"), F.sum("amount_due").alias("outstanding"))
    )
    attrs = customers.groupBy("customer_id").agg(
        F.min("billing_tier").alias("billing_tier"), F.min("account_status").alias("account_status")
    )
    return open_.join(attrs, "customer_id", "left").select(
        "customer_id", "open_invoices", "outstanding", "billing_tier", "account_status"
    )


def monthly_billing(invoices: DataFrame) -> DataFrame:
    """Per billing month: invoices, amount billed and amount not yet paid."""
    amount = F.col("amount_due")
    unpaid = ~F.col("payment_status").eqNullSafe(PAID)
    return (
        invoices.groupBy(month_start(F.col("billing_period_start")).alias("billing_month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum(amount).alias("billed"),
            F.sum(F.when(unpaid, amount)).alias("unpaid"),
        )
        .orderBy(F.col("billing_month").asc_nulls_last())
    )


def customer_signup_cohorts(customers: DataFrame) -> DataFrame:
    """Per signup month: customers who joined and how many of them are active."""
    per_customer = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("_first"),
        F.max((F.col("account_status") == "Active").cast("int")).alias("_active"),
    )
    return (
        per_customer.groupBy(month_start(F.col("_first")).alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_active") == 1).alias("active"))
        .orderBy(F.col("cohort_month").asc_nulls_last())
    )


def billing_energy_reconciliation(
    invoices: DataFrame, fact: DataFrame, rooms: DataFrame, properties: DataFrame
) -> DataFrame:
    """Per customer and month: amount invoiced beside power reported by their homes' devices.

    Power is summed per room and month before the room-property chain is
    joined; both sides are unioned and folded, so a missing side is NULL.
    """
    billed = invoices.groupBy(
        "customer_id", month_start(F.col("billing_period_start")).alias("month")
    ).agg(F.sum("amount_due").alias("billed"), F.lit(None).cast("double").alias("kwh"))
    per_room = (
        fact.where(F.col("total_power_kwh").isNotNull() & F.col("event_hour").isNotNull())
        .groupBy("room_id", month_start(F.col("event_hour")).alias("month"))
        .agg(F.sum("total_power_kwh").alias("_kwh"))
    )
    reported = (
        per_room.join(rooms.select("room_id", "property_id"), "room_id")
        .join(properties.select("property_id", "customer_id"), "property_id")
        .groupBy("customer_id", "month")
        .agg(F.lit(None).cast("double").alias("billed"), F.sum("_kwh").alias("kwh"))
    )
    return (
        billed.unionByName(reported)
        .groupBy("customer_id", "month")
        .agg(F.sum("billed").alias("billed"), F.sum("kwh").alias("kwh"))
    )


# Daily energy measures of a property, as an invoice names their sums.
ENERGY = {"kwh": "kwh", "cost": "energy_cost", "uncosted_kwh": "uncosted_kwh"}


def invoice_energy_cost_check(invoices: DataFrame, properties: DataFrame, daily_energy: DataFrame) -> DataFrame:
    """Per invoice, the amount due beside the energy and its cost in the customer's homes over the billing period.

    ``daily_energy`` holds ``kwh``, ``cost`` and ``uncosted_kwh`` per property
    and day. A customer's days are added up once in order of date, in exact
    decimals; a period's sum is the running total at its end less that before
    its start, so an invoice is never joined with its days. Sums are null where
    the period has nothing to add, and infinite where a value is.
    """
    homes = properties.select("customer_id", "property_id").distinct()
    days = (
        daily_energy.join(homes, "property_id")
        .groupBy("customer_id", F.col("event_date").alias("date"))
        .agg(*[
            F.struct(
                F.sum(exact_part(F.col(c))).alias("exact"), F.count(c).alias("n"), F.count(rest_part(F.col(c))).alias("rest")
            ).alias(c)
            for c in ENERGY
        ])
        .withColumn("place", F.lit(1))
    )
    keys = ["invoice_id", "customer_id", "billing_period_start", "billing_period_end", "amount_due"]
    bill = invoices.select(*keys).distinct()
    # A mark before the first day's energy, and one after the last day's.
    marks = bill.withColumn(
        "mark",
        F.explode(F.array(
            F.struct(F.col("billing_period_start").alias("date"), F.lit(0).alias("place"), F.lit(-1).alias("sign")),
            F.struct(F.col("billing_period_end").alias("date"), F.lit(2).alias("place"), F.lit(1).alias("sign")),
        )),
    ).select(*keys, "mark.*")
    so_far = Window.partitionBy("customer_id").orderBy("date", "place").rowsBetween(Window.unboundedPreceding, 0)
    running = [
        F.coalesce(F.sum(F.col(c)[part]).over(so_far), F.lit(0)).alias(f"{c}_{part}")
        for c in ENERGY for part in ("exact", "n", "rest")
    ]
    totals = marks.unionByName(days, allowMissingColumns=True).select(*keys, "sign", *running).where("sign is not null")
    period = F.col("billing_period_start") <= F.col("billing_period_end")

    def between(c: str) -> Column:
        # Negated rather than multiplied, which would cost decimals their places.
        totals = [F.col(f"{c}_{part}") for part in ("exact", "n", "rest")]
        exact, n, rest = (F.sum(F.when(F.col("sign") < 0, -total).otherwise(total)) for total in totals)
        return F.when(F.first(period) & (n > 0), F.when(rest > 0, F.lit(float("inf"))).otherwise(exact.cast("double")))

    return totals.groupBy(*keys).agg(*[between(c).alias(name) for c, name in ENERGY.items()])
