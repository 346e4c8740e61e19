"""Cash reconciliation and payment lag reports based on payer remittances."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.claims import PAID, count_status, has_status
from claimbook.functions.exact import decimals_to_doubles, mean
from claimbook.sources.extracts import MONEY
from claimbook.sources.remittance import REVERSED


def cash_reconciliation(
    payments: DataFrame, claims: DataFrame, remittance_start: date
) -> DataFrame:
    """Reconcile each claim's remitted amount, net of reversals, against its booked paid amount.

    Includes every claim ID with a payment, plus paid claims submitted on or after `remittance_start`.
    """
    remitted = payments.groupBy("claim_id").agg(
        F.count("*").alias("payments"),
        count_status(REVERSED).alias("reversals"),
        F.sum("paid_amount").alias("remitted"),
        F.max("payment_date").alias("last_payment_date"),
    )
    is_due = has_status(PAID) & (F.col("submit_date_dt") >= remittance_start)
    booked = claims.select(
        "claim_id", F.zeroifnull("paid_amount").alias("booked"), is_due.alias("is_due")
    )
    difference = F.zeroifnull("remitted") - F.zeroifnull("booked")
    outcome = (
        F.when(F.isnull("booked"), "unknown_claim")
        .when(F.isnull("payments"), "not_remitted")
        .when(difference == 0, "matched")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    joined = remitted.join(booked, "claim_id", "full").where(
        F.isnotnull("payments") | F.col("is_due")
    )
    return joined.select(
        "claim_id",
        F.zeroifnull("payments").alias("payment_count"),
        F.zeroifnull("reversals").alias("reversal_count"),
        F.zeroifnull("remitted").cast(MONEY).alias("remitted_amount"),
        "last_payment_date",
        F.zeroifnull("booked").cast(MONEY).alias("booked_amount"),
        difference.cast(MONEY).alias("difference"),
        outcome.alias("outcome"),
    )


def days_to_payment(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Summarize paid claims' days from service and from submission to first payment by claim type, slowest first."""
    first_payments = (
        payments.where(F.col("paid_amount") > 0)
        .groupBy("claim_id")
        .agg(F.min("payment_date").alias("pay_day"))
    )
    lag_days = F.datediff("pay_day", "service_date_dt")
    report = (
        claims.where(has_status(PAID))
        .join(first_payments, "claim_id", "left")
        .groupBy("claim_type")
        .agg(
            F.count("*").alias("claim_count"),
            F.count("pay_day").alias("remitted_claims"),
            mean(lag_days, 1).alias("avg_days_to_payment"),
            F.min(lag_days).alias("min_days"),
            F.max(lag_days).alias("max_days"),
            mean(F.datediff("pay_day", "submit_date_dt"), 1).alias(
                "avg_days_from_submit"
            ),
        )
    )
    return decimals_to_doubles(report).orderBy(
        F.desc_nulls_last("avg_days_to_payment"), "claim_type"
    )
