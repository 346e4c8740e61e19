"""Data quality checks that return their results as rows, so that one failure never hides another."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.claims import DENIED, has_invalid_amount, has_status
from claimbook.functions.exact import percent

FAIL = "fail"
WARN = "warn"

# A monthly denial rate outside this percentage range is suspicious, though not necessarily wrong.
PLAUSIBLE_DENIAL_RATES = (2, 20)

logger = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when a check with `FAIL` severity does not pass."""


def is_plausible_denial_rate(rate_pct: Column) -> Column:
    """Return whether a denial rate is in the expected range. A null rate (a month without claims) passes."""
    return rate_pct.isNull() | rate_pct.between(*PLAUSIBLE_DENIAL_RATES)


def presence_check(df: DataFrame) -> DataFrame:
    """Report the row count of a required table. The check always passes, since a missing table fails on read."""
    return df.agg(
        _check_result("required_table", FAIL, F.count("*"), F.lit(True)).alias(
            "finding"
        )
    ).select("finding.*")


def claim_checks(claims: DataFrame, month: date) -> DataFrame:
    """Check for duplicate claim IDs, invalid billed amounts and an out-of-range denial rate in `month`, in one pass."""
    in_month = F.col("service_month") == month
    counts_by_id = claims.groupBy("claim_id").agg(
        F.count("claim_id").alias("rows"),
        F.count_if(has_invalid_amount()).alias("invalid"),
        F.count_if(in_month).alias("in_month"),
        F.count_if(in_month & has_status(DENIED)).alias("denied"),
    )
    duplicate_count = F.count_if(F.col("rows") > 1)
    invalid_count = F.zeroifnull(F.sum("invalid"))
    denial_rate = percent(F.sum("denied"), F.sum("in_month"))
    findings = F.array(
        _check_result("duplicate_keys", FAIL, duplicate_count, duplicate_count == 0),
        _check_result("invalid_amounts", FAIL, invalid_count, invalid_count == 0),
        _check_result(
            "denial_rate_range",
            WARN,
            denial_rate,
            is_plausible_denial_rate(denial_rate),
        ),
    )
    return counts_by_id.agg(findings.alias("findings")).select(F.inline("findings"))


def orphan_check(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return one row counting child rows with a null or unmatched foreign key. Parent keys must be unique."""
    row_count = F.col("count")
    is_orphan = F.col(key).isNotNull() & F.col("has_parent").isNull()
    return (
        children.groupBy(key)
        .count()
        .join(parents.select(key, F.lit(True).alias("has_parent")), key, "left")
        .agg(
            F.zeroifnull(F.sum(row_count)).alias("child_rows"),
            F.zeroifnull(F.sum(F.when(F.col(key).isNull(), row_count))).alias(
                "null_key_rows"
            ),
            F.zeroifnull(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
        .withColumn(
            "passed", (F.col("null_key_rows") == 0) & (F.col("orphan_rows") == 0)
        )
    )


def enforce(report: DataFrame) -> None:
    """Log the report's warnings, then raise `QualityGateError` listing any failed checks with `FAIL` severity."""
    findings = [
        row.asDict() for row in report.where(~F.col("passed")).drop("passed").collect()
    ]
    for finding in findings:
        if finding["severity"] == WARN:
            logger.warning("Quality warning: %s", finding)
    if failures := [finding for finding in findings if finding["severity"] == FAIL]:
        raise QualityGateError(f"Quality checks failed: {failures}")


def _check_result(name: str, severity: str, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(severity).alias("severity"),
        observed.cast("double").alias("observed"),
        passed.alias("passed"),
    )
