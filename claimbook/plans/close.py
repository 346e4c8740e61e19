"""The month-end close: ingest the month's claims, refresh silver and the KPIs, and publish if the checks pass."""

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from claimbook.concurrency import run_concurrently
from claimbook.layers import refresh
from claimbook.periods import month_start
from claimbook.quality.checks import claim_checks, enforce
from claimbook.reports.revenue import landed_month_summary, month_end_summary
from claimbook.sources.feeds import read_new_landed_claims
from claimbook.sources.schema import DraftSchema, Schema

INCREMENTAL = "incremental"
FULL = "full"

logger = logging.getLogger(__name__)


def close_month(
    schema: Schema,
    batch: DataFrame,
    run_time: datetime,
    mode: str = INCREMENTAL,
    month: date | None = None,
    on_published: Callable[[str], None] = partial(logger.info, "Published %s"),
) -> DataFrame:
    """Close `month`, by default the one before `run_time`, and return its summary by line of business.

    Uses write-audit-publish: all three tables are written as drafts and validated first, so a failed check changes
    nothing. They are then published sequentially, calling `on_published` with each table name. The close is
    idempotent: a rerun completes an interrupted run, and further reruns change no rows.
    """

    def ingest(draft: DraftSchema) -> list[str]:
        refresh.append_new_records(draft.table("bronze_claims"), batch)
        return ["bronze_claims"]

    month = _resolve_report_month(month, run_time)
    return month_end_summary(
        _run_close(schema, ingest, run_time, mode, month, on_published), month
    )


def close_from_landing(
    schema: Schema,
    landing_dir: str,
    run_time: datetime,
    mode: str = INCREMENTAL,
    month: date | None = None,
    on_published: Callable[[str], None] = partial(logger.info, "Published %s"),
) -> DataFrame:
    """Like `close_month`, but ingest the claim files in a landing folder and quarantine their bad records.

    The summary also covers every other month and line of business with a claim whose current version came from
    a landed file.
    """

    def ingest(draft: DraftSchema) -> list[str]:
        new_records = read_new_landed_claims(draft, landing_dir)
        refresh.add_missing_columns(
            draft.table("bronze_claims"), new_records["bronze_claims"]
        )
        for name, df in new_records.items():
            draft.table(name).append(df)
        return list(new_records)

    month = _resolve_report_month(month, run_time)
    return landed_month_summary(
        _run_close(schema, ingest, run_time, mode, month, on_published), month
    )


def _resolve_report_month(month: date | None, run_time: datetime) -> date:
    return month_start(month) if month else month_start(run_time, -1)


def _run_close(
    schema: Schema,
    ingest: Callable[[DraftSchema], list[str]],
    run_time: datetime,
    mode: str,
    month: date,
    on_published: Callable[[str], None],
) -> DataFrame:
    """Run the close and return the silver claims. `ingest` writes to draft tables and returns their names."""
    if mode not in (INCREMENTAL, FULL):
        raise ValueError(f"The run mode is {INCREMENTAL} or {FULL}, not {mode}")
    schema.require(*refresh.BRONZE_TABLES)

    draft = DraftSchema(schema)
    ingested_tables = ingest(draft)
    refresh.refresh_silver_claims(draft, run_time, incremental=mode == INCREMENTAL)
    claims = draft.read("silver_claims")
    run_concurrently(
        schema.spark,
        [
            partial(enforce, claim_checks(claims, month)),
            partial(refresh.merge_month_kpi, draft, claims, month),
        ],
    )

    for name in (*ingested_tables, "silver_claims", refresh.MONTHLY_KPI):
        draft.table(name).publish()
        on_published(name)
    return claims
