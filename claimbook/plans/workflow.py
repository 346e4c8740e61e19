"""Scheduler-agnostic monthly workflow, from raw extracts to dashboard datasets."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from claimbook.concurrency import run_concurrently
from claimbook.functions.dates import timestamp_ntz_lit
from claimbook.layers.access import Layers
from claimbook.layers.refresh import BRONZE_TABLES, copy_extracts
from claimbook.periods import REPORT_YEAR
from claimbook.plans import load
from claimbook.plans.close import INCREMENTAL, close_month
from claimbook.sources.schema import Schema

RUN_LOG = "workflow_runs"

_EXTRACTS = (
    *BRONZE_TABLES,
    "claim_batch",
    "claim_denials",
    "denial_codes",
    "ar_balances",
    "budget_lines",
    "expense_postings",
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """A workflow step. An attempt that takes longer than `timeout_seconds` has its Spark jobs cancelled."""

    name: str
    run: Callable[[], None]
    retries: int = 0
    timeout_seconds: float | None = None


@dataclass(frozen=True)
class TaskOutcome:
    """The result of a task: succeeded, failed or skipped."""

    task: str
    status: str
    attempts: int = 0
    seconds: float = 0.0
    error: str = ""


class WorkflowFailedError(RuntimeError):
    """Raised when a task fails. `outcomes` holds the result of every task."""

    def __init__(self, outcomes: Sequence[TaskOutcome]):
        super().__init__(
            "; ".join(
                f"{outcome.task} {outcome.status} {outcome.error}".strip()
                for outcome in outcomes
            )
        )
        self.outcomes = list(outcomes)


def month_end_tasks(
    schema: Schema,
    extracts_dir: str,
    run_time: datetime,
    mode: str = INCREMENTAL,
    month: date | None = None,
    load_timeout_seconds: float | None = None,
    year: int = REPORT_YEAR,
    start_over: bool = False,
) -> list[Task]:
    """Return the four tasks in order. The first copies changed extracts; the others read only from the schema."""
    spark = schema.spark
    layers = Layers(schema.spark, schema.location)

    def refresh_bronze() -> None:
        copy_extracts(schema, extracts_dir, _EXTRACTS, start_over)

    def transform_silver() -> None:
        close_month(schema, layers.raw("claim_batch"), run_time, mode, month)
        load.build_denials(schema, layers)

    def refresh_gold() -> None:
        builders = (load.build_claim_gold, load.build_budget_actuals)
        run_concurrently(
            spark, [partial(builder, schema, layers) for builder in builders]
        )

    return [
        Task(
            "bronze_refresh",
            refresh_bronze,
            retries=1,
            timeout_seconds=load_timeout_seconds,
        ),
        Task("silver_transform", transform_silver),
        Task("gold_refresh", refresh_gold),
        Task(
            "dashboard_refresh", partial(load.refresh_dashboard, schema, layers, year)
        ),
    ]


def run_tasks(
    schema: Schema, tasks: Sequence[Task], run_time: datetime
) -> list[TaskOutcome]:
    """Run the tasks in order and append their outcomes to the run log; after a failure, skip the rest and raise."""
    outcomes: list[TaskOutcome] = []
    for task in tasks:
        upstream_failed = outcomes and outcomes[-1].status != "succeeded"
        outcomes.append(
            TaskOutcome(task.name, "skipped")
            if upstream_failed
            else _run_with_retries(schema.spark, task)
        )
        logger.info("%s", outcomes[-1])
    _log_run(schema, outcomes, run_time)
    if outcomes[-1].status != "succeeded":
        raise WorkflowFailedError(outcomes)
    return outcomes


def _run_with_retries(spark: SparkSession, task: Task) -> TaskOutcome:
    start_time = time.monotonic()
    for attempt in range(1, task.retries + 2):
        try:
            with _job_timeout(spark, task.timeout_seconds):
                task.run()
            return TaskOutcome(
                task.name, "succeeded", attempt, time.monotonic() - start_time
            )
        except Exception as error:
            logger.exception("Attempt %d of %s failed", attempt, task.name)
            error_message = f"{type(error).__name__}: {error}".splitlines()[0]
    return TaskOutcome(
        task.name, "failed", attempt, time.monotonic() - start_time, error_message
    )


@contextmanager
def _job_timeout(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Once `seconds` have elapsed, cancel the block's running Spark jobs and any that it starts later."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            timed_out.set()
            context.cancelJobsWithTag(tag)
            wait_seconds = 0.1

    context.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"Cancelled after {seconds} seconds") from error
        raise
    finally:
        finished.set()
        context.removeJobTag(tag)


def _log_run(
    schema: Schema, outcomes: Sequence[TaskOutcome], run_time: datetime
) -> None:
    rows = F.array(*[F.struct(*map(F.lit, astuple(outcome))) for outcome in outcomes])
    log = schema.spark.range(1, numPartitions=1).select(
        timestamp_ntz_lit(run_time), F.inline(rows)
    )
    schema.table(RUN_LOG).append(
        log.toDF("run_time", "task", "status", "attempts", "seconds", "error")
    )
