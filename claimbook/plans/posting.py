"""Post payer remittances to the claim ledger, processing each file and deposit exactly once."""

from pyspark.sql import DataFrame

from claimbook.scratch import stage_as_parquet
from claimbook.sources import remittance
from claimbook.sources.schema import Schema
from claimbook.sources.tables import Table

LEDGER = "silver_payment_ledger"
POSTED_DEPOSITS = "silver_posted_deposits"
POSTED_FILES = "silver_posted_files"
RECONCILIATION = "gold_cash_reconciliation"


def post_new_files(schema: Schema, files: DataFrame) -> None:
    """Append payments from unposted files to the ledger, skipping duplicate deposits.

    A file is marked as posted only after all other writes succeed. Each table skips the files it already
    contains, so a rerun completes an interrupted run.
    """
    ledger, posted_deposits, posted_files = map(
        schema.table, (LEDGER, POSTED_DEPOSITS, POSTED_FILES)
    )
    files = _exclude_stored_files(files, posted_files)
    if posted_files.exists() and files.isEmpty():
        return
    segments = remittance.read_segments(files)
    new_deposits = remittance.with_resent_flag(
        stage_as_parquet(remittance.parse_deposits(segments))
    ).where("NOT is_resent")
    if posted_deposits.exists():
        new_deposits = new_deposits.join(
            posted_deposits.read(), ["payer_id", "trace_number"], "left_anti"
        )
    posted_deposits.append(
        _exclude_stored_files(new_deposits.drop("is_resent"), posted_deposits)
    )
    ledger.append(
        _exclude_stored_files(
            remittance.payments(segments, posted_deposits.read()), ledger
        )
    )
    posted_files.append(files.select("file_id", "landed_at"))


def _exclude_stored_files(df: DataFrame, table: Table) -> DataFrame:
    return (
        df.join(table.read().select("file_id").distinct(), "file_id", "left_anti")
        if table.exists()
        else df
    )
