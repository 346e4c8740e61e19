"""Read access to report inputs, from a loaded schema or directly from a directory of raw extracts."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from claimbook.layers import gold, silver
from claimbook.scratch import stage_as_parquet
from claimbook.sources.extracts import SCHEMAS, read_extract
from claimbook.sources.files import Folder
from claimbook.sources.schema import Schema


class Layers:
    """Provides the input DataFrames for reports from a data location.

    Materialized silver and gold tables are used where available, so the data is cleaned only once.
    Otherwise the rows are derived from the raw extracts, skipping joins that only the materialized table needs.
    Gold tables that are stale relative to silver claims, e.g. right after a close, are recomputed from silver.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._schema = Schema(spark, location)
        self._derive_claims = lambda: silver.with_claim_dates(
            silver.current_claims(self.records)
        )

    def reusing_claims(self, *columns: str) -> "Layers":
        """Return a copy that derives `claims` once, with only these columns, for reuse across reports."""
        layers = Layers(self.spark, self.location)
        layers._derive_claims = cache(
            lambda: stage_as_parquet(self._derive_claims().select(*columns))
        )
        return layers

    def table(self, name: str) -> DataFrame:
        """Resolve a name to a property of this class, a raw table or any other stored table."""
        if isinstance(getattr(Layers, name, None), property):
            return getattr(self, name)
        return self.raw(name) if name in SCHEMAS else self._schema.read(name)

    def table_names(self) -> list[str]:
        """List the stored tables and raw extracts available at the location."""
        folder = Folder(self.spark, self.location)
        return [
            *self._schema.table_names(),
            *(name for name in SCHEMAS if folder.has(f"{name}.parquet")),
        ]

    def raw(self, name: str, keep_added_columns: bool = False) -> DataFrame:
        """Read a raw table from the schema, falling back to its extract."""
        return self._stored_or(
            name,
            lambda: read_extract(self.spark, self.location, name, keep_added_columns),
        )

    def claims_covering(self, claim_refs: DataFrame) -> DataFrame:
        """Return at least the claims referenced by `claim_refs`, for joining on `claim_id`."""

        def derive() -> DataFrame:
            # Joining after deduplication avoids an additional shuffle.
            matched = silver.current_claims(self.records).join(
                claim_refs.select("claim_id").distinct(), "claim_id"
            )
            return silver.with_claim_dates(matched)

        return self._stored_or("silver_claims", derive)

    @property
    def members(self) -> DataFrame:
        """One row per member."""
        return self.raw("bronze_members")

    @property
    def providers(self) -> DataFrame:
        """One row per provider, with current attributes."""
        return self.raw("bronze_providers")

    @property
    def records(self) -> DataFrame:
        """All raw claim records, including duplicates, superseded versions and invalid rows."""
        return self.raw("bronze_claims")

    @property
    def claims(self) -> DataFrame:
        """One row per claim, with parsed dates."""
        return self._stored_or("silver_claims", self._derive_claims)

    @property
    def claims_of_balances(self) -> DataFrame:
        """Claims to join to the open balances, including at least those that the balances reference."""
        return self._stored_or(
            "silver_claims", lambda: self.claims_covering(self.balances)
        )

    @property
    def denials(self) -> DataFrame:
        """The current denial of each claim that has one."""
        return self._stored_or(
            "silver_denials", lambda: silver.current_denials(self.raw("claim_denials"))
        )

    @property
    def coded_denials(self) -> DataFrame:
        """`denials` with their reason code, description and recommended action."""
        return self._stored_or(
            "silver_denials",
            lambda: silver.silver_denials(
                self.raw("claim_denials"), self.raw("denial_codes")
            ),
        )

    @property
    def balances(self) -> DataFrame:
        """One row per open balance, with its aging bucket."""
        if self._is_outdated("gold_ar_aging"):
            return gold.ar_aging(self._aged_balances(), self.claims)
        return self._aged_balances()

    @property
    def budget(self) -> DataFrame:
        """Budget, actuals and variance per fiscal month and department."""
        return self._stored_or(
            "gold_budget_actuals",
            lambda: gold.budget_actuals(
                self.raw("budget_lines"), self.raw("expense_postings")
            ),
        )

    @property
    def daily_rates(self) -> DataFrame:
        """Claim counts and denial and collection rates per service date."""
        return self._current_or(
            "gold_kpi_daily", lambda: gold.daily_claim_kpis(self.claims)
        )

    @property
    def kpi_daily(self) -> DataFrame:
        """`daily_rates` with average days in accounts receivable (AR)."""
        return self._current_or(
            "gold_kpi_daily", lambda: gold.kpi_daily(self.claims, self._aged_balances())
        )

    def _aged_balances(self) -> DataFrame:
        return self._stored_or(
            "gold_ar_aging", lambda: gold.with_aging_bucket(self.raw("ar_balances"))
        )

    def _is_outdated(self, name: str) -> bool:
        table = self._schema.table(name)
        claims = self._schema.table("silver_claims")
        return (
            table.exists()
            and claims.exists()
            and table.mark("silver_claims") != claims.version().number
        )

    def _current_or(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return derive() if self._is_outdated(name) else self._stored_or(name, derive)

    def _stored_or(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        table = self._schema.table(name)
        return table.read() if table.exists() else derive()
