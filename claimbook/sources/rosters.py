"""Track the history of provider tiers, network status and contract rates from dated roster snapshots."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.stacking import union_all
from claimbook.sources.schema import Schema
from claimbook.sources.snapshots import SnapshotHistory

# Each roster's version is stored in the history table's `marks`, keyed by this prefix plus the roster date.
_ROSTER_MARKER_PREFIX = "roster "


def record_new_rosters(schema: Schema, rosters: DataFrame) -> SnapshotHistory:
    """Add rosters with dates not yet in `provider_history`, keeping its versions in date order.

    A roster newer than all recorded ones is merged incrementally. A late-arriving roster shifts later versions,
    so the history is rebuilt from all rosters, discarding any restores. Only the distinct roster dates are
    collected to the driver, at most one row per calendar day.
    """
    history = SnapshotHistory(schema.table("provider_history"), keys=["provider_id"])
    versions_by_date = _recorded_versions(history)
    new_dates = sorted(
        day
        for (day,) in rosters.select("roster_date").distinct().collect()
        if day not in versions_by_date
    )
    all_dates = sorted([*versions_by_date, *new_dates])
    if not history.table.exists() or all_dates[len(versions_by_date) :] != new_dates:
        existing_rosters = [
            history.as_of(version).withColumn("roster_date", F.lit(day))
            for day, version in versions_by_date.items()
        ]
        rosters = union_all(
            [rosters.where(F.col("roster_date").isin(new_dates)), *existing_rosters]
        )
        _initialize_history(history, rosters, all_dates[:-1])
        new_dates = all_dates[-1:]

    for day in new_dates:
        roster = rosters.where(F.col("roster_date") == day).drop("roster_date")
        history.record(
            roster, marks={f"{_ROSTER_MARKER_PREFIX}{day}": history.last_version + 1}
        )
    return history


def _recorded_versions(history: SnapshotHistory) -> Mapping[date, int]:
    marks = history.table.version().marks if history.table.exists() else {}
    return {
        date.fromisoformat(name.removeprefix(_ROSTER_MARKER_PREFIX)): marks[name]
        for name in marks
        if name.startswith(_ROSTER_MARKER_PREFIX)
    }


def _initialize_history(
    history: SnapshotHistory, rosters: DataFrame, dates: Sequence[date]
) -> None:
    """Build the history from the rosters for `dates` in a single pass."""
    version = (
        F.array_position(F.lit(dates).cast("array<date>"), F.col("roster_date")).cast(
            "int"
        )
        - 1
    )
    snapshots = (
        rosters.withColumn("version", version).where(version >= 0).drop("roster_date")
    )
    history.start(
        snapshots,
        len(dates) - 1,
        {f"{_ROSTER_MARKER_PREFIX}{day}": number for number, day in enumerate(dates)},
    )
