"""Tests for column masking and access control. All members and dates of birth are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from claimbook import commands
from claimbook.metrics.registry import MetricRegistry
from claimbook.serving import Caller
from tests.support import make_dataframe, collect_tuples, values

BIRTHDAYS_VIEW_YAML = """
source: members
dimensions: [{name: born, expr: date_of_birth}]
measures: [{name: people, expr: count(*)}]
"""


@pytest.fixture
def location(spark, schema):
    members = [{"member_id": "M1", "date_of_birth": "1950-01-02"}, {"member_id": "M2"}]
    schema.table("bronze_members").replace(
        make_dataframe(spark, "bronze_members", members)
    )
    return schema.location


def test_previews_are_masked_without_exact_group_match(spark, location):
    def preview_birth_dates(groups, version=None):
        return set(
            values(
                commands.show(spark, location, "bronze_members", version, groups),
                "date_of_birth",
            )
        )

    assert preview_birth_dates(["PHI_ACCESS"]) == {"1950-01-02", None}
    assert (
        preview_birth_dates(None)
        == preview_birth_dates(["FINANCE", "phi_access"], version=0)
        == {"****"}
    )


def test_filters_and_metric_views_do_not_leak_masked_values(spark, location):
    query = "SELECT member_id FROM Bronze_Members WHERE date_of_birth LIKE '1950%' OR date_of_birth IS NULL"
    unmasked_df = commands.sql(spark, location, query, ["PHI_ACCESS"])
    masked_df = commands.sql(spark, location, query)
    assert (unmasked_df.count(), masked_df.count()) == (2, 0)
    MetricRegistry(spark, location).store("birthdays", BIRTHDAYS_VIEW_YAML)
    assert collect_tuples(
        commands.ask(spark, location, ["people"], ["born"], view="birthdays")
    ) == [("****", 2)]
    view_df = commands.sql(
        spark, location, "SELECT DISTINCT born, source.date_of_birth FROM mv_birthdays"
    )
    assert collect_tuples(view_df) == [("****", "****")]


def test_caller_cannot_access_previous_callers_tables_or_data_files(
    spark, schema, location
):
    Caller(spark, location, ["PHI_ACCESS"]).sql("SELECT * FROM bronze_members")
    data_path = f"{schema.path('bronze_members')}/{schema.table('bronze_members').version().folders[0]}"
    for table in ("IDENTIFIER('bronze_' || 'members')", f"parquet.`{data_path}`"):
        with pytest.raises(AnalysisException):
            Caller(spark, location).sql(f"SELECT * FROM {table}")
