import shutil
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from claimbook import commands
from claimbook.functions.filters import one_of
from claimbook.metrics.definition import (
    Dimension,
    Join,
    Measure,
    MetricError,
    ViewDefinition,
)
from claimbook.metrics.queries import (
    metric_query,
    metric_view,
    mv_aging_recovery,
    mv_describe,
    mv_high_value_risk,
)
from claimbook.metrics.registry import BUILT_IN_VIEWS, MetricRegistry
from claimbook.metrics.view import MetricView
from tests.support import collect_multiset, make_dataframe, collect_tuples

VISITS_VIEW_YAML = """
version: 1.1
source: main.finance.visits
joins:
  - {name: site, source: sites, on: source.site_id = site.site_id AND site.year = source.year}
  - {name: region, source: regions, "on": site.region_id = region.region_id}
dimensions:
  - {name: kind, expr: upper(source.kind)}
  - {name: region_name, expr: region.name}
measures:
  - {name: visits, expr: count(*)}
  - {name: denied_pct, expr: 100 * count_if(denied), per: count(*)}
"""


@pytest.fixture
def tables(spark):
    visits = [
        ("a", True, 1, 2024),
        ("b", True, 1, 2024),
        ("b", False, 1, 2025),
        ("B", False, None, 2024),
    ]
    return {
        "visits": make_dataframe(
            spark, "kind string, denied boolean, site_id int, year int", visits
        ),
        "sites": make_dataframe(
            spark, "site_id int, year int, region_id int", [(1, 2024, 7), (1, 2025, 8)]
        ),
        "regions": make_dataframe(
            spark, "region_id int, name string", [(7, "north"), (8, "south")]
        ),
    }


@pytest.fixture
def view(tables):
    return MetricView(
        ViewDefinition.from_yaml("visits", VISITS_VIEW_YAML), tables.__getitem__
    )


def test_ratio_measure_is_recomputed_at_every_grain(view):
    assert dict(collect_tuples(view.query(["kind"], ["denied_pct"]))) == {
        "A": 100,
        "B": Decimal("33.33"),
    }
    assert collect_tuples(view.query([], ["denied_pct"])) == [(50,)]


def test_query_can_filter_on_unselected_dimension(view):
    assert dict(
        collect_tuples(
            view.query(["kind"], ["visits"], {"region_name": one_of("north")})
        )
    ) == {"A": 1, "B": 1}


def test_every_dimension_accounts_for_all_rows(view):
    assert collect_multiset(
        view.query_each(view.dimension_names, ["visits"])
    ) == Counter(
        [
            ("all", None, 4),
            ("kind", "A", 1),
            ("kind", "B", 3),
            ("region_name", "north", 2),
            ("region_name", "south", 1),
            ("region_name", None, 1),
        ]
    )


def test_query_rejects_unknown_fields_and_invalid_measure_usage(view):
    for dimensions, measures, filters, message in [
        (["colour"], ["visits"], None, "no dimension colour"),
        ([], ["kind"], None, "no measure kind"),
        (["visits"], ["visits"], None, "visits is a measure"),
        ([], ["visits"], {"denied_pct": one_of(50)}, "denied_pct is a measure"),
        (["kind"], [], None, "at least one measure"),
    ]:
        with pytest.raises(MetricError, match=message):
            view.query(dimensions, measures, filters)
    with pytest.raises(AnalysisException):
        view.rows().select("visits")


def test_join_fan_out_identifies_join_with_duplicate_keys(view, tables):
    tables["regions"] = tables["regions"].union(
        tables["regions"].where("region_id = 7")
    )
    assert collect_multiset(view.join_fan_out()) == Counter(
        [("site", 0, True), ("region", 1, False)]
    )


def test_extending_view_does_not_mutate_original():
    finance = BUILT_IN_VIEWS["finance"]
    extended = finance.extended(
        [Dimension("is_credit", "source.balance_amount < 0")],
        [Measure("rows", "count(*)")],
    )
    assert (len(finance.dimensions), len(finance.measures)) == (12, 11)
    assert (
        extended.dimensions[:12] == finance.dimensions
        and extended.measures[:11] == finance.measures
    )
    with pytest.raises(MetricError, match="lob more than once"):
        finance.extended(measures=[Measure("lob", "count(*)")])


@pytest.mark.parametrize(
    "condition", ["source.a < other.a", "source.a = source.b", "other.a = 1"]
)
def test_view_definition_requires_equi_joins(condition):
    with pytest.raises(MetricError, match="must equate"):
        ViewDefinition("view", "facts", (Join("other", "others", condition),))


@pytest.mark.parametrize(
    "text",
    ["", "source: [", "dimensions: []", "{source: a, measures: [{name: b, exp: c}]}"],
)
def test_from_yaml_rejects_malformed_definitions(text):
    with pytest.raises(MetricError, match="not a valid definition"):
        ViewDefinition.from_yaml("broken", text)


def test_registry_overwrites_view_only_with_valid_definition(spark, schema, tables):
    schema.table("visits").replace(tables["visits"])
    template = "{{source: visits, measures: [{{name: figure, expr: {}}}]}}"
    registry = MetricRegistry(spark, schema.location)
    for expression in ("count(*)", "count_if(denied)"):
        registry.store("finance", template.format(expression))
    with pytest.raises(AnalysisException):
        registry.store("finance", template.format("sum(typo)"))
    assert collect_tuples(
        MetricRegistry(spark, schema.location).view("finance").query([], ["figure"])
    ) == [(2,)]
    with pytest.raises(MetricError, match="no metric view"):
        registry.view("absent")


def test_filtering_on_all_grouping_dimensions_returns_only_matching_row(
    spark, awkward_data
):
    filtered_df = mv_aging_recovery(
        spark, awkward_data, {"lob": one_of("MA"), "aging_bucket": one_of("0-30")}
    )
    assert collect_tuples(filtered_df) == [
        row
        for row in collect_tuples(mv_aging_recovery(spark, awkward_data))
        if row[:2] == ("0-30", "MA")
    ]


def test_from_yaml_accepts_dimension_type_and_rejects_unknown_keys(tables):
    typed_yaml = VISITS_VIEW_YAML.replace(
        "dimensions:", "dimensions:\n  - {name: year, expr: source.year, type: string}"
    )
    view = MetricView(ViewDefinition.from_yaml("typed", typed_yaml), tables.__getitem__)
    assert dict(collect_tuples(view.query(["year"], ["visits"]))) == {
        "2024": 3,
        "2025": 1,
    }
    with pytest.raises(MetricError, match="unknown keys .*filter"):
        ViewDefinition.from_yaml("filtered", VISITS_VIEW_YAML + "filter: 1 = 0")


def test_query_can_sort_by_selected_measure(view):
    assert collect_tuples(view.query(["kind"], ["visits"], order=["-visits"])) == [
        ("B", 3),
        ("A", 1),
    ]
    assert collect_tuples(view.query(["kind"], ["visits"], order=["visits"])) == [
        ("A", 1),
        ("B", 3),
    ]
    with pytest.raises(MetricError, match="Cannot sort by denied_pct"):
        view.query(["kind"], ["visits"], order=["-denied_pct"])


def test_view_registration_and_extension_persist_across_calls(
    spark, awkward_data, tmp_path
):
    location = str(shutil.copytree(awkward_data, tmp_path / "extracts"))
    MetricRegistry(spark, location).store(
        "finance", "{source: balances, measures: [{name: n, expr: count(*)}]}"
    )
    metric_view(spark, location)
    baseline_rows = collect_multiset(metric_query(spark, location))
    for _ in range(2):
        counts_by_risk = dict(
            collect_tuples(
                mv_high_value_risk(spark, location),
                "is_high_value_risk",
                "record_count",
            )
        )
    assert (
        dict(
            collect_tuples(
                commands.ask(
                    spark, location + "/", ["record_count"], ["is_high_value_risk"]
                )
            )
        )
        == counts_by_risk
    )
    sql_df = commands.sql(
        spark,
        location,
        "SELECT is_high_value_risk, count(*) FROM mv_finance GROUP BY 1",
    )
    assert dict(collect_tuples(sql_df)) == counts_by_risk
    assert collect_multiset(metric_query(spark, location)) == baseline_rows


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_mv_describe_covers_every_field(spark, request, data):
    location = request.getfixturevalue(data)
    rows = metric_view(spark, location).collect()
    fields = mv_describe(spark, location).collect()
    assert Counter(field.kind for field in fields) == {"dimension": 13, "measure": 11}
    type_counts = Counter(field.dimension_type for field in fields)
    assert type_counts == {"string": 8, "boolean": 3, "date": 1, "int": 1, None: 11}
    assert all(field.expression and field.comment for field in fields)
    for field in fields[:12]:
        column_values = [row[field.field_name] for row in rows]
        assert (field.distinct_values, field.null_rows) == (
            len(set(column_values) - {None}),
            column_values.count(None),
        )
    assert {(field.distinct_values, field.null_rows) for field in fields[13:]} == {
        (None, None)
    }
