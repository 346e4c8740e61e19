"""Metric view queries. Every measure is aggregated from the joined rows, so ratios are never averages of ratios."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.exact import ratio
from claimbook.functions.filters import Selection
from claimbook.metrics.definition import (
    SOURCE,
    Dimension,
    Join,
    Measure,
    MetricError,
    ViewDefinition,
)
from claimbook.operators.dedupe import latest_per_key
from claimbook.operators.joins import lookup_join
from claimbook.operators.stacking import union_with_label

TableReader = Callable[[str], DataFrame]

_FIELD_SCHEMA = "field_name string, kind string, expression string, comment string, dimension_type string"


class MetricView:
    """A view definition bound to its input tables.

    All joins are many-to-one left joins, so queries can prune unused joins without changing the result.
    `join_fan_out` checks that the joined tables satisfy this cardinality.
    """

    def __init__(self, definition: ViewDefinition, read_table: TableReader):
        self.definition = definition
        self._read_table = read_table
        self._dimensions = {
            dimension.name: dimension for dimension in definition.dimensions
        }
        self._measures = {measure.name: measure for measure in definition.measures}

    @property
    def dimension_names(self) -> list[str]:
        """The view's dimension names, in definition order."""
        return list(self._dimensions)

    @property
    def measure_names(self) -> list[str]:
        """The view's measure names, in definition order."""
        return list(self._measures)

    def rows(self, *source_columns: str) -> DataFrame:
        """Return one row per source row, with `source_columns` followed by all dimensions."""
        columns = [F.col(f"{SOURCE}.{name}") for name in source_columns]
        return self._joined(self.definition.joins).select(
            *columns, *self._dimension_columns()
        )

    def rows_with_inputs(self) -> DataFrame:
        """Return one row per source row, with all dimensions followed by one struct per input table.

        The structs are named after the definition's table aliases, so measure expressions resolve unchanged.
        """
        aliases = [SOURCE, *(join.name for join in self.definition.joins)]
        structs = [F.struct(f"{alias}.*").alias(alias) for alias in aliases]
        return self._joined(self.definition.joins).select(
            *self._dimension_columns(), *structs
        )

    def describe(self) -> DataFrame:
        """Return each field's expression and comment, plus the type, distinct count and null count of dimensions."""
        dimensions = self.definition.dimensions
        df = self.rows()
        types = dict(df.dtypes)
        fields = [
            (field.name, "dimension", field.expr, field.comment, types[field.name])
            for field in dimensions
        ]
        fields += [
            (field.name, "measure", field.formula, field.comment, None)
            for field in self.definition.measures
        ]
        entries = F.array(*[F.struct(*map(F.lit, field)) for field in fields]).cast(
            f"array<struct<{_FIELD_SCHEMA}>>"
        )
        fields_df = df.sparkSession.range(1, numPartitions=1).select(
            F.posexplode(entries).alias("place", "field")
        )

        values = F.array(*[F.col(field.name).cast("string") for field in dimensions])
        value_counts_df = (
            df.select(F.posexplode(values).alias("place", "value"))
            .groupBy("place", "value")
            .count()
        )
        stats_df = value_counts_df.groupBy("place").agg(
            F.count("value").alias("distinct_values"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_rows"),
        )
        is_dimension = F.col("field.kind") == "dimension"
        stat_columns = [
            F.when(is_dimension, F.zeroifnull(name)).alias(name)
            for name in stats_df.columns[1:]
        ]
        return (
            fields_df.join(stats_df, "place", "left")
            .orderBy("place")
            .select("field.*", *stat_columns)
        )

    def query(
        self,
        dimensions: Sequence[str],
        measures: Sequence[str],
        where: Selection | None = None,
        all_joins: bool = False,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate the measures grouped by the dimensions. `where` may filter on any dimension, selected or not.

        `order` lists selected dimensions or measures to sort by; a `-` prefix means descending. Nulls sort last.
        """
        if unknown := {name.removeprefix("-") for name in order} - {
            *dimensions,
            *measures,
        }:
            raise MetricError(
                f"Cannot sort by {', '.join(sorted(unknown))}, which the answer does not show"
            )
        where = where or {}
        df = self._rows_for([*dimensions, *where], measures, all_joins)
        for name, predicate in where.items():
            df = df.where(predicate(F.col(_internal_name(name))))
        aggregated_df = df.groupBy(*map(_internal_name, dimensions)).agg(
            *map(self._aggregate, measures)
        )
        result_df = aggregated_df.toDF(*dimensions, *measures)
        sort_keys = [
            (
                F.desc_nulls_last(name[1:])
                if name.startswith("-")
                else F.asc_nulls_last(name)
            )
            for name in order
        ]
        return result_df.orderBy(*sort_keys) if sort_keys else result_df

    def query_each(
        self, dimensions: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate measures per dimension and overall in one pass, keyed by `dimension` and `dimension_value`.

        The grand total row has the dimension `all` and is returned even if the view is empty.
        """
        aggregates = [self._aggregate(name) for name in measures]
        df = self._rows_for(dimensions, measures)
        values = {
            "all": F.lit(None),
            **{name: F.col(_internal_name(name)) for name in dimensions},
        }
        dimension_structs = [
            F.struct(
                F.lit(name).alias("_dimension"), value.cast("string").alias("_value")
            )
            for name, value in values.items()
        ]
        aggregated_df = (
            df.select("*", F.inline(F.array(dimension_structs)))
            .groupBy(
                F.col("_dimension").alias("dimension"),
                F.col("_value").alias("dimension_value"),
            )
            .agg(F.count("*").alias("_rows"), *aggregates)
        )
        fallback_df = df.limit(0).agg(
            F.lit("all"), F.lit(None), F.count("*"), *aggregates
        )
        return latest_per_key(
            aggregated_df.union(fallback_df), ["dimension", "dimension_value"], "_rows"
        ).drop("_rows")

    def join_fan_out(self) -> DataFrame:
        """Count the duplicate join keys in each joined table, which would fan out matching source rows."""
        checks = {}
        for join in self.definition.joins:
            df = (
                self._table(join.source)
                .alias(join.name)
                .select([right for _, right in join.key_pairs()])
                .dropna()
            )
            dup_count = F.count_if(F.col("count") > 1)
            checks[join.name] = (
                df.groupBy(df.columns)
                .count()
                .agg(dup_count.alias("repeated_keys"), (dup_count == 0).alias("passed"))
            )
        if not checks:
            raise MetricError(f"{self.definition.name} has no joins to check")
        return union_with_label("join_name", checks)

    def _dimension_columns(self) -> list[Column]:
        return [
            F.expr(dimension.typed_expr).alias(dimension.name)
            for dimension in self.definition.dimensions
        ]

    def _table(self, name: str) -> DataFrame:
        """Read the named table from the reader's location, ignoring any catalog or schema qualifier."""
        return self._read_table(name.rpartition(".")[2])

    def _joined(self, joins: Sequence[Join]) -> DataFrame:
        df = self._table(self.definition.source).alias(SOURCE)
        for join in joins:
            join_keys = {
                f"_key_{index}": pair for index, pair in enumerate(join.key_pairs())
            }
            lookup_df = self._table(join.source).alias(join.name)
            df = lookup_join(
                df.withColumns(
                    {key: F.col(left) for key, (left, _) in join_keys.items()}
                ),
                lookup_df.withColumns(
                    {key: F.col(right) for key, (_, right) in join_keys.items()}
                ),
                list(join_keys),
            ).drop(*join_keys)
        return df

    def _rows_for(
        self,
        dimensions: Sequence[str],
        measures: Sequence[str],
        all_joins: bool = False,
    ) -> DataFrame:
        if not measures:
            raise MetricError("Ask for at least one measure")
        dim_exprs = {
            _internal_name(name): self._dimension(name).typed_expr
            for name in dimensions
        }
        agg_exprs = [
            f"{measure.expr} {measure.per or ''}"
            for measure in map(self._measure, measures)
        ]
        joins = (
            self.definition.joins
            if all_joins
            else self.definition.joins_for([*dim_exprs.values(), *agg_exprs])
        )
        return self._joined(joins).withColumns(
            {name: F.expr(expr) for name, expr in dim_exprs.items()}
        )

    def _aggregate(self, name: str) -> Column:
        measure = self._measure(name)
        value = F.expr(measure.expr)
        return (
            ratio(value, F.expr(measure.per), measure.places) if measure.per else value
        ).alias(name)

    def _dimension(self, name: str) -> Dimension:
        if name in self._measures:
            raise MetricError(
                f"{name} is a measure; it has no value for a single row to group or filter by"
            )
        if name not in self._dimensions:
            raise MetricError(
                f"{self.definition.name} has no dimension {name}; it has {', '.join(self._dimensions)}"
            )
        return self._dimensions[name]

    def _measure(self, name: str) -> Measure:
        if name not in self._measures:
            raise MetricError(
                f"{self.definition.name} has no measure {name}; it has {', '.join(self._measures)}"
            )
        return self._measures[name]


def _internal_name(dimension: str) -> str:
    """Prefix a dimension name to avoid collisions with raw columns of the same name."""
    return f"_dimension_{dimension}"
