"""Metric view definitions and their YAML parsing. All expressions are Spark SQL."""

import dataclasses
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib.resources import files

import yaml

SOURCE = "source"

_DEFINITION_KEYS = {"version", "source", "joins", "dimensions", "measures", "comment"}
_EQUI_JOIN_PATTERN = re.compile(r"\s*(\w+\.\w+)\s*=\s*(\w+\.\w+)\s*")


class MetricError(ValueError):
    """Raised when a metric view definition or query is invalid."""


@dataclass(frozen=True)
class Join:
    """A many-to-one join. `on` is an equality such as `a.x = b.y`, or several combined with AND."""

    name: str
    source: str
    on: str

    def key_pairs(self) -> list[tuple[str, str]]:
        """Parse `on` into (left, right) join key pairs, where the right key belongs to this table."""
        pairs = []
        for predicate in re.split(r"\s+AND\s+", self.on, flags=re.IGNORECASE):
            operands = (
                match.groups()
                if (match := _EQUI_JOIN_PATTERN.fullmatch(predicate))
                else ()
            )
            right_keys = [
                operand for operand in operands if operand.startswith(f"{self.name}.")
            ]
            if len(right_keys) != 1:
                raise MetricError(
                    f"Join {self.name} must equate its own columns with earlier ones, not: {predicate}"
                )
            pairs.append(
                (
                    next(operand for operand in operands if operand != right_keys[0]),
                    right_keys[0],
                )
            )
        return pairs


@dataclass(frozen=True)
class Dimension:
    """A row-level expression to group or filter by, optionally cast to the Spark SQL `type`."""

    name: str
    expr: str
    comment: str = ""
    type: str | None = None

    @property
    def typed_expr(self) -> str:
        """The expression, cast to `type` if one is declared."""
        return f"CAST(({self.expr}) AS {self.type})" if self.type else self.expr


@dataclass(frozen=True)
class Measure:
    """An aggregate over the joined rows. If `per` is set, it is `expr / per`, rounded exactly to `places` decimals."""

    name: str
    expr: str
    per: str | None = None
    places: int = 2
    comment: str = ""

    @property
    def formula(self) -> str:
        """The measure as a human-readable formula."""
        return (
            f"round(({self.expr}) / ({self.per}), {self.places})"
            if self.per
            else self.expr
        )

    @property
    def sql(self) -> str:
        """The SQL expression for custom queries. Ratios are truncated at `places + 1` to avoid double rounding."""
        if not self.per:
            return self.expr
        scaled_numerator = (
            f"CAST({self.expr} AS DECIMAL(30, 6)) * {10 ** (self.places + 1)}"
        )
        scaled_quotient = (
            f"{scaled_numerator} DIV nullif(CAST({self.per} AS DECIMAL(30, 6)), 0)"
        )
        return f"round(({scaled_quotient}) * 0.{'0' * self.places}1, {self.places})"


@dataclass(frozen=True)
class ViewDefinition:
    """A source table, the tables joined to it, and the dimensions and measures over the result.

    Expressions refer to the source table as `source` and must qualify joined columns with the join name.
    """

    name: str
    source: str
    joins: tuple[Join, ...] = ()
    dimensions: tuple[Dimension, ...] = ()
    measures: tuple[Measure, ...] = ()
    comment: str = ""

    def __post_init__(self) -> None:
        field_names = [field.name for field in (*self.dimensions, *self.measures)]
        table_aliases = [SOURCE, *(join.name for join in self.joins)]
        for names in (field_names, table_aliases):
            if duplicates := [
                name for name, count in Counter(names).items() if count > 1
            ]:
                raise MetricError(
                    f"{self.name} defines {', '.join(duplicates)} more than once"
                )
        for join in self.joins:
            join.key_pairs()

    @classmethod
    def from_yaml(cls, name: str, text: str) -> "ViewDefinition":
        """Parse a YAML definition with the keys `source`, `joins`, `dimensions`, `measures` and `comment`.

        `version` is accepted but ignored. Unknown keys are rejected, since ignoring them could change results.
        """
        try:
            config = yaml.safe_load(text)
            if unknown_keys := config.keys() - _DEFINITION_KEYS:
                raise MetricError(
                    f"{name} is not a valid definition: unknown keys {sorted(map(str, unknown_keys))}"
                )
            # YAML parses an unquoted `on` as the boolean true.
            joins = [
                {"on" if key is True else key: join[key] for key in join}
                for join in config.get("joins", ())
            ]
            return cls(
                name,
                config["source"],
                tuple(Join(**entry) for entry in joins),
                tuple(Dimension(**entry) for entry in config.get("dimensions", ())),
                tuple(Measure(**entry) for entry in config.get("measures", ())),
                config.get("comment", ""),
            )
        except (yaml.YAMLError, AttributeError, KeyError, TypeError) as error:
            raise MetricError(f"{name} is not a valid definition: {error!r}") from error

    @classmethod
    def built_in(cls, name: str) -> "ViewDefinition":
        """Load a bundled definition from the `views` directory: `finance` or `claims`."""
        return cls.from_yaml(
            name,
            (files(__package__) / "views" / f"{name}.yaml").read_text(encoding="utf-8"),
        )

    def extended(
        self, dimensions: Sequence[Dimension] = (), measures: Sequence[Measure] = ()
    ) -> "ViewDefinition":
        """Return a copy with additional dimensions or measures. Exact duplicates are ignored."""
        return dataclasses.replace(
            self,
            dimensions=tuple(dict.fromkeys([*self.dimensions, *dimensions])),
            measures=tuple(dict.fromkeys([*self.measures, *measures])),
        )

    def joins_for(self, expressions: Iterable[str]) -> list[Join]:
        """Return the joins required by the expressions, including transitive dependencies."""
        sql_text = " ".join(expressions)
        required_joins = []
        for join in reversed(self.joins):
            if re.search(
                rf"\b{re.escape(join.name)}`?\s*\.", sql_text, flags=re.IGNORECASE
            ):
                required_joins.insert(0, join)
                sql_text += f" {join.on}"
        return required_joins
