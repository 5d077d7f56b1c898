"""Semantic layer for querying metrics by dimensions over two related tables, each metric at its own table's grain."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.labels import all_of
from hearthbook.functions.ratios import EXPOSURE_TYPE, safe_divide
from hearthbook.operators.scaling import skew_aware_join, combine_summaries

_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(*values),
}


class RequestError(ValueError):
    """Raised when a request is invalid, such as one that uses an unknown, ambiguous or misplaced term."""


@dataclass(frozen=True)
class Filter:
    """A condition on a dimension or fact, such as ``Filter("LTV", ">", 80)``."""

    field: str
    comparison: str
    value: Any

    def __post_init__(self):
        if self.comparison not in _COMPARISON_OPERATORS:
            raise RequestError(
                f"unknown comparison {self.comparison!r}; use one of {list(_COMPARISON_OPERATORS)}"
            )

    def condition(self) -> Column:
        return _COMPARISON_OPERATORS[self.comparison](F.col(self.field), self.value)


@dataclass(frozen=True)
class Field:
    """A stored column, or one computed by ``expression``. The shared join key has no ``table``.

    ``needs_partner`` marks a field that requires joining both tables even though it comes from only one.
    Questions can filter and group by a field that lists its ``values`` as (word, value) pairs. They can
    apply a threshold to a numeric field that has a ``band``, and group it into buckets of that width.
    """

    name: str
    table: str | None
    synonyms: tuple[str, ...] = ()
    expression: Callable[[], Column] | None = None
    needs_partner: bool = False
    values: tuple[tuple[str, str], ...] = ()
    band: int | None = None


@dataclass(frozen=True)
class Metric:
    """The sum or mean of a field, or the distinct count of a table's keys, over rows matching the ``only`` filter.

    ``nouns`` are the words that questions use for the entities being counted.
    """

    name: str
    table: str
    aggregation: Literal["sum", "mean", "count"]
    field: str | None = None
    synonyms: tuple[str, ...] = ()
    only: Filter | None = None
    nouns: tuple[str, ...] = ()

    def partial(self) -> Column:
        """Return the partial aggregate for one key: a struct of the sum and the non-null count."""
        value = F.col(self.field) if self.field else F.lit(1)
        value = F.when(self.only.condition(), value) if self.only else value
        return F.struct(
            F.sum(value).alias("total"), F.count(value).alias("rows")
        ).alias(self.name)

    def final(self, key: str) -> Column:
        """Return the final aggregate, which merges the partial aggregates into the metric value."""
        total = F.col(self.name)["total"]
        row_count = F.col(self.name)["rows"]
        if self.aggregation == "count":
            return F.count(F.when(row_count > 0, F.col(key))).alias(self.name)
        if self.aggregation == "sum":
            return F.sum(total).cast(EXPOSURE_TYPE).alias(self.name)
        return safe_divide(F.sum(total), F.sum(row_count)).alias(self.name)


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from table ``many`` to table ``one`` on the shared join ``key``."""

    many: str
    one: str
    key: str


def satisfies_bound(value: Column) -> Column:
    """Compare ``value`` to the row's ``bound`` using the row's ``comparison`` operator."""
    comparisons = ("<", "<=", ">", ">=")
    conditions = {
        op: _COMPARISON_OPERATORS[op](value, F.col("bound")) for op in comparisons
    }
    return F.coalesce(
        *(
            F.when(F.col("comparison") == op, condition)
            for op, condition in conditions.items()
        )
    )


def spoken(term: str) -> str:
    """Normalise a term to lower case, replacing underscores, hyphens and repeated whitespace with single spaces."""
    return " ".join(term.lower().replace("_", " ").replace("-", " ").split())


@dataclass(frozen=True)
class Model:
    """A semantic model of two tables: their key columns, relationship, dimensions, facts and metrics."""

    table_keys: Mapping[str, str]
    relationship: Relationship
    dimensions: tuple[Field, ...]
    facts: tuple[Field, ...]
    metrics: tuple[Metric, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        """All dimensions and facts."""
        return (*self.dimensions, *self.facts)

    def vocabulary(self) -> dict[str, list[Field | Metric]]:
        """Map each normalised name and synonym to the fields and metrics it can refer to."""
        entries_by_term: dict[str, list[Field | Metric]] = {}
        for entry in (*self.fields, *self.metrics):
            for term in dict.fromkeys(map(spoken, (entry.name, *entry.synonyms))):
                entries_by_term.setdefault(term, []).append(entry)
        return entries_by_term

    def field(self, term: str) -> Field:
        """Return the dimension or fact with this name or synonym."""
        return self._resolve(term, Field)

    def metric(self, term: str) -> Metric:
        """Return the metric with this name or synonym."""
        return self._resolve(term, Metric)

    def _resolve(self, term: str, expected_type: type):
        matches = self.vocabulary().get(spoken(term), [])
        if len(matches) > 1:
            raise RequestError(
                f"{term!r} is ambiguous: {[entry.name for entry in matches]}"
            )
        if not matches or not isinstance(matches[0], expected_type):
            raise RequestError(
                f"the model has no {expected_type.__name__.lower()} called {term!r}"
            )
        return matches[0]


def _aggregate(
    df: DataFrame, key: str, metrics: Sequence[Metric], group_by: Sequence[str]
) -> DataFrame:
    """Aggregate in two stages, by key first, so that multiple distinct counts share one shuffle without expanding rows."""
    has_distinct_count = any(metric.aggregation == "count" for metric in metrics)
    grain = dict.fromkeys([*group_by, key]) if has_distinct_count else group_by
    partial_aggregates = df.groupBy(*grain).agg(
        *(metric.partial() for metric in metrics)
    )
    return partial_aggregates.groupBy(*group_by).agg(
        *(metric.final(key) for metric in metrics)
    )


def answer(
    model: Model,
    tables: Mapping[str, DataFrame],
    metrics: Sequence[str] = (),
    dimensions: Sequence[str] = (),
    filters: Sequence[Filter] = (),
) -> DataFrame:
    """Compute the metrics grouped by the dimensions, or select the fields if there are no metrics. Accepts synonyms.

    The tables are inner joined only if the request references both, in which case unmatched rows are dropped.
    A table's metrics count each of its rows once per group, because the other table is first deduplicated
    on the join key and its grouping columns.
    """
    requested_metrics = list(
        {metric.name: metric for metric in map(model.metric, metrics)}.values()
    )
    group_fields = list(
        {field.name: field for field in map(model.field, dimensions)}.values()
    )
    filter_fields = [model.field(predicate.field) for predicate in filters]
    if not requested_metrics and not group_fields:
        raise RequestError("a request needs a metric or a dimension")

    relationship = model.relationship
    required_tables = {
        entry.table
        for entry in (*requested_metrics, *group_fields, *filter_fields)
        if entry.table
    } or {relationship.one}
    if any(field.needs_partner for field in (*group_fields, *filter_fields)):
        required_tables = {relationship.many, relationship.one}

    def prepare_table(table: str) -> DataFrame:
        fields = [field for field in model.fields if field.table == table]
        computed_columns = {
            field.name: field.expression() for field in fields if field.expression
        }
        conditions = (
            replace(predicate, field=field.name).condition()
            for predicate, field in zip(filters, filter_fields)
            if field.table in (table, None)
        )
        return tables[table].withColumns(computed_columns).filter(all_of(conditions))

    prepared_tables = {table: prepare_table(table) for table in sorted(required_tables)}
    group_columns = [field.name for field in group_fields]
    if not requested_metrics and len(prepared_tables) == 1:
        return prepared_tables[min(prepared_tables)].select(*group_columns)
    if not requested_metrics:
        return skew_aware_join(
            prepared_tables[relationship.many],
            prepared_tables[relationship.one],
            relationship.key,
            lookup_repeats=True,
        ).select(*group_columns)

    def aggregate_table(table: str) -> DataFrame:
        df = prepared_tables[table]
        for other_table in prepared_tables.keys() - {table}:
            other_group_columns = [
                field.name for field in group_fields if field.table == other_table
            ]
            df = skew_aware_join(
                df,
                prepared_tables[other_table]
                .select(relationship.key, *other_group_columns)
                .distinct(),
                relationship.key,
            )
        table_metrics = [
            metric for metric in requested_metrics if metric.table == table
        ]
        return _aggregate(df, model.table_keys[table], table_metrics, group_columns)

    summaries = [
        aggregate_table(table)
        for table in sorted({metric.table for metric in requested_metrics})
    ]
    combined = (
        summaries[0]
        if len(summaries) == 1
        else combine_summaries(summaries, group_columns)
    )
    return combined.select(
        *group_columns, *(metric.name for metric in requested_metrics)
    )
