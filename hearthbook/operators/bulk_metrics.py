"""Answer metric requests in bulk from pre-aggregated histograms of the loan book.

A request groups and filters by *labels*, and may compare one numeric field with a bound. Whether a loan,
applicant or id satisfies that predicate within a group depends only on its max or min value in the group.
Each is therefore counted once per label combination in use, at that extreme, and a request sums the bins
on one side of its bound. The cost of processing the loan book scales with the model, not the number of
requests. Results match ``semantic.answer``, except that a group with nothing to count produces no row.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hearthbook.functions.labels import all_of
from hearthbook.functions.ratios import EXPOSURE_TYPE, safe_divide
from hearthbook.operators.question_grammar import PAIRED
from hearthbook.operators.scaling import (
    skew_aware_join,
    union_by_name,
    with_membership_flag,
)
from hearthbook.operators.semantic import Field, Metric, Model, satisfies_bound
from hearthbook.sources.literals import empty_table
from hearthbook.sources.scratch import materialize, releasing_shuffles

_REQUEST = ["request", "privileged", "measure"]
_ANSWERS = "request string, privileged boolean, measure string, dimension_values array<string>, answer string"
# Values beyond this many bands fall into a single overflow band.
_BANDS = 20
# Up to this many distinct bounds are compared individually. Above that, values are quantized to a common step.
_LISTED_BOUNDS = 64
_SIGNS = {"min": -1, "max": 1}
_TOTAL = "decimal(28,2)"


def _group_label(field: Field) -> Column:
    if not field.band:
        return F.col(field.name).cast("string")
    value = F.col(field.name)
    overflow_start = _BANDS * field.band
    band_start = F.floor(value / field.band) * field.band
    band_label = F.concat(
        band_start.cast("string"),
        F.lit(" to under "),
        (band_start + field.band).cast("string"),
    )
    return (
        F.when(value < 0, "under 0")
        .when(value >= overflow_start, f"{overflow_start} or more")
        .otherwise(band_label)
    )


def _build_label_columns(model: Model, table: str) -> dict[str, Column]:
    """Return a table's groupable fields, plus a flag per filtered metric marking the rows it includes."""
    fields = [
        field
        for field in model.fields
        if field.table == table and (field.values or field.band)
    ]
    filtered_metrics = [
        metric for metric in model.metrics if metric.table == table and metric.only
    ]
    metric_flags = {
        metric.name: metric.only.condition().cast("string")
        for metric in filtered_metrics
    }
    return {field.name: _group_label(field) for field in fields} | metric_flags


def _to_cents(name: str) -> Column:
    return (F.col(name).cast("decimal(18,2)") * 100).cast("long")


def _quantize_filter_fields(requests: DataFrame) -> dict[str, Column]:
    """Quantize each filter field, in cents, as coarsely as possible while preserving every bound comparison."""
    bound = F.col("bound")
    bounds = requests.filter(bound.isNotNull()).select("field", "bound").distinct()
    bound_rows = bounds.limit(_LISTED_BOUNDS + 1).collect()
    if len(bound_rows) <= _LISTED_BOUNDS:
        fields = sorted({row.field for row in bound_rows})
        return {
            name: _quantize_to_bounds(
                name, sorted(row.bound for row in bound_rows if row.field == name)
            )
            for name in fields
        }

    bound_step = F.coalesce(
        *(
            F.when(bound % 10**exponent == 0, 10**exponent)
            for exponent in range(9, -1, -1)
        )
    )
    bound_stats = bounds.groupBy("field").agg(
        F.min(bound_step), F.min(bound), F.max(bound)
    )
    levels = {}
    for name, step, min_bound, max_bound in bound_stats.collect():
        cents = _to_cents(name)
        remainder = F.pmod(_to_cents(name), F.lit(step))
        quantized = cents - remainder + (remainder > 0).cast("long")
        levels[name] = (
            F.when(cents < min_bound, min_bound - 1)
            .when(cents > max_bound, max_bound + 1)
            .otherwise(quantized)
        )
    return levels


def _quantize_to_bounds(name: str, bounds: Sequence[int]) -> Column:
    """Quantize a field to one level per bound and one per adjacent interval. ``bounds`` must be ascending."""
    cents = _to_cents(name)
    level_cases = [
        F.when(cents >= bound, F.least(cents, F.lit(bound + 1)))
        for bound in reversed(bounds)
    ]
    return F.coalesce(*level_cases, F.when(cents.isNotNull(), bounds[0] - 1))


def _select_labels_and_extremes(
    model: Model, table: str, levels: Mapping[str, Column], names: Sequence[str]
) -> dict[str, Column]:
    """Return the table's label and extreme columns listed in ``names``. A min is the max of the negated values."""
    table_levels = {
        name: level
        for name, level in levels.items()
        if model.field(name).table == table
    }
    extremes = {
        f"{side}_{name}": level * sign
        for name, level in table_levels.items()
        for side, sign in _SIGNS.items()
    }
    return {
        name: column.alias(name)
        for name, column in (_build_label_columns(model, table) | extremes).items()
        if name in names
    }


def _with_computed_fields(
    model: Model, tables: Mapping[str, DataFrame], table: str
) -> DataFrame:
    computed_fields = [
        field for field in model.fields if field.table == table and field.expression
    ]
    return tables[table].withColumns(
        {field.name: field.expression() for field in computed_fields}
    )


def _aggregate_cells(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Collect ``cells`` per privilege level and ``key``: the distinct label combinations with their extremes."""
    cell_columns = [name for name in df.columns if name not in ("privileged", key)]
    extremes = [F.max(name).alias(name) for name in cell_columns if name not in labels]
    cells = df.groupBy(
        "privileged", key, *(name for name in cell_columns if name in labels)
    ).agg(F.lit(0), *extremes)
    return cells.groupBy("privileged", key).agg(
        F.sort_array(F.collect_list(F.struct(*cell_columns))).alias("cells")
    )


def _sum_metrics(metrics: Sequence[Metric]) -> list[Column]:
    counts = [f"rows_{metric.name}" for metric in metrics]
    totals = [
        f"total_{metric.name}" for metric in metrics if metric.aggregation != "count"
    ]
    return [F.sum(name).alias(name) for name in counts] + [
        F.sum(name).cast(_TOTAL).alias(name) for name in totals
    ]


def _aggregate_units(
    model: Model,
    tables: Mapping[str, DataFrame],
    metrics: Sequence[Metric],
    levels: Mapping[str, Column],
    labels: Sequence[str],
    extremes: Sequence[str],
) -> DataFrame:
    """Reduce the units (rows and ids) of the metrics' table to ``cells``, summing units with identical cells.

    A unique id is counted along with its row. Only rows with a duplicate id are grouped by id.
    """
    table = metrics[0].table
    relationship = model.relationship
    names = [*labels, *extremes]
    related_table = (
        relationship.one if table == relationship.many else relationship.many
    )
    key = model.table_keys[table]
    base_columns, related_columns = (
        _select_labels_and_extremes(model, side, levels, names)
        for side in (table, related_table)
    )
    paired_flag = F.lit("true").alias(PAIRED)
    related_df = _with_computed_fields(model, tables, related_table).select(
        "privileged", relationship.key, paired_flag, *related_columns.values()
    )

    base_df = _with_computed_fields(model, tables, table)
    id_count_columns = []
    is_repeated = F.col("is_repeated")
    metric_columns = []
    for metric in metrics:
        if metric.aggregation == "count":
            id_count_columns.append(f"rows_{metric.name}")
            is_counted = F.col(key).isNotNull() & ~is_repeated
        else:
            value = F.col(metric.field).cast("decimal(18,2)")
            metric_columns.append(value.alias(f"total_{metric.name}"))
            is_counted = value.isNotNull()
        metric_columns.append(F.when(is_counted, 1).alias(f"rows_{metric.name}"))
    if id_count_columns:
        duplicate_ids = (
            base_df.dropna(subset=key)
            .groupBy("privileged", key)
            .count()
            .filter("count > 1")
            .drop("count")
        )
        base_df = with_membership_flag(
            base_df, materialize(duplicate_ids), "is_repeated"
        )
    else:
        base_df = base_df.withColumn("is_repeated", F.lit(False))

    repeated_id = F.when(is_repeated, F.col(key)).alias("repeated_id")
    projected = base_df.select(
        "privileged",
        relationship.key,
        repeated_id,
        *base_columns.values(),
        *metric_columns,
    )
    joined = skew_aware_join(
        projected,
        _aggregate_cells(related_df, relationship.key, labels),
        ["privileged", relationship.key],
        "left",
    )
    aggregated = materialize(
        joined.groupBy("privileged", "repeated_id", *base_columns, "cells").agg(
            *_sum_metrics(metrics)
        )
    )

    def add_base_columns(related_cell: Column) -> Column:
        return F.struct(
            *(
                (F.col(name) if name in base_columns else related_cell[name]).alias(
                    name
                )
                for name in names
            )
        )

    unmatched_cells = F.array(F.get("cells", 0))
    units = aggregated.withColumn(
        "cells", F.transform(F.coalesce("cells", unmatched_cells), add_base_columns)
    ).drop(*base_columns)
    duplicate_id_cells = units.dropna(subset="repeated_id").select(
        "privileged", "repeated_id", F.inline_outer("cells")
    )
    id_units = _aggregate_cells(duplicate_id_cells, "repeated_id", labels).select(
        "*", *(F.lit(1).alias(name) for name in id_count_columns)
    )
    return union_by_name([units, id_units]) if id_count_columns else units


def _build_histogram(
    model: Model,
    tables: Mapping[str, DataFrame],
    specs: Sequence[Row],
    levels: Mapping[str, Column],
    labels: list[str],
) -> DataFrame:
    """Build the histogram bins for metrics on the same table.

    Units that no predicate on a given extreme can distinguish are pre-aggregated. Label combinations
    are then expanded within each remaining row, so that the expansion only shuffles bins.
    """
    metrics = [model.metric(name) for name in sorted({spec.measure for spec in specs})]
    used_labels = {PAIRED} | {
        name
        for spec in specs
        for bit, name in enumerate(labels)
        if spec.labels >> bit & 1
    }
    label_bits = {name: bit for bit, name in enumerate(labels) if name in used_labels}
    extremes = sorted({spec.extreme for spec in specs})
    units = _aggregate_units(
        model,
        tables,
        metrics,
        levels,
        list(label_bits),
        [name for name in extremes if name],
    )

    def select_level(cell: Column) -> Column:
        level = F.coalesce(
            *(
                F.when(F.col("extreme") == name, cell[name] if name else 0)
                for name in extremes
            )
        )
        return F.struct(
            *(cell[name].alias(name) for name in label_bits),
            level.cast("long").alias("level"),
        )

    def apply_label_mask(cell: Column) -> Column:
        masked_labels = (
            F.when(F.getbit("labels", F.lit(bit)) == 1, cell[name]).alias(name)
            for name, bit in label_bits.items()
        )
        return F.struct(
            F.struct(*masked_labels).alias("group"), cell["level"].alias("level")
        )

    def is_last_in_group(cell: Column, index: Column) -> Column:
        return ~cell["group"].eqNullSafe(F.get("cells", index + 1)["group"])

    def build_bin(metric: Metric) -> Column:
        is_id_count = metric.aggregation == "count"
        row_count = F.col(f"rows_{metric.name}")
        total = F.lit(0).cast(_TOTAL) if is_id_count else F.col(f"total_{metric.name}")
        bin_struct = F.struct(
            F.lit(metric.name).alias("measure"),
            total.alias("total"),
            row_count.alias("rows"),
        )
        return F.when(row_count.isNotNull(), bin_struct) if is_id_count else bin_struct

    label_masks = (
        F.when(
            F.col("extreme") == name,
            F.lit(sorted({spec.labels for spec in specs if spec.extreme == name})),
        )
        for name in extremes
    )
    sign = F.when(F.col("extreme").startswith("min"), _SIGNS["min"]).otherwise(
        _SIGNS["max"]
    )
    return (
        units.withColumn("extreme", F.explode(F.lit(extremes)))
        .withColumn("cells", F.transform("cells", select_level))
        .groupBy("privileged", "extreme", "cells")
        .agg(*_sum_metrics(metrics))
        .withColumn("labels", F.explode(F.coalesce(*label_masks)))
        .withColumn("cells", F.sort_array(F.transform("cells", apply_label_mask)))
        .select("*", F.inline_outer(F.filter("cells", is_last_in_group)))
        .groupBy(
            "privileged",
            "labels",
            "extreme",
            "level",
            *(F.col("group")[name].alias(name) for name in label_bits),
        )
        .agg(*_sum_metrics(metrics))
        .select(
            "privileged",
            "labels",
            *(
                name if name in label_bits else F.lit(None).cast("string").alias(name)
                for name in labels
            ),
            "extreme",
            (F.col("level") * sign).alias("level"),
            F.inline(F.array(*map(build_bin, metrics))),
        )
        .dropna(subset="measure")
    )


def _format_answer(metrics: Sequence[Metric]) -> Column:
    total, row_count = F.col("total"), F.col("rows")
    aggregates = {
        "count": F.coalesce(row_count, F.lit(0)),
        "sum": total.cast(EXPOSURE_TYPE),
        "mean": safe_divide(total, row_count),
    }
    answers = {
        metric.name: aggregates[metric.aggregation].cast("string") for metric in metrics
    }
    return F.coalesce(
        *(F.when(F.col("measure") == name, answer) for name, answer in answers.items())
    )


def answer_summaries(
    model: Model, tables: Mapping[str, DataFrame], parsed_requests: DataFrame
) -> DataFrame:
    """Return one row per ``request``, privilege level, ``measure`` and group, with ``answer`` as a string.

    ``parsed_requests`` holds summary requests from ``QuestionGrammar``. It and the tables need a ``privileged`` column.
    """
    labels = [
        PAIRED,
        *(
            name
            for table in model.table_keys
            for name in _build_label_columns(model, table)
        ),
    ]
    filter_values = {
        name: F.when(F.col("measure") == name, "true").otherwise(F.col("filters")[name])
        for name in labels
    }
    is_grouped = {name: F.array_contains("dimensions", name) for name in labels}
    label_mask = sum(
        (filter_values[name].isNotNull() | is_grouped[name]).cast("long") * 2**bit
        for bit, name in enumerate(labels)
    )
    extreme_prefix = F.when(F.col("comparison").startswith(">"), "max_").otherwise(
        "min_"
    )
    requests = materialize(
        parsed_requests.dropDuplicates(["request", "privileged"])
        .withColumn("measure", F.explode("measures"))
        .select(
            *_REQUEST,
            "dimensions",
            "field",
            "comparison",
            _to_cents("bound").alias("bound"),
            label_mask.alias("labels"),
            F.coalesce(F.concat(extreme_prefix, "field"), F.lit("")).alias("extreme"),
            *(value.alias(f"wanted_{name}") for name, value in filter_values.items()),
        )
    )
    specs_by_table = defaultdict(list)
    levels = _quantize_filter_fields(requests)
    for spec in requests.select("measure", "labels", "extreme").distinct().collect():
        specs_by_table[model.metric(spec.measure).table].append(spec)
    if not specs_by_table:
        return empty_table(parsed_requests.sparkSession, _ANSWERS)

    with releasing_shuffles(parsed_requests.sparkSession):
        histograms = [
            materialize(_build_histogram(model, tables, specs, levels, labels))
            for specs in specs_by_table.values()
        ]
    matches_filters = all_of(
        F.col(f"wanted_{name}").isNull() | (F.col(f"wanted_{name}") == F.col(name))
        for name in labels
    )
    # Hint a sort-merge join: both sides compress so well that their on-disk size would wrongly trigger a broadcast.
    sums = (
        skew_aware_join(
            union_by_name(histograms),
            requests.hint("merge"),
            ["privileged", "measure", "labels", "extreme"],
        )
        .filter(
            matches_filters
            & (F.col("bound").isNull() | satisfies_bound(F.col("level")))
        )
        .groupBy(
            *_REQUEST,
            *(F.when(is_grouped[name], F.col(name)).alias(name) for name in labels),
        )
        .agg(
            F.sum("total").alias("total"),
            F.sum("rows").alias("rows"),
            F.lit(True).alias("is_found"),
        )
    )
    label_values = F.map_from_arrays(F.lit(labels), F.array(*labels))
    dimension_values = F.transform("dimensions", lambda name: label_values[name]).alias(
        "dimension_values"
    )
    return (
        requests.join(sums, _REQUEST, "left")
        .filter(F.col("is_found") | (F.size("dimensions") == 0))
        .select(
            *_REQUEST, dimension_values, _format_answer(model.metrics).alias("answer")
        )
    )
