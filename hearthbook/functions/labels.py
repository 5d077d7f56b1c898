"""Column expressions for row-level labels and identifiers."""

from collections.abc import Callable, Iterable, Mapping
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _combine_conditions(
    combine: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Combine conditions as a balanced tree so the expression stays shallow even with many conditions."""
    mid = len(conditions) // 2
    return (
        combine(
            _combine_conditions(combine, conditions[:mid]),
            _combine_conditions(combine, conditions[mid:]),
        )
        if mid
        else conditions[0]
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none."""
    return _combine_conditions(or_, [F.lit(False), *conditions])


def all_of(conditions: Iterable[Column]) -> Column:
    """Return the logical AND of the conditions, or true if there are none."""
    return _combine_conditions(and_, [F.lit(True), *conditions])


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order.

    Uses ``concat`` because ``array_compact`` would take the projection out of whole-stage codegen.
    """
    empty_array = F.array().cast("array<string>")
    name_arrays = [
        F.when(condition, F.array(F.lit(name))).otherwise(empty_array)
        for name, condition in conditions.items()
    ]
    return F.concat(empty_array, *name_arrays)


def stable_uuid(namespace: str, name: Column | str) -> Column:
    """Return a deterministic UUID-formatted string, so that replays generate the same id."""
    digest = F.md5(F.concat_ws(":", F.lit(namespace), name))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
