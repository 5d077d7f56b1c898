"""Strict, single-pass extraction of top-level fields from JSON string columns."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hearthbook.functions.labels import any_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Group 1 consumes strings and punctuation; group 2 captures the number that follows them.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def _parse_json_object(text: Column, keys: list[str]) -> Column:
    """Parse ``text`` into a struct of ``values`` and ``error``.

    If the text is exactly one JSON object, ``values`` is ``[object, null]`` and ``error`` is null.
    By default, Spark ignores content after the first value and returns partial results for malformed
    JSON. Wrapping the text in an array makes the former an error, and the corrupt-record field
    exposes the latter.
    """
    record_schema = StructType([StructField(key, StringType()) for key in keys])
    schema = (
        StructType().add("values", ArrayType(record_schema)).add("error", StringType())
    )
    return F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit(",null]}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _parse_with_fast_path(text: Column, keys: list[str]) -> Column:
    """Like ``_parse_json_object``, but avoid parser overhead for a single key with an unescaped string value."""
    if len(keys) > 1:
        return _parse_json_object(text, keys)
    prefix = f'{{{json.dumps(keys[0])}:"'
    use_fast_path = text.rlike(rf'^\Q{prefix}\E[^"\\\x00-\x1f]*+"\}}\z')
    record = F.struct(
        F.substring(text, len(prefix) + 1, F.length(text) - len(prefix) - 2).alias(
            keys[0]
        )
    )
    fast_path_result = F.struct(
        F.array(record, F.lit(None)).alias("values"),
        F.lit(None).cast("string").alias("error"),
    )
    return F.when(use_fast_path, fast_path_result).otherwise(
        _parse_json_object(text, keys)
    )


def _may_be_reformatted_number(value: Column) -> Column:
    """Check for a leading digit or sign and a decimal point, as Spark formats fractions and exponents as doubles."""
    return value.between("-", ":") & value.contains(".")


def with_json_fields(
    df: DataFrame,
    column: str,
    fields: Mapping[str, str],
    validity_column: str | None = None,
) -> DataFrame:
    """Add one string column per entry in ``fields``, which maps column names to top-level JSON keys.

    Keys are matched exactly, and dots are not path separators. Anything other than one complete JSON
    object yields nulls, and false in the optional ``validity_column``. Numbers keep their original format
    and precision: the few rows that contain a fractional number are re-parsed with their numbers quoted.
    """
    keys = list(fields.values())
    values = F.col("_parsed.values")
    error = F.col("_parsed.error")
    record = F.get(values, 0)
    reparsed_record = F.get(
        _parse_json_object(
            F.regexp_replace(column, _NEXT_NUMBER_PATTERN, '$1"$2"'), keys
        )["values"],
        0,
    )
    has_fraction = any_of(_may_be_reformatted_number(record[key]) for key in keys)
    lossless_record = F.when(
        error.isNull() & (F.size(values) == 2),
        F.when(has_fraction, reparsed_record).otherwise(record),
    )

    parsed = df.withColumn(
        "_parsed", _parse_with_fast_path(F.col(column), keys)
    ).withColumn("_parsed", lossless_record)
    # The generator blocks predicate pushdown. Without it, each filter on a field would re-parse the JSON.
    exploded = parsed.withColumn("_record", F.explode(F.array("_parsed")))
    new_columns = {name: F.col("_record")[key] for name, key in fields.items()}
    if validity_column:
        new_columns[validity_column] = F.col("_record").isNotNull()
    return exploded.withColumns(new_columns).drop("_parsed", "_record")


def may_contain_text(column: str, text: str) -> Column:
    """Return a cheap pre-filter that avoids parsing most rows; false only if no JSON string contains ``text``."""
    has_short_escape = any(character in '"\\/' or character < " " for character in text)
    return F.col(column).contains(text) | F.col(column).contains(
        "\\" if has_short_escape else "\\u"
    )
