"""Conform raw records to a table schema: types, lengths, required fields and defaults."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.domain import MAX_REASON_LENGTH, PENDING
from hearthbook.functions.labels import matching_condition_names
from hearthbook.operators.json_fields import with_json_fields

_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_EXPONENT_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?0*[0-9]{1,3}\z"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?\z"
)


@dataclass(frozen=True)
class TextField:
    """A string of at most ``length`` code points, passed through unchanged."""

    name: str
    length: int
    default: str | None = None

    def convert(self, text: Column, is_number: Column) -> Column:
        return F.when(F.length(text) <= self.length, text)


@dataclass(frozen=True)
class NumberField:
    """A number or plain decimal string that fits precision ``digits`` after rounding to ``scale``."""

    name: str
    digits: int
    scale: int
    default: str | None = None

    def convert(self, text: Column, is_number: Column) -> Column:
        is_parseable = text.rlike(_PLAIN_DECIMAL_PATTERN) | (
            text.rlike(_EXPONENT_DECIMAL_PATTERN) & is_number
        )
        value = F.when(
            is_parseable, text.try_cast(f"decimal({self.digits},{self.scale})")
        )
        return value.cast("int") if self.scale == 0 and self.digits <= 9 else value


@dataclass(frozen=True)
class TimestampField:
    """A valid timestamp formatted like ``2025-02-11 16:40:07``, with up to six fractional digits."""

    name: str
    default: str | None = None

    def convert(self, text: Column, is_number: Column) -> Column:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


FieldSpecs = Sequence[TextField | NumberField | TimestampField]


def get_field_specs(table_name: str, as_of: datetime) -> FieldSpecs:
    """Return a lending table's field specs. All are required; defaults fill missing fields, not explicit nulls."""
    return {
        "applicant_profiles": (
            TextField("applicant_id", 20),
            TextField("full_name", 100),
            NumberField("annual_income", 12, 2),
            NumberField("credit_score", 4, 0),
            TextField("employment_type", 20),
            NumberField("monthly_debt_obligations", 10, 2),
        ),
        "loan_applications": (
            TextField("application_id", 20),
            TextField("applicant_id", 20),
            NumberField("loan_amount", 14, 2),
            NumberField("property_value", 14, 2),
            TextField("loan_purpose", 20),
            TextField("status", 20, default=PENDING),
        ),
        "exception_logs": (
            TextField("log_id", 36),
            TextField("application_id", 20),
            TextField("flag_reason", MAX_REASON_LENGTH),
            TimestampField("logged_at", default=f"{as_of:%Y-%m-%d %H:%M:%S.%f}"),
        ),
    }[table_name]


def _with_validation_result(df: DataFrame, fields: FieldSpecs) -> DataFrame:
    bad_fields = matching_condition_names(
        {field.name: F.col(field.name).isNull() for field in fields}
    )
    return df.withColumn("bad_fields", bad_fields).withColumn(
        "accepted", F.size("bad_fields") == 0
    )


def conform_lines(lines: DataFrame, fields: FieldSpecs) -> DataFrame:
    """Parse each line's JSON ``payload`` into typed columns, and add ``bad_fields`` and ``accepted``.

    Invalid fields become null. Only the schema is enforced; implausible values that conform to it
    are left to the data quality checks.
    """
    parsed = with_json_fields(
        lines, "payload", {field.name: field.name for field in fields}, "_is_object"
    )

    def convert_field(field: TextField | NumberField | TimestampField) -> Column:
        text = F.col(field.name)
        if field.default is not None:
            is_absent = text.isNull() & ~F.array_contains(
                F.json_object_keys("payload"), field.name
            )
            text = F.when(F.col("_is_object") & is_absent, field.default).otherwise(
                text
            )
        return field.convert(
            text, is_number=F.col("payload").rlike(rf'"{field.name}"\s*:\s*[-0-9]')
        )

    typed = parsed.withColumns({field.name: convert_field(field) for field in fields})
    return _with_validation_result(typed.drop("_is_object"), fields)


def conform_table(df: DataFrame, fields: FieldSpecs) -> DataFrame:
    """Like ``conform_lines``, for tabular input with columns of any type, such as a CSV export."""

    def convert_field(field: TextField | NumberField | TimestampField) -> Column:
        if field.name not in df.columns:
            return field.convert(
                F.lit(field.default).cast("string"), is_number=F.lit(False)
            )
        is_number = F.lit(dict(df.dtypes)[field.name] != "string")
        return field.convert(F.col(field.name).cast("string"), is_number)

    return _with_validation_result(
        df.withColumns({field.name: convert_field(field) for field in fields}), fields
    )
