"""Semantic model of loans and applicants, loaded from a JSON file such as the bundled ``lending_model.json``.

The file defines the attributes of ``Model`` and its components. An ``expression`` is either the name of one
of the two lending ratios or Spark SQL. Name and synonym matching ignores case, hyphens and underscores.
"""

import json
from functools import partial
from importlib import resources
from pathlib import Path

from pyspark.sql import functions as F

from hearthbook.functions.ratios import dti_ratio, ltv_ratio
from hearthbook.operators.semantic import Field, Filter, Metric, Model, Relationship

LOANS = "loan_applications"
APPLICANTS = "applicant_profiles"
_RATIO_EXPRESSIONS = {"ltv_ratio": ltv_ratio, "dti_ratio": dti_ratio}


def _build_field(
    expression: str | None = None, synonyms=(), values=None, **attributes
) -> Field:
    expression_fn = expression and _RATIO_EXPRESSIONS.get(
        expression, partial(F.expr, expression)
    )
    value_aliases = tuple(
        (alias, value)
        for value, aliases in (values or {}).items()
        for alias in (value, *aliases)
    )
    return Field(
        synonyms=tuple(synonyms),
        expression=expression_fn,
        values=value_aliases,
        **attributes
    )


def _build_metric(
    only: list | None = None, synonyms=(), nouns=(), **attributes
) -> Metric:
    return Metric(
        synonyms=tuple(synonyms),
        nouns=tuple(nouns),
        only=only and Filter(*only),
        **attributes
    )


def load_model(model_file: str | None = None) -> Model:
    """Load a semantic model from a JSON file, defaulting to the one bundled with the library."""
    path = (
        Path(model_file)
        if model_file
        else resources.files(__package__) / "lending_model.json"
    )
    config = json.loads(path.read_text())
    return Model(
        table_keys=config["table_keys"],
        relationship=Relationship(**config["relationship"]),
        dimensions=tuple(_build_field(**entry) for entry in config["dimensions"]),
        facts=tuple(_build_field(**entry) for entry in config["facts"]),
        metrics=tuple(_build_metric(**entry) for entry in config["metrics"]),
    )


LENDING_MODEL = load_model()
