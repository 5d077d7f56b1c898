"""Job registry that maps names to the public functions of the job modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthbook.plans import (
    assistant,
    budgets,
    compliance,
    documents,
    flagging,
    governance,
    intake,
    learning,
    metrics,
    monitoring,
    quality,
    release,
    reporting,
    search,
    single_rules,
    telemetry,
)
from hearthbook.streaming import lending as lending_streams
from hearthbook.streaming import library as library_streams
from hearthbook.streaming import monitoring as monitoring_streams

JOB_MODULES = (
    intake,
    metrics,
    compliance,
    reporting,
    governance,
    quality,
    single_rules,
    flagging,
    release,
    telemetry,
    monitoring,
    budgets,
    documents,
    search,
    learning,
    assistant,
    lending_streams,
    monitoring_streams,
    library_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
