"""Column expressions used by every job.

Each helper returns a ``pyspark.sql.Column`` built only from built-in
functions, so it stays inside whole-stage code generation and runs
JVM-side on every executor.
"""

from thermocast.functions.calendar import date_parts, week_index, weekend_flag
from thermocast.functions.encoding import (
    CONTEXT_SCHEMES,
    context_id,
    entity_id,
    floor_bin,
)
from thermocast.functions.errors import error_terms, metric_aggregates
from thermocast.functions.split import holdout_bucket, is_test_bucket
from thermocast.functions.temperature import (
    checked_integer_text,
    is_integer_text,
    is_missing_text,
    usable_temperature,
)

__all__ = [
    "CONTEXT_SCHEMES",
    "checked_integer_text",
    "context_id",
    "date_parts",
    "entity_id",
    "error_terms",
    "floor_bin",
    "holdout_bucket",
    "is_integer_text",
    "is_missing_text",
    "is_test_bucket",
    "metric_aggregates",
    "usable_temperature",
    "week_index",
    "weekend_flag",
]
