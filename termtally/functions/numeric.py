"""Helpers for numeric columns, literals and expensive expressions."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_nan(value: Column) -> Column:
    """Replace null with NaN. Averages skip nulls but propagate NaN, so undefined values stay visible."""
    return F.coalesce(value, F.lit(math.nan))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning NaN on division by zero regardless of ANSI mode."""
    return null_to_nan(F.try_divide(numerator, denominator))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that ``select`` or ``withColumn`` evaluates it once per row, even if later filters use it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at every reference.
    The optimizer cannot inline generator output, so this uses a generator that emits exactly one row.
    """
    return F.explode_outer(F.array(value))


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sending it to the JVM in one call instead of one per element as ``lit`` does."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
