"""Numeric column expressions. Nulls propagate, and division by zero returns null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expm1, expr, log1p, try_divide, when


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``; ``least`` and ``greatest`` would replace null with a bound."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bucketize(value: Column, lower_edges: Sequence[float]) -> Column:
    """Return the zero-based index of the value's left-closed bucket; the last bucket has no upper bound."""
    indexed_edges = reversed(list(enumerate(lower_edges)))
    return coalesce(*[when(value >= edge, index) for index, edge in indexed_edges])


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return try_divide(100.0 * part, total)


def pct_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    return percent(value - base, base)


def log_target(value: Column, inverse: bool = False) -> Column:
    """Apply ln(1 + minutes) to compress the long tail, or undo the transform if ``inverse`` is set."""
    return expm1(value) if inverse else log1p(value)


def residual(actual: Column, predicted: Column) -> Column:
    """Return the residual, which is positive when the trip took longer than predicted."""
    return actual - predicted


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an ``array<double>``."""
    return expr(f"CAST(array({', '.join(features)}) AS array<double>)")
