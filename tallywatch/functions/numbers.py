"""Numeric expressions that treat NaN as missing. By default, Spark sorts NaN above every number."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, as_column


def is_number(value: ColumnOrName) -> Column:
    """Check whether the value is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def normalize_zero(value: ColumnOrName) -> Column:
    """Replace -0.0 with 0.0. The two compare equal but have different binary representations."""
    return as_column(value) + 0.0


def exceeds(value: ColumnOrName, limit: float | None) -> Column:
    """Check whether the value is strictly greater than the limit. False for NaN.

    NaN is excluded with a comparison because `isnan` would prevent predicate pushdown.
    """
    value = as_column(value)
    return (value > F.lit(limit)) & (value <= math.inf)


def logistic(log_odds: Column) -> Column:
    """Convert natural log odds to a probability between 0 and 1."""
    return 1 / (1 + F.exp(-log_odds))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum values, optionally filtered by `where`. Return 0 if there are none."""
    return F.coalesce(
        F.sum(value if where is None else F.when(where, as_column(value))), F.lit(0)
    )


def count_edges_below(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Count the edges strictly below the value by binary search. `edges` must be ascending."""
    value = as_column(value)

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        upper_branch = F.when(value > edges[middle], search(middle + 1, high))
        return upper_branch.otherwise(search(low, middle))

    return search(0, len(edges))
