"""Column expressions for batch and streaming queries, using only built-in Spark functions."""

from collections.abc import Callable, Iterable, Mapping
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    conditions = list(conditions)
    return _tree_reduce(or_, conditions) if conditions else F.lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    conditions = list(conditions)
    return _tree_reduce(and_, conditions) if conditions else F.lit(True)


def holds(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def _tree_reduce(
    combine: Callable[[Column, Column], Column], columns: list[Column]
) -> Column:
    """Reduce as a balanced tree; a chain of a thousand conditions would overflow Spark's stack."""
    if len(columns) == 1:
        return columns[0]
    middle = len(columns) // 2
    return combine(
        _tree_reduce(combine, columns[:middle]), _tree_reduce(combine, columns[middle:])
    )
