"""Deduplication and per-key row selection, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, alias_columns
from tallywatch.sources.sizes import repartition_for_parallelism


def deduplicate_by_id(
    rows: DataFrame,
    id_column: str,
    *columns: ColumnOrName,
    bucketed_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null ID, assuming rows with the same ID are exact duplicates.

    Only the ID and `columns` are shuffled. If no columns are given, full rows are kept and sorted
    by ID, which is cheaper than hashing them. Full rows need no shuffle if the input is
    `bucketed_by` columns whose values match across duplicates.
    """
    partitioned_df = (
        rows if bucketed_by else repartition_for_parallelism(rows, id_column)
    )
    non_null_df = partitioned_df.filter(F.isnotnull(id_column))
    if columns:
        return non_null_df.select(id_column, *columns).distinct()
    return first_per_key(non_null_df, [*bucketed_by, id_column], [id_column])


def distinct_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the distinct non-null values of `id_column`."""
    return (
        repartition_for_parallelism(rows, id_column)
        .select(id_column)
        .dropna()
        .distinct()
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies the rank limit within each task first, so a hot key shuffles one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key in the given order."""
    return first_per_key(rows, keys, [F.desc(name) for name in order_by])


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it. It cannot push
    those filters below a generator, so this uses one that yields exactly one row per input row.
    """
    values = F.struct(*alias_columns(columns))
    return rows.select("*", F.inline(F.array(values)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result_df, *other_dfs = dfs
    for other_df in other_dfs:
        result_df = result_df.unionByName(other_df, allowMissingColumns=True)
    return result_df
