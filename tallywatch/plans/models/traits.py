"""Non-null categorical transaction features (traits) and scorecards that map them to points."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, as_column
from tallywatch.functions.numbers import count_edges_below, is_number
from tallywatch.operators.quantiles import log_bin
from tallywatch.operators.skew import LookupTable, fits_broadcast
from tallywatch.sources.scratch import materialize

_SHARE_BIN_EDGES = (0, 0.01, 0.03, 0.1, 0.25, 0.5, 0.75, 0.899, 1, 2)


def balance_share() -> Column:
    """Return the ratio of amount to opening balance, or null if the balance is zero."""
    return F.try_divide("amount", "opening_balance")


def magnitude_bin(value: ColumnOrName, bins_per_doubling: int = 1) -> Column:
    """Return the value's signed log-scale bin, or null if the value is missing."""
    return F.when(is_number(value), log_bin(as_column(value), bins_per_doubling))


def share_band() -> Column:
    """Bin the ratio of amount to opening balance; return null if the ratio is undefined."""
    return F.when(
        is_number(balance_share()), count_edges_below(balance_share(), _SHARE_BIN_EDGES)
    )


def trait(*columns: ColumnOrName) -> Column:
    """Concatenate the columns into one categorical feature, treating null as its own category."""
    string_columns = [
        F.coalesce(as_column(column).cast("string"), F.lit("?")) for column in columns
    ]
    return F.concat_ws("|", *string_columns)


class Scorecard:
    """A points lookup backed by a materialized table of `trait`, `value` and `points`.

    A small table is broadcast once for all traits. A large one gets a `LookupTable` per trait.
    """

    def __init__(self, table: DataFrame):
        join_key = F.xxhash64("trait", "value").alias("_entry")
        self._entries = table.select("trait", join_key, "points")
        self._lookups: dict[str, LookupTable] = {}

    def to_points(self, df: DataFrame, traits: Iterable[str]) -> DataFrame:
        """Replace each trait column with its points, using 0 for values not in the scorecard."""
        for name in traits:
            keyed_df = df.withColumn("_entry", F.xxhash64(F.lit(name), name))
            joined_df = self._lookup(name).join(keyed_df, "left").fillna(0.0, "points")
            df = joined_df.withColumn(name, F.col("points")).drop("_entry", "points")
        return df

    def _lookup(self, name: str) -> LookupTable:
        if name not in self._lookups:
            entries = self._entries
            if not fits_broadcast(entries):
                entries = materialize(entries.filter(F.col("trait") == name))
            self._lookups[name] = LookupTable(entries.drop("trait"), "_entry")
        return self._lookups[name]
