"""String normalization helpers shared by matching, grouping and export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the string is non-empty after trimming spaces."""
    return F.trim(text) != ""


def match_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a name for matching. Return null if it is blank."""
    return F.when(has_text(text), F.lower(F.trim(text)))


def to_single_line(text: ColumnOrName) -> Column:
    """Replace each line feed with a comma and a space."""
    return F.replace(text, F.lit("\n"), F.lit(", "))


def extract_digits(text: ColumnOrName) -> Column:
    """Return only the ASCII digits in the string, or null if there are none."""
    return empty_to_null(F.regexp_replace(text, "[^0-9]+", ""))


def split_reasons(reasons: ColumnOrName) -> Column:
    """Split a comma-separated list of fraud reasons, dropping empty entries."""
    return F.array_remove(F.split(reasons, ", "), "")
