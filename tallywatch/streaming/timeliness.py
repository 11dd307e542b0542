"""Late-data detection that does not depend on micro-batch boundaries.

A watermark would drop different rows for different batch sizes, and would drop an entire lagging
partition. These streams therefore use none: each message is checked against its own arrival time.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_on_time(time_col: str, tolerance: timedelta) -> Column:
    """Return whether the message arrived at most `tolerance` before or after `time_col`."""
    return F.abs(F.col("arrived_at") - F.col(time_col)) <= tolerance
