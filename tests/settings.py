"""Spark session configs that exercise large-data code paths and time zone handling."""

from tallywatch.operators.skew import TASK_ROWS_SETTING

# Force small inputs through the large-table code paths: key splitting and shuffle joins.
LARGE_DATA_CONF = {TASK_ROWS_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": -1}

# A time zone with daylight saving time and a fractional-hour UTC offset.
NON_UTC_TIME_ZONE_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}
