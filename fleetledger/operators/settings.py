"""Key-value system settings turned into one typed row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import parse_bool

RETENTION_KEY = "history_retention_days"
DEFAULT_LOCATION_KEY = "default_location_id"
AUTO_ASSIGN_KEY = "auto_assign_location"


def _setting(key: str):
    # The row with the greatest id wins if a key were ever stored twice.
    return F.max_by(F.when(F.col("setting_key") == key, F.col("setting_value")),
                    F.when(F.col("setting_key") == key, F.col("id")))


def typed_settings(settings: DataFrame) -> DataFrame:
    """Exactly one row: history_retention_days int, default_location_id bigint, auto_assign_location bool."""
    raw = settings.agg(_setting(RETENTION_KEY).alias("r"), _setting(DEFAULT_LOCATION_KEY).alias("l"),
                       _setting(AUTO_ASSIGN_KEY).alias("a"))
    return raw.select(
        F.trim(F.col("r")).try_cast("int").alias("history_retention_days"),
        F.trim(F.col("l")).try_cast("bigint").alias("default_location_id"),
        parse_bool("a").alias("auto_assign_location"))


def settings_values(settings: DataFrame) -> dict:
    """The typed settings as plain Python values (one row by construction)."""
    row = typed_settings(settings).first()
    return row.asDict() if row is not None else {
        "history_retention_days": None, "default_location_id": None, "auto_assign_location": None}
