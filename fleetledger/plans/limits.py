"""Rate-limit query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ratelimit
from ..sources.tables import Tables


def rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Per client IP and limiter: window start, hit number and refusal of every limited hit."""
    return ratelimit.rate_limit(ratelimit.limited_hits(Tables(spark, root).api_requests))
