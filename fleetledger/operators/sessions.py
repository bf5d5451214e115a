"""Online sessions of devices from their message activity, and disconnections.

Time is cut into stretches as long as the timeout. Messages of one device in one stretch always
belong to one session, so first, last and number of messages are all that a stretch needs: a plain
aggregation that combines before the shuffle, however many messages a device sends. Stretches are
then merged with a ``session_window`` whose gap is each one's length plus the timeout, so two join
exactly when the silence between them is at most the timeout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import micros
from ..sources.tables import one_per_key

DEFAULT_TIMEOUT_SECONDS = 120
TIMEOUT_KEY = "offline_timeout_seconds"
STRETCH_SCHEMA = "device_id string, stretch long, __start timestamp_ntz, __end timestamp_ntz, __n long"
DISCONNECTION_TITLE = "Événement disconnection"


def activity(messages: DataFrame) -> DataFrame:
    """Every message (readings and discoveries) once: device_id, msg_id, ts."""
    return one_per_key(messages, "msg_id", "device_id", "ts")


def stretches(act: DataFrame, timeout_seconds: int) -> DataFrame:
    """First, last and number of messages of each device in each stretch of time; also for streams."""
    stretch = F.floor(micros(F.col("ts")) / F.lit(int(timeout_seconds) * 1_000_000)).alias("stretch")
    return act.groupBy("device_id", stretch).agg(F.min("ts").alias("__start"), F.max("ts").alias("__end"), F.count(F.lit(1)).alias("__n"))


def sessions(act: DataFrame, timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """One row per session: device_id, session_start, session_end, messages, disconnected_at."""
    return merge_stretches(stretches(act, timeout_seconds), timeout_seconds)


def merge_stretches(partial: DataFrame, timeout_seconds: int) -> DataFrame:
    """Sessions from the stretches of time that they cover."""
    span = F.concat(((F.unix_micros(F.col("__end").cast("timestamp"))
                      - F.unix_micros(F.col("__start").cast("timestamp"))) / 1_000_000
                     + F.lit(int(timeout_seconds))).cast("decimal(20,6)").cast("string"), F.lit(" seconds"))
    merged = (partial.groupBy("device_id", F.session_window(F.col("__start").cast("timestamp"), span).alias("__w"))
              .agg(F.min("__start").alias("session_start"), F.max("__end").alias("session_end"),
                   F.sum("__n").alias("messages")))
    return merged.select("device_id", "session_start", "session_end", F.col("messages").cast("long"),
                         (F.col("session_end") + F.make_dt_interval(secs=F.lit(int(timeout_seconds))))
                         .alias("disconnected_at"))


def timeout_setting(settings: DataFrame) -> int:
    """Seconds of silence after which a device counts as offline: the stored setting if it is a positive integer."""
    text = F.trim("setting_value")
    row = (settings.filter((F.col("setting_key") == TIMEOUT_KEY) & text.rlike(r"\A[0-9]+\z"))
           .agg(F.max_by(text.try_cast("int"), "id").alias("seconds")).first())
    return row.seconds or DEFAULT_TIMEOUT_SECONDS


def presence(devices: DataFrame, found: DataFrame, as_of: Column) -> DataFrame:
    """Per device: last activity, whether it is online at ``as_of``, disconnections and seconds online.

    A device without sessions keeps its stored flag.
    """
    over = F.col("disconnected_at") < as_of
    online = micros(F.least("disconnected_at", as_of)) - micros(F.col("session_start"))
    seen = found.groupBy("device_id").agg(
        F.max("session_end").alias("last_activity"), F.bool_and(over).alias("silent"),
        F.count_if(over).alias("disconnections"), F.sum(online).alias("online_micros"))
    return devices.select("id", "device_id", "is_online").join(seen, "device_id", "left").select(
        "id", "device_id", "last_activity", F.coalesce(~F.col("silent"), "is_online").alias("is_online"),
        F.coalesce("disconnections", F.lit(0)).alias("disconnections"),
        (F.coalesce("online_micros", F.lit(0)) / 1e6).alias("online_seconds"))


def disconnection_events(devices: DataFrame, found: DataFrame, as_of: Column) -> DataFrame:
    """One event for every session that is over at ``as_of``, at the time when the silence was noticed."""
    over = found.filter(F.col("disconnected_at") < as_of)
    return over.join(devices.select("device_id", "id"), "device_id").select(
        F.lit("disconnection").alias("event_type"), F.col("id").alias("device_id"),
        F.lit(DISCONNECTION_TITLE).alias("title"), F.col("disconnected_at").alias("timestamp"))
