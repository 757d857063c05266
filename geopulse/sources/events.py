"""Reading the geotagged event log.

The log is Parquet with one row per delivered event: a struct ``event`` holding the payload,
``event_type``, ``lat``/``lon`` and the landing day ``date``. It may be one dataset with a
``date`` column or a folder of ``date=YYYY-MM-DD`` directories; either way a predicate on
``date`` becomes partition pruning or a pushed Parquet filter, so a trailing window reads only
its own landing days and a missing day is simply absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.ids import as_user_id
from geopulse.functions.time import utc_ts, window_bounds

# Declared payload schema; fields the log may carry beyond these are ignored on read.
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message_channel_to", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("reaction_from", T.StringType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("subscription_channel", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("datetime", T.StringType()),
    ]
)

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event", EVENT_PAYLOAD),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

EVENT_KINDS = ("message", "reaction", "subscription")


def read_event_log(spark: SparkSession, path: str, end_date=None, depth=None) -> DataFrame:
    """Raw event log with the declared schema, optionally limited to a trailing landing window.

    ``end_date``/``depth`` select landing days ``[end_date - depth + 1, end_date]``.
    """
    raw = spark.read.schema(EVENT_LOG_SCHEMA).parquet(path)
    if end_date is not None:
        if depth is None:
            raise ValueError("depth is required with end_date")
        start, end = window_bounds(end_date, depth)
        raw = raw.where(F.col("date").between(F.lit(start), F.lit(end)))
    return raw


def flatten_events(raw: DataFrame) -> DataFrame:
    """One flat row per raw row: typed payload fields, UTC ``ts`` and integer user ids.

    Nested-field pruning keeps this cheap: a job that later uses three of these columns
    reads three leaves of the struct.
    """
    e = "event."
    return raw.select(
        F.col("date"),
        F.col("event_type"),
        utc_ts(F.col(e + "datetime")).alias("ts"),
        F.col("lat"),
        F.col("lon"),
        F.col(e + "message_id").alias("message_id"),
        F.col(e + "message_from").alias("message_from"),
        F.col(e + "message_to").alias("message_to"),
        F.col(e + "message_channel_to").alias("message_channel_to"),
        F.col(e + "message").alias("message"),
        as_user_id(F.col(e + "reaction_from")).alias("reaction_from"),
        F.col(e + "reaction_from").alias("reaction_from_text"),
        F.col(e + "reaction_type").alias("reaction_type"),
        F.col(e + "subscription_channel").alias("subscription_channel"),
        as_user_id(F.col(e + "user")).alias("user"),
        F.col(e + "datetime").alias("datetime_text"),
    )


def read_events(spark: SparkSession, path: str, end_date=None, depth=None) -> DataFrame:
    """Flat events (see :func:`flatten_events`), optionally for a trailing landing window."""
    return flatten_events(read_event_log(spark, path, end_date, depth))


def positioned(events: DataFrame) -> DataFrame:
    """Rows with both coordinates."""
    return events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def dated_messages(events: DataFrame) -> DataFrame:
    """Messages with a sender, a time and a position: the input of every user-timeline job."""
    return events.where(
        (F.col("event_type") == "message")
        & F.col("message_from").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    )
