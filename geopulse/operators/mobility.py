"""Where users are, were and live: operators over located messages.

Input frames are "located messages": rows with ``user_id`` (the sender), ``ts``
(``timestamp_ntz``, UTC) and the nearest town's ``city_id, city, timezone``.

Per-user results are aggregates with map-side partial combining (``max``/``min`` of a
struct is an arg-max/arg-min), so a hot user never lands whole in one task. Ordered scans
over a user's messages go through :mod:`geopulse.operators.timeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.time import local_time
from geopulse.operators.timeline import runs


def _epoch():
    return F.lit("1970-01-01").cast("date")


def current_city(located: DataFrame) -> DataFrame:
    """``user_id, act_city, act_city_id, last_ts, local_time``: town of the latest message,
    ties on time to the higher town id; local time is that message's time in its town's zone."""
    latest = F.max(F.struct("ts", "city_id", "city", "timezone")).alias("__l")
    return located.groupBy("user_id").agg(latest).select(
        "user_id",
        F.col("__l.city").alias("act_city"),
        F.col("__l.city_id").alias("act_city_id"),
        F.col("__l.ts").alias("last_ts"),
        local_time(F.col("__l.ts"), F.col("__l.timezone")).alias("local_time"),
    )


def first_seen(located: DataFrame) -> DataFrame:
    """``user_id, first_ts, first_day, city``: earliest message, ties to the lower town id."""
    first = F.min(F.struct("ts", "city_id", "city")).alias("__f")
    return located.groupBy("user_id").agg(first).select(
        "user_id",
        F.col("__f.ts").alias("first_ts"),
        F.to_date(F.col("__f.ts")).alias("first_day"),
        F.col("__f.city").alias("city"),
    )


def daily_presence(located: DataFrame) -> DataFrame:
    """``user_id, city_id, city, timezone, day, messages, last_ts``: one row per user, town and
    UTC day."""
    return located.groupBy("user_id", "city_id", "city", "timezone", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("ts").alias("last_ts")
    )


def current_city_from_presence(presence: DataFrame) -> DataFrame:
    """:func:`current_city` from daily presence rows: the latest day-town's last message is the
    latest message overall, so a job that already aggregates presence needs no second pass
    over the messages."""
    latest = F.max(F.struct("last_ts", "city_id", "city", "timezone")).alias("__l")
    return presence.groupBy("user_id").agg(latest).select(
        "user_id",
        F.col("__l.city").alias("act_city"),
        F.col("__l.city_id").alias("act_city_id"),
        F.col("__l.last_ts").alias("last_ts"),
        local_time(F.col("__l.last_ts"), F.col("__l.timezone")).alias("local_time"),
    )


def city_streaks(presence: DataFrame, min_days: int = 1) -> DataFrame:
    """Maximal runs of consecutive UTC days per user and town (gaps and islands).

    ``user_id, city_id, city, first_day, last_day, days``. The window per (user, town) holds
    one row per active day, so its size is bounded by the calendar, not by activity.
    """
    w = Window.partitionBy("user_id", "city_id").orderBy("day")
    islands = presence.select("user_id", "city_id", "city", "day").withColumn(
        "__island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    )
    runs = islands.groupBy("user_id", "city_id", "city", "__island").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    runs = runs.withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("bigint")).drop("__island")
    return runs.where(F.col("days") >= F.lit(min_days))


def home_city(streaks: DataFrame, min_days: int = 28) -> DataFrame:
    """``user_id, home_city, home_since, home_until``: among runs of at least ``min_days``, the
    one ending last, then the longest, then the lowest town name."""
    qualifying = streaks.where(F.col("days") >= F.lit(min_days))
    key = F.struct(
        (F.lit(0) - F.datediff("last_day", _epoch())).alias("k1"),
        (F.lit(0) - F.col("days")).alias("k2"),
        F.col("city").alias("k3"),
        F.col("first_day"),
        F.col("last_day"),
    )
    best = qualifying.groupBy("user_id").agg(F.min(key).alias("__h"))
    return best.select(
        "user_id",
        F.col("__h.k3").alias("home_city"),
        F.col("__h.first_day").alias("home_since"),
        F.col("__h.last_day").alias("home_until"),
    )


def longest_streak(streaks: DataFrame) -> DataFrame:
    """``user_id, city, first_day, last_day, days``: longest run, ties to the run ending later,
    then the lowest town name."""
    key = F.struct(
        (F.lit(0) - F.col("days")).alias("k1"),
        (F.lit(0) - F.datediff("last_day", _epoch())).alias("k2"),
        F.col("city").alias("k3"),
        F.col("first_day"),
        F.col("last_day"),
        F.col("days"),
    )
    best = streaks.groupBy("user_id").agg(F.min(key).alias("__s"))
    return best.select(
        "user_id",
        F.col("__s.k3").alias("city"),
        F.col("__s.first_day").alias("first_day"),
        F.col("__s.last_day").alias("last_day"),
        F.col("__s.days").alias("days"),
    )


def visit_steps(located: DataFrame) -> DataFrame:
    """Each message with its visit number: a visit starts whenever the town differs from the
    previous message's (time, then town id order). Adds ``prev_city_id, prev_city, is_start,
    visit_no``."""
    msgs = located.select("user_id", "ts", "city_id", "city", F.struct("city_id", "city").alias("town"))
    steps = runs(msgs, ["user_id"], ["ts", "city_id"], "town")
    return steps.select(
        "user_id", "ts", "city_id", "city",
        F.col("prev_town.city_id").alias("prev_city_id"), F.col("prev_town.city").alias("prev_city"),
        "is_start", F.col("run_no").alias("visit_no"),
    )


def city_visits(located: DataFrame) -> DataFrame:
    """``user_id, visit_no, city_id, city, started_at, ended_at, messages``: one row per visit."""
    steps = visit_steps(located)
    return steps.groupBy("user_id", "visit_no").agg(
        F.first("city_id").alias("city_id"),
        F.first("city").alias("city"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("messages"),
    )


def travel_routes(visits: DataFrame) -> DataFrame:
    """``user_id, travel_array, travel_count, distinct_cities`` from visit rows. The array is the
    output itself, so it is assembled per user from visit starts (one entry per visit)."""
    routes = visits.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("visit_no", "city"))).alias("__v"),
        F.count_distinct("city_id").alias("distinct_cities"),
    )
    return routes.select(
        "user_id",
        F.transform("__v", lambda v: v["city"]).alias("travel_array"),
        F.size("__v").cast("bigint").alias("travel_count"),
        F.col("distinct_cities").cast("bigint").alias("distinct_cities"),
    )


def city_transitions(located: DataFrame) -> DataFrame:
    """``from_city, to_city, transitions, users, first_ts`` over consecutive messages of a
    user in different towns."""
    steps = visit_steps(located).where(F.col("is_start") & F.col("prev_city_id").isNotNull())
    return steps.groupBy(F.col("prev_city").alias("from_city"), F.col("city").alias("to_city")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"),
    )
