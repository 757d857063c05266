"""User location jobs: current town, home town, streaks, visits, routes, first appearance.

Each job takes ``(spark, root)`` plus parameters and returns a DataFrame. All read every
landing day of the log unless a window is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.geo import haversine_km
from geopulse.functions.ids import sender_or_subscriber
from geopulse.functions.time import local_time, month_start
from geopulse.operators import mobility
from geopulse.operators.nearest import nearest_city
from geopulse.operators.timeline import with_previous
from geopulse.plans import common
from geopulse.sources.events import dated_messages, positioned


def _located(spark: SparkSession, root: str, end_date=None, depth=None) -> DataFrame:
    ev = common.events(spark, root, end_date, depth)
    return common.located_messages(ev, common.cities(spark, root))


def event_nearest_city(spark: SparkSession, root: str) -> DataFrame:
    """Every positioned event with its nearest town, the distance to its centre and its local
    time there. Repeats are kept; undated rows keep a NULL time."""
    ev = positioned(common.events(spark, root)).select(
        "date", "event_type", sender_or_subscriber().alias("actor"), "ts", "lat", "lon"
    )
    located = nearest_city(ev, common.cities(spark, root))
    return located.select(
        "date", "event_type", "actor", "ts", "lat", "lon", "city_id", "city", "timezone",
        "distance_km", local_time("ts", "timezone").alias("local_time"),
    )


def current_city(spark: SparkSession, root: str) -> DataFrame:
    """Each sender's current town: the town of their latest positioned message."""
    return mobility.current_city(_located(spark, root)).select("user_id", "act_city", "last_ts", "local_time")


def daily_presence(spark: SparkSession, root: str) -> DataFrame:
    """Towns each sender messaged from on each UTC day, with the day's last message time."""
    return mobility.daily_presence(_located(spark, root)).select("user_id", "city", "day", "messages", "last_ts")


def city_streaks(spark: SparkSession, root: str, min_days: int = 1) -> DataFrame:
    """Runs of consecutive UTC days on which a sender messaged from the same town."""
    presence = mobility.daily_presence(_located(spark, root))
    return mobility.city_streaks(presence, min_days).select("user_id", "city", "first_day", "last_day", "days")


def home_city(spark: SparkSession, root: str, min_days: int = 28) -> DataFrame:
    """Home town: the latest-ending stay of at least ``min_days`` consecutive days."""
    streaks = mobility.city_streaks(mobility.daily_presence(_located(spark, root)), min_days)
    return mobility.home_city(streaks, min_days)


def longest_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each sender's longest run of consecutive days in one town."""
    streaks = mobility.city_streaks(mobility.daily_presence(_located(spark, root)), 1)
    return mobility.longest_streak(streaks)


def city_visits(spark: SparkSession, root: str) -> DataFrame:
    """A sender's messages cut into visits; a new visit starts whenever the town changes."""
    return mobility.city_visits(_located(spark, root)).select(
        "user_id", "visit_no", "city_id", "city", "started_at", "ended_at", "messages"
    )


def travel_routes(spark: SparkSession, root: str) -> DataFrame:
    """Each sender's ordered towns with consecutive repeats collapsed, and its length."""
    visits = mobility.city_visits(_located(spark, root))
    return mobility.travel_routes(visits)


def city_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Origin-destination counts between towns over consecutive messages."""
    return mobility.city_transitions(_located(spark, root))


def user_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each sender's first positioned message: when, and in which town."""
    return mobility.first_seen(_located(spark, root))


def user_travel_km(spark: SparkSession, root: str) -> DataFrame:
    """Distance covered between consecutive distinct positions of each sender, and the largest hop."""
    pts = (
        dated_messages(common.events(spark, root))
        .select(F.col("message_from").alias("user_id"), "ts", "lat", "lon")
        .distinct()
    )
    steps = with_previous(pts, ["user_id"], ["ts", "lat", "lon"], ["lat", "lon"])
    hop = haversine_km("prev_lat", "prev_lon", "lat", "lon")
    return steps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum(hop), F.lit(0.0)).alias("total_km"),
        F.max(hop).alias("max_hop_km"),
    )


def _home_and_current(located: DataFrame, min_days: int) -> tuple[DataFrame, DataFrame]:
    presence = mobility.daily_presence(located)
    homes = mobility.home_city(mobility.city_streaks(presence, min_days), min_days)
    return homes, mobility.current_city_from_presence(presence)


def home_population(spark: SparkSession, root: str, min_days: int = 28) -> DataFrame:
    """Per town: residents (home there), present users (current town there) and both."""
    towns = common.cities(spark, root)
    located = common.located_messages(common.events(spark, root), towns)
    homes, now = _home_and_current(located, min_days)
    per_user = now.select("user_id", "act_city").join(homes.select("user_id", "home_city"), "user_id", "full")
    counts = per_user.select(
        F.explode(
            F.array(
                F.struct(F.col("home_city").alias("city"), F.lit(1).alias("r"), F.lit(0).alias("p"),
                         (F.col("home_city") == F.col("act_city")).cast("int").alias("b")),
                F.struct(F.col("act_city").alias("city"), F.lit(0).alias("r"), F.lit(1).alias("p"),
                         F.lit(0).alias("b")),
            )
        ).alias("x")
    ).where(F.col("x.city").isNotNull())
    agg = counts.groupBy(F.col("x.city").alias("city")).agg(
        F.sum("x.r").alias("residents"), F.sum("x.p").alias("present"),
        F.sum(F.coalesce(F.col("x.b"), F.lit(0))).alias("present_residents"),
    )
    return (
        towns.select("city")
        .join(agg, "city", "left")
        .select(
            "city",
            F.coalesce("residents", F.lit(0)).cast("bigint").alias("residents"),
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
            F.coalesce("present_residents", F.lit(0)).cast("bigint").alias("present_residents"),
        )
    )


def tourist_share(spark: SparkSession, root: str, min_days: int = 28) -> DataFrame:
    """Monthly messages per town split by senders living there, elsewhere, or nowhere known."""
    located = _located(spark, root)
    homes = mobility.home_city(mobility.city_streaks(mobility.daily_presence(located), min_days), min_days)
    # Pre-aggregate per sender first, so a prolific sender reaches the join as a few rows.
    per_sender = located.groupBy(month_start("ts").alias("month"), "city", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    tagged = per_sender.join(homes.select("user_id", "home_city"), "user_id", "left")
    n = F.col("n")
    return tagged.groupBy("month", "city").agg(
        F.sum(n).alias("messages"),
        F.sum(F.when(F.col("home_city") == F.col("city"), n).otherwise(0)).alias("residents"),
        F.sum(F.when(F.col("home_city") != F.col("city"), n).otherwise(0)).alias("visitors"),
        F.sum(F.when(F.col("home_city").isNull(), n).otherwise(0)).alias("homeless"),
    ).select(
        "month", "city", *[F.col(c).cast("bigint").alias(c) for c in ("messages", "residents", "visitors", "homeless")]
    )
