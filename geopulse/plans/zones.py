"""Town activity jobs: who is active where, when, and how that changes week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.ids import actor_by_kind
from geopulse.functions.time import local_time, month_start, week_start
from geopulse.operators import activity, mobility
from geopulse.operators.nearest import nearest_city
from geopulse.plans import common
from geopulse.sources.events import dated_messages


def _located_events(spark: SparkSession, root: str, end_date=None, depth=None) -> DataFrame:
    """Dated, positioned rows of every kind with their nearest town."""
    ev = common.events(spark, root, end_date, depth).where(F.col("ts").isNotNull())
    ev = ev.select("date", "event_type", "message_from", "reaction_from", "user", "ts", "lat", "lon")
    return nearest_city(ev, common.cities(spark, root))


def zone_activity_mart(spark: SparkSession, root: str, end_date=common.DEFAULT_END_DATE,
                       depth=common.DEFAULT_DEPTH) -> DataFrame:
    """Weekly and monthly messages, reactions, subscriptions and distinct senders per town,
    over the landing days of one refresh window."""
    return activity.zone_activity(_located_events(spark, root, end_date, depth))


def zone_registrations(spark: SparkSession, root: str, end_date=common.DEFAULT_END_DATE,
                       depth=common.DEFAULT_DEPTH) -> DataFrame:
    """New users per town, week and month: each sender counted once, where and when their
    first positioned message in the window was sent."""
    located = common.located_messages(common.events(spark, root, end_date, depth), common.cities(spark, root))
    firsts = mobility.first_seen(located)
    weekly = firsts.groupBy(
        month_start("first_ts").alias("month"), week_start("first_ts").alias("week"), "city"
    ).agg(F.count(F.lit(1)).alias("week_registration"))
    return activity.with_month_total(weekly, "week_registration", "month_registration").select(
        "month", "week", "city", "week_registration", "month_registration"
    )


def zone_weekly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Messages per town and Monday week against the week seven days earlier."""
    ev = common.events(spark, root).where(
        (F.col("event_type") == "message") & F.col("ts").isNotNull()
    ).select("ts", "lat", "lon")
    located = nearest_city(ev, common.cities(spark, root))
    weekly = located.groupBy("city", week_start("ts").alias("week")).agg(F.count(F.lit(1)).alias("messages"))
    prev = weekly.select(
        "city", F.date_add("week", 7).alias("week"), F.col("messages").alias("prev_messages")
    )
    out = weekly.join(prev, ["city", "week"], "left").withColumn(
        "prev_messages", F.coalesce("prev_messages", F.lit(0)).cast("bigint")
    )
    change = F.col("messages") - F.col("prev_messages")
    return out.select(
        "city", "week", "messages", "prev_messages", change.alias("change"),
        F.when(F.col("prev_messages") != 0, change / F.col("prev_messages")).alias("growth"),
    )


def new_vs_returning_senders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct senders per town and week, split into first-week senders and returning ones."""
    located = common.located_messages(common.events(spark, root), common.cities(spark, root))
    first_week = located.groupBy("user_id").agg(F.min(week_start("ts")).alias("first_week"))
    seen = located.select("city", week_start("ts").alias("week"), "user_id").distinct()
    tagged = seen.join(first_week, "user_id")
    return tagged.groupBy("city", "week").agg(
        F.count(F.lit(1)).alias("senders"),
        F.count_if(F.col("first_week") == F.col("week")).alias("new_senders"),
        F.count_if(F.col("first_week") != F.col("week")).alias("returning_senders"),
    )


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users and events per town and UTC day, across all event kinds."""
    ev = common.events(spark, root).withColumn("actor", actor_by_kind()).where(
        F.col("actor").isNotNull() & F.col("ts").isNotNull()
    ).select("actor", "ts", "lat", "lon")
    located = nearest_city(ev, common.cities(spark, root))
    return located.groupBy("city", F.to_date("ts").alias("day")).agg(
        F.count_distinct("actor").alias("users"), F.count(F.lit(1)).alias("events")
    )


def local_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct senders per town by local hour, in each town's own time zone."""
    ev = common.events(spark, root).where(
        (F.col("event_type") == "message") & F.col("ts").isNotNull()
    ).select("message_from", "ts", "lat", "lon")
    located = nearest_city(ev, common.cities(spark, root))
    hour = F.hour(local_time("ts", "timezone")).cast("int")
    return located.groupBy("city", hour.alias("local_hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("message_from").alias("senders")
    )


def city_catchment(spark: SparkSession, root: str) -> DataFrame:
    """Per town: positioned events assigned to it and how far they lie from its centre."""
    towns = common.cities(spark, root)
    located = nearest_city(common.events(spark, root).select("lat", "lon"), towns)
    per_town = located.groupBy("city").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("distance_km").alias("max_km"),
        F.avg("distance_km").alias("mean_km"),
        F.count_if(F.col("distance_km") > 25).alias("beyond_25_km"),
    )
    return towns.select("city").join(per_town, "city", "left").select(
        "city",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "max_km", "mean_km",
        F.coalesce("beyond_25_km", F.lit(0)).cast("bigint").alias("beyond_25_km"),
    )


def approx_zone_senders(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct senders per town by week and month.

    ``rsd`` 0.01 keeps each estimate well inside 5% of the exact count; sketches merge
    map-side, so no per-sender shuffle is needed."""
    located = common.located_messages(common.events(spark, root), common.cities(spark, root))
    b = located.select(month_start("ts").alias("month"), week_start("ts").alias("week"), "city", "user_id")
    weekly = b.groupBy("month", "week", "city").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("week_senders")
    )
    monthly = b.groupBy("month", "city").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("month_senders")
    )
    return weekly.join(monthly, ["month", "city"], "left").select(
        "month", "week", "city", "week_senders", "month_senders"
    )


def approx_activity_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per town: senders, approximate 50th/90th/99th percentiles of messages per sender, and the
    exact maximum. ``accuracy`` 10000 bounds the rank error at 0.01% of the senders."""
    ev = common.events(spark, root).where(
        (F.col("event_type") == "message") & F.col("message_from").isNotNull()
    ).select("message_from", "lat", "lon")
    located = nearest_city(ev, common.cities(spark, root))
    per_sender = located.groupBy("city", "message_from").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_sender.groupBy("city").agg(
        F.count(F.lit(1)).alias("users"), q.alias("__q"), F.max("n").alias("max")
    ).select(
        "city", "users",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint").alias("max"),
    )


def registration_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each week's newcomers to a town are still writing, from anywhere, one, two or
    more weeks later. Weeks up to the log's last one have a row, also if nobody wrote."""
    located = common.located_messages(common.events(spark, root), common.cities(spark, root))
    weeks = located.groupBy("user_id", week_start("ts").alias("week")).agg(F.min(F.struct("ts", "city_id", "city")).alias("first"))
    cohorts = weeks.groupBy("user_id").agg(F.min("first").alias("first")).select(
        "user_id", "first.city", week_start("first.ts").alias("cohort_week")
    )
    last = F.lit(weeks.agg(F.max("week")).first()[0]).cast("date")
    since = lambda week: F.floor(F.datediff(week, "cohort_week") / 7).cast("int")
    registered = cohorts.groupBy("city", "cohort_week").agg(F.count(F.lit(1)).alias("registered"))
    spine = registered.withColumn("weeks_later", F.explode(F.sequence(F.lit(0), since(last))))
    active = weeks.join(cohorts, "user_id").groupBy("city", "cohort_week", since(F.col("week")).alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active")
    )
    found = spine.join(active, ["city", "cohort_week", "weeks_later"], "left").withColumn("active", F.coalesce("active", F.lit(0).cast("bigint")))
    return found.select("city", "cohort_week", "weeks_later", "registered", "active", (F.col("active") / F.col("registered")).alias("retention"))


# A letter or digit, and the letters, digits and combining marks that follow it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
# Messages whose words one task tells apart, about.
TASK_MESSAGES = 200_000


def trending_words(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """What each town starts talking about: per week the ``top`` words whose number of users rose
    most since the week before.

    Messages are dealt by user, town and week before they are split, over more tasks the more there are: each
    task tells the words of a bounded number of messages apart, and a word that everybody uses is counted by
    many tasks. A week's counts also serve as the next week's comparison."""
    said = dated_messages(common.events(spark, root)).where(F.col("message").isNotNull())
    located = nearest_city(said.select("message_from", "ts", "lat", "lon", "message"), common.cities(spark, root))
    own = ["city", "week", "message_from"]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-said.count() // TASK_MESSAGES))
    dealt = located.select("city", week_start("ts").alias("week"), "message_from", "message").repartition(tasks, *own)
    words = F.array_distinct(F.regexp_extract_all(F.lower("message"), F.lit(WORD), F.lit(0)))
    used = dealt.select(*own, F.explode(words).alias("word")).distinct()
    counts = used.groupBy("city", "week", "word").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    both = counts.select("city", "word", F.inline(F.array(
        F.struct("week", F.col("n").alias("senders"), none.alias("prev_senders")),
        F.struct(F.date_add("week", 7).alias("week"), none.alias("senders"), F.col("n").alias("prev_senders")),
    )))
    weekly = both.groupBy("city", "week", "word").agg(F.sum("senders").alias("senders"), F.sum("prev_senders").alias("prev_senders"))
    order = Window.partitionBy("city", "week").orderBy((F.col("senders") - F.col("prev_senders")).desc(), F.col("senders").desc(), "word")
    ranked = weekly.where(F.col("senders") > F.col("prev_senders")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("city", "week", "rank", "word", "senders", "prev_senders")
