"""Incremental maintenance of the marts as landing days arrive, and run-over-run comparisons.

The upserts keep mergeable summaries in the parts of :mod:`geopulse.sources.versions`: a batch of landing
days adds the summaries and mart rows that it touches, and counts from one commit on. A job that stopped
at any point resumes with the first day that no commit names, and no day is ever counted twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.time import local_time, month_start, parse_day, week_start
from geopulse.operators import mobility, social
from geopulse.operators.activity import ZONE_MEASURES
from geopulse.operators.nearest import nearest_city
from geopulse.operators.timeline import with_previous
from geopulse.plans import common
from geopulse.session import scratch_dir, stored
from geopulse.sources.sinks import read_existing
from geopulse.sources.versions import Versions, latest, new_part


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = read_existing(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


# Updates after which the parts of a table are merged into one.
MERGE_AFTER = 16


def merge_pending_days(spark: SparkSession, root: str, tables: Versions, batch_days: int,
                       merge: Callable[[Versions, DataFrame, DataFrame, str], None],
                       replace: Callable[[Versions, str], None]) -> None:
    """Merge the landing days not merged yet, in order, in batches of ``batch_days`` with a commit each.

    ``merge(tables, events, towns, part)`` writes what a batch adds, ``replace(tables, part)`` the merged rows
    of all parts."""
    events, towns = common.events(spark, root), common.cities(spark, root)
    merged = tables.days()
    days = sorted(r["date"] for r in events.select("date").distinct().collect() if r["date"] not in merged)
    for i in range(0, len(days), batch_days):
        batch, part = days[i : i + batch_days], new_part()
        merge(tables, events.where(F.col("date").isin(batch)), towns, part)
        tables.commit(part, batch)
        if len(tables.parts()) > MERGE_AFTER:
            part = new_part()
            replace(tables, part)
            tables.commit(part, replaces=True)


# Zone activity --------------------------------------------------------------------------

ZONE_STATE = "week date, city string, sender long, messages long, reactions long, subscriptions long, month date"
ZONE_MART = "month date, week date, city string, " + ", ".join(f"{c} long" for c in ZONE_MEASURES)
ZONE_COUNTS = ("messages", "reactions", "subscriptions")


def _zone_totals(state: DataFrame) -> DataFrame:
    """Counts by sender, week and town; those of different updates add up."""
    return state.groupBy("month", "week", "city", "sender").agg(*[F.sum(c).alias(c) for c in ZONE_COUNTS])


def _zone_rows_from_state(state: DataFrame) -> DataFrame:
    """Zone mart rows of the towns and months whose whole state is given."""
    pre = _zone_totals(state)
    weekly = pre.groupBy("month", "week", "city").agg(
        F.sum("messages").alias("week_message"), F.sum("reactions").alias("week_reaction"),
        F.sum("subscriptions").alias("week_subscription"),
        F.count_if(F.col("sender").isNotNull() & (F.col("messages") > 0)).alias("week_user"),
    )
    monthly = pre.groupBy("month", "city").agg(
        F.sum("messages").alias("month_message"), F.sum("reactions").alias("month_reaction"),
        F.sum("subscriptions").alias("month_subscription"),
        F.count_distinct(F.when(F.col("messages") > 0, F.col("sender"))).alias("month_user"),
    )
    return weekly.join(monthly, ["month", "city"]).select(
        "month", "week", "city", *[F.col(c).cast("bigint").alias(c) for c in ZONE_MEASURES]
    )


def merge_zone_days(tables: Versions, events: DataFrame, towns: DataFrame, part: str) -> None:
    """Add the counts of newly landed ``events``, and new mart rows for the towns and months they touch."""
    ev = events.where(F.col("ts").isNotNull()).select("event_type", "message_from", "ts", "lat", "lon")
    sender = F.when(F.col("event_type") == "message", F.col("message_from"))
    kind = lambda name: F.count_if(F.col("event_type") == name)
    counts = nearest_city(ev, towns).groupBy(week_start("ts").alias("week"), "city", sender.alias("sender"), month_start("ts").alias("month")).agg(
        kind("message").alias("messages"), kind("reaction").alias("reactions"), kind("subscription").alias("subscriptions"))
    tables.write(counts, "state", part, ["month"])
    spark = tables.spark
    touched = spark.read.schema(ZONE_STATE).parquet(f"{tables.root}/state/{part}").select("month", "city").distinct()
    months = [r["month"] for r in touched.select("month").distinct().collect()]
    # Only folders of these months are read.
    state = tables.read("state", ZONE_STATE, (0, part)).where(F.col("month").isin(months)).join(touched, ["month", "city"], "left_semi")
    tables.write(_zone_rows_from_state(state), "mart", part)


def replace_zone_parts(tables: Versions, part: str) -> None:
    tables.write(_zone_totals(tables.read("state", ZONE_STATE)), "state", part, ["month"])
    tables.write(latest(tables.read("mart", ZONE_MART), ["month", "week", "city"]), "mart", part)


def zone_activity_upsert(spark: SparkSession, root: str, out_root: str | None = None, batch_days: int = 7) -> DataFrame:
    """Cumulative zone activity kept up to date by merging landing days in order.

    ``batch_days`` consecutive landing days are merged together, each exactly once. A batch writes only the
    rows of the towns and months that it touches. Returns the resulting table."""
    tables = Versions(spark, out_root or scratch_dir(spark, "zone-upsert"))
    merge_pending_days(spark, root, tables, batch_days, merge_zone_days, replace_zone_parts)
    return latest(tables.read("mart", ZONE_MART), ["month", "week", "city"]).select("month", "week", "city", *ZONE_MEASURES)


# User mart -------------------------------------------------------------------------------

TOWN = "city_id: int, city: string"
POINTS = "user_id long, ts timestamp_ntz, city_id int, city string, timezone string, day date"
DAYS = f"user_id long, day date, route array<struct<{TOWN}>>, towns array<struct<last_ts: timestamp_ntz, {TOWN}, timezone: string>>"
USER_MART = "user_id long, act_city string, home_city string, travel_array array<string>, travel_count long, local_time timestamp_ntz"


def day_summaries(points: DataFrame) -> DataFrame:
    """``user_id, day, route, towns``: the towns of a user's day in the order of visits, and each town's last
    message. Summaries of several days merge without the messages behind them."""
    points = points.select("user_id", "day", "ts", "city_id", "city", "timezone").distinct()
    # Only the start of each visit is collected; the scan is cut by the hour.
    steps = with_previous(points, ["user_id", "day"], ["ts", "city_id"], ["city_id"], span=F.date_trunc("hour", "ts"))
    starts = steps.where(~F.col("city_id").eqNullSafe(F.col("prev_city_id")))
    routes = starts.groupBy("user_id", "day").agg(F.sort_array(F.collect_list(F.struct("ts", "city_id", "city"))).alias("route"))
    last = points.groupBy("user_id", "day", "city_id", "city", "timezone").agg(F.max("ts").alias("last_ts"))
    towns = last.groupBy("user_id", "day").agg(F.collect_list(F.struct("last_ts", "city_id", "city", "timezone")).alias("towns"))
    route = F.transform("route", lambda x: F.struct(x["city_id"], x["city"])).alias("route")
    return routes.join(towns, ["user_id", "day"]).select("user_id", "day", route, "towns")


def without_repeats(values: Column) -> Column:
    """An array without elements that equal the one before them; none may be NULL."""
    before = F.concat(F.array(F.lit(None)), values)
    return F.filter(F.zip_with(values, before, lambda a, b: F.when(~a.eqNullSafe(b), a)), lambda x: x.isNotNull())


def profiles_from_days(days: DataFrame, min_days: int = 28) -> DataFrame:
    """Rows of the user mart from all :func:`day_summaries` of its users."""
    presence = days.select("user_id", "day", F.inline("towns"))
    homes = mobility.home_city(mobility.city_streaks(presence, min_days), min_days)
    whole = days.groupBy("user_id").agg(
        F.max(F.array_max("towns")).alias("last"), F.sort_array(F.collect_list(F.struct("day", "route"))).alias("routes"))
    whole = whole.select("user_id", "last", without_repeats(F.flatten(F.transform("routes", lambda d: d["route"]))).alias("route"))
    return whole.join(homes.select("user_id", "home_city"), "user_id", "left").select(
        "user_id", F.col("last.city").alias("act_city"), "home_city", F.transform("route", lambda t: t["city"]).alias("travel_array"),
        F.size("route").cast("long").alias("travel_count"), local_time(F.col("last.last_ts"), F.col("last.timezone")).alias("local_time"))


def user_merger(min_days: int) -> Callable[[Versions, DataFrame, DataFrame, str], None]:
    def merge(tables: Versions, events: DataFrame, towns: DataFrame, part: str) -> None:
        """Add newly landed messages, new summaries of the days of users that they fall in, and new mart
        rows of these users."""
        located = common.located_messages(events, towns).select("user_id", "ts", "city_id", "city", "timezone", F.to_date("ts").alias("day"))
        tables.write(located.distinct(), "points", part, ["day"])
        touched = tables.spark.read.schema(POINTS).parquet(f"{tables.root}/points/{part}").select("user_id", "day").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        # Only folders of these days are read.
        points = tables.read("points", POINTS, (0, part)).where(F.col("day").isin(days)).join(touched, ["user_id", "day"], "left_semi")
        tables.write(day_summaries(points), "days", part)
        number = max((n for n, _ in tables.parts()), default=0) + 1
        own = tables.read("days", DAYS, (number, part)).join(touched.select("user_id").distinct(), "user_id", "left_semi")
        tables.write(profiles_from_days(latest(own, ["user_id", "day"]), min_days), "mart", part)

    return merge


def replace_user_parts(tables: Versions, part: str) -> None:
    tables.write(tables.read("points", POINTS).drop("__number").distinct(), "points", part, ["day"])
    tables.write(latest(tables.read("days", DAYS), ["user_id", "day"]), "days", part)
    tables.write(latest(tables.read("mart", USER_MART), ["user_id"]), "mart", part)


def user_mart_upsert(spark: SparkSession, root: str, out_root: str | None = None, batch_days: int = 7,
                     min_days: int = 28) -> DataFrame:
    """The user location profile maintained as landing days arrive, ending equal to a full recompute over
    all days. A batch reads the messages of the days that it touches and the day summaries of the users
    that it touches, and writes only these users."""
    tables = Versions(spark, out_root or scratch_dir(spark, "user-upsert"))
    merge_pending_days(spark, root, tables, batch_days, user_merger(min_days), replace_user_parts)
    return latest(tables.read("mart", USER_MART), ["user_id"]).select(
        "user_id", "act_city", "home_city", "travel_array", "travel_count", "local_time")


# Run-over-run comparisons ----------------------------------------------------------------

def user_mart_changes(spark: SparkSession, root: str, old_end="2022-03-24", new_end="2022-03-31",
                      depth: int = 31, min_days: int = 28) -> DataFrame:
    """Users whose current or home town differs between two runs of the user mart, or who are
    in only one of them."""
    from geopulse.plans.marts import user_profiles

    old = user_profiles(spark, root, old_end, depth, min_days).select(
        "user_id", F.col("act_city").alias("old_act_city"), F.col("home_city").alias("old_home_city"),
        F.lit(True).alias("in_old"),
    )
    new = user_profiles(spark, root, new_end, depth, min_days).select(
        "user_id", F.col("act_city").alias("new_act_city"), F.col("home_city").alias("new_home_city"),
        F.lit(True).alias("in_new"),
    )
    both = old.join(new, "user_id", "full")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("new"))
        .when(F.col("in_new").isNull(), F.lit("gone"))
        .otherwise(F.lit("moved"))
    )
    differs = (
        F.col("in_old").isNull() | F.col("in_new").isNull()
        | ~F.col("old_act_city").eqNullSafe(F.col("new_act_city"))
        | ~F.col("old_home_city").eqNullSafe(F.col("new_home_city"))
    )
    return both.where(differs).select(
        "user_id", change.alias("change"), "old_act_city", "new_act_city", "old_home_city", "new_home_city"
    )


HISTORY = T.StructType(
    [
        T.StructField("user_left", T.LongType()), T.StructField("user_right", T.LongType()),
        T.StructField("first_run", T.DateType()), T.StructField("last_run", T.DateType()),
        T.StructField("runs", T.LongType()),
    ]
)


# Runs whose recommendations are made side by side: many steps are too small to keep a cluster busy.
RUNS_AT_ONCE = 3


def weekly_run_dates(first="2022-02-06", last="2022-04-03") -> list[_dt.date]:
    d, end, out = parse_day(first), parse_day(last), []
    while d <= end:
        out.append(d)
        d += _dt.timedelta(days=7)
    return out


def recommendation_history_merge(spark: SparkSession, root: str, out_root: str | None = None,
                                 first_run="2022-02-06", last_run="2022-04-03", depth: int = 7,
                                 radius_km: float = 1.0) -> DataFrame:
    """Weekly friend recommendations merged into a pair-keyed history with the first and last
    run that recommended each pair and how many runs did.

    After each run the whole history is written as a new version folder named for the run
    date; the next run reads the previous version. Re-running a date whose version exists
    changes nothing, so a restart resumes after the last finished run. Recommendations of
    several runs are made side by side, and merged in order."""
    out_root = out_root or scratch_dir(spark, "recommendation-history")
    cities = common.cities(spark, root)
    versions = T.StructType(HISTORY.fields + [T.StructField("after", T.DateType())])
    merged_runs = {r["after"] for r in _read_or_empty(spark, f"{out_root}/history", versions).select("after").distinct().collect()}

    def recommended(run: _dt.date) -> DataFrame:
        pairs = social.recommend_friends(common.events(spark, root, run, depth), cities, radius_km, run)
        return stored(pairs.select("user_left", "user_right", F.lit(run).alias("run")), "recommended")

    previous = spark.createDataFrame([], HISTORY)
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        runs = weekly_run_dates(first_run, last_run)
        found = {run: pool.submit(inheritable_thread_target(spark)(recommended), run) for run in runs if run not in merged_runs}
        for run in runs:
            version = f"{out_root}/history/after={run}"
            if run in found:
                merged = previous.join(found[run].result(), ["user_left", "user_right"], "full").select(
                    "user_left", "user_right",
                    F.coalesce("first_run", "run").alias("first_run"),
                    F.coalesce("run", "last_run").alias("last_run"),
                    (F.coalesce("runs", F.lit(0)) + F.when(F.col("run").isNotNull(), 1).otherwise(0)).cast("bigint").alias("runs"),
                )
                merged.write.mode("overwrite").parquet(version)
            previous = spark.read.schema(HISTORY).parquet(version)
    return previous
