"""Log loading and monitoring: the town dimension, a typed clean event table, daily quality
counts, lateness, activity spans and exploration samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.ids import actor_by_kind, any_actor, as_user_id, sender_or_subscriber
from geopulse.functions.time import parse_day, strict_utc_ts
from geopulse.operators.nearest import nearest_city
from geopulse.plans import common
from geopulse.session import scratch_dir
from geopulse.sources.events import EVENT_KINDS, read_event_log


def load_city_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The town table parsed: integer ids, decimal-comma coordinates as doubles. A bad
    coordinate fails the job."""
    return common.cities(spark, root)


def trailing_window_events(spark: SparkSession, root: str, end_date=common.DEFAULT_END_DATE,
                           depth=common.DEFAULT_DEPTH) -> DataFrame:
    """Flat rows of the landing days in the window, with one actor id per row."""
    ev = common.events(spark, root, end_date, depth)
    return ev.select(
        "date", "event_type", sender_or_subscriber().alias("actor"), "message_to", "subscription_channel",
        "ts", "lat", "lon",
    )


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC event day and kind (undated rows under a NULL day), with how many carry a
    position and how many distinct actors they have."""
    ev = common.events(spark, root)
    return ev.groupBy(F.to_date("ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("positioned"),
        F.count_distinct(any_actor()).alias("distinct_actors"),
    )


def late_arrival_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landing date and days of delay between the event's UTC day and its landing."""
    ev = common.events(spark, root).where(F.col("ts").isNotNull())
    delay = F.datediff("date", F.to_date("ts")).cast("int")
    return ev.groupBy("date", delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event_type") == "message").alias("messages")
    )


def _payload_key():
    """Every column of a raw row except its landing date."""
    return F.struct("event", "event_type", "lat", "lon")


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing date: rows, missing times, positions and actors, late rows, repeated
    deliveries and self-messages.

    A repeat is any copy of a payload after its first delivery (earliest landing date, then
    any order within that date). Copies are counted per payload with a grouped count, so a
    payload delivered many times never needs a per-row window."""
    raw = read_event_log(spark, common.table(root, "geo_events"))
    ev = raw.select(
        "date", "event_type", "lat", "lon",
        F.col("event.datetime").alias("dt"), F.col("event.message_from").alias("mf"),
        F.col("event.message_to").alias("mt"), F.col("event.reaction_from").alias("rf"),
        F.col("event.user").alias("u"), F.xxhash64(_payload_key()).alias("__h"), _payload_key().alias("__p"),
    )
    ts = F.col("dt").try_cast("timestamp_ntz")
    no_actor = (
        ((F.col("event_type") == "message") & F.col("mf").isNull())
        | ((F.col("event_type") == "reaction") & F.col("rf").isNull())
        | ((F.col("event_type") == "subscription") & F.col("u").isNull())
    )
    base = ev.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dt").isNull()).alias("no_time"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_position"),
        F.count_if(no_actor).alias("no_actor"),
        F.count_if(ts.isNotNull() & (F.to_date(ts) < F.col("date"))).alias("late"),
        F.count_if((F.col("event_type") == "message") & (F.col("mf") == F.col("mt"))).alias("self_messages"),
    )
    # Copies per (payload, landing date); the first landing date of a payload keeps one
    # original, every other copy is a repeat.
    per_day = ev.groupBy("__h", "__p", "date").agg(F.count(F.lit(1)).alias("copies"))
    first_day = Window.partitionBy("__h", "__p")
    repeats = per_day.withColumn(
        "repeats", F.col("copies") - F.when(F.col("date") == F.min("date").over(first_day), 1).otherwise(0)
    ).groupBy("date").agg(F.sum("repeats").alias("repeats"))
    return base.join(repeats, "date", "left").select(
        "date", "rows", "no_time", "no_position", "no_actor", "late",
        F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"), "self_messages",
    )


def user_active_days(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: distinct active UTC days, first and last day, and rows of each kind."""
    ev = common.events(spark, root).withColumn("actor", actor_by_kind()).where(
        F.col("actor").isNotNull() & F.col("ts").isNotNull()
    )
    day = F.to_date("ts")
    return ev.groupBy(F.col("actor").alias("user_id")).agg(
        F.count_distinct(day).alias("active_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_if(F.col("event_type") == "message").alias("messages"),
        F.count_if(F.col("event_type") == "reaction").alias("reactions"),
        F.count_if(F.col("event_type") == "subscription").alias("subscriptions"),
    )


def inactive_users(spark: SparkSession, root: str, as_of="2022-04-02", min_idle_days: int = 14) -> DataFrame:
    """Actors whose last active UTC day is at least ``min_idle_days`` before ``as_of``."""
    ref = parse_day(as_of)
    ev = common.events(spark, root).withColumn("actor", actor_by_kind()).where(
        F.col("actor").isNotNull() & F.col("ts").isNotNull() & (F.to_date("ts") <= F.lit(ref))
    )
    per_user = ev.groupBy(F.col("actor").alias("user_id")).agg(
        F.max(F.to_date("ts")).alias("last_seen"), F.count(F.lit(1)).alias("events")
    )
    idle = F.datediff(F.lit(ref), F.col("last_seen")).cast("int")
    return per_user.select("user_id", "last_seen", idle.alias("idle_days"), "events").where(
        F.col("idle_days") >= min_idle_days
    )


def town_stratified_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each positioned row kept independently with probability ``fraction`` (a Bernoulli
    sample, so every town keeps about that share of its rows), with its nearest town."""
    ev = common.events(spark, root).select(
        "event_type", sender_or_subscriber().alias("actor"), "ts", "lat", "lon", "date"
    )
    located = nearest_city(ev, common.cities(spark, root))
    return located.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "event_type", "actor", "ts", "lat", "lon", "date", "city"
    )


# Columns of the clean event table, in order.
CLEAN_COLUMNS = (
    "event_type", "event_time", "event_date", "landing_date", "actor", "message_id", "message_to",
    "message_channel_to", "subscription_channel", "reaction_type", "message", "lat", "lon",
)


def _validated(raw: DataFrame) -> DataFrame:
    e = "event."
    reason = (
        F.when(~F.col("event_type").isin(*EVENT_KINDS) | F.col("event_type").isNull(), F.lit("bad event_type"))
        .when(F.col(e + "datetime").isNotNull() & strict_utc_ts(F.col(e + "datetime")).isNull(),
              F.lit("bad datetime"))
        .when(F.col("lat").isNotNull() & ((F.col("lat") < -90) | (F.col("lat") > 90)), F.lit("lat out of range"))
        .when(F.col("lon").isNotNull() & ((F.col("lon") < -180) | (F.col("lon") > 180)), F.lit("lon out of range"))
        .when(F.col(e + "user").isNotNull() & as_user_id(F.col(e + "user")).isNull(), F.lit("bad user id"))
        .when(F.col(e + "reaction_from").isNotNull() & as_user_id(F.col(e + "reaction_from")).isNull(),
              F.lit("bad user id"))
    )
    return raw.withColumn("reject_reason", reason)


def clean_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)``: rows failing validation go to ``rejected`` with a reason; the rest
    are de-duplicated on everything but the landing date, keeping the earliest landing date."""
    checked = _validated(raw)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    good = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    one = good.groupBy("event", "event_type", "lat", "lon").agg(F.min("date").alias("landing_date"))
    e = "event."
    ts = strict_utc_ts(F.col(e + "datetime"))
    actor = (
        F.when(F.col("event_type") == "message", F.col(e + "message_from"))
        .when(F.col("event_type") == "reaction", as_user_id(F.col(e + "reaction_from")))
        .when(F.col("event_type") == "subscription", as_user_id(F.col(e + "user")))
    )
    clean = one.select(
        "event_type",
        ts.alias("event_time"),
        F.to_date(ts).alias("event_date"),
        "landing_date",
        actor.alias("actor"),
        F.col(e + "message_id").alias("message_id"),
        F.col(e + "message_to").alias("message_to"),
        F.col(e + "message_channel_to").alias("message_channel_to"),
        F.col(e + "subscription_channel").alias("subscription_channel"),
        F.col(e + "reaction_type").alias("reaction_type"),
        F.col(e + "message").alias("message"),
        "lat",
        "lon",
    )
    return clean, rejected


def write_clean_events(spark: SparkSession, events_path: str, out_root: str, landing_date=None) -> str:
    """Load the raw log into ``<out_root>/events`` (partitioned by landing day, then event day)
    and rejected rows into ``<out_root>/rejected`` (by landing day).

    With ``landing_date`` given, only that landing day is (re)loaded: rows whose payload was
    already delivered on an earlier day are repeats and are left out. The day's whole folder is
    overwritten, so event days that it no longer has disappear, and other days stay."""
    raw = read_event_log(spark, events_path)
    if landing_date is not None:
        day = parse_day(landing_date)
        prior = raw.where(F.col("date") < F.lit(day)).select("event", "event_type", "lat", "lon").distinct()
        raw = raw.where(F.col("date") == F.lit(day))
        same = [raw[c].eqNullSafe(prior[c]) for c in ("event", "event_type", "lat", "lon")]
        raw = raw.join(prior, same, "left_anti")
    clean, rejected = clean_events(raw)
    for rows, name, landed, by in ((clean, "events", "landing_date", ["event_date"]), (rejected, "rejected", "date", [])):
        path = f"{out_root}/{name}"
        if landing_date is None:
            by = [landed, *by]
        else:
            path, rows = f"{path}/{landed}={day}", rows.drop(landed)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)
    return f"{out_root}/events"


def load_event_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The clean flat event table: validated, declared types, one row per distinct event with
    its earliest landing date, written partitioned by event day and read back."""
    out_root = out_root or scratch_dir(spark, "clean-events")
    path = write_clean_events(spark, common.table(root, "geo_events"), out_root)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)
