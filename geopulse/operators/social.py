"""Who knows whom: contact pairs, channel audiences and friend recommendations.

Pairs are unordered and written ``user_left > user_right``. Nothing here materializes
"all pairs sharing a channel": a popular channel would make that quadratic. Recommendations
start from users who are physically close and compare their channels where they meet in the
grid join; only pairs with a common channel leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.ids import pair_left, pair_right, sender_or_subscriber
from geopulse.functions.time import local_time
from geopulse.operators.nearest import nearest_city
from geopulse.operators.proximity import close_entry_pairs
from geopulse.session import stored


def direct_messages(events: DataFrame) -> DataFrame:
    """Messages with a sender and a recipient that differ."""
    return events.where(
        (F.col("event_type") == "message")
        & F.col("message_from").isNotNull()
        & F.col("message_to").isNotNull()
        & (F.col("message_from") != F.col("message_to"))
    )


def contact_pairs(events: DataFrame) -> DataFrame:
    """``user_left, user_right, messages, first_ts, last_ts`` over direct messages."""
    m = direct_messages(events)
    return m.groupBy(
        pair_left("message_from", "message_to").alias("user_left"),
        pair_right("message_from", "message_to").alias("user_right"),
    ).agg(F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def contact_keys(events: DataFrame) -> DataFrame:
    """Distinct ``user_left, user_right`` of users who messaged each other in either direction."""
    m = direct_messages(events)
    return m.select(
        pair_left("message_from", "message_to").alias("user_left"),
        pair_right("message_from", "message_to").alias("user_right"),
    ).distinct()


def subscriptions(events: DataFrame) -> DataFrame:
    """Distinct ``user_id, channel`` from subscription rows with both set."""
    return (
        events.where(
            (F.col("event_type") == "subscription")
            & F.col("user").isNotNull()
            & F.col("subscription_channel").isNotNull()
        )
        .select(F.col("user").alias("user_id"), F.col("subscription_channel").alias("channel"))
        .distinct()
    )


def shared_channels(pairs: DataFrame, subs: DataFrame) -> DataFrame:
    """``user_left, user_right, shared_channels`` for the given pairs that share at least one
    channel. Work is bounded by the pairs times the channels of that user of each who has fewer."""
    sizes = subs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sized = pairs.select("user_left", "user_right")
    for user in ("user_left", "user_right"):
        sized = sized.join(sizes.select(F.col("user_id").alias(user), F.col("n").alias(f"n_{user}")), user)
    less = F.col("n_user_left") <= F.col("n_user_right")
    sized = sized.select(
        "user_left", "user_right", F.when(less, F.col("user_left")).otherwise(F.col("user_right")).alias("few"),
        F.when(less, F.col("user_right")).otherwise(F.col("user_left")).alias("many"),
    )
    hits = sized.join(subs.select(F.col("user_id").alias("few"), "channel"), "few").join(
        subs.select(F.col("user_id").alias("many"), "channel"), ["many", "channel"]
    )
    return hits.groupBy("user_left", "user_right").agg(F.count(F.lit(1)).alias("shared_channels"))


# Users with more channels than this are compared by joins, others by the lists that they carry.
FEW_CHANNELS = 64


def nearby_subscribers(positions: DataFrame, subs: DataFrame, radius_km: float = 1.0, closest: bool = False) -> DataFrame:
    """``user_left, user_right, shared_channels`` for pairs within ``radius_km`` at any times that share a
    channel, and their least distance ``min_km`` with ``closest``.

    In a town almost everybody comes near everybody else, so channels are compared where two users
    meet, before any pair is shuffled. Pairs are shuffled once."""
    number = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    few = subs.withColumn("few", number <= FEW_CHANNELS).groupBy(F.col("user_id").alias("actor")).agg(
        F.collect_list(F.when(F.col("few"), F.col("channel"))).alias("channels"),
        # Each channel sets one of 64 bits: users without a common bit have no common channel.
        F.expr("bit_or(shiftleft(1L, cast(pmod(xxhash64(channel), 64) as int)))").alias("bits"),
    ).select("actor", F.struct("channels", "bits").alias("trait"))

    def common(a: Column, b: Column) -> Column:
        a, b = a["channels"], b["channels"]
        return F.when((F.size(a) > 0) & (F.size(b) > 0), F.size(F.array_intersect(a, b)))

    def apart(a: Column, b: Column) -> Column:
        return a["bits"].bitwiseAND(b["bits"]) == 0

    pair = ["user_left", "user_right"]
    least = [F.min("km").alias("min_km")] if closest else []
    near = close_entry_pairs(positions, radius_km, "actor", traits=few, common=common, apart=apart, closest=closest)
    # Stored, since it is read twice and finding the pairs is most of the work.
    near = stored(near.groupBy(*pair).agg(F.max("common").alias("common"), *least), "near")
    others = shared_channels(near.where("common is null"), subs)
    return near.join(others, pair, "left").select(
        *pair, F.coalesce(F.col("common").cast("long"), "shared_channels").alias("shared_channels"), *["min_km"][: len(least)]
    ).where("shared_channels is not null")


def actor_positions(events: DataFrame) -> DataFrame:
    """``actor, lat, lon, ts`` for rows with an actor (sender, else subscriber) and a position."""
    return events.select(sender_or_subscriber().alias("actor"), "lat", "lon", "ts").where(
        F.col("actor").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def user_anchor(positions: DataFrame, cities: DataFrame) -> DataFrame:
    """Per actor, the row closest to its own nearest town centre, then the latest (undated
    last), then the lower town id: ``actor, __anchor`` (a struct that orders pairs too)."""
    located = nearest_city(positions, cities)
    key = F.struct(
        F.col("distance_km").alias("d"),
        F.col("ts").isNull().alias("undated"),
        (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("ts")).alias("neg_ts"),
        F.col("city_id").alias("city_id"),
        F.col("city").alias("city"),
        F.col("timezone").alias("timezone"),
        F.col("ts").alias("ts"),
    )
    return located.groupBy("actor").agg(F.min(key).alias("__anchor"))


def recommendation_candidates(events: DataFrame, radius_km: float = 1.0,
                              history: DataFrame | None = None, closest: bool = False) -> DataFrame:
    """``user_left, user_right, shared_channels``: pairs within ``radius_km`` at any times that
    share a channel and never messaged each other; with ``closest`` their least distance ``min_km``, too."""
    hist = history if history is not None else events
    co = nearby_subscribers(actor_positions(events), subscriptions(hist), radius_km, closest)
    return co.join(contact_keys(hist), ["user_left", "user_right"], "left_anti")


def with_pair_zone(pairs: DataFrame, events: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``local_time, zone_id``: the town of the pair's row nearest any town centre (then the
    latest, undated last, then the lower town id) and that row's local time there."""
    anchors = user_anchor(actor_positions(events), cities)
    la = anchors.select(F.col("actor").alias("user_left"), F.col("__anchor").alias("__a"))
    ra = anchors.select(F.col("actor").alias("user_right"), F.col("__anchor").alias("__b"))
    best = F.least(F.col("__a"), F.col("__b"))
    return (
        pairs.join(la, "user_left").join(ra, "user_right")
        .withColumn("local_time", local_time(best["ts"], best["timezone"]))
        .withColumn("zone_id", best["city"])
        .drop("__a", "__b")
    )


def recommend_friends(
    events: DataFrame,
    cities: DataFrame,
    radius_km: float = 1.0,
    processed_on=None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Friend recommendations: pairs that were within ``radius_km`` at any times, share a
    channel and never messaged each other, with the town and local time of the pair's row
    nearest any town centre.

    ``history``, if given, is a longer event frame used for the channel and contact tests.
    """
    fresh = recommendation_candidates(events, radius_km, history).select("user_left", "user_right")
    stamp = F.lit(processed_on).cast("date") if processed_on is not None else F.current_date()
    return with_pair_zone(fresh, events, cities).select(
        "user_left", "user_right", "local_time", "zone_id", stamp.alias("processed_dttm")
    )
