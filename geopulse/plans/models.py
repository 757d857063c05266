"""Learned and statistical views of the log: next town, channel suggestions, inferred homes,
automation scores, long-run town shares and activity hotspots.

Everything is trained and scored with Spark (DataFrame aggregates and ``pyspark.ml``); the
town dimension bounds the width of every feature vector and transition matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.ids import sender_or_subscriber
from geopulse.operators import graph, mobility, social
from geopulse.operators.nearest import nearest_city
from geopulse.operators.timeline import with_previous
from geopulse.plans import common
from geopulse.session import stored, work_dir


# Next town -------------------------------------------------------------------------------

def transition_model(located: DataFrame) -> DataFrame:
    """``from_city, to_city, transitions, probability, rank``: first-order Markov model over
    consecutive visits; rank 1 is the most likely destination (ties to the lower name)."""
    trans = mobility.city_transitions(located)
    out = Window.partitionBy("from_city")
    order = Window.partitionBy("from_city").orderBy(F.col("transitions").desc(), F.col("to_city"))
    return trans.select(
        "from_city", "to_city", "transitions",
        (F.col("transitions") / F.sum("transitions").over(out)).alias("probability"),
        F.row_number().over(order).alias("rank"),
    )


def predict_next_city(located: DataFrame, model: DataFrame) -> DataFrame:
    """``user_id, act_city, predicted_city, probability`` from each user's current town."""
    now = mobility.current_city(located).select("user_id", "act_city")
    best = model.where(F.col("rank") == 1).select(
        F.col("from_city").alias("act_city"), F.col("to_city").alias("predicted_city"), "probability"
    )
    return now.join(best, "act_city", "left").select("user_id", "act_city", "predicted_city", "probability")


def next_city_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The town each sender is most likely to message from next, given their current town,
    by a Markov model of all senders' town-to-town moves."""
    located = common.located_messages(common.events(spark, root), common.cities(spark, root))
    return predict_next_city(located, transition_model(located))


# Long-run town shares ----------------------------------------------------------------------

def stationary_distribution(transitions: DataFrame, tol: float = 1e-13, max_rounds: int = 64) -> DataFrame:
    """``city, share``: stationary distribution of the row-normalized transition matrix.

    Towns without outgoing moves restart uniformly, so the matrix is stochastic. It is
    squared repeatedly (P, P^2, P^4, ...) with a join and a grouped sum per round, so k rounds
    cover 2^k steps; the share is the column mean of the power once no entry moves by more
    than ``tol``. The matrix is towns x towns, bounded by the dimension, not by the log."""
    spark = transitions.sparkSession
    work_dir(spark)
    # At most one row for two towns, read several times below; finding them takes the whole log.
    transitions = stored(transitions.select("from_city", "to_city", "transitions"), "transitions")
    towns = transitions.select(F.col("from_city").alias("city")).union(
        transitions.select(F.col("to_city").alias("city"))
    ).distinct().checkpoint(eager=True)
    n = towns.count()
    if n == 0:
        return towns.select("city", F.lit(None).cast("double").alias("share"))
    out = Window.partitionBy("from_city")
    moves = transitions.select(
        F.col("from_city").alias("i"), F.col("to_city").alias("j"),
        (F.col("transitions") / F.sum("transitions").over(out)).alias("p"),
    )
    sinks = towns.join(moves.select(F.col("i").alias("city")).distinct(), "city", "left_anti")
    # Each sink gets one row per town: the town list is a single bounded row, exploded per sink.
    all_towns = F.broadcast(towns.agg(F.collect_list("city").alias("__all")))
    restart = sinks.join(all_towns, how="left").select(F.col("city").alias("i"), F.explode("__all").alias("j"))
    m = moves.unionByName(restart.withColumn("p", F.lit(1.0 / n))).checkpoint(eager=True)
    for _ in range(max_rounds):
        sq = (
            m.alias("a").join(m.alias("b"), F.col("a.j") == F.col("b.i"))
            .groupBy(F.col("a.i").alias("i"), F.col("b.j").alias("j"))
            .agg(F.sum(F.col("a.p") * F.col("b.p")).alias("p"))
            .checkpoint(eager=True)
        )
        moved = sq.join(m.withColumnRenamed("p", "old"), ["i", "j"], "full").agg(
            F.max(F.abs(F.coalesce("p", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))))
        ).first()[0]
        m = sq
        if moved is not None and moved < tol:
            break
    share = m.groupBy(F.col("j").alias("city")).agg((F.sum("p") / F.lit(n)).alias("share"))
    return towns.join(share, "city", "left").select("city", F.coalesce("share", F.lit(0.0)).alias("share"))


def travel_stationary_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Long-run share of time in each town implied by users' town-to-town moves, next to each
    town's share of observed visits."""
    located = common.located_messages(common.events(spark, root), common.cities(spark, root))
    # Moves and visits both come from these rows, so the nearest towns are searched once.
    located = stored(located.select("user_id", "ts", "city_id", "city"), "located")
    trans = mobility.city_transitions(located)
    pi = stationary_distribution(trans)
    visits = mobility.city_visits(located).groupBy("city").agg(F.count(F.lit(1)).alias("visits"))
    total = Window.partitionBy()
    observed = visits.select("city", (F.col("visits") / F.sum("visits").over(total)).alias("visit_share"))
    return pi.join(observed, "city", "left").select("city", "share", "visit_share")


# Channel suggestions -----------------------------------------------------------------------

def fit_channel_factors(subs: DataFrame, rank: int = 16, reg: float = 0.05, alpha: float = 20.0,
                        iterations: int = 12, seed: int = 7):
    """Implicit-feedback ALS over (user, channel) subscriptions."""
    from pyspark.ml.recommendation import ALS

    data = subs.select(
        F.col("user_id").cast("int").alias("u"), F.col("channel").cast("int").alias("c"), F.lit(1.0).alias("r")
    )
    als = ALS(
        userCol="u", itemCol="c", ratingCol="r", implicitPrefs=True, rank=rank, regParam=reg, alpha=alpha,
        maxIter=iterations, seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    return als.fit(data)


def recommend_channels(model, subs: DataFrame, k: int = 5, light_limit: int = 50) -> DataFrame:
    """``user_id, channel, score, rank``: top ``k`` channels per user that they do not follow.

    Candidates come from the model's blocked top-n scoring. A user needs ``k`` plus their own
    subscription count of candidates to be sure of ``k`` new ones, so users are served in two
    tiers: those with at most ``light_limit`` subscriptions get ``k + light_limit`` candidates,
    and the few heavier subscribers get ``k`` plus the largest subscription count among them.
    One heavy subscriber therefore never inflates everyone's candidate list."""
    counts = subs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    users = counts.select(F.col("user_id").cast("int").alias("u"), "n")
    light = users.where(F.col("n") <= light_limit)
    heavy = users.where(F.col("n") > light_limit)
    heavy_max = heavy.agg(F.max("n")).first()[0]
    tiers = [model.recommendForUserSubset(light.select("u"), k + light_limit)]
    if heavy_max is not None:
        tiers.append(model.recommendForUserSubset(heavy.select("u"), int(k + heavy_max)))
    recs = tiers[0] if len(tiers) == 1 else tiers[0].unionByName(tiers[1])
    flat = recs.select(F.col("u").cast("long").alias("user_id"), F.explode("recommendations").alias("rec")).select(
        "user_id", F.col("rec.c").cast("long").alias("channel"), F.col("rec.rating").alias("score")
    )
    fresh = flat.join(subs, ["user_id", "channel"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("channel"))
    return fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def channel_recommender(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Channels to suggest to each subscriber, from implicit feedback (subscriptions) with
    learned user and channel factors."""
    subs = social.subscriptions(common.events(spark, root))
    work_dir(spark)
    subs = subs.checkpoint(eager=True)
    return recommend_channels(fit_channel_factors(subs), subs, k)


# Inferred homes ----------------------------------------------------------------------------

def home_features(located: DataFrame, towns: list[str]) -> DataFrame:
    """Per user: share of active days spent in each town (one column per town, fixed order),
    plus the town of their latest message."""
    presence = mobility.daily_presence(located)
    days = presence.groupBy("user_id", "city").agg(F.count(F.lit(1)).alias("d"))
    wide = days.groupBy("user_id").pivot("city", towns).agg(F.first("d")).na.fill(0)
    total = sum((F.col(f"`{t}`") for t in towns), F.lit(0))
    return wide.select("user_id", *[(F.col(f"`{t}`") / total).alias(f"f{i}") for i, t in enumerate(towns)])


def home_city_inference(spark: SparkSession, root: str, min_days: int = 28) -> DataFrame:
    """A likely home town for senders without a qualifying stay, from a multinomial logistic
    regression trained on senders who have one (features: share of active days per town)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cities = common.cities(spark, root)
    located = common.located_messages(common.events(spark, root), cities)
    towns = sorted(r["city"] for r in cities.select("city").collect())
    feats = home_features(located, towns)
    homes = mobility.home_city(mobility.city_streaks(mobility.daily_presence(located), min_days), min_days)
    data = feats.join(homes.select("user_id", "home_city"), "user_id", "left")
    assembled = VectorAssembler(inputCols=[f"f{i}" for i in range(len(towns))], outputCol="features").transform(data)
    work_dir(spark)
    assembled = assembled.checkpoint(eager=True)
    labelled = assembled.where(F.col("home_city").isNotNull())
    unknown = assembled.where(F.col("home_city").isNull())
    if labelled.isEmpty():
        return unknown.select("user_id", F.lit(None).cast("string").alias("inferred_home"),
                              F.lit(None).cast("double").alias("confidence"))
    indexer = StringIndexer(inputCol="home_city", outputCol="label").fit(labelled)
    model = LogisticRegression(maxIter=100, regParam=0.01, family="multinomial").fit(indexer.transform(labelled))
    scored = model.transform(unknown)
    labels = F.array(*[F.lit(x) for x in indexer.labels])

    return scored.select(
        "user_id",
        F.get(labels, F.col("prediction").cast("int")).alias("inferred_home"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


# Automation scores -------------------------------------------------------------------------

def bot_account_detection(spark: SparkSession, root: str) -> DataFrame:
    """How automated each sender looks; a higher score is more bot-like.

    Four traits count: messages per active day, breadth of recipients, messages per position, and
    regular timing, the last as the variation of the gaps between messages (0 for a clockwork, about
    1 for chance, more for bursts). Each is measured in spreads from its median over all senders. A
    trait that a sender's messages can't show, for want of times, gaps or positions, counts as
    average."""
    msgs = common.events(spark, root).where(
        (F.col("event_type") == "message") & F.col("message_from").isNotNull()
    ).select(F.col("message_from").alias("user_id"), "message_to", "ts", "lat", "lon")
    base = msgs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("message_to").alias("recipients"),
        F.count_distinct(F.round("lat", 3), F.round("lon", 3)).alias("positions"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
    )
    times = msgs.where(F.col("ts").isNotNull()).select("user_id", "ts").distinct()
    gap = F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("ts"))
    timing = with_previous(times, ["user_id"], ["ts"], ["ts"]).groupBy("user_id").agg(
        F.when(F.count("prev_ts") > 1, F.try_divide(F.stddev_pop(gap), F.avg(gap))).alias("gap_variation")
    )
    feats = base.join(timing, "user_id", "left").select(
        "user_id", "messages", "recipients", "positions", "active_days", "gap_variation",
        F.log1p(F.try_divide("messages", "active_days")).alias("x_rate"),
        F.log1p("recipients").alias("x_breadth"),
        F.log1p(F.try_divide("messages", "positions")).alias("x_fixed"),
        F.log1p("gap_variation").alias("x_irregular"),
    )
    traits = ("x_rate", "x_breadth", "x_fixed", "x_irregular")
    stats = feats.agg(*[F.percentile_approx(c, 0.5, 10000).alias(f"{c}_med") for c in traits],
                      *[F.stddev_pop(c).alias(f"{c}_sd") for c in traits])

    def z(c: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(c) - F.col(f"{c}_med"), F.col(f"{c}_sd")), F.lit(0.0))

    # The statistics are one row; joining it on a constant key keeps the plan a broadcast join.
    scored = feats.withColumn("__k", F.lit(1)).join(F.broadcast(stats.withColumn("__k", F.lit(1))), "__k")
    score = z("x_rate") + z("x_breadth") + z("x_fixed") - z("x_irregular")
    return scored.select(
        "user_id", "messages", "recipients", "positions", "active_days", "gap_variation", score.alias("score")
    )


# Activity hotspots -------------------------------------------------------------------------

def location_clusters(spark: SparkSession, root: str, cell_km: float = 0.5, min_points: int = 20) -> DataFrame:
    """Activity hotspots: positioned events on a grid of ``cell_km`` cells; cells holding at
    least ``min_points`` events are dense, and touching dense cells (including diagonals) form
    one hotspot. One row per hotspot with its size, centre, extent and nearest town."""
    pts = common.events(spark, root).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        sender_or_subscriber().alias("actor"), "lat", "lon"
    )
    h = cell_km / 111.195

    def column(lon: F.Column, row: F.Column) -> F.Column:
        """The cell of a longitude in a row of the grid; all cells of a row are equally wide."""
        return F.floor(lon / h * F.greatest(F.cos(F.radians((row + 0.5) * h)), F.lit(0.01))).cast("long")

    rows = pts.withColumn("cy", F.floor(F.col("lat") / h).cast("long"))
    cell = rows.select("cy", column(F.col("lon"), F.col("cy")).alias("cx"), "lat", "lon", "actor")
    dense = cell.groupBy("cy", "cx").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("slat"), F.sum("lon").alias("slon"),
        F.count_distinct("actor").alias("users"),
    ).where(F.col("n") >= min_points)
    dense = dense.withColumn("node", F.xxhash64("cy", "cx"))
    # Rows differ a little in the width of their cells: a cell touches those around its own middle.
    middle = (F.col("cx") + 0.5) * h / F.greatest(F.cos(F.radians((F.col("cy") + 0.5) * h)), F.lit(0.01))
    near = dense.select(F.col("node").alias("src"), middle.alias("middle"), F.explode(F.array(*[F.col("cy") + d for d in (-1, 0, 1)])).alias("ny"))
    near = near.select("src", "ny", F.explode(F.array(*[column(F.col("middle"), F.col("ny")) + d for d in (-1, 0, 1)])).alias("nx"))
    adj = near.join(dense.select(F.col("cy").alias("ny"), F.col("cx").alias("nx"), F.col("node").alias("dst")), ["ny", "nx"])
    adj = graph.undirected(adj.select("src", "dst"))
    comp = graph.connected_components(dense.select("node"), adj)
    clusters = dense.join(comp, "node").groupBy(F.col("component").alias("cluster_id")).agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("cells"),
        (F.sum("slat") / F.sum("n")).alias("lat"), (F.sum("slon") / F.sum("n")).alias("lon"),
    )
    located = nearest_city(clusters, common.cities(spark, root))
    return located.select(
        "cluster_id", "events", "cells", "lat", "lon", F.col("city").alias("nearest_city"),
        F.col("distance_km").alias("km_from_centre"),
    )
