"""Nearest-town assignment: every positioned event gets its closest town centre.

The town dimension is small and does not grow with the log, so it travels with the plan
(inlined, or as one broadcast row per chunk of towns) and each event is reduced to its
nearest town row-locally: no shuffle of the events and no events x towns expansion. The
ranking is "least great-circle distance rounded to 6 decimals, ties to the lower town id".

Size guard: the dimension is counted first. Up to ``UNROLL_LIMIT`` towns it is inlined as
literals (the same bounded copy a broadcast would ship to every task) and each town's
rounded distance is packed with its position in the id-sorted list into one long, so a
single ``least`` over longs decides. Beyond that, towns are split into hash chunks of at
most about ``CHUNK_SIZE`` (each chunk one broadcast row, so every broadcast has a proven
bound); each chunk is reduced with ``transform``/``array_min`` over
``struct(rounded distance, city_id, ...)`` and the chunk winners are folded with ``least``.
Either way the work per event is one distance per town, which is inherent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import EARTH_RADIUS_KM, haversine_km

UNROLL_LIMIT = 64
CHUNK_SIZE = 2048

TOWN_FIELDS = ("city_id", "city", "lat", "lon", "timezone")


def _candidate(lat: Column, lon: Column, town: Column) -> Column:
    d = F.round(haversine_km(lat, lon, town["lat"], town["lon"]), 6)
    return F.struct(
        d.alias("distance_km"),
        town["city_id"].alias("city_id"),
        town["city"].alias("city"),
        town["timezone"].alias("timezone"),
    )


def _town_array(cities: DataFrame) -> Column:
    return F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in TOWN_FIELDS])))


def _unrolled_nearest(base: DataFrame, cities: DataFrame, lat: str, lon: str) -> DataFrame:
    """Arg-min over a small, size-checked town table inlined as literals.

    Per town the distance comes from the chord between unit vectors (no per-town
    trigonometry besides one ``asin``), is rounded to whole micro-kilometres (6 decimals) and
    packed with the town's position in the id-sorted list into one ``bigint``:
    ``rounded_km * 1e6 * SLOTS + position``. The smallest key is then "least rounded distance,
    ties to the lower id", the ranking rule, and one ``least`` over plain longs finds it.
    The single key column keeps the plan small: later filters and projections only ever
    copy one expression, never a cascade of intermediate ones.
    """
    towns = sorted(
        (r["city_id"], r["city"], r["timezone"], r["lat"], r["lon"])
        for r in cities.select(*TOWN_FIELDS).collect()
    )
    slots = UNROLL_LIMIT
    rlat, rlon = F.radians(F.col(lat)), F.radians(F.col(lon))
    pre = (
        base.withColumn("__x", F.cos(rlat) * F.cos(rlon))
        .withColumn("__y", F.cos(rlat) * F.sin(rlon))
        .withColumn("__z", F.sin(rlat))
    )

    def key(i: int, t) -> Column:
        p1, l1 = math.radians(t[3]), math.radians(t[4])
        x, y, z = math.cos(p1) * math.cos(l1), math.cos(p1) * math.sin(l1), math.sin(p1)
        dx, dy, dz = F.lit(x) - F.col("__x"), F.lit(y) - F.col("__y"), F.lit(z) - F.col("__z")
        half_chord = F.least(F.lit(1.0), F.sqrt(dx * dx + dy * dy + dz * dz) * F.lit(0.5))
        micro_km = F.floor(F.asin(half_chord) * F.lit(2.0 * EARTH_RADIUS_KM * 1e6) + F.lit(0.5))
        return micro_km * F.lit(slots) + F.lit(i)

    keys = [key(i, t) for i, t in enumerate(towns)]
    best = keys[0] if len(keys) == 1 else F.least(*keys)
    pos = F.pmod(F.col("__key"), F.lit(slots)).cast("int")
    names = F.array(*[F.lit(t[1]) for t in towns])
    zones = F.array(*[F.lit(t[2]) for t in towns])
    ids = F.array(*[F.lit(t[0]) for t in towns])
    return (
        pre.withColumn("__key", best)
        .withColumn(
            "__nearest",
            F.struct(
                (F.floor(F.col("__key") / F.lit(slots)) / F.lit(1e6)).alias("distance_km"),
                F.get(ids, pos).cast("int").alias("city_id"),
                F.get(names, pos).alias("city"),
                F.get(zones, pos).alias("timezone"),
            ),
        )
        .drop("__x", "__y", "__z", "__key")
    )


def nearest_city(
    df: DataFrame,
    cities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    prefix: str = "",
) -> DataFrame:
    """Add ``city_id, city, timezone, distance_km`` (optionally prefixed) for the nearest town.

    Rows without both coordinates are dropped, as are all rows when there are no towns.
    Input rows are otherwise kept one-for-one, repeats included.
    """
    n_towns = cities.count()
    base = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    la, lo = F.col(lat), F.col(lon)
    best_col = "__nearest"
    if n_towns == 0:
        return base.where(F.lit(False)).select(
            "*",
            F.lit(None).cast("int").alias(prefix + "city_id"),
            F.lit(None).cast("string").alias(prefix + "city"),
            F.lit(None).cast("string").alias(prefix + "timezone"),
            F.lit(None).cast("double").alias(prefix + "distance_km"),
        )
    if n_towns <= UNROLL_LIMIT:
        located = _unrolled_nearest(base, cities, lat, lon)
    else:
        n_chunks = int(math.ceil(n_towns / CHUNK_SIZE)) * 2
        chunked = (
            cities.withColumn("__chunk", F.pmod(F.xxhash64("city_id"), F.lit(n_chunks)))
            .groupBy("__chunk")
            .agg(_town_array(cities).alias("__towns"))
        )
        located = base
        bests = []
        for i in range(n_chunks):
            one = chunked.where(F.col("__chunk") == i).select(F.col("__towns").alias(f"__towns{i}"))
            located = located.join(F.broadcast(one), how="left")
            name = f"__best{i}"
            located = located.withColumn(
                name, F.array_min(F.transform(F.col(f"__towns{i}"), lambda t: _candidate(la, lo, t)))
            ).drop(f"__towns{i}")
            bests.append(name)
        located = located.withColumn(best_col, F.least(*[F.col(b) for b in bests])).drop(*bests)
    return (
        located.where(F.col(best_col).isNotNull())
        .withColumn(prefix + "city_id", F.col(best_col + ".city_id"))
        .withColumn(prefix + "city", F.col(best_col + ".city"))
        .withColumn(prefix + "timezone", F.col(best_col + ".timezone"))
        .withColumn(prefix + "distance_km", F.col(best_col + ".distance_km"))
        .drop(best_col)
    )
