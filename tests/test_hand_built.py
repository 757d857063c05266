"""Hand-built cases with known answers: distances, time zones, streaks, marts, recommendations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders as B
from geopulse.functions.geo import haversine_km, haversine_km_py
from geopulse.functions.time import local_time
from geopulse.operators import mobility, social
from geopulse.operators.nearest import nearest_city
from geopulse.plans import common


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((0, 0), (0, 1), 111.194927),
        ((0, 0), (0, 180), 20015.086796),
        ((-30, 150), (-30, 151), 96.297326),
        ((-30, 150), (-30.008, 150), 0.889559),
        ((-30, 150), (-30.009, 150), 1.000754),
        ((0, 179.999), (0, -179.999), 0.222390),
    ],
)
def test_distance(spark, a, b, km):
    df = spark.createDataFrame([tuple(float(x) for x in (*a, *b))], "la double, lo double, lb double, lob double")
    got = df.select(haversine_km("la", "lo", "lb", "lob")).first()[0]
    assert got == pytest.approx(km, abs=1e-6)
    assert haversine_km_py(*a, *b) == pytest.approx(km, abs=1e-6)


def test_null_coordinate_gives_null_distance(spark):
    df = spark.createDataFrame([(None, 1.0, 0.0, 0.0)], "la double, lo double, lb double, lob double")
    assert df.select(haversine_km("la", "lo", "lb", "lob")).first()[0] is None


def test_nearest_town_ties_to_lower_id_and_drops_unpositioned(spark):
    pts = spark.createDataFrame([(1, -30.0, 150.5), (2, None, 150.0), (3, -35.1, 138.1)], "k int, lat double, lon double")
    got = {r["k"]: r["city"] for r in nearest_city(pts, B.towns(spark)).collect()}
    assert got == {1: "Alpha", 3: "Gamma"}


def test_nearest_town_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    rows = [(i, rnd.uniform(-45, -10), rnd.uniform(110, 160)) for i in range(300)]
    pts = spark.createDataFrame(rows, "k int, lat double, lon double")
    got = {r["k"]: (r["city_id"], r["distance_km"]) for r in nearest_city(pts, B.towns(spark)).collect()}
    centres = [(1, -30.0, 150.0), (2, -30.0, 151.0), (3, -35.0, 138.0)]
    for k, lat, lon in rows:
        best = min((round(haversine_km_py(lat, lon, a, b), 6), i) for i, a, b in centres)
        assert got[k] == (best[1], best[0])


def test_empty_town_table_gives_no_rows(spark):
    pts = spark.createDataFrame([(1, -30.0, 150.5)], "k int, lat double, lon double")
    assert nearest_city(pts, B.towns(spark, [])).count() == 0


@pytest.mark.parametrize(
    "utc, zone, local",
    [
        ("2022-03-31 00:00:00", "Australia/Adelaide", "2022-03-31 10:30:00"),
        ("2022-03-31 00:00:00", "Australia/Darwin", "2022-03-31 09:30:00"),
        ("2022-03-31 00:00:00", "Australia/Brisbane", "2022-03-31 10:00:00"),
        ("2022-03-31 00:00:00", "Australia/Perth", "2022-03-31 08:00:00"),
        ("2022-04-02 15:30:00", "Australia/Sydney", "2022-04-03 02:30:00"),
        ("2022-04-02 16:30:00", "Australia/Sydney", "2022-04-03 02:30:00"),
    ],
)
def test_local_time_follows_daylight_saving(spark, utc, zone, local):
    df = spark.createDataFrame([(utc, zone)], "t string, z string")
    got = df.select(local_time(F.col("t").cast("timestamp_ntz"), F.col("z"))).first()[0]
    assert got == dt.datetime.fromisoformat(local)


def _days(start, end):
    d = dt.date.fromisoformat(start)
    while d <= dt.date.fromisoformat(end):
        yield d
        d += dt.timedelta(days=1)


def _user_mart_rows():
    rows = []
    for d in _days("2022-02-15", "2022-03-14"):
        rows.append(B.message(1, f"{d} 00:00:00", "Alpha"))
    for d in _days("2022-03-01", "2022-03-27"):
        for h in ("00", "01", "02"):
            rows.append(B.message(2, f"{d} {h}:00:00", "Alpha"))
    for d in _days("2022-03-01", "2022-03-31"):
        rows.append(B.message(3, f"{d} 00:00:00", "Beta"))
        if d != dt.date(2022, 3, 15):
            rows.append(B.message(4, f"{d} 00:00:00", "Alpha"))
    for d in _days("2022-01-01", "2022-01-30"):
        rows.append(B.message(5, f"{d} 00:00:00", "Alpha"))
    for d in _days("2022-02-01", "2022-02-28"):
        rows.append(B.message(5, f"{d} 00:00:00", "Beta"))
    rows.append(B.message(5, "2022-03-01 00:00:00", "Gamma"))
    for day, town in (("01", "Alpha"), ("02", "Alpha"), ("03", "Beta"), ("04", "Alpha")):
        rows.append(B.message(6, f"2022-03-{day} 00:00:00", town))
    # A message without a position and one without a time give user 7 no row.
    rows.append(B.event("message", "2022-03-01 00:00:00", None, None, message_from=7))
    rows.append(B.event("message", None, -30.0, 150.0, message_from=7))
    return rows


def test_streaks_cross_month_end_and_repeats_change_nothing(spark):
    rows = _user_mart_rows()
    ev = B.events(spark, rows + rows[:40])
    located = common.located_messages(ev, B.towns(spark))
    streaks = mobility.city_streaks(mobility.daily_presence(located), 1)
    user1 = streaks.where("user_id = 1").collect()
    assert [(r["first_day"], r["last_day"], r["days"]) for r in user1] == [
        (dt.date(2022, 2, 15), dt.date(2022, 3, 14), 28)
    ]
    homes = mobility.home_city(streaks, 28)
    assert {r["user_id"]: r["home_city"] for r in homes.collect()} == {1: "Alpha", 3: "Beta", 5: "Beta"}


def test_friend_recommendation_case(spark):
    def sub(user, channel, lat):
        return B.event("subscription", "2022-03-10 00:00:00", lat, 150.0, user=str(user), subscription_channel=channel)

    rows = [
        sub(1, 10, -30.000), sub(2, 10, -30.008), sub(3, 10, -29.991), sub(4, 11, -30.001), sub(5, 10, -30.002),
        B.event("message", "2022-03-10 01:00:00", None, None, message_from=5, message_to=1),
        B.event("message", "2022-03-10 02:00:00", None, None, message_from=2, message_to=5),
    ]
    recs = social.recommend_friends(B.events(spark, rows), B.towns(spark), 1.0, dt.date(2022, 3, 31)).collect()
    assert [(r["user_left"], r["user_right"], r["zone_id"], r["local_time"], r["processed_dttm"]) for r in recs] == [
        (2, 1, "Alpha", dt.datetime(2022, 3, 10, 11, 0), dt.date(2022, 3, 31))
    ]


def test_decimal_comma_and_bad_coordinate(spark):
    ok = B.towns(spark, [("1", "Alpha Bay", "-30,5", "150,25", "Australia/Sydney")]).first()
    assert (ok["city_id"], ok["lat"], ok["lon"]) == (1, -30.5, 150.25)
    with pytest.raises(Exception):
        B.towns(spark, [("1", "Nowhere", "-95,0", "150,0", "Australia/Sydney")]).collect()


def test_nearest_town_with_a_large_town_table(spark):
    import random

    from geopulse.sources.cities import RAW_CITY_SCHEMA, normalize_cities

    rnd = random.Random(9)
    towns = [(str(i), f"T{i}", f"{rnd.uniform(-40, -10):.4f}".replace(".", ","),
              f"{rnd.uniform(115, 155):.4f}".replace(".", ","), "Australia/Sydney") for i in range(1, 301)]
    # Two towns at the same centre: the tie must go to the lower id.
    towns.append(("400", "Twin", towns[0][2], towns[0][3], "Australia/Perth"))
    dim = normalize_cities(spark.createDataFrame(towns, RAW_CITY_SCHEMA))
    centres = [(int(t[0]), float(t[2].replace(",", ".")), float(t[3].replace(",", "."))) for t in towns]
    rows = [(i, rnd.uniform(-41, -9), rnd.uniform(114, 156)) for i in range(200)]
    rows.append((999, centres[0][1], centres[0][2]))
    pts = spark.createDataFrame(rows, "k int, lat double, lon double")
    got = {r["k"]: (r["city_id"], r["distance_km"]) for r in nearest_city(pts, dim).collect()}
    for k, lat, lon in rows:
        best = min((round(haversine_km_py(lat, lon, a, b), 6), i) for i, a, b in centres)
        assert got[k] == (best[1], best[0]), k
