"""Reference SQL (DuckDB dialect) for the jobs whose result can be stated exactly.

Each constant computes one job's result the plain way - every event against every town,
every pair of positions against each other - over the raw tables registered as views
``geo_events`` and ``geo_cities``. Tests run both and compare. Nothing here is used by the
jobs themselves.
"""

from __future__ import annotations

# Shared building blocks -----------------------------------------------------------------

_TOWNS = """
towns AS (
  SELECT CAST(id AS INTEGER) AS city_id, city,
         CAST(replace(lat, ',', '.') AS DOUBLE) AS tlat,
         CAST(replace(lng, ',', '.') AS DOUBLE) AS tlon, timezone
  FROM geo_cities
)"""

_EVENTS = """
ev AS (
  SELECT row_number() OVER () AS rid, date, event_type,
         event.message_id AS message_id, event.message_from AS message_from,
         event.message_to AS message_to, event.message_channel_to AS message_channel_to,
         TRY_CAST(trim(event.reaction_from) AS BIGINT) AS reaction_from,
         event.reaction_from AS reaction_from_text, event.reaction_type AS reaction_type,
         event.subscription_channel AS subscription_channel,
         TRY_CAST(trim(event."user") AS BIGINT) AS subscriber,
         TRY_CAST(event.datetime AS TIMESTAMP) AS ts, lat, lon
  FROM geo_events
)"""


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * 6371 * asin(sqrt(least(1.0, {a}))))"


def _located(source: str, name: str = "located") -> str:
    """Nearest town per row of ``source`` (which has rid, lat, lon): brute force and rank."""
    return f"""
{name} AS (
  SELECT s.*, t.city_id, t.city, t.timezone, round({_km('s.lat', 's.lon', 't.tlat', 't.tlon')}, 6) AS distance_km
  FROM {source} s CROSS JOIN towns t
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY distance_km, t.city_id) = 1
)"""


_MSGS = """
msgs AS (
  SELECT rid, message_from AS user_id, ts, lat, lon, date FROM ev
  WHERE event_type = 'message' AND message_from IS NOT NULL AND ts IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_LOCAL = "timezone({tz}, timezone('UTC', {ts}))"


def _local(ts: str, tz: str) -> str:
    return _LOCAL.format(ts=ts, tz=tz)


_LOC_MSGS = _with(_TOWNS, _EVENTS, _MSGS, _located("msgs"))

_PRESENCE = """
presence AS (
  SELECT user_id, city_id, city, CAST(ts AS DATE) AS day, count(*) AS messages, max(ts) AS last_ts
  FROM located GROUP BY ALL
)"""

_STREAKS = """
streaks AS (
  SELECT user_id, city_id, city, min(day) AS first_day, max(day) AS last_day,
         CAST(max(day) - min(day) + 1 AS BIGINT) AS days
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, city_id ORDER BY day) AS INTEGER) AS grp
        FROM presence)
  GROUP BY user_id, city_id, city, grp
)"""


def _homes(min_days: int) -> str:
    return f"""
homes AS (
  SELECT user_id, city AS home_city, first_day AS home_since, last_day AS home_until FROM streaks
  WHERE days >= {min_days}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_day DESC, days DESC, city) = 1
)"""


_CURRENT = f"""
cur AS (
  SELECT user_id, city AS act_city, ts AS last_ts, {_local('ts', 'timezone')} AS local_time FROM located
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, city_id DESC) = 1
)"""

_STEPS = """
steps AS (
  SELECT *, lag(city_id) OVER (PARTITION BY user_id ORDER BY ts, city_id) AS prev_city_id,
            lag(city) OVER (PARTITION BY user_id ORDER BY ts, city_id) AS prev_city
  FROM located
),
starts AS (
  SELECT * FROM steps WHERE prev_city_id IS NULL OR prev_city_id <> city_id
),
routes AS (
  SELECT user_id, list(city ORDER BY ts, city_id) AS travel_array,
         CAST(count(*) AS BIGINT) AS travel_count, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_cities
  FROM starts GROUP BY user_id
)"""

# Jobs ------------------------------------------------------------------------------------

EVENT_NEAREST_CITY_SQL = _with(
    _TOWNS, _EVENTS,
    """
src AS (SELECT rid, date, event_type, coalesce(message_from, subscriber) AS actor, ts, lat, lon FROM ev)""",
    _located("src"),
) + f"""
SELECT date, event_type, actor, ts, lat, lon, city_id, city, timezone, distance_km,
       {_local('ts', 'timezone')} AS local_time
FROM located"""

CURRENT_CITY_SQL = _LOC_MSGS.rstrip() + "," + _CURRENT + "\nSELECT * FROM cur"

DAILY_PRESENCE_SQL = _LOC_MSGS.rstrip() + "," + _PRESENCE + """
SELECT user_id, city, day, messages, last_ts FROM presence"""

CITY_STREAKS_SQL = _LOC_MSGS.rstrip() + "," + _PRESENCE + "," + _STREAKS + """
SELECT user_id, city, first_day, last_day, days FROM streaks WHERE days >= 1"""

HOME_CITY_SQL = _LOC_MSGS.rstrip() + "," + _PRESENCE + "," + _STREAKS + "," + _homes(28) + """
SELECT * FROM homes"""

LONGEST_STREAKS_SQL = _LOC_MSGS.rstrip() + "," + _PRESENCE + "," + _STREAKS + """
SELECT user_id, city, first_day, last_day, days FROM streaks
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days DESC, last_day DESC, city) = 1"""

CITY_VISITS_SQL = _LOC_MSGS.rstrip() + "," + """
steps AS (
  SELECT *, CASE WHEN lag(city_id) OVER w IS NULL OR lag(city_id) OVER w <> city_id THEN 1 ELSE 0 END AS s
  FROM located WINDOW w AS (PARTITION BY user_id ORDER BY ts, city_id)
),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, city_id ROWS UNBOUNDED PRECEDING) AS visit_no FROM steps
)
SELECT user_id, CAST(visit_no AS BIGINT) AS visit_no, any_value(city_id) AS city_id, any_value(city) AS city,
       min(ts) AS started_at, max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS messages
FROM numbered GROUP BY user_id, visit_no"""

TRAVEL_ROUTES_SQL = _LOC_MSGS.rstrip() + "," + _STEPS + "\nSELECT * FROM routes"

CITY_TRANSITIONS_SQL = _LOC_MSGS.rstrip() + "," + _STEPS + """
SELECT prev_city AS from_city, city AS to_city, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, min(ts) AS first_ts
FROM starts WHERE prev_city_id IS NOT NULL GROUP BY ALL"""

USER_FIRST_SEEN_SQL = _LOC_MSGS + """
SELECT user_id, ts AS first_ts, CAST(ts AS DATE) AS first_day, city FROM located
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, city_id) = 1"""

USER_TRAVEL_KM_SQL = _with(_EVENTS, _MSGS) + f"""
, pts AS (SELECT DISTINCT user_id, ts, lat, lon FROM msgs),
hops AS (
  SELECT user_id, CASE WHEN lag(lat) OVER w IS NOT NULL
                       THEN {_km('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')} END AS hop
  FROM pts WINDOW w AS (PARTITION BY user_id ORDER BY ts, lat, lon)
)
SELECT user_id, CAST(count(*) AS BIGINT) AS points, coalesce(sum(hop), 0.0) AS total_km, max(hop) AS max_hop_km
FROM hops GROUP BY user_id"""

HOME_POPULATION_SQL = _LOC_MSGS.rstrip() + "," + _PRESENCE + "," + _STREAKS + "," + _homes(28) + "," + _CURRENT + """
, users AS (SELECT coalesce(c.user_id, h.user_id) AS user_id, c.act_city, h.home_city
            FROM cur c FULL JOIN homes h ON c.user_id = h.user_id)
SELECT t.city,
       CAST((SELECT count(*) FROM users u WHERE u.home_city = t.city) AS BIGINT) AS residents,
       CAST((SELECT count(*) FROM users u WHERE u.act_city = t.city) AS BIGINT) AS present,
       CAST((SELECT count(*) FROM users u WHERE u.home_city = t.city AND u.act_city = t.city) AS BIGINT)
         AS present_residents
FROM towns t"""

TOURIST_SHARE_SQL = _LOC_MSGS.rstrip() + "," + _PRESENCE + "," + _STREAKS + "," + _homes(28) + """
SELECT CAST(date_trunc('month', l.ts) AS DATE) AS month, l.city, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE h.home_city = l.city) AS BIGINT) AS residents,
       CAST(count(*) FILTER (WHERE h.home_city <> l.city) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE h.home_city IS NULL) AS BIGINT) AS homeless
FROM located l LEFT JOIN homes h USING (user_id) GROUP BY ALL"""


def _window(end_date: str, depth: int) -> str:
    return f"date BETWEEN DATE '{end_date}' - INTERVAL {depth - 1} DAY AND DATE '{end_date}'"


USER_GEO_MART_SQL = _with(
    _TOWNS, _EVENTS,
    f"""
msgs AS (
  SELECT rid, message_from AS user_id, ts, lat, lon FROM ev
  WHERE event_type = 'message' AND message_from IS NOT NULL AND ts IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND {_window('2022-03-31', 31)}
)""",
    _located("msgs"),
).rstrip() + "," + _PRESENCE + "," + _STREAKS + "," + _homes(28) + "," + _CURRENT + "," + _STEPS + """
SELECT c.user_id, c.act_city, h.home_city, r.travel_array, r.travel_count, c.local_time
FROM cur c LEFT JOIN homes h USING (user_id) LEFT JOIN routes r USING (user_id)"""

ZONE_ACTIVITY_MART_SQL = _with(
    _TOWNS, _EVENTS,
    f"""
src AS (SELECT rid, event_type, message_from, ts, lat, lon FROM ev
        WHERE ts IS NOT NULL AND {_window('2022-03-31', 31)})""",
    _located("src"),
) + """
, b AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, CAST(date_trunc('week', ts) AS DATE) AS week,
               city, event_type, message_from FROM located),
wk AS (
  SELECT month, week, city,
         count(*) FILTER (WHERE event_type = 'message') AS week_message,
         count(*) FILTER (WHERE event_type = 'reaction') AS week_reaction,
         count(*) FILTER (WHERE event_type = 'subscription') AS week_subscription,
         count(DISTINCT message_from) FILTER (WHERE event_type = 'message') AS week_user
  FROM b GROUP BY ALL
),
mo AS (
  SELECT month, city,
         count(*) FILTER (WHERE event_type = 'message') AS month_message,
         count(*) FILTER (WHERE event_type = 'reaction') AS month_reaction,
         count(*) FILTER (WHERE event_type = 'subscription') AS month_subscription,
         count(DISTINCT message_from) FILTER (WHERE event_type = 'message') AS month_user
  FROM b GROUP BY ALL
)
SELECT wk.month, wk.week, wk.city,
       CAST(mo.month_message AS BIGINT) AS month_message, CAST(wk.week_message AS BIGINT) AS week_message,
       CAST(mo.month_reaction AS BIGINT) AS month_reaction, CAST(wk.week_reaction AS BIGINT) AS week_reaction,
       CAST(mo.month_subscription AS BIGINT) AS month_subscription,
       CAST(wk.week_subscription AS BIGINT) AS week_subscription,
       CAST(mo.month_user AS BIGINT) AS month_user, CAST(wk.week_user AS BIGINT) AS week_user
FROM wk JOIN mo USING (month, city)"""


def _recommendations(end_date: str, depth: int, radius_km: float = 1.0) -> str:
    return _with(
        _TOWNS, _EVENTS,
        f"""
win AS (SELECT * FROM ev WHERE {_window(end_date, depth)}),
pos AS (SELECT rid, coalesce(message_from, subscriber) AS actor, ts, lat, lon FROM win
        WHERE coalesce(message_from, subscriber) IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
pts AS (SELECT DISTINCT actor, lat, lon FROM pos),
near AS (
  SELECT DISTINCT a.actor AS user_left, b.actor AS user_right FROM pts a JOIN pts b ON a.actor > b.actor
  WHERE {_km('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= {radius_km}
),
subs AS (SELECT DISTINCT subscriber AS user_id, subscription_channel AS channel FROM win
         WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND subscription_channel IS NOT NULL),
contacts AS (SELECT DISTINCT greatest(message_from, message_to) AS user_left, least(message_from, message_to) AS user_right
             FROM win WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
               AND message_from <> message_to),
cand AS (
  SELECT n.* FROM near n
  WHERE EXISTS (SELECT 1 FROM subs a JOIN subs b ON a.channel = b.channel
                WHERE a.user_id = n.user_left AND b.user_id = n.user_right)
    AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.user_left = n.user_left AND c.user_right = n.user_right)
)""",
        _located("pos"),
    ) + f"""
, pick AS (
  SELECT c.user_left, c.user_right, l.ts, l.city, l.timezone, l.city_id, l.distance_km
  FROM cand c JOIN located l ON l.actor IN (c.user_left, c.user_right)
  QUALIFY row_number() OVER (PARTITION BY c.user_left, c.user_right
                             ORDER BY l.distance_km, l.ts DESC NULLS LAST, l.city_id) = 1
)
SELECT user_left, user_right, {_local('ts', 'timezone')} AS local_time, city AS zone_id,
       DATE '{end_date}' AS processed_dttm
FROM pick"""


FRIEND_RECOMMENDATIONS_SQL = _recommendations("2022-03-31", 31)

RECOMMENDATIONS_PER_ZONE_SQL = (
    "WITH recs AS (" + FRIEND_RECOMMENDATIONS_SQL + """)
SELECT zone_id, CAST(count(*) AS BIGINT) AS pairs,
       CAST((SELECT count(DISTINCT u) FROM (SELECT user_left AS u FROM recs r2 WHERE r2.zone_id = r.zone_id
              UNION ALL SELECT user_right FROM recs r3 WHERE r3.zone_id = r.zone_id)) AS BIGINT) AS users
FROM recs r GROUP BY zone_id"""
)

ZONE_REGISTRATIONS_SQL = _with(
    _TOWNS, _EVENTS,
    f"""
msgs AS (
  SELECT rid, message_from AS user_id, ts, lat, lon FROM ev
  WHERE event_type = 'message' AND message_from IS NOT NULL AND ts IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND {_window('2022-03-31', 31)}
)""",
    _located("msgs"),
) + """
, firsts AS (SELECT * FROM located QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, city_id) = 1),
wk AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, CAST(date_trunc('week', ts) AS DATE) AS week, city,
              count(*) AS week_registration FROM firsts GROUP BY ALL)
SELECT month, week, city, CAST(week_registration AS BIGINT) AS week_registration,
       CAST(sum(week_registration) OVER (PARTITION BY month, city) AS BIGINT) AS month_registration
FROM wk"""

ZONE_WEEKLY_GROWTH_SQL = _with(
    _TOWNS, _EVENTS,
    """
src AS (SELECT rid, ts, lat, lon FROM ev WHERE event_type = 'message' AND ts IS NOT NULL)""",
    _located("src"),
) + """
, wk AS (SELECT city, CAST(date_trunc('week', ts) AS DATE) AS week, count(*) AS messages FROM located GROUP BY ALL)
SELECT a.city, a.week, CAST(a.messages AS BIGINT) AS messages,
       CAST(coalesce(b.messages, 0) AS BIGINT) AS prev_messages,
       CAST(a.messages - coalesce(b.messages, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(b.messages, 0) <> 0 THEN (a.messages - b.messages) / b.messages END AS growth
FROM wk a LEFT JOIN wk b ON a.city = b.city AND b.week = a.week - INTERVAL 7 DAY"""

NEW_VS_RETURNING_SENDERS_SQL = _LOC_MSGS + """
, fw AS (SELECT user_id, min(CAST(date_trunc('week', ts) AS DATE)) AS first_week FROM located GROUP BY user_id),
seen AS (SELECT DISTINCT city, CAST(date_trunc('week', ts) AS DATE) AS week, user_id FROM located)
SELECT city, week, CAST(count(*) AS BIGINT) AS senders,
       CAST(count(*) FILTER (WHERE first_week = week) AS BIGINT) AS new_senders,
       CAST(count(*) FILTER (WHERE first_week <> week) AS BIGINT) AS returning_senders
FROM seen JOIN fw USING (user_id) GROUP BY ALL"""

DAILY_ACTIVE_USERS_SQL = _with(
    _TOWNS, _EVENTS,
    """
src AS (
  SELECT rid, CASE event_type WHEN 'message' THEN message_from WHEN 'reaction' THEN reaction_from
                              WHEN 'subscription' THEN subscriber END AS actor, ts, lat, lon
  FROM ev
)""",
    _located("src"),
) + """
SELECT city, CAST(ts AS DATE) AS day, CAST(count(DISTINCT actor) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events
FROM located WHERE actor IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

LOCAL_HOUR_PROFILE_SQL = _with(
    _TOWNS, _EVENTS,
    """
src AS (SELECT rid, message_from, ts, lat, lon FROM ev WHERE event_type = 'message' AND ts IS NOT NULL)""",
    _located("src"),
) + f"""
SELECT city, CAST(hour({_local('ts', 'timezone')}) AS INTEGER) AS local_hour, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT message_from) AS BIGINT) AS senders
FROM located GROUP BY ALL"""

CITY_CATCHMENT_SQL = _with(_TOWNS, _EVENTS, _located("ev")) + """
SELECT t.city, CAST(count(l.rid) AS BIGINT) AS events, max(l.distance_km) AS max_km, avg(l.distance_km) AS mean_km,
       CAST(count(*) FILTER (WHERE l.distance_km > 25) AS BIGINT) AS beyond_25_km
FROM towns t LEFT JOIN located l USING (city_id) GROUP BY t.city"""

_DIRECT = """
dm AS (SELECT * FROM ev WHERE event_type = 'message' AND message_from IS NOT NULL AND message_to IS NOT NULL
       AND message_from <> message_to)"""

CONTACT_PAIRS_SQL = _with(_EVENTS, _DIRECT) + """
SELECT greatest(message_from, message_to) AS user_left, least(message_from, message_to) AS user_right,
       CAST(count(*) AS BIGINT) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM dm GROUP BY ALL"""

RECIPROCAL_CONTACTS_SQL = _with(_EVENTS, _DIRECT) + """
SELECT * FROM (
  SELECT greatest(message_from, message_to) AS user_left, least(message_from, message_to) AS user_right,
         CAST(count(*) FILTER (WHERE message_from > message_to) AS BIGINT) AS left_to_right,
         CAST(count(*) FILTER (WHERE message_from < message_to) AS BIGINT) AS right_to_left
  FROM dm GROUP BY ALL)
WHERE left_to_right > 0 AND right_to_left > 0"""

CONTACT_DISTANCE_SQL = _with(_EVENTS, _DIRECT) + f"""
, latest AS (
  SELECT coalesce(message_from, subscriber) AS actor, lat, lon FROM ev
  WHERE coalesce(message_from, subscriber) IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce(message_from, subscriber) ORDER BY ts DESC, lat, lon) = 1
),
pairs AS (SELECT DISTINCT greatest(message_from, message_to) AS user_left, least(message_from, message_to) AS user_right FROM dm)
SELECT p.user_left, p.user_right, {_km('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
FROM pairs p JOIN latest a ON a.actor = p.user_left JOIN latest b ON b.actor = p.user_right"""

NEARBY_USER_PAIRS_SQL = _with(_EVENTS) + f"""
, pts AS (SELECT DISTINCT coalesce(message_from, subscriber) AS actor, lat, lon FROM ev
          WHERE coalesce(message_from, subscriber) IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.actor AS user_left, b.actor AS user_right, min({_km('a.lat', 'a.lon', 'b.lat', 'b.lon')}) AS min_km
FROM pts a JOIN pts b ON a.actor > b.actor
WHERE {_km('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1.0
GROUP BY ALL"""

NEARBY_CO_SUBSCRIBERS_SQL = _with(_EVENTS) + f"""
, pts AS (SELECT DISTINCT coalesce(message_from, subscriber) AS actor, lat, lon FROM ev
          WHERE coalesce(message_from, subscriber) IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
near AS (SELECT DISTINCT a.actor AS user_left, b.actor AS user_right FROM pts a JOIN pts b ON a.actor > b.actor
         WHERE {_km('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1.0),
subs AS (SELECT DISTINCT subscriber AS user_id, subscription_channel AS channel FROM ev
         WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND subscription_channel IS NOT NULL)
SELECT n.user_left, n.user_right, CAST(count(*) AS BIGINT) AS shared_channels
FROM near n JOIN subs a ON a.user_id = n.user_left JOIN subs b ON b.user_id = n.user_right AND b.channel = a.channel
GROUP BY ALL"""

CHANNEL_SUBSCRIBERS_SQL = _with(_EVENTS) + """
, posts AS (SELECT message_channel_to AS channel, count(*) AS posts FROM ev
            WHERE event_type = 'message' AND message_channel_to IS NOT NULL GROUP BY ALL)
SELECT s.channel, s.subscribers, s.events, CAST(coalesce(p.posts, 0) AS BIGINT) AS posts, s.first_ts, s.last_ts
FROM (SELECT subscription_channel AS channel, CAST(count(DISTINCT subscriber) AS BIGINT) AS subscribers,
             CAST(count(*) AS BIGINT) AS events, min(ts) AS first_ts, max(ts) AS last_ts
      FROM ev WHERE event_type = 'subscription' AND subscription_channel IS NOT NULL GROUP BY ALL) s
LEFT JOIN posts p USING (channel)"""

CHANNEL_CITY_REACH_SQL = _with(
    _TOWNS, _EVENTS,
    """
src AS (SELECT rid, subscription_channel AS channel, subscriber AS user_id, lat, lon FROM ev
        WHERE event_type = 'subscription' AND subscription_channel IS NOT NULL AND subscriber IS NOT NULL)""",
    _located("src"),
) + """
, aud AS (SELECT channel, count(DISTINCT user_id) AS n FROM located GROUP BY ALL)
SELECT l.channel, l.city, CAST(count(DISTINCT l.user_id) AS BIGINT) AS subscribers,
       count(DISTINCT l.user_id) / any_value(a.n) AS share
FROM located l JOIN aud a USING (channel) GROUP BY l.channel, l.city"""

USER_CHANNELS_SQL = _with(_EVENTS) + """
SELECT subscriber AS user_id, list(DISTINCT subscription_channel ORDER BY subscription_channel) AS channels,
       CAST(count(DISTINCT subscription_channel) AS BIGINT) AS channel_count
FROM ev WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND subscription_channel IS NOT NULL
GROUP BY subscriber"""

CHANNEL_GROWTH_WEEKLY_SQL = _with(_EVENTS) + """
, joins AS (SELECT subscription_channel AS channel, subscriber, min(CAST(date_trunc('week', ts) AS DATE)) AS week
            FROM ev WHERE event_type = 'subscription' AND subscriber IS NOT NULL
              AND subscription_channel IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
wk AS (SELECT channel, week, count(*) AS new_subscribers FROM joins GROUP BY ALL)
SELECT channel, week, CAST(new_subscribers AS BIGINT) AS new_subscribers,
       CAST(sum(new_subscribers) OVER (PARTITION BY channel ORDER BY week) AS BIGINT) AS total_subscribers
FROM wk"""

REACTION_SUMMARY_SQL = _with(_EVENTS) + """
, r AS (SELECT message_id, CAST(count(*) AS BIGINT) AS reactions,
               CAST(count(DISTINCT reaction_from_text) AS BIGINT) AS reactors,
               CAST(count(*) FILTER (WHERE reaction_type = 'like') AS BIGINT) AS likes
        FROM ev WHERE event_type = 'reaction' AND message_id IS NOT NULL GROUP BY ALL),
s AS (SELECT message_id, min(message_from) AS sender FROM ev
      WHERE event_type = 'message' AND message_id IS NOT NULL GROUP BY ALL)
SELECT r.message_id, s.sender, r.reactions, r.reactors, r.likes FROM r LEFT JOIN s USING (message_id)"""


LOAD_CITY_DIMENSION_SQL = _with(_TOWNS) + """
SELECT city_id, city, tlat AS lat, tlon AS lon, timezone FROM towns"""

TRAILING_WINDOW_EVENTS_SQL = _with(_EVENTS) + f"""
SELECT date, event_type, coalesce(message_from, subscriber) AS actor, message_to, subscription_channel, ts, lat, lon
FROM ev WHERE {_window('2022-03-31', 31)}"""

DAILY_EVENT_COUNTS_SQL = _with(_EVENTS) + """
SELECT CAST(ts AS DATE) AS day, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS BIGINT) AS positioned,
       CAST(count(DISTINCT coalesce(message_from, reaction_from, subscriber)) AS BIGINT) AS distinct_actors
FROM ev GROUP BY ALL"""

LATE_ARRIVAL_STATS_SQL = _with(_EVENTS) + """
SELECT date, CAST(date - CAST(ts AS DATE) AS INTEGER) AS delay_days, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages
FROM ev WHERE ts IS NOT NULL GROUP BY ALL"""

EVENT_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY event, event_type, lat, lon ORDER BY date) AS copy_no FROM geo_events
)
SELECT date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE event.datetime IS NULL) AS BIGINT) AS no_time,
       CAST(count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS BIGINT) AS no_position,
       CAST(count(*) FILTER (WHERE (event_type = 'message' AND event.message_from IS NULL)
                              OR (event_type = 'reaction' AND event.reaction_from IS NULL)
                              OR (event_type = 'subscription' AND event."user" IS NULL)) AS BIGINT) AS no_actor,
       CAST(count(*) FILTER (WHERE CAST(TRY_CAST(event.datetime AS TIMESTAMP) AS DATE) < date) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE copy_no > 1) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (WHERE event_type = 'message' AND event.message_from = event.message_to) AS BIGINT)
         AS self_messages
FROM r GROUP BY date"""

_KIND_ACTOR = """CASE event_type WHEN 'message' THEN message_from WHEN 'reaction' THEN reaction_from
                       WHEN 'subscription' THEN subscriber END"""

USER_ACTIVE_DAYS_SQL = _with(_EVENTS) + f"""
SELECT {_KIND_ACTOR} AS user_id, CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS active_days,
       min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
       CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS reactions,
       CAST(count(*) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS subscriptions
FROM ev WHERE {_KIND_ACTOR} IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""

INACTIVE_USERS_SQL = _with(_EVENTS) + f"""
SELECT * FROM (
  SELECT {_KIND_ACTOR} AS user_id, max(CAST(ts AS DATE)) AS last_seen,
         CAST(DATE '2022-04-02' - max(CAST(ts AS DATE)) AS INTEGER) AS idle_days, CAST(count(*) AS BIGINT) AS events
  FROM ev WHERE {_KIND_ACTOR} IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS DATE) <= DATE '2022-04-02'
  GROUP BY 1)
WHERE idle_days >= 14"""


FRIEND_RECOMMENDATION_REASONS_SQL = (
    "WITH recs AS (" + FRIEND_RECOMMENDATIONS_SQL + "),\n" + """
ev2 AS (SELECT *, TRY_CAST(trim(event."user") AS BIGINT) AS subscriber FROM geo_events
        WHERE date BETWEEN DATE '2022-03-31' - INTERVAL 30 DAY AND DATE '2022-03-31'),
pts AS (SELECT DISTINCT coalesce(event.message_from, subscriber) AS actor, lat, lon FROM ev2
        WHERE coalesce(event.message_from, subscriber) IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
subs AS (SELECT DISTINCT subscriber AS user_id, event.subscription_channel AS channel FROM ev2
         WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND event.subscription_channel IS NOT NULL)
SELECT r.user_left, r.user_right,
       (SELECT min(""" + _km("a.lat", "a.lon", "b.lat", "b.lon") + """) FROM pts a, pts b
        WHERE a.actor = r.user_left AND b.actor = r.user_right) AS min_km,
       (SELECT CAST(count(*) AS BIGINT) FROM subs a JOIN subs b ON a.channel = b.channel
        WHERE a.user_id = r.user_left AND b.user_id = r.user_right) AS shared_channels,
       r.zone_id, r.local_time
FROM recs r"""
)


CHANNEL_OVERLAP_SQL = _with(_EVENTS) + """
, subs AS (SELECT DISTINCT subscriber AS user_id, subscription_channel AS channel FROM ev
           WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND subscription_channel IS NOT NULL),
size AS (SELECT channel, count(*) AS n FROM subs GROUP BY channel),
shared AS (SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared
           FROM subs a JOIN subs b ON a.user_id = b.user_id AND a.channel < b.channel GROUP BY ALL)
SELECT s.channel_a, s.channel_b, CAST(s.shared AS BIGINT) AS shared, s.shared / (x.n + y.n - s.shared) AS jaccard
FROM shared s JOIN size x ON x.channel = s.channel_a JOIN size y ON y.channel = s.channel_b
WHERE s.shared >= 3"""


CHANNEL_OVERLAP_TOPK_SQL = _with(_EVENTS) + """
, subs AS (SELECT DISTINCT subscriber AS user_id, subscription_channel AS channel FROM ev
           WHERE event_type = 'subscription' AND subscriber IS NOT NULL AND subscription_channel IS NOT NULL),
size AS (SELECT channel, count(*) AS n FROM subs GROUP BY channel),
shared AS (SELECT a.channel, b.channel AS other_channel, count(*) AS shared
           FROM subs a JOIN subs b ON a.user_id = b.user_id AND a.channel <> b.channel GROUP BY ALL)
SELECT s.channel, CAST(row_number() OVER w AS INTEGER) AS rank, s.other_channel, CAST(s.shared AS BIGINT) AS shared,
       s.shared / (x.n + y.n - s.shared) AS jaccard
FROM shared s JOIN size x ON x.channel = s.channel JOIN size y ON y.channel = s.other_channel
WINDOW w AS (PARTITION BY s.channel ORDER BY s.shared DESC, s.other_channel)
QUALIFY row_number() OVER w <= 10"""


TOWN_MESSAGE_FLOWS_SQL = _with(
    _TOWNS, _EVENTS,
    """
msgs AS (
  SELECT rid, message_from, message_to, ts, lat, lon FROM ev
  WHERE event_type = 'message' AND message_from IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)""",
    _located("msgs"),
) + """
, towns_at AS (SELECT message_from AS user_id, ts, arg_max(city, city_id) AS city FROM located GROUP BY ALL)
SELECT m.city AS from_city, t.city AS to_city, count(*) AS messages, count(DISTINCT (m.message_from, m.message_to)) AS pairs
FROM located m ASOF LEFT JOIN towns_at t ON t.user_id = m.message_to AND t.ts <= m.ts
WHERE m.message_to <> m.message_from
GROUP BY ALL"""


REGISTRATION_RETENTION_SQL = _with(_TOWNS, _EVENTS, _MSGS, _located("msgs")) + """
, weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM located),
cohorts AS (SELECT user_id, city, CAST(date_trunc('week', ts) AS DATE) AS cohort_week FROM located
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, city_id) = 1),
sizes AS (SELECT city, cohort_week, count(*) AS registered FROM cohorts GROUP BY ALL),
spine AS (SELECT city, cohort_week, registered, CAST(unnest(range(0, (SELECT max(week) FROM weeks) - cohort_week + 1, 7)) AS INTEGER) AS days FROM sizes)
SELECT s.city, s.cohort_week, CAST(days / 7 AS INTEGER) AS weeks_later, registered, count(w.user_id) AS active,
       count(w.user_id) / registered AS retention
FROM spine s LEFT JOIN (SELECT * FROM cohorts JOIN weeks USING (user_id)) w
  ON w.city = s.city AND w.cohort_week = s.cohort_week AND w.week = s.cohort_week + s.days
GROUP BY s.city, s.cohort_week, days, registered"""


TRENDING_WORDS_SQL = _with(
    _TOWNS,
    """
said AS (
  SELECT row_number() OVER () AS rid, event.message_from AS user_id, TRY_CAST(event.datetime AS TIMESTAMP) AS ts, lat, lon, event.message AS message
  FROM geo_events
  WHERE event_type = 'message' AND event.message IS NOT NULL AND event.message_from IS NOT NULL
    AND TRY_CAST(event.datetime AS TIMESTAMP) IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)""",
    _located("said"),
) + """
, used AS (SELECT city, CAST(date_trunc('week', ts) AS DATE) AS week, user_id,
                  unnest(regexp_extract_all(lower(message), '[\\p{L}\\p{Nd}][\\p{L}\\p{Nd}\\p{M}]*')) AS word FROM located),
n AS (SELECT city, week, word, count(DISTINCT user_id) AS senders FROM used GROUP BY ALL),
rise AS (SELECT a.*, coalesce(b.senders, 0) AS prev_senders FROM n a
         LEFT JOIN n b ON b.city = a.city AND b.word = a.word AND b.week = a.week - 7)
SELECT city, week, CAST(row_number() OVER (PARTITION BY city, week ORDER BY senders - prev_senders DESC, senders DESC, word) AS INTEGER) AS rank,
       word, senders, prev_senders
FROM rise WHERE senders > prev_senders QUALIFY rank <= 10"""


RECOMMENDATION_OUTCOMES_SQL = "WITH recs AS (" + _recommendations("2022-03-03", 31) + """),
sent AS (SELECT greatest(event.message_from, event.message_to) AS l, least(event.message_from, event.message_to) AS r,
                TRY_CAST(event.datetime AS TIMESTAMP) AS ts FROM geo_events WHERE event_type = 'message')
SELECT user_left, user_right, count(ts) AS messages, min(ts) AS first_contact
FROM recs LEFT JOIN sent ON l = user_left AND r = user_right AND CAST(ts AS DATE) > DATE '2022-03-03'
GROUP BY ALL"""


LOAD_EVENT_LOG_SQL = """
WITH ok AS (
  SELECT * FROM geo_events
  WHERE event_type IN ('message', 'reaction', 'subscription')
    AND (event.datetime IS NULL OR regexp_full_match(event.datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?'))
    AND (lat IS NULL OR lat BETWEEN -90 AND 90) AND (lon IS NULL OR lon BETWEEN -180 AND 180)
    AND (event."user" IS NULL OR TRY_CAST(trim(event."user") AS BIGINT) IS NOT NULL)
    AND (event.reaction_from IS NULL OR TRY_CAST(trim(event.reaction_from) AS BIGINT) IS NOT NULL)
),
one AS (SELECT event, event_type, lat, lon, min(date) AS landing_date FROM ok GROUP BY ALL)
SELECT event_type, CAST(event.datetime AS TIMESTAMP) AS event_time, CAST(CAST(event.datetime AS TIMESTAMP) AS DATE) AS event_date,
       landing_date,
       CASE event_type WHEN 'message' THEN event.message_from
                       WHEN 'reaction' THEN TRY_CAST(trim(event.reaction_from) AS BIGINT)
                       WHEN 'subscription' THEN TRY_CAST(trim(event."user") AS BIGINT) END AS actor,
       event.message_id AS message_id, event.message_to AS message_to, event.message_channel_to AS message_channel_to,
       event.subscription_channel AS subscription_channel, event.reaction_type AS reaction_type,
       event.message AS message, lat, lon
FROM one"""


def _user_mart_sql(end_date: str, depth: int) -> str:
    return _with(
        _TOWNS, _EVENTS,
        f"""
msgs AS (
  SELECT rid, message_from AS user_id, ts, lat, lon FROM ev
  WHERE event_type = 'message' AND message_from IS NOT NULL AND ts IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND {_window(end_date, depth)}
)""",
        _located("msgs"),
    ).rstrip() + "," + _PRESENCE + "," + _STREAKS + "," + _homes(28) + "," + _CURRENT + """
SELECT c.user_id, c.act_city, h.home_city FROM cur c LEFT JOIN homes h USING (user_id)"""


USER_MART_CHANGES_SQL = (
    "WITH o AS (" + _user_mart_sql("2022-03-24", 31) + "), n AS (" + _user_mart_sql("2022-03-31", 31) + """)
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'new' WHEN n.user_id IS NULL THEN 'gone' ELSE 'moved' END AS change,
       o.act_city AS old_act_city, n.act_city AS new_act_city, o.home_city AS old_home_city, n.home_city AS new_home_city
FROM o FULL JOIN n ON o.user_id = n.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL
   OR o.act_city IS DISTINCT FROM n.act_city OR o.home_city IS DISTINCT FROM n.home_city"""
)


def all_queries() -> dict[str, str]:
    """Job name to reference SQL, for every constant above."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
