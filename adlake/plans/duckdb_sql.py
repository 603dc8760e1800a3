"""The same results stated as DuckDB SQL, over views named by the raw exports.

Each constant is one statement that independently restates what a job returns, written directly
from the rules rather than from the Spark code: regular expressions pick the accepted text, window
functions pick survivors, and plain GROUP BY gives the counts. Tests run both and compare.
"""

from __future__ import annotations

_TS = r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T](\d{1,2})(?::(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,6}))?)?)?(?:([+-])(\d{2}):(\d{2})|(Z))?)?)?)?\s*$"


_TS_PARTS = ["y", "mo", "d", "h", "mi", "s", "f", "sg", "oh", "om", "z"]


def _g(x: str, i: int) -> str:
    names = ", ".join(f"'{n}'" for n in _TS_PARTS)
    return f"NULLIF(struct_extract(regexp_extract({x}, '{_TS}', [{names}]), '{_TS_PARTS[i - 1]}'), '')"


def ts(x: str) -> str:
    """Lenient ISO-like text to a UTC wall-clock TIMESTAMP, NULL when unreadable."""
    frac = f"COALESCE({_g(x, 7)}, '0')"
    local = (
        f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST({_g(x, 1)} AS INT), "
        f"TRY_CAST(COALESCE({_g(x, 2)}, '1') AS INT), TRY_CAST(COALESCE({_g(x, 3)}, '1') AS INT), "
        f"TRY_CAST(COALESCE({_g(x, 4)}, '0') AS INT), TRY_CAST(COALESCE({_g(x, 5)}, '0') AS INT), "
        f"TRY_CAST(COALESCE({_g(x, 6)}, '0') AS INT)), '%Y-%m-%d %H:%M:%S')"
    )
    micros = f"CAST(rpad({frac}, 6, '0') AS BIGINT)"
    sign = f"(CASE WHEN {_g(x, 8)} = '-' THEN -1 ELSE 1 END)"
    offset = f"{sign} * (TRY_CAST(COALESCE({_g(x, 9)}, '0') AS INT) * 60 + TRY_CAST(COALESCE({_g(x, 10)}, '0') AS INT))"
    ok = f"regexp_full_match({x}, '{_TS}') AND TRY_CAST(COALESCE({_g(x, 10)}, '0') AS INT) < 60"
    return f"(CASE WHEN {ok} THEN {local} + to_microseconds({micros}) - to_minutes({offset}) END)"


_FLAG = r"^\s*([+-]?)(?:(\d+)(?:\.\d*)?|\.\d+)\s*$"


def flag(x: str) -> str:
    """Click flag text to an INTEGER, truncating a fraction toward zero."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_FLAG}') THEN "
        f"TRY_CAST(regexp_extract({x}, '{_FLAG}', 1) || '0' || regexp_extract({x}, '{_FLAG}', 2) AS INTEGER) END)"
    )


_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def budget(x: str) -> str:
    """Decimal-comma money text to a DOUBLE."""
    t = f"replace({x}, ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST(trim({t}, ' \t\n\r') AS DOUBLE) END)"


def violation(a: str) -> str:
    return f"COALESCE(isnan({a}) OR isinf({a}) OR abs({a}) >= 1e13, false)"


def cents(a: str) -> str:
    """A DOUBLE rounded to 15 significant digits, then to cents half away from zero."""
    return f"(CASE WHEN NOT {violation(a)} THEN TRY_CAST(printf('%.14e', {a}) AS DECIMAL(15,2)) END)"


def dotted(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '^\\d{{2}}\\.\\d{{2}}\\.\\d{{4}}$') THEN CAST(try_strptime({x}, '%d.%m.%Y') AS DATE) END)"


RUN_DATE = "CAST(timezone('UTC', now()) AS DATE)"

TYPED_IMPRESSIONS = f"""
SELECT banner_id, campaign_id, user_id, {ts('"timestamp"')} AS event_timestamp, placement, device_type, os, geo,
       {flag('is_clicked')} AS is_clicked
FROM banner_shows
"""

_SURVIVOR_ORDER = (
    "is_clicked DESC NULLS LAST, campaign_id ASC NULLS LAST, placement ASC NULLS LAST, "
    "device_type ASC NULLS LAST, os ASC NULLS LAST, geo ASC NULLS LAST"
)

FIRST_ROW_PER_KEY = f"""
SELECT banner_id, user_id, event_timestamp, campaign_id, placement, device_type, os, geo, is_clicked, rows_in_key
FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY banner_id, user_id, event_timestamp) AS rows_in_key
  FROM ({TYPED_IMPRESSIONS}) t WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY banner_id, user_id, event_timestamp ORDER BY {_SURVIVOR_ORDER})
) WHERE rn = 1
"""

FACT_ROWS = f"""
SELECT banner_id, campaign_id, user_id, event_timestamp, placement, device_type, os, geo, is_clicked
FROM ({FIRST_ROW_PER_KEY}) f
"""

IMPRESSIONS_FACT = f"""
SELECT banner_id, campaign_id, user_id, event_timestamp,
       CASE WHEN length(placement) > 100 THEN substr(placement, 1, 100) ELSE placement END AS placement,
       device_type, os, geo, is_clicked, {RUN_DATE} AS processing_date
FROM ({FACT_ROWS}) r
"""

TYPED_CAMPAIGNS = f"""
SELECT campaign_id, {budget('daily_budget')} AS daily_budget, {dotted('start_date')} AS start_date, {dotted('end_date')} AS end_date
FROM ad_campaigns
"""

DISTINCT_ON_KEY = f"""
SELECT campaign_id, daily_budget, start_date, end_date, rows_in_key FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY daily_budget ASC NULLS LAST, start_date ASC NULLS LAST, end_date ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY campaign_id) AS rows_in_key
  FROM ({TYPED_CAMPAIGNS}) c
) WHERE rn = 1
"""

CAMPAIGN_COUNTS = f"""
SELECT campaign_id, count(*) AS impressions, CAST(COALESCE(sum(is_clicked), 0) AS BIGINT) AS clicks
FROM ({FACT_ROWS}) f GROUP BY campaign_id
"""

LEFT_JOIN_ZERO_FILL = f"""
SELECT d.campaign_id, COALESCE(c.impressions, 0) AS impressions, COALESCE(c.clicks, 0) AS clicks
FROM ({DISTINCT_ON_KEY}) d LEFT JOIN ({CAMPAIGN_COUNTS}) c ON d.campaign_id = c.campaign_id
"""

_METRICS = f"""
SELECT d.campaign_id, d.daily_budget, d.start_date, d.end_date, z.impressions, z.clicks,
       CASE WHEN z.impressions > 0 THEN d.daily_budget * 1000 / z.impressions ELSE 0.0 END AS cpm,
       CASE WHEN z.clicks > 0 THEN d.daily_budget / z.clicks ELSE 0.0 END AS cpc
FROM ({DISTINCT_ON_KEY}) d JOIN ({LEFT_JOIN_ZERO_FILL}) z ON d.campaign_id IS NOT DISTINCT FROM z.campaign_id
"""

COST_RATIOS = f"""
SELECT campaign_id, daily_budget, impressions, clicks, cpm, cpc FROM ({_METRICS}) m
"""

_PERFORMANCE_ROWS = f"""
SELECT campaign_id, {cents('daily_budget')} AS daily_budget, start_date, end_date, impressions, clicks,
       {cents('cpm')} AS calculated_cpm, {cents('cpc')} AS calculated_cpc
FROM ({_METRICS}) r
"""

CAMPAIGN_PERFORMANCE = f"""
SELECT *, {RUN_DATE} AS processing_date FROM ({_PERFORMANCE_ROWS}) p
WHERE NOT EXISTS (SELECT 1 FROM ({COST_RATIOS}) r
                  WHERE r.campaign_id IS NULL OR {violation('r.daily_budget')} OR {violation('r.cpm')} OR {violation('r.cpc')})
"""

PARSE_CLICK_FLAG = f"""
SELECT is_clicked AS raw, {flag('is_clicked')} AS value, count(*) AS rows FROM banner_shows GROUP BY is_clicked
"""

PARSE_TIMESTAMP = f"""
SELECT raw, {ts('raw')} AS value FROM (
  SELECT "timestamp" AS raw FROM banner_shows UNION SELECT install_timestamp FROM app_installs
  UNION SELECT session_start FROM user_actions UNION SELECT date_create FROM app_users UNION SELECT date_end FROM app_users)
"""

PARSE_BUDGET = f"""
SELECT raw, {budget('raw')} AS amount, {cents(budget('raw'))} AS cents, {violation(budget('raw'))} AS violation
FROM (SELECT daily_budget AS raw FROM ad_campaigns UNION SELECT daily_budget FROM campaign_changes)
"""

PARSE_DOTTED_DATE = f"""
SELECT raw, {dotted('raw')} AS value FROM (
  SELECT start_date AS raw FROM ad_campaigns UNION SELECT end_date FROM ad_campaigns
  UNION SELECT start_date FROM campaign_changes UNION SELECT end_date FROM campaign_changes)
"""

REQUIRE_KEYS = """
SELECT 'banner_shows' AS table_name, count(*) AS rows_in, count(user_id) AS rows_kept, count(*) - count(user_id) AS rows_dropped FROM banner_shows
UNION ALL SELECT 'app_installs', count(*), count(user_id), count(*) - count(user_id) FROM app_installs
UNION ALL SELECT 'user_actions', count(*), count(user_id), count(*) - count(user_id) FROM user_actions
UNION ALL SELECT 'app_users', count(*), count(user_id), count(*) - count(user_id) FROM app_users
"""

_SUM_CLICKS = "CAST(COALESCE(sum(is_clicked), 0) AS BIGINT)"

CAMPAIGN_DAILY_COUNTS = f"""
SELECT campaign_id, CAST(event_timestamp AS DATE) AS event_date, count(*) AS impressions, {_SUM_CLICKS} AS clicks,
       count(DISTINCT CASE WHEN is_clicked > 0 THEN user_id END) AS clicking_users
FROM ({FACT_ROWS}) f GROUP BY 1, 2
"""

PLACEMENT_DEVICE_BREAKDOWN = f"""
SELECT campaign_id, placement, device_type, count(*) AS impressions, {_SUM_CLICKS} AS clicks
FROM ({FACT_ROWS}) f GROUP BY 1, 2, 3
"""

GEO_DAILY_COUNTS = f"""
SELECT geo, CAST(event_timestamp AS DATE) AS event_date, count(*) AS impressions, {_SUM_CLICKS} AS clicks,
       count(DISTINCT user_id) AS users
FROM ({FACT_ROWS}) f GROUP BY 1, 2
"""

_BANNER_ROWS = """
SELECT banner_id, creative_type FROM (
  SELECT *, row_number() OVER (PARTITION BY banner_id ORDER BY creative_type ASC NULLS LAST, message ASC NULLS LAST,
                                size ASC NULLS LAST, target_audience_segment ASC NULLS LAST) AS rn
  FROM banner_catalog) WHERE rn = 1
"""

BANNER_PERFORMANCE = f"""
SELECT s.banner_id, b.creative_type, s.impressions, s.clicks, s.campaigns FROM (
  SELECT banner_id, count(*) AS impressions, {_SUM_CLICKS} AS clicks, count(DISTINCT campaign_id) AS campaigns
  FROM ({FACT_ROWS}) f GROUP BY 1) s
LEFT JOIN ({_BANNER_ROWS}) b ON s.banner_id = b.banner_id
"""

CREATIVE_TYPE_PERFORMANCE = f"""
SELECT creative_type, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, count(*) AS banners
FROM ({BANNER_PERFORMANCE}) b GROUP BY 1
"""

SEGMENT_PERFORMANCE = f"""
SELECT u.segment, u.tariff, count(*) AS impressions, {_SUM_CLICKS} AS clicks, count(DISTINCT f.user_id) AS users
FROM ({FACT_ROWS}) f LEFT JOIN (
  SELECT user_id, segment, tariff FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY segment ASC NULLS LAST, tariff ASC NULLS LAST) AS rn
    FROM app_users WHERE user_id IS NOT NULL) WHERE rn = 1) u ON f.user_id = u.user_id
GROUP BY 1, 2
"""

CAMPAIGN_REACH = f"""
SELECT campaign_id, count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN is_clicked > 0 THEN user_id END) AS clicking_users
FROM ({FACT_ROWS}) f GROUP BY 1
"""

FREQUENCY_DISTRIBUTION = f"""
SELECT campaign_id, shows, count(*) AS users FROM (
  SELECT campaign_id, user_id, count(*) AS shows FROM ({FACT_ROWS}) f GROUP BY 1, 2) GROUP BY 1, 2
"""

TOP_BANNERS_PER_CAMPAIGN = f"""
SELECT campaign_id, CAST(rank AS INT) AS rank, banner_id, impressions, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY clicks DESC, impressions DESC, banner_id ASC NULLS LAST) AS rank
  FROM (SELECT campaign_id, banner_id, count(*) AS impressions, {_SUM_CLICKS} AS clicks
        FROM ({FACT_ROWS}) f WHERE campaign_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

_USER_ROWS = f"""
SELECT user_id, segment, tariff, CAST({ts('date_create')} AS DATE) AS date_create, CAST({ts('date_end')} AS DATE) AS date_end
FROM app_users WHERE user_id IS NOT NULL
"""

ACTIVE_SUBSCRIBERS_BY_TARIFF = f"""
SELECT segment, tariff,
       count(*) FILTER (WHERE date_create <= DATE '2024-05-31' AND (date_end IS NULL OR date_end >= DATE '2024-05-31')) AS active,
       count(*) FILTER (WHERE date_end < DATE '2024-05-31') AS ended,
       count(*) FILTER (WHERE date_create IS NULL) AS unknown_start
FROM ({_USER_ROWS}) u GROUP BY 1, 2
"""

_EXPORT_NAMES = [
    "banner_shows", "banner_shows_next", "app_installs", "user_actions",
    "banner_catalog", "ad_campaigns", "campaign_changes", "app_users",
]

REPEATED_ROWS_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(COALESCE(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(COALESCE(sum(n), 0) AS BIGINT) - count(*) AS repeated, CAST(COALESCE(max(n), 0) AS BIGINT) AS max_copies
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t in _EXPORT_NAMES
)

HOURLY_PROFILE = f"""
SELECT CAST(hour(event_timestamp) AS INT) AS hour, device_type, count(*) AS impressions, {_SUM_CLICKS} AS clicks
FROM ({FACT_ROWS}) f GROUP BY 1, 2
"""

UNKNOWN_CAMPAIGN_IMPRESSIONS = f"""
SELECT campaign_id, count(*) AS impressions, {_SUM_CLICKS} AS clicks FROM ({FACT_ROWS}) f
WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM ad_campaigns WHERE campaign_id IS NOT NULL)
GROUP BY 1
"""

ORPHAN_BANNERS = f"""
SELECT banner_id, count(*) AS impressions, {_SUM_CLICKS} AS clicks, min(event_timestamp) AS first_shown, max(event_timestamp) AS last_shown
FROM ({FACT_ROWS}) f
WHERE banner_id IS NOT NULL AND banner_id NOT IN (SELECT banner_id FROM banner_catalog WHERE banner_id IS NOT NULL)
GROUP BY 1
"""

OUT_OF_FLIGHT_IMPRESSIONS = f"""
SELECT d.campaign_id,
  count(f.event_timestamp) FILTER (WHERE CAST(f.event_timestamp AS DATE) < d.start_date) AS before_start,
  count(f.event_timestamp) FILTER (WHERE CAST(f.event_timestamp AS DATE) > d.end_date) AS after_end,
  count(f.event_timestamp) FILTER (WHERE NOT COALESCE(CAST(f.event_timestamp AS DATE) < d.start_date, false)
                                   AND NOT COALESCE(CAST(f.event_timestamp AS DATE) > d.end_date, false)) AS in_flight
FROM ({DISTINCT_ON_KEY}) d LEFT JOIN ({FACT_ROWS}) f ON f.campaign_id = d.campaign_id AND f.event_timestamp IS NOT NULL
WHERE d.campaign_id IS NOT NULL GROUP BY 1
"""

_INSTALL_ROWS = f"SELECT user_id, {ts('install_timestamp')} AS install_timestamp, source FROM app_installs WHERE user_id IS NOT NULL"
_ACTION_ROWS = f"SELECT user_id, {ts('session_start')} AS session_start, actions FROM user_actions WHERE user_id IS NOT NULL"

INSTALL_SOURCES_DAILY = f"""
SELECT CAST(install_timestamp AS DATE) AS install_date, source, count(*) AS installs, count(DISTINCT user_id) AS users
FROM ({_INSTALL_ROWS}) i GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS = f"""
SELECT CAST(session_start AS DATE) AS activity_date, count(*) AS sessions, count(DISTINCT user_id) AS users
FROM ({_ACTION_ROWS}) a GROUP BY 1
"""

INSTALL_LAST_TOUCH = f"""
SELECT i.user_id, i.install_timestamp, i.source, t.banner_id, t.campaign_id, t.event_timestamp AS shown_at, t.is_clicked AS clicked
FROM ({_INSTALL_ROWS}) i
LEFT JOIN LATERAL (
  SELECT f.banner_id, f.campaign_id, f.event_timestamp, f.is_clicked FROM ({FACT_ROWS}) f
  WHERE f.user_id = i.user_id AND f.event_timestamp <= i.install_timestamp
  ORDER BY f.event_timestamp DESC, f.banner_id ASC NULLS LAST, f.campaign_id ASC NULLS LAST, f.is_clicked DESC NULLS LAST
  LIMIT 1) t ON true
WHERE i.install_timestamp IS NOT NULL
"""

CAMPAIGN_INSTALLS_ATTRIBUTED = f"""
SELECT campaign_id, count(*) AS installs, count(*) FILTER (WHERE clicked > 0) AS after_click, count(DISTINCT user_id) AS users
FROM ({INSTALL_LAST_TOUCH}) t GROUP BY 1
"""

_ITEMS = "list_filter(list_transform(string_split_regex(COALESCE(actions, ''), '[,;]'), lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), lambda x: x <> '')"

ACTION_ITEM_COUNTS = f"""
SELECT item, count(DISTINCT sid) AS sessions, count(*) AS occurrences, count(DISTINCT user_id) AS users FROM (
  SELECT sid, user_id, unnest(items) AS item FROM (
    SELECT row_number() OVER () AS sid, user_id, {_ITEMS} AS items FROM ({_ACTION_ROWS}) a))
GROUP BY 1
"""

USER_FUNNEL = f"""
SELECT user_id, min(first_shown) AS first_shown, min(first_click) AS first_click, min(first_install) AS first_install,
       min(first_registration) AS first_registration, min(first_order) AS first_order FROM (
  SELECT user_id, event_timestamp AS first_shown, CASE WHEN is_clicked > 0 THEN event_timestamp END AS first_click,
         NULL::TIMESTAMP AS first_install, NULL::TIMESTAMP AS first_registration, NULL::TIMESTAMP AS first_order FROM ({FACT_ROWS}) f
  UNION ALL SELECT user_id, NULL, NULL, install_timestamp, NULL, NULL FROM ({_INSTALL_ROWS}) i
  UNION ALL SELECT user_id, NULL, NULL, NULL,
         CASE WHEN list_contains({_ITEMS}, 'регистрация') THEN session_start END,
         CASE WHEN list_contains({_ITEMS}, 'первый заказ') THEN session_start END FROM ({_ACTION_ROWS}) a)
GROUP BY 1
"""

CAMPAIGN_FUNNEL = f"""
WITH pu AS (
  SELECT campaign_id, user_id, max(CASE WHEN is_clicked > 0 THEN 1 ELSE 0 END) AS clicked,
         min(CASE WHEN is_clicked > 0 THEN event_timestamp END) AS c
  FROM ({FACT_ROWS}) f WHERE campaign_id IS NOT NULL GROUP BY 1, 2),
inst AS (
  SELECT pu.campaign_id, pu.user_id, pu.clicked, min(i.install_timestamp) AS i
  FROM pu LEFT JOIN ({_INSTALL_ROWS}) i ON i.user_id = pu.user_id AND pu.c IS NOT NULL AND i.install_timestamp >= pu.c
  GROUP BY 1, 2, 3),
reg AS (
  SELECT inst.*, EXISTS (SELECT 1 FROM ({_ACTION_ROWS}) a WHERE a.user_id = inst.user_id AND inst.i IS NOT NULL
                         AND a.session_start >= inst.i AND list_contains({_ITEMS}, 'регистрация')) AS registered
  FROM inst)
SELECT campaign_id, count(*) AS shown_users, CAST(sum(clicked) AS BIGINT) AS clicked_users,
       count(i) AS installed_users, count(*) FILTER (WHERE registered) AS registered_users
FROM reg GROUP BY 1
"""

TOP_USERS_BY_IMPRESSIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, user_id ASC NULLS LAST) AS INT) AS rank, user_id, impressions, clicks, campaigns
FROM (SELECT user_id, count(*) AS impressions, {_SUM_CLICKS} AS clicks, count(DISTINCT campaign_id) AS campaigns
      FROM ({FACT_ROWS}) f GROUP BY 1)
ORDER BY impressions DESC, user_id ASC NULLS LAST LIMIT 20
"""

CAMPAIGN_CTR = f"""
SELECT campaign_id, impressions, clicks, clicks / impressions AS ctr FROM ({_PERFORMANCE_ROWS}) p WHERE impressions > 0
"""

INSTALLS_FACT = f"""
SELECT user_id, install_timestamp, source, {RUN_DATE} AS processing_date FROM ({_INSTALL_ROWS}) i
"""

ACTIONS_FACT = f"""
SELECT user_id, session_start, actions, {RUN_DATE} AS processing_date FROM ({_ACTION_ROWS}) a
"""

USER_DIMENSION = f"""
SELECT user_id, segment, tariff, date_create, date_end, {RUN_DATE} AS processing_date FROM ({_USER_ROWS}) u
WHERE NOT EXISTS (SELECT 1 FROM ({_USER_ROWS}) d GROUP BY user_id HAVING count(*) > 1)
  AND NOT EXISTS (SELECT 1 FROM ({_USER_ROWS}) d
                  WHERE length(rtrim(user_id)) > 50 OR length(rtrim(segment)) > 50 OR length(rtrim(tariff)) > 50)
"""

_PERIOD_CAMPAIGNS = f"""
SELECT campaign_id, daily_budget, greatest(COALESCE(start_date, DATE '2024-03-01'), DATE '2024-03-01') AS a,
       least(COALESCE(end_date, DATE '2024-05-31'), DATE '2024-05-31') AS b
FROM ({DISTINCT_ON_KEY}) d WHERE campaign_id IS NOT NULL
"""

BUDGET_PACING = f"""
WITH days AS (SELECT campaign_id, daily_budget, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS event_date FROM ({_PERIOD_CAMPAIGNS}) c WHERE a <= b),
shown AS (SELECT campaign_id, CAST(event_timestamp AS DATE) AS event_date, count(*) AS n FROM ({FACT_ROWS}) f GROUP BY 1, 2),
paced AS (SELECT d.*, COALESCE(s.n, 0) AS impressions FROM days d LEFT JOIN shown s USING (campaign_id, event_date)),
shares AS (SELECT *, CAST(sum(impressions) OVER w AS BIGINT) AS total, count(*) OVER w AS k FROM paced WINDOW w AS (PARTITION BY campaign_id))
SELECT campaign_id, event_date, daily_budget, impressions, total / k AS expected,
       CASE WHEN impressions = 0 OR impressions * k * 10 < total * 8 THEN 'under' WHEN impressions * k * 10 > total * 12 THEN 'over' ELSE 'on' END AS status,
       CASE WHEN impressions > 0 THEN daily_budget * 1000 / impressions ELSE 0.0 END AS cpm
FROM shares
"""

FREQUENCY_CAPPED_REACH = f"""
WITH placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp NULLS LAST, banner_id NULLS LAST) AS place FROM ({FACT_ROWS}) f)
SELECT campaign_id, CAST(cap AS INTEGER) AS cap, count(DISTINCT CASE WHEN place <= cap THEN user_id END) AS users,
       count(CASE WHEN place <= cap THEN 1 END) AS impressions, CAST(COALESCE(sum(CASE WHEN place <= cap THEN is_clicked END), 0) AS BIGINT) AS clicks
FROM placed CROSS JOIN range(1, 11) caps(cap) GROUP BY 1, 2
"""

INVALID_TRAFFIC = f"""
WITH f AS MATERIALIZED (SELECT campaign_id, user_id, CASE WHEN is_clicked > 0 THEN 1 ELSE 0 END AS c FROM ({FACT_ROWS}) r),
suspects AS (
  SELECT user_id FROM f, (SELECT avg(c) AS p FROM f) GROUP BY user_id, p
  HAVING count(*) >= 30 AND sum(c) > count(*) * p + 5 * sqrt(count(*) * p * (1 - p)))
SELECT campaign_id, count(*) AS impressions, CAST(sum(c) AS BIGINT) AS clicks, count(s.user_id) AS suspect_impressions,
       CAST(COALESCE(sum(CASE WHEN s.user_id IS NOT NULL THEN c END), 0) AS BIGINT) AS suspect_clicks, count(DISTINCT s.user_id) AS suspect_users
FROM f LEFT JOIN suspects s USING (user_id) GROUP BY 1
"""

ACQUISITION_COST = f"""
WITH o AS (
  SELECT user_id, min(session_start) AS t FROM ({_ACTION_ROWS}) a WHERE list_contains({_ITEMS}, 'первый заказ') GROUP BY 1
  HAVING CAST(min(session_start) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'),
led AS (SELECT f.campaign_id, 1.0 / count(*) OVER (PARTITION BY f.user_id) AS credit
  FROM ({FACT_ROWS}) f JOIN o ON f.user_id = o.user_id AND f.event_timestamp BETWEEN o.t - INTERVAL 30 DAY AND o.t),
c AS (SELECT campaign_id, CAST(greatest(b - a + 1, 0) AS BIGINT) AS days, daily_budget FROM ({_PERIOD_CAMPAIGNS}) p),
s AS (SELECT c.campaign_id, days, daily_budget * days AS spend, CAST(COALESCE(sum(credit), 0) AS DOUBLE) AS orders
  FROM c LEFT JOIN led USING (campaign_id) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN orders > 0 THEN spend / orders ELSE 0.0 END AS cost_per_order FROM s
"""

INSTALL_RETENTION = f"""
WITH new AS (SELECT user_id, CAST(min(install_timestamp) AS DATE) AS install_date FROM ({_INSTALL_ROWS}) i GROUP BY 1 HAVING min(install_timestamp) IS NOT NULL),
grid AS (SELECT install_date, CAST(day AS INTEGER) AS day, count(*) AS users FROM new CROSS JOIN range(0, 31) d(day)
  WHERE install_date + CAST(day AS INTEGER) <= DATE '2024-05-31' GROUP BY 1, 2),
back AS (SELECT install_date, CAST(session_start AS DATE) - install_date AS day, count(DISTINCT user_id) AS active
  FROM new JOIN ({_ACTION_ROWS}) a USING (user_id) GROUP BY 1, 2)
SELECT install_date, day, users, COALESCE(active, 0) AS active, COALESCE(active, 0) / users AS retention FROM grid LEFT JOIN back USING (install_date, day)
"""

BANNER_CLICK_TEST = f"""
WITH u AS MATERIALIZED (
  SELECT campaign_id, banner_id, user_id, count(*) AS n, count(*) FILTER (is_clicked > 0) AS k
  FROM ({FACT_ROWS}) r WHERE campaign_id IS NOT NULL AND banner_id IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT campaign_id, banner_id, sum(n) AS n, sum(k) AS k FROM u GROUP BY 1, 2),
t AS (SELECT b.*, o.n - b.n AS on_, o.k - b.k AS ok FROM b JOIN (SELECT campaign_id, sum(n) AS n, sum(k) AS k FROM u GROUP BY 1) o USING (campaign_id) WHERE o.n > b.n),
e AS (
  SELECT t.campaign_id, t.banner_id, t.n, t.k, t.on_, t.ok, u.user_id,
    COALESCE(sum(u.n) FILTER (u.banner_id = t.banner_id), 0) AS n1, COALESCE(sum(u.k) FILTER (u.banner_id = t.banner_id), 0) AS k1,
    COALESCE(sum(u.n) FILTER (u.banner_id <> t.banner_id), 0) AS n2, COALESCE(sum(u.k) FILTER (u.banner_id <> t.banner_id), 0) AS k2
  FROM t JOIN u USING (campaign_id) GROUP BY ALL),
s AS (
  SELECT campaign_id, banner_id, CAST(n AS BIGINT) AS impressions, CAST(k AS BIGINT) AS clicks, k / n - ok / on_ AS difference,
    CASE WHEN count(*) FILTER (k1 > 0) >= 10 AND count(*) FILTER (k2 > 0) >= 10
      THEN sqrt(sum(pow((k1 - n1 * k / n) / n - (k2 - n2 * ok / on_) / on_, 2))) END AS error
  FROM e GROUP BY campaign_id, banner_id, n, k, on_, ok)
SELECT *, CASE WHEN difference > 3 * error THEN 'better' WHEN difference < -3 * error THEN 'worse' ELSE 'open' END AS verdict FROM s
"""
