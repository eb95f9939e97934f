"""Plain-SQL statements of what several jobs compute, for cross-checks.

Each constant is standalone SQL over the layer tables registered as views
under their own names (``profile_raw``, ``user_snapshots``, ...), written
for an independent SQL engine (DuckDB dialect).  Tests run them next to
the Spark jobs and compare results.  Means use integer arithmetic
(``sign(s) * ((2|s| + n) // 2n)``) so both sides round exactly once.
"""

from __future__ import annotations

from strata.schemas import PROFILE_FIELDS

_NUMERAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _typed(name: str, kind: str) -> str:
    if kind == "n":
        return (f"CASE WHEN regexp_full_match(trim({name}), '{_NUMERAL}') "
                f"THEN TRY_CAST(trim({name}) AS DECIMAL(38,0)) END AS {name}")
    if kind == "b":
        return (f"CASE WHEN lower(trim({name})) IN ('true','t','yes','y','on','1') THEN TRUE "
                f"WHEN lower(trim({name})) IN ('false','f','no','n','off','0') THEN FALSE END AS {name}")
    if kind == "d":
        return (f"COALESCE("
                f"CASE WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
                f"THEN TRY_CAST(try_strptime({name}, '%Y-%m-%d') AS DATE) END, "
                f"CASE WHEN regexp_full_match({name}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                f"THEN TRY_CAST(try_strptime({name}, '%m/%d/%Y') AS DATE) END, "
                f"CASE WHEN regexp_full_match({name}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
                f"THEN TRY_CAST(try_strptime({name}, '%d-%b-%Y') AS DATE) END) AS {name}")
    return name


def _typed_select() -> str:
    cols = []
    for name, kind in PROFILE_FIELDS:
        cols.append(_typed(name, kind))
        if name == "country":
            cols.append("replace(replace(upper(country), 'ß', 'SS'), 'ẞ', 'SS') AS tenant_id")
    cols.append("load_timestamp")
    return ",\n  ".join(cols)


_ORDER = ", ".join(["load_timestamp DESC", "source_file_name DESC"]
                   + [f"{n} DESC NULLS LAST" for n, _ in PROFILE_FIELDS if n != "user_id"])

# Every raw row typed into the clean schema.
TYPED_PROJECTION_SQL = f"SELECT\n  {_typed_select()}\nFROM profile_raw"

# The clean users table: newest version per user, typed.
CURRENT_USERS_SQL = f"""
SELECT
  {_typed_select()}
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS rn
  FROM profile_raw WHERE user_id IS NOT NULL
) WHERE rn = 1
"""


def _mean(col: str) -> str:
    s, n = f"CAST(sum({col}) AS HUGEINT)", f"CAST(count({col}) AS HUGEINT)"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) "
            f"AS DECIMAL(38,0)) END")


# Per-tenant engagement metrics over the clean users table.
TENANT_METRICS_SQL = f"""
WITH silver AS ({CURRENT_USERS_SQL})
SELECT tenant_id,
  CAST(count(DISTINCT user_id) AS BIGINT) AS total_users,
  {_mean('daily_active_minutes_instagram')} AS avg_daily_usage_minutes,
  {_mean('posts_created_per_week')} AS avg_posts_per_week,
  {_mean('likes_given_per_day')} AS avg_likes_per_day,
  {_mean('followers_count')} AS avg_followers,
  {_mean('user_engagement_score')} AS avg_engagement_score,
  CAST(count(*) FILTER (WHERE subscription_status = 'active') AS BIGINT) AS active_subscriptions,
  TIMESTAMP '2026-12-01 08:00:00' AS last_updated
FROM silver GROUP BY tenant_id
"""

# Per tenant and content type.  The like ratio is averaged in DOUBLE and
# rounded to 9 places before the whole-number rounding, so an exact half
# (such as 13/2) still rounds away from zero.
CONTENT_METRICS_SQL = f"""
WITH silver AS ({CURRENT_USERS_SQL}),
labelled AS (
  SELECT tenant_id, COALESCE(content_type_preference, 'UNKNOWN') AS content_type_preference,
         likes_given_per_day AS l, comments_written_per_day AS c,
         reels_watched_per_day AS r, stories_viewed_per_day AS s
  FROM silver)
SELECT tenant_id, content_type_preference,
  CAST(round(round(avg(CASE WHEN c + 1 <> 0 THEN CAST(l AS DOUBLE) / CAST(c + 1 AS DOUBLE) END), 9)) AS DECIMAL(38,0))
    AS avg_likes_per_interaction,
  {_mean('c')} AS avg_comments_per_interaction,
  {_mean('r')} AS avg_reels_watched,
  {_mean('s')} AS avg_stories_viewed,
  DATE '2026-12-01' AS snapshot_date,
  TIMESTAMP '2026-12-01 08:00:00' AS last_updated
FROM labelled GROUP BY ALL
"""


def _tier(col: str) -> str:
    return (f"CASE WHEN {col} >= 80 THEN 'HIGH' WHEN {col} >= 50 THEN 'MEDIUM' "
            f"WHEN {col} >= 20 THEN 'LOW' ELSE 'INACTIVE' END")


_SILVER = f"silver AS ({CURRENT_USERS_SQL})"

# Users per tenant and engagement tier, with each tier's share of the tenant.
TENANT_TIER_DISTRIBUTION_SQL = f"""
WITH {_SILVER}, t AS (SELECT tenant_id, {_tier('user_engagement_score')} AS engagement_level FROM silver)
SELECT tenant_id, engagement_level, CAST(count(*) AS BIGINT) AS users,
  CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY tenant_id) AS DOUBLE) AS share
FROM t GROUP BY tenant_id, engagement_level
"""

# Users per tenant and content label, with each label's share of the tenant.
CONTENT_TYPE_MIX_SQL = f"""
WITH {_SILVER}, t AS (SELECT tenant_id, COALESCE(content_type_preference, 'UNKNOWN') AS content_label FROM silver)
SELECT tenant_id, content_label, CAST(count(*) AS BIGINT) AS users,
  CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY tenant_id) AS DOUBLE) AS share
FROM t GROUP BY tenant_id, content_label
"""

# Per tenant: users, users without a login since 2026-11-01, users with no known login.
STALE_USERS_SQL = f"""
WITH {_SILVER}
SELECT tenant_id, CAST(count(*) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE last_login_date < DATE '2026-11-01') AS BIGINT) AS stale_users,
  CAST(count(*) FILTER (WHERE last_login_date IS NULL) AS BIGINT) AS unknown_login_users
FROM silver GROUP BY tenant_id
"""

# Clean users per exact subscription status spelling.
SUBSCRIPTION_STATUS_AUDIT_SQL = f"""
WITH {_SILVER}
SELECT subscription_status, CAST(count(*) AS BIGINT) AS users, subscription_status = 'active' AS counts_active
FROM silver GROUP BY subscription_status
"""

# Derived gold fields per clean user.
USER_DERIVED_FIELDS_SQL = f"""
WITH {_SILVER}
SELECT user_id, tenant_id, {_tier('user_engagement_score')} AS engagement_level,
  subscription_status = 'active' AS subscriber,
  COALESCE(content_type_preference, 'UNKNOWN') AS content_label,
  CASE WHEN comments_written_per_day + 1 <> 0
       THEN CAST(likes_given_per_day AS DOUBLE) / CAST(comments_written_per_day + 1 AS DOUBLE) END AS like_ratio
FROM silver
"""

_TENANT = "replace(replace(upper(country), 'ß', 'SS'), 'ẞ', 'SS')"

# Per user: raw versions, loads, first and last load, distinct tenants.
USER_VERSION_HISTORY_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT load_timestamp) AS BIGINT) AS loads,
  min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
  CAST(count(DISTINCT {_TENANT}) AS BIGINT) AS tenants
FROM profile_raw WHERE user_id IS NOT NULL GROUP BY user_id
"""

# Raw country spellings and the tenant key each feeds.
TENANT_KEY_MAP_SQL = f"""
SELECT country, {_TENANT} AS tenant_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM profile_raw GROUP BY country
"""

# Per load day: rows, files, users, rows lacking a user, rows of re-loaded files.
DAILY_LOAD_VOLUME_SQL = """
WITH firsts AS (SELECT source_file_name, min(load_timestamp) AS first_load FROM profile_raw GROUP BY 1)
SELECT CAST(r.load_timestamp AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT r.source_file_name) AS BIGINT) AS files, CAST(count(DISTINCT r.user_id) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE r.user_id IS NULL) AS BIGINT) AS null_user_rows,
  CAST(count(*) FILTER (WHERE r.load_timestamp > f.first_load) AS BIGINT) AS reloaded_rows
FROM profile_raw r JOIN firsts f USING (source_file_name) GROUP BY 1
"""

# Per file and load: rows, loads of the file, rows lacking a user.
FILE_LOAD_REPORT_SQL = """
SELECT source_file_name, load_timestamp, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) OVER (PARTITION BY source_file_name) AS BIGINT) AS loads_of_file,
  CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_rows
FROM profile_raw GROUP BY source_file_name, load_timestamp
"""

_EXPORT_DATE = ("CAST(try_strptime(nullif(regexp_extract(regexp_extract(source_file_name, '([^/]*)$', 1), "
                "'([0-9]{8})', 1), ''), '%Y%m%d') AS DATE)")

# Files first loaded after the export date in their name.
LATE_FILE_REPORT_SQL = f"""
WITH f AS (SELECT source_file_name, {_EXPORT_DATE} AS export_date,
                  CAST(min(load_timestamp) AS DATE) AS first_load_date
           FROM profile_raw GROUP BY source_file_name)
SELECT source_file_name, export_date, first_load_date,
  CAST(date_diff('day', export_date, first_load_date) AS INTEGER) AS days_late
FROM f WHERE first_load_date > export_date
"""

_RAW_COLS = ", ".join([n for n, _ in PROFILE_FIELDS] + ["source_file_name", "load_timestamp"])

# Raw records repeated within one load of one file.
DUPLICATE_RECORD_REPORT_SQL = f"""
SELECT source_file_name, load_timestamp, user_id, CAST(count(*) AS BIGINT) AS copies
FROM profile_raw GROUP BY {_RAW_COLS} HAVING count(*) > 1
"""

# Per publish day: rows, users, users captured twice, NULL-tenant rows.
SNAPSHOT_COVERAGE_SQL = """
WITH per_user AS (SELECT snapshot_date, user_id, count(*) AS n,
                         count(*) FILTER (WHERE tenant_id IS NULL) AS null_tenant
                  FROM user_snapshots GROUP BY snapshot_date, user_id)
SELECT snapshot_date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(user_id) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_users,
  CAST(sum(null_tenant) AS BIGINT) AS null_tenant_rows
FROM per_user GROUP BY snapshot_date
"""

# Per publish day and tenant: rows, subscribers, high-tier rows and mean usage.
SNAPSHOT_TENANT_DAILY_SUMMARY_SQL = """
SELECT snapshot_date, tenant_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE subscriber) AS BIGINT) AS subscribers,
  CAST(count(*) FILTER (WHERE engagement_level = 'HIGH') AS BIGINT) AS high_rows,
  CAST(sum(daily_avg_usage_minutes) AS DOUBLE) / count(daily_avg_usage_minutes) AS avg_usage_minutes
FROM user_snapshots GROUP BY snapshot_date, tenant_id
"""

# Each clean user's latest snapshot day, defaulting to the day before the run.
LATEST_SNAPSHOT_PER_USER_SQL = f"""
WITH {_SILVER}, h AS (SELECT user_id, max(snapshot_date) AS latest FROM user_snapshots GROUP BY user_id)
SELECT s.user_id, COALESCE(h.latest, DATE '2026-11-30') AS latest_snapshot_date, h.user_id IS NOT NULL AS has_history
FROM silver s LEFT JOIN h USING (user_id)
"""

# Clean users with a snapshot on or after the run day.
SNAPSHOT_BLOCKED_USERS_SQL = f"""
WITH {_SILVER}, b AS (SELECT user_id, min(snapshot_date) AS blocking_date FROM user_snapshots
                      WHERE snapshot_date >= DATE '2026-12-01' GROUP BY user_id)
SELECT s.user_id, b.blocking_date, b.blocking_date > DATE '2026-12-01' AS future
FROM silver s JOIN b USING (user_id)
"""

# The day's snapshot rows for users not captured that day or later.
USER_SNAPSHOT_APPEND_SQL = f"""
WITH {_SILVER}
SELECT user_id, tenant_id, {_tier('user_engagement_score')} AS engagement_level,
  last_login_date AS last_active_date, daily_active_minutes_instagram AS daily_avg_usage_minutes,
  posts_created_per_week AS weekly_post_count, subscription_status = 'active' AS subscriber,
  DATE '2026-12-01' AS snapshot_date
FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM user_snapshots h WHERE h.user_id = s.user_id AND h.snapshot_date >= DATE '2026-12-01')
"""

# Distinct role-to-tenant grants with copies, matched users and the first problem found.
ROLE_MAPPING_AUDIT_SQL = f"""
WITH {_SILVER}, pairs AS (SELECT role_name, tenant_id, count(*) AS copies FROM role_tenants GROUP BY ALL),
users AS (SELECT tenant_id, count(*) AS n FROM silver WHERE tenant_id IS NOT NULL GROUP BY tenant_id)
SELECT p.role_name, p.tenant_id, CAST(p.copies AS BIGINT) AS copies, CAST(COALESCE(u.n, 0) AS BIGINT) AS matched_users,
  CASE WHEN p.role_name IS NULL THEN 'null_role' WHEN p.tenant_id IS NULL THEN 'null_tenant'
       WHEN COALESCE(u.n, 0) = 0 THEN 'unknown_tenant' WHEN p.copies > 1 THEN 'duplicate' ELSE 'ok' END AS problem
FROM pairs p LEFT JOIN users u ON p.tenant_id = u.tenant_id
"""

_ROLES = """roles AS (
  SELECT 'SYSADMIN' AS reader_role UNION SELECT 'DEVELOPER_ROLE' UNION SELECT 'ANALYST_ROLE' UNION SELECT 'QA_ROLE'
  UNION SELECT role_name FROM role_tenants WHERE role_name IS NOT NULL)"""


def _visible(table: str) -> str:
    return (f"SELECT r.reader_role, t.* FROM roles r JOIN {table} t ON r.reader_role IN ('SYSADMIN', 'DEVELOPER_ROLE') "
            f"OR EXISTS (SELECT 1 FROM role_tenants m WHERE m.role_name = r.reader_role AND m.tenant_id = t.tenant_id)")


def _mask(col: str) -> str:
    return (f"CASE WHEN reader_role IN ('SYSADMIN', 'ANALYST_ROLE') THEN CAST({col} AS VARCHAR) "
            f"ELSE '***MASKED***' END AS {col}")


# The clean table as each reader role sees it.
GOVERNED_SILVER_READ_SQL = f"""
WITH {_SILVER}, {_ROLES}, v AS ({_visible('silver')})
SELECT reader_role, user_id, tenant_id, {_mask('age')}, {_mask('body_mass_index')},
  {_mask('blood_pressure_systolic')}, {_mask('blood_pressure_diastolic')}
FROM v
"""

# Per reader role and visible tenant, the number of visible clean users.
ROLE_VISIBILITY_MATRIX_SQL = f"""
WITH {_SILVER}, {_ROLES}, v AS ({_visible('silver')})
SELECT reader_role, tenant_id, CAST(count(*) AS BIGINT) AS users FROM v GROUP BY reader_role, tenant_id
"""

# Rows of each gold table each reader role may see.
GOVERNED_GOLD_READ_SQL = f"""
WITH {_ROLES}
""" + "\nUNION ALL\n".join(
    f"""SELECT r.reader_role, '{t}' AS table_name,
  CAST((SELECT count(*) FROM ({_visible(t)}) v WHERE v.reader_role = r.reader_role) AS BIGINT) AS visible_rows,
  CAST((SELECT count(*) FROM {t}) AS BIGINT) AS total_rows
FROM roles r""" for t in ["tenant_engagement", "user_snapshots", "content_daily"])


def _day_rows(cols: list[str]) -> str:
    agree = " AND ".join(f"(count({c}) = 0 OR (count({c}) = count(*) AND min({c}) = max({c})))" for c in cols)
    return (f"SELECT user_id, snapshot_date, {', '.join(f'min({c}) AS {c}' for c in cols)}, {agree} AS ok "
            f"FROM user_snapshots WHERE user_id IS NOT NULL GROUP BY user_id, snapshot_date")


# Users moving between tiers from one snapshot day to their next.
SNAPSHOT_TIER_TRANSITIONS_SQL = f"""
WITH lvl AS ({_day_rows(['engagement_level'])}),
ten AS ({_day_rows(['tenant_id'])}),
days AS (SELECT l.user_id, l.snapshot_date, l.engagement_level, t.tenant_id, t.ok AS tenant_ok
         FROM lvl l JOIN ten t USING (user_id, snapshot_date) WHERE l.ok),
pairs AS (SELECT *, lag(engagement_level) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS from_level,
                 lag(snapshot_date) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS prev_date FROM days)
SELECT snapshot_date, tenant_id, from_level, engagement_level AS to_level, CAST(count(*) AS BIGINT) AS users
FROM pairs WHERE prev_date IS NOT NULL AND tenant_ok GROUP BY ALL
"""

# Per day and tenant: consecutive-day pairs, subscriptions lost and gained.
SUBSCRIBER_CHURN_SQL = f"""
WITH days AS ({_day_rows(['tenant_id', 'subscriber'])}),
kept AS (SELECT * FROM days WHERE ok),
pairs AS (SELECT *, lag(subscriber) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS prev_sub,
                 lag(snapshot_date) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS prev_date FROM kept)
SELECT snapshot_date, tenant_id, CAST(count(*) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE prev_sub AND NOT subscriber) AS BIGINT) AS churned,
  CAST(count(*) FILTER (WHERE NOT prev_sub AND subscriber) AS BIGINT) AS gained
FROM pairs WHERE prev_date IS NOT NULL GROUP BY snapshot_date, tenant_id
"""

# Day-over-day change of the mean like ratio per tenant and content type.
CONTENT_METRICS_TREND_SQL = """
WITH d AS (SELECT tenant_id, content_type_preference, snapshot_date,
                  CAST(sum(avg_likes_per_interaction) AS DOUBLE) / count(avg_likes_per_interaction) AS likes
           FROM content_daily GROUP BY ALL)
SELECT tenant_id, content_type_preference, snapshot_date, likes,
  lag(snapshot_date) OVER w AS prev_date, likes - lag(likes) OVER w AS delta_likes
FROM d WINDOW w AS (PARTITION BY tenant_id, content_type_preference ORDER BY snapshot_date)
"""

# One content row per key: latest stamp, then greatest measures.
CONTENT_DAILY_REPAIR_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, content_type_preference, snapshot_date
    ORDER BY last_updated DESC NULLS LAST, avg_likes_per_interaction DESC NULLS LAST,
             avg_comments_per_interaction DESC NULLS LAST, avg_reels_watched DESC NULLS LAST,
             avg_stories_viewed DESC NULLS LAST) AS rn
  FROM content_daily) WHERE rn = 1
"""

# One tenant row per tenant: latest stamp, then greatest counts and averages.
TENANT_ENGAGEMENT_REPAIR_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id
    ORDER BY last_updated DESC NULLS LAST, total_users DESC NULLS LAST, active_subscriptions DESC NULLS LAST,
             avg_daily_usage_minutes DESC NULLS LAST, avg_posts_per_week DESC NULLS LAST,
             avg_likes_per_day DESC NULLS LAST, avg_followers DESC NULLS LAST,
             avg_engagement_score DESC NULLS LAST) AS rn
  FROM tenant_engagement) WHERE rn = 1
"""

# Per typed column: raw values present, and present values lost by typing.
CONVERSION_LOSS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column_name, CAST(count({n}) AS BIGINT) AS present,
  CAST(count(*) FILTER (WHERE {n} IS NOT NULL AND typed IS NULL) AS BIGINT) AS lost,
  CASE WHEN count({n}) > 0 THEN CAST(count(*) FILTER (WHERE {n} IS NOT NULL AND typed IS NULL) AS DOUBLE)
       / count({n}) END AS lost_ratio
FROM (SELECT {n}, {_typed(n, k).rsplit(' AS ', 1)[0]} AS typed FROM profile_raw)"""
    for n, k in PROFILE_FIELDS if k != "s")

# Row count per layer table.
LAYER_ROW_COUNTS_SQL = """
SELECT 'bronze' AS layer, 'profile_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM profile_raw
UNION ALL SELECT 'silver', 'users_clean', CAST(count(DISTINCT user_id) AS BIGINT) FROM profile_raw
UNION ALL SELECT 'gold', 'tenant_engagement', CAST(count(*) AS BIGINT) FROM tenant_engagement
UNION ALL SELECT 'gold', 'user_snapshots', CAST(count(*) AS BIGINT) FROM user_snapshots
UNION ALL SELECT 'gold', 'content_daily', CAST(count(*) AS BIGINT) FROM content_daily
"""

# Listed landed files the next load would pick up, with their record counts.
UNLOADED_FILES_SQL = """
SELECT f.file_name, f.modified_at, CAST(greatest(COALESCE(n, 0) - 1, 0) AS BIGINT) AS records
FROM landing_files f LEFT JOIN (SELECT file_name, count(*) AS n FROM landing_lines GROUP BY 1) l USING (file_name)
WHERE f.file_name NOT IN (SELECT source_file_name FROM profile_raw WHERE source_file_name IS NOT NULL)
"""

# The clean table as it stood after the loads up to 2026-10-15 23:59:59.
SILVER_AS_OF_SQL = CURRENT_USERS_SQL.replace(
    "FROM profile_raw WHERE user_id IS NOT NULL",
    "FROM profile_raw WHERE user_id IS NOT NULL AND load_timestamp <= TIMESTAMP '2026-10-15 23:59:59'")

_TENANT_COLS = ("tenant_id, total_users, avg_daily_usage_minutes, avg_posts_per_week, avg_likes_per_day, "
                "avg_followers, avg_engagement_score, active_subscriptions, last_updated")

# Fresh tenant metrics upserted into the published table (NULL tenant matches NULL).
TENANT_METRICS_REFRESH_SQL = f"""
WITH fresh AS ({TENANT_METRICS_SQL})
SELECT {', '.join('f.' + c.strip() for c in _TENANT_COLS.split(','))}, 'update' AS _action
FROM tenant_engagement t JOIN fresh f ON t.tenant_id IS NOT DISTINCT FROM f.tenant_id
UNION ALL
SELECT {_TENANT_COLS}, 'unchanged' FROM tenant_engagement t
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.tenant_id IS NOT DISTINCT FROM t.tenant_id)
UNION ALL
SELECT {_TENANT_COLS}, 'insert' FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM tenant_engagement t WHERE f.tenant_id IS NOT DISTINCT FROM t.tenant_id)
"""

_CONTENT_MATCH = ("t.tenant_id IS NOT DISTINCT FROM f.tenant_id AND "
                  "t.content_type_preference IS NOT DISTINCT FROM f.content_type_preference AND "
                  "t.snapshot_date IS NOT DISTINCT FROM f.snapshot_date")

# The day's content metrics upserted into the dated content table.
CONTENT_METRICS_REFRESH_SQL = f"""
WITH fresh AS ({CONTENT_METRICS_SQL})
SELECT t.tenant_id, t.content_type_preference, f.avg_likes_per_interaction, f.avg_comments_per_interaction,
  f.avg_reels_watched, f.avg_stories_viewed, t.snapshot_date, f.last_updated, 'update' AS _action
FROM content_daily t JOIN fresh f ON {_CONTENT_MATCH}
UNION ALL
SELECT t.*, 'unchanged' FROM content_daily t WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE {_CONTENT_MATCH})
UNION ALL
SELECT f.*, 'insert' FROM fresh f WHERE NOT EXISTS (SELECT 1 FROM content_daily t WHERE {_CONTENT_MATCH})
"""

_MEASURES = ["total_users", "avg_daily_usage_minutes", "avg_posts_per_week", "avg_likes_per_day",
             "avg_followers", "avg_engagement_score", "active_subscriptions"]

# Fresh tenant metrics against the published table: new, vanished, changed, same, ambiguous.
TENANT_METRICS_DRIFT_SQL = f"""
WITH fresh AS ({TENANT_METRICS_SQL}),
top AS (SELECT * FROM tenant_engagement t WHERE tenant_id IS NOT NULL
        AND last_updated = (SELECT max(last_updated) FROM tenant_engagement x WHERE x.tenant_id = t.tenant_id)),
old AS (SELECT tenant_id, count(*) > 1 AS ambiguous, {', '.join(f'CASE WHEN count(*) = 1 THEN any_value({m}) END AS {m}' for m in _MEASURES)}
        FROM top GROUP BY tenant_id),
new AS (SELECT * FROM fresh WHERE tenant_id IS NOT NULL)
SELECT COALESCE(o.tenant_id, n.tenant_id) AS tenant_id,
  CAST(o.total_users AS BIGINT) AS old_total_users, CAST(n.total_users AS BIGINT) AS new_total_users,
  CAST(o.avg_engagement_score AS DECIMAL(38,0)) AS old_avg_engagement_score,
  CAST(n.avg_engagement_score AS DECIMAL(38,0)) AS new_avg_engagement_score,
  CASE WHEN o.ambiguous THEN 'ambiguous' WHEN o.tenant_id IS NULL THEN 'new' WHEN n.tenant_id IS NULL THEN 'vanished'
       WHEN {' AND '.join(f'o.{m} IS NOT DISTINCT FROM n.{m}' for m in _MEASURES)} THEN 'same' ELSE 'changed' END AS status
FROM old o FULL OUTER JOIN new n ON o.tenant_id = n.tenant_id
"""

# Tenant metrics per reader role over the rows each role sees.
GOVERNED_TENANT_METRICS_SQL = f"""
WITH {_SILVER}, {_ROLES}, v AS ({_visible('silver')})
SELECT reader_role, tenant_id,
  CAST(count(DISTINCT user_id) AS BIGINT) AS total_users,
  {_mean('daily_active_minutes_instagram')} AS avg_daily_usage_minutes,
  {_mean('posts_created_per_week')} AS avg_posts_per_week,
  {_mean('likes_given_per_day')} AS avg_likes_per_day,
  {_mean('followers_count')} AS avg_followers,
  {_mean('user_engagement_score')} AS avg_engagement_score,
  CAST(count(*) FILTER (WHERE subscription_status = 'active') AS BIGINT) AS active_subscriptions,
  TIMESTAMP '2026-12-01 08:00:00' AS last_updated
FROM v GROUP BY reader_role, tenant_id
"""

_NEWEST_RAW = f"""newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_ORDER}) AS rn
                 FROM profile_raw WHERE user_id IS NOT NULL) WHERE rn = 1)"""

# Users whose tier from the rounded score differs from the tier of the exact score.
TIER_ROUNDING_AUDIT_SQL = f"""
WITH {_NEWEST_RAW},
s AS (SELECT user_id, {_TENANT} AS tenant_id,
        CASE WHEN regexp_full_match(trim(user_engagement_score), '{_NUMERAL}')
             THEN TRY_CAST(trim(user_engagement_score) AS DECIMAL(38,18)) END AS exact,
        CASE WHEN regexp_full_match(trim(user_engagement_score), '{_NUMERAL}')
             THEN TRY_CAST(trim(user_engagement_score) AS DECIMAL(38,0)) END AS rounded
      FROM newest)
SELECT user_id, tenant_id, CAST(exact AS DECIMAL(38,6)) AS raw_score, {_tier('rounded')} AS rounded_tier,
  {_tier('exact')} AS exact_tier
FROM s WHERE {_tier('rounded')} <> {_tier('exact')}
"""

# Users whose winning version came from a file exported before another file of theirs loaded earlier.
STALE_OVERWRITE_REPORT_SQL = f"""
WITH {_NEWEST_RAW},
w AS (SELECT user_id, source_file_name AS winning_file, load_timestamp AS win_load, {_EXPORT_DATE} AS winning_export_date
      FROM newest),
r AS (SELECT user_id, load_timestamp, {_EXPORT_DATE} AS export_date FROM profile_raw WHERE user_id IS NOT NULL)
SELECT w.user_id, w.winning_file, w.winning_export_date, max(r.export_date) AS newest_export_date
FROM w JOIN r USING (user_id)
GROUP BY w.user_id, w.winning_file, w.winning_export_date
HAVING bool_or(r.load_timestamp < w.win_load AND r.export_date > w.winning_export_date)
"""


def _key_quality(name: str, source: str, keys: list[str]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""SELECT '{name}' AS table_name, CAST(COALESCE(sum(n), 0) AS BIGINT) AS rows,
  CAST(COALESCE(sum(n) FILTER (WHERE nk), 0) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE NOT nk AND n > 1) AS BIGINT) AS duplicate_keys,
  CAST(COALESCE(sum(n) FILTER (WHERE NOT nk AND n > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT {', '.join(keys)}, ({null_key}) AS nk, count(*) AS n FROM {source} GROUP BY ALL)"""


# NULL and repeated declared keys of the clean (typed, undeduplicated) and gold tables.
KEY_QUALITY_AUDIT_SQL = "\nUNION ALL\n".join([
    _key_quality("users_clean", "profile_raw", ["user_id"]),
    _key_quality("tenant_engagement", "tenant_engagement", ["tenant_id"]),
    _key_quality("user_snapshots", "user_snapshots", ["user_id", "snapshot_date"]),
    _key_quality("content_daily", "content_daily", ["tenant_id", "content_type_preference", "snapshot_date"]),
])

# The snapshot history rebuilt by replaying every load day: each user, on every
# load day from their first, valued from their newest version loaded by then.
DAILY_REPLAY_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(load_timestamp AS DATE) AS d FROM profile_raw),
ranked AS (
  SELECT r.*, days.d AS snapshot_date,
         row_number() OVER (PARTITION BY r.user_id, days.d ORDER BY {_ORDER}) AS rn
  FROM profile_raw r JOIN days ON CAST(r.load_timestamp AS DATE) <= days.d
  WHERE r.user_id IS NOT NULL),
silver AS (SELECT {_typed_select()}, snapshot_date FROM ranked WHERE rn = 1)
SELECT user_id, tenant_id, {_tier('user_engagement_score')} AS engagement_level,
  last_login_date AS last_active_date, daily_active_minutes_instagram AS daily_avg_usage_minutes,
  posts_created_per_week AS weekly_post_count, subscription_status = 'active' AS subscriber, snapshot_date
FROM silver
"""

# Per tenant: users, oldest and newest load of current versions, users not refreshed for 30 days.
TENANT_FRESHNESS_SQL = f"""
WITH {_SILVER}
SELECT tenant_id, CAST(count(*) AS BIGINT) AS users, min(load_timestamp) AS oldest_load,
  max(load_timestamp) AS newest_load,
  CAST(count(*) FILTER (WHERE CAST(load_timestamp AS DATE) < DATE '2026-11-01') AS BIGINT) AS not_refreshed_users
FROM silver GROUP BY tenant_id
"""
