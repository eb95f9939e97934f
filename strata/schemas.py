"""Declared table schemas.

One ordered list of the 58 profile fields drives the raw (all-string) and
clean (typed) schemas, so the two can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 fields of a profile export, in file order, each with the kind it
# takes in the clean table: "s" text, "n" whole number, "b" flag, "d" date.
PROFILE_FIELDS: list[tuple[str, str]] = [
    ("user_id", "s"),
    ("app_name", "s"),
    ("age", "n"),
    ("gender", "s"),
    ("country", "s"),
    ("urban_rural", "s"),
    ("income_level", "s"),
    ("employment_status", "s"),
    ("education_level", "s"),
    ("relationship_status", "s"),
    ("has_children", "b"),
    ("exercise_hours_per_week", "n"),
    ("sleep_hours_per_night", "n"),
    ("diet_quality", "s"),
    ("smoking", "s"),
    ("alcohol_frequency", "s"),
    ("perceived_stress_score", "n"),
    ("self_reported_happiness", "n"),
    ("body_mass_index", "n"),
    ("blood_pressure_systolic", "n"),
    ("blood_pressure_diastolic", "n"),
    ("daily_steps_count", "n"),
    ("weekly_work_hours", "n"),
    ("hobbies_count", "n"),
    ("social_events_per_month", "n"),
    ("books_read_per_year", "n"),
    ("volunteer_hours_per_month", "n"),
    ("travel_frequency_per_year", "n"),
    ("daily_active_minutes_instagram", "n"),
    ("sessions_per_day", "n"),
    ("posts_created_per_week", "n"),
    ("reels_watched_per_day", "n"),
    ("stories_viewed_per_day", "n"),
    ("likes_given_per_day", "n"),
    ("comments_written_per_day", "n"),
    ("dms_sent_per_week", "n"),
    ("dms_received_per_week", "n"),
    ("ads_viewed_per_day", "n"),
    ("ads_clicked_per_day", "n"),
    ("time_on_feed_per_day", "n"),
    ("time_on_explore_per_day", "n"),
    ("time_on_messages_per_day", "n"),
    ("time_on_reels_per_day", "n"),
    ("followers_count", "n"),
    ("following_count", "n"),
    ("uses_premium_features", "b"),
    ("notification_response_rate", "n"),
    ("account_creation_year", "n"),
    ("last_login_date", "d"),
    ("average_session_length_minutes", "n"),
    ("content_type_preference", "s"),
    ("preferred_content_theme", "s"),
    ("privacy_setting_level", "s"),
    ("two_factor_auth_enabled", "b"),
    ("biometric_login_used", "b"),
    ("linked_accounts_count", "n"),
    ("subscription_status", "s"),
    ("user_engagement_score", "n"),
]

PROFILE_COLUMNS: list[str] = [name for name, _ in PROFILE_FIELDS]
NUMERIC_COLUMNS: list[str] = [n for n, k in PROFILE_FIELDS if k == "n"]
FLAG_COLUMNS: list[str] = [n for n, k in PROFILE_FIELDS if k == "b"]
DATE_COLUMNS: list[str] = [n for n, k in PROFILE_FIELDS if k == "d"]
TYPED_COLUMNS: list[str] = [n for n, k in PROFILE_FIELDS if k != "s"]

# Header line of a well-formed export: the field names joined by commas.
CSV_HEADER: str = ",".join(PROFILE_COLUMNS)

LINEAGE_COLUMNS: list[str] = ["source_file_name", "load_timestamp"]
RAW_COLUMNS: list[str] = PROFILE_COLUMNS + LINEAGE_COLUMNS

# Clean columns: the tenant key follows country, lineage keeps only the load time.
SILVER_COLUMNS: list[str] = []
for _name in PROFILE_COLUMNS:
    SILVER_COLUMNS.append(_name)
    if _name == "country":
        SILVER_COLUMNS.append("tenant_id")
SILVER_COLUMNS.append("load_timestamp")

# Health columns shown only to privileged readers.
MASKED_COLUMNS: list[str] = [
    "age",
    "body_mass_index",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
]

NUMBER = T.DecimalType(38, 0)

PROFILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PROFILE_COLUMNS])

RAW_SCHEMA = T.StructType(
    PROFILE_SCHEMA.fields
    + [
        T.StructField("source_file_name", T.StringType()),
        T.StructField("load_timestamp", T.TimestampNTZType()),
    ]
)

_KIND_TYPES = {"s": T.StringType(), "n": NUMBER, "b": T.BooleanType(), "d": T.DateType()}
_KINDS = dict(PROFILE_FIELDS)


def silver_type(column: str) -> T.DataType:
    """Clean-table type of a column."""
    if column == "tenant_id":
        return T.StringType()
    if column == "load_timestamp":
        return T.TimestampNTZType()
    return _KIND_TYPES[_KINDS[column]]


SILVER_SCHEMA = T.StructType([T.StructField(c, silver_type(c)) for c in SILVER_COLUMNS])

TENANT_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("total_users", T.LongType()),
        T.StructField("avg_daily_usage_minutes", NUMBER),
        T.StructField("avg_posts_per_week", NUMBER),
        T.StructField("avg_likes_per_day", NUMBER),
        T.StructField("avg_followers", NUMBER),
        T.StructField("avg_engagement_score", NUMBER),
        T.StructField("active_subscriptions", T.LongType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

USER_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("engagement_level", T.StringType()),
        T.StructField("last_active_date", T.DateType()),
        T.StructField("daily_avg_usage_minutes", NUMBER),
        T.StructField("weekly_post_count", NUMBER),
        T.StructField("subscriber", T.BooleanType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

CONTENT_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("content_type_preference", T.StringType()),
        T.StructField("avg_likes_per_interaction", NUMBER),
        T.StructField("avg_comments_per_interaction", NUMBER),
        T.StructField("avg_reels_watched", NUMBER),
        T.StructField("avg_stories_viewed", NUMBER),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

ROLE_MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("role_name", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

TENANT_MEASURES: list[str] = [f.name for f in TENANT_METRICS_SCHEMA.fields[1:8]]
CONTENT_MEASURES: list[str] = [f.name for f in CONTENT_METRICS_SCHEMA.fields[2:6]]
