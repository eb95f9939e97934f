"""Builders of small raw tables for tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from strata.schemas import RAW_COLUMNS, RAW_SCHEMA

T0 = dt.datetime(2026, 11, 1, 6, 0, 0)


def raw_rows(spark, rows: list[dict]):
    """A raw table from partial rows: unspecified fields are NULL, lineage defaults filled."""
    full = []
    for r in rows:
        rec = {c: None for c in RAW_COLUMNS}
        rec["source_file_name"] = "exports/profiles_20261101_a.csv"
        rec["load_timestamp"] = T0
        rec.update(r)
        full.append(tuple(rec[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)


def widths(df, step: str) -> list[int]:
    """How many columns each ``step`` of a plan, such as a shuffle or a sort, carries."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [int(n) for n in re.findall(rf"\) {step}\nInput \[(\d+)\]", plan.getvalue())]


# Seven made-up users covering rounding at tier bounds, status spellings,
# the -1 comments sentinel, a missing content type and a missing country.
SEVEN_USERS = [
    dict(user_id="u1", country="india", user_engagement_score="79.5", likes_given_per_day="10",
         comments_written_per_day="1", subscription_status="active", content_type_preference="Reels"),
    dict(user_id="u2", country="India", user_engagement_score="79.4", likes_given_per_day="9",
         comments_written_per_day="2", subscription_status="Active", content_type_preference="Reels"),
    dict(user_id="u3", country="INDIA", user_engagement_score="n/a", likes_given_per_day="7",
         comments_written_per_day="-1", subscription_status=None, content_type_preference=None),
    dict(user_id="u4", country="india", user_engagement_score="20", likes_given_per_day="4",
         comments_written_per_day="0", subscription_status="active", content_type_preference="UNKNOWN"),
    dict(user_id="u5", country="Brazil", user_engagement_score="49.5", likes_given_per_day="5",
         comments_written_per_day="1", subscription_status="inactive", content_type_preference="Stories"),
    dict(user_id="u6", country="brazil", user_engagement_score="19", likes_given_per_day="x",
         comments_written_per_day="4", subscription_status="active", content_type_preference="Stories"),
    dict(user_id="u7", country=None, user_engagement_score="100", likes_given_per_day="3",
         comments_written_per_day=None, subscription_status="active", content_type_preference="Reels"),
]
