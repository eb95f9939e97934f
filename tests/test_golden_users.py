"""Hand-checked gold results for seven users."""

from __future__ import annotations

import datetime as dt

from strata.plans import gold as G
from strata.plans import reports as R
from strata.plans import silver as S
from tests.helpers import SEVEN_USERS, raw_rows

RUN = dt.datetime(2026, 12, 1, 8, 0, 0)
DAY = dt.date(2026, 12, 1)


def _silver(spark):
    return S.silver_current_build(raw_rows(spark, SEVEN_USERS))


def test_snapshot_tiers_and_subscriber(spark):
    rows = {r.user_id: r for r in G.snapshot_rows(_silver(spark), DAY).collect()}
    tiers = {u: rows[u].engagement_level for u in rows}
    assert tiers == dict(u1="HIGH", u2="MEDIUM", u3="INACTIVE", u4="LOW", u5="MEDIUM", u6="INACTIVE", u7="HIGH")
    subs = {u: rows[u].subscriber for u in rows}
    assert subs == dict(u1=True, u2=False, u3=None, u4=True, u5=False, u6=True, u7=True)


def test_tenant_metrics(spark):
    got = {r.tenant_id: r for r in G.tenant_metrics(_silver(spark), RUN).collect()}
    assert set(got) == {"INDIA", "BRAZIL", None}
    want = {"INDIA": (4, 8, 60, 2), "BRAZIL": (2, 5, 35, 1), None: (1, 3, 100, 1)}
    for t, (users, likes, score, active) in want.items():
        r = got[t]
        assert (r.total_users, int(r.avg_likes_per_day), int(r.avg_engagement_score), r.active_subscriptions) == \
            (users, likes, score, active)
        assert r.last_updated == RUN


def test_content_metrics(spark):
    got = {(r.tenant_id, r.content_type_preference): r for r in G.content_metrics(_silver(spark), DAY, RUN).collect()}
    assert set(got) == {("INDIA", "Reels"), ("INDIA", "UNKNOWN"), ("BRAZIL", "Stories"), (None, "Reels")}

    def whole(v):
        return None if v is None else int(v)

    def pair(k):
        r = got[k]
        return whole(r.avg_likes_per_interaction), whole(r.avg_comments_per_interaction)

    assert pair(("INDIA", "Reels")) == (4, 2)
    assert pair(("INDIA", "UNKNOWN")) == (4, -1)
    assert pair(("BRAZIL", "Stories")) == (3, 3)
    assert pair((None, "Reels")) == (None, None)


def test_tier_rounding_audit_finds_rounded_up_users(spark):
    raw = raw_rows(spark, SEVEN_USERS)
    got = {r.user_id: (r.rounded_tier, r.exact_tier) for r in R.tier_rounding_audit(S.newest_versions(raw)).collect()}
    assert got == {"u1": ("HIGH", "MEDIUM"), "u5": ("MEDIUM", "LOW")}


def test_mean_rounds_once_for_large_groups(spark):
    # 10000 / 20001 is just under one half: a mean stored with four places
    # would read 0.5000 and round up; the exact mean rounds to 0.
    rows = [dict(user_id=f"u{i}", country="X", likes_given_per_day="0") for i in range(20000)]
    rows.append(dict(user_id="big", country="X", likes_given_per_day="10000"))
    r = G.tenant_metrics(S.silver_current_build(raw_rows(spark, rows)), RUN).first()
    assert int(r.avg_likes_per_day) == 0
