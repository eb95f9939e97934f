"""Derived gold fields computed per clean row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement tiers by minimum score, highest first; anything lower, or a
# missing score, is INACTIVE.
TIER_BOUNDS: list[tuple[int, str]] = [(80, "HIGH"), (50, "MEDIUM"), (20, "LOW")]
TIER_FLOOR = "INACTIVE"

ACTIVE_STATUS = "active"
UNKNOWN_LABEL = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engagement_tier(score: Column | str, bounds: list[tuple[int, str]] | None = None) -> Column:
    score = _col(score)
    bounds = bounds or TIER_BOUNDS
    expr = F.when(score >= bounds[0][0], F.lit(bounds[0][1]))
    for bound, label in bounds[1:]:
        expr = expr.when(score >= bound, F.lit(label))
    return expr.otherwise(F.lit(TIER_FLOOR))


def subscriber_flag(status: Column | str, active: str = ACTIVE_STATUS) -> Column:
    """Exact comparison with the active status; NULL status stays NULL."""
    return _col(status) == F.lit(active)


def default_label(c: Column | str, label: str = UNKNOWN_LABEL) -> Column:
    return F.coalesce(_col(c), F.lit(label))


def safe_ratio(num: Column | str, den: Column | str, offset: int = 1) -> Column:
    """``num / (den + offset)``; NULL when the divisor is 0 or NULL.

    A divisor too wide for the offset to be added stays as it is.
    """
    d = F.coalesce(F.try_add(_col(den), F.lit(offset)), _col(den))
    return F.try_divide(_col(num), d)


def like_ratio(likes: Column | str, comments: Column | str) -> Column:
    """Likes per interaction as a double; NULL if either is NULL or comments is -1."""
    d = F.coalesce(F.try_add(_col(comments), F.lit(1)), _col(comments)).cast("double")
    return F.when(d != 0, _col(likes).cast("double") / d)
