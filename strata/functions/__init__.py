"""Column expressions: typing of raw text and the derived gold fields."""

from strata.functions.conversions import (
    exact_decimal,
    number_cast,
    tenant_key,
    try_boolean,
    try_date,
    try_number,
)
from strata.functions.derived import (
    default_label,
    engagement_tier,
    like_ratio,
    safe_ratio,
    subscriber_flag,
)

__all__ = [
    "default_label",
    "engagement_tier",
    "exact_decimal",
    "like_ratio",
    "number_cast",
    "safe_ratio",
    "subscriber_flag",
    "tenant_key",
    "try_boolean",
    "try_date",
    "try_number",
]
