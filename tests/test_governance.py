"""Row access and masking by reader role."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import governance as V
from strata.plans import silver as S
from tests.helpers import SEVEN_USERS, raw_rows

MAP = "role_name string, tenant_id string, created_at timestamp_ntz"


def _silver(spark):
    rows = [dict(u, age="30") for u in SEVEN_USERS]
    return S.silver_current_build(raw_rows(spark, rows))


def test_qa_mapped_twice_sees_india_once_masked(spark):
    mapping = spark.createDataFrame([("QA_ROLE", "INDIA", None), ("QA_ROLE", "INDIA", None)], MAP)
    got = V.governed_read(_silver(spark), "QA_ROLE", mapping).collect()
    assert sorted(r.user_id for r in got) == ["u1", "u2", "u3", "u4"]
    assert {r.age for r in got} == {V.MASK_TOKEN}


def test_unmapped_analyst_sees_nothing(spark):
    mapping = spark.createDataFrame([("QA_ROLE", "INDIA", None)], MAP)
    assert V.governed_read(_silver(spark), "ANALYST_ROLE", mapping).count() == 0


def test_bypass_roles_see_all_developer_masked(spark):
    mapping = spark.createDataFrame([], MAP)
    dev = V.governed_read(_silver(spark), "DEVELOPER_ROLE", mapping).collect()
    admin = V.governed_read(_silver(spark), "SYSADMIN", mapping).collect()
    assert len(dev) == len(admin) == 7
    assert {r.age for r in dev} == {V.MASK_TOKEN} and {r.age for r in admin} == {"30"}


def test_filter_on_masked_column_reveals_nothing(spark):
    mapping = spark.createDataFrame([], MAP)
    view = V.governed_read(_silver(spark), "DEVELOPER_ROLE", mapping)
    assert view.where(F.col("age") == "30").count() == 0


def test_all_roles_view_matches_single_role_views(spark):
    mapping = spark.createDataFrame(
        [("QA_ROLE", "INDIA", None), ("QA_ROLE", None, None), (" DEVELOPER_ROLE", "BRAZIL", None),
         ("analyst_role", "BRAZIL", None), ("ANALYST_ROLE", "INDIA ", None)], MAP)
    silver = _silver(spark)
    every = V.governed_read_all_roles(silver, mapping)
    roles = [r.reader_role for r in V.reader_roles(mapping).collect()]
    assert sorted(roles) == sorted(["SYSADMIN", "DEVELOPER_ROLE", "ANALYST_ROLE", "QA_ROLE", " DEVELOPER_ROLE",
                                    "analyst_role"])
    for role in roles:
        one = sorted((r.user_id, r.age) for r in V.governed_read(silver, role, mapping).collect())
        many = sorted((r.user_id, r.age) for r in every.where(F.col("reader_role") == role).collect())
        assert one == many, role
