"""Folding tenant keys, removing a tenant, and grants on layers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from strata import schemas
from strata.jobs import governance, tenants
from strata.plans.aliases import fold_tenants, folded_keys
from strata.sources.tables import read_table
from tests.helpers import T0, raw_rows

DAY = dt.date(2026, 11, 30)


def test_alias_chains_fold_to_their_end_and_cycles_stay(spark):
    links = {f"c{i}": f"c{i + 1}" for i in range(9)} | {"x": "y", "y": "z", "z": "x", "into": "x", "self": "self", "a ": "A", "p": "q", "q": "p"}
    rows = [(a, b, T0) for a, b in links.items()] + [("proposed", "A", None), ("kept", None, T0)]
    aliases = spark.createDataFrame(rows, "alias_tenant_id string, tenant_id string, reviewed_at timestamp_ntz")
    folded = folded_keys(spark, aliases)
    assert {r.alias: r.target for r in folded.collect()} == {**{f"c{i}": "c9" for i in range(9)}, "a ": "A"}
    keys = ["c0", "x", "into", "self", "a ", "a", "proposed", "kept", None, "p"]
    users = spark.createDataFrame([(i, k, 0) for i, k in enumerate(keys)], "user_id int, tenant_id string, target int")
    assert [r.tenant_id for r in fold_tenants(users, folded).orderBy("user_id").collect()] == ["c9", "x", "into", "self", "A", *keys[5:]]
    assert folded_keys(spark, aliases.limit(0)).count() == 0


@pytest.fixture()
def root(spark, scratch):
    later = T0 + dt.timedelta(days=1)
    raw = [
        dict(user_id="stays", country="Peru"), dict(user_id="moved", country="Peru", age="30"),
        dict(user_id="moved", country="germany", load_timestamp=later), dict(user_id="moved", country="germany", load_timestamp=later),
        dict(user_id="gone", country="Germany"), dict(user_id="padded", country="Germany "), dict(user_id=None, country=None),
        dict(user_id="came", country="Germany"), dict(user_id="came", country="Peru", load_timestamp=later),
    ]
    raw_rows(spark, raw).write.parquet(f"{scratch}/profile_raw.parquet")
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    write("tenant_engagement", [(t, 1, None, None, None, None, None, 0, T0) for t in ("GERMANY", "PERU", None)], schemas.TENANT_METRICS_SCHEMA)
    write("user_snapshots", [("u", t, "LOW", None, None, None, None, DAY) for t in ("GERMANY", "GERMANY", "PERU", "PERU")], schemas.USER_SNAPSHOT_SCHEMA)
    write("content_daily", [(t, "Reels", None, None, None, None, DAY, T0) for t in ("PERU", None)], schemas.CONTENT_METRICS_SCHEMA)
    write("role_tenants", [("ANALYST_ROLE", "GERMANY", T0), ("ANALYST_ROLE", "PERU", None), ("analyst_role", "PERU", T0)], schemas.ROLE_MAPPING_SCHEMA)
    return scratch


def test_offboarding_recomputes_users_and_deletes_nothing_twice(spark, root):
    env = f"{root}/env"
    counts = {r.table_name: tuple(r)[1:] for r in tenants.tenant_offboarding(spark, root, out_root=env).collect()}
    assert counts == {"profile_raw": (9, 4, 5), "users_clean": (5, 1, 4), "tenant_engagement": (3, 1, 2),
                      "user_snapshots": (4, 2, 2), "content_daily": (2, 0, 2), "role_tenants": (3, 1, 2)}
    users = {r.user_id: (r.tenant_id, r.age) for r in read_table(spark, env, "users_clean").collect()}
    assert users == {"stays": ("PERU", None), "moved": ("PERU", 30), "padded": ("GERMANY ", None), "came": ("PERU", None)}
    again = tenants.tenant_offboarding(spark, env, out_root=f"{root}/again").collect()
    assert len(again) == 6 and all(r.rows_deleted == 0 and r.rows_before == counts[r.table_name][2] for r in again)
    with pytest.raises(ValueError):
        tenants.tenant_offboarding(spark, env, out_root=env)


def test_layers_are_refused_without_a_grant(spark, root):
    seen = {(r.reader_role, r.table_name): (r.granted, r.visible_rows) for r in governance.role_layer_access(spark, root).collect()}
    assert len(seen) == 5 * 5
    assert seen["SYSADMIN", "profile_raw"] == (True, 9) and seen["ANALYST_ROLE", "profile_raw"] == (False, 0)
    assert seen["ANALYST_ROLE", "users_clean"] == (True, 4) and seen["QA_ROLE", "users_clean"] == (True, 0)
    assert seen["analyst_role", "users_clean"] == seen["analyst_role", "user_snapshots"] == (False, 0)
    assert seen["ANALYST_ROLE", "user_snapshots"] == (True, 4)
    assert governance.read_as_role(spark, root, "users_clean", "ANALYST_ROLE").count() == 4
    assert governance.read_as_role(spark, root, "profile_raw", "DEVELOPER_ROLE").count() == 9
    for role, name in (("ANALYST_ROLE", "profile_raw"), ("analyst_role", "users_clean"), ("TENANT_PERU", "content_daily")):
        with pytest.raises(PermissionError):
            governance.read_as_role(spark, f"{root}/nowhere", name, role)
