"""Merges, newest-version selection and change feeds."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F
from strata.operators.merge import keyed_merge, merge_scd1
from strata.plans import silver as S
from tests.helpers import T0, raw_rows

KV = "k string, v long"


def _kv(df):
    return sorted((r.k, r.v) for r in df.collect())


def test_scd1_overwrites_with_null_and_inserts(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], KV)
    source = spark.createDataFrame([("b", None), ("c", 3)], KV)
    merged = merge_scd1(target, source, ["k"])
    assert sorted((r.k, r.v, r._action) for r in merged.collect()) == [
        ("a", 1, "unchanged"), ("b", None, "update"), ("c", 3, "insert")]


def test_scd1_twice_equals_once(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], KV)
    source = spark.createDataFrame([("b", 5), ("c", 3)], KV)
    once = merge_scd1(target, source, ["k"]).drop("_action")
    twice = merge_scd1(once, source, ["k"]).drop("_action")
    assert _kv(once) == _kv(twice)


def test_keyed_merge_matches_null_keys_and_keeps_repeats(spark):
    target = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("gone", 4)], KV)
    source = spark.createDataFrame([(None, 9), ("a", 8), ("new", 7)], KV)
    merged = keyed_merge(target, source, ["k"])
    assert sorted(((r.k or ""), r.v, r._action) for r in merged.collect()) == [
        ("", 9, "update"), ("", 9, "update"), ("a", 8, "update"), ("gone", 4, "unchanged"), ("new", 7, "insert")]


def test_newest_version_wins_by_load_then_file(spark):
    later = T0 + dt.timedelta(days=1)
    raw = raw_rows(spark, [
        dict(user_id="u1", age="10", load_timestamp=T0, source_file_name="b.csv"),
        dict(user_id="u1", age="20", load_timestamp=later, source_file_name="a.csv"),
        dict(user_id="u2", age="30", load_timestamp=T0, source_file_name="a.csv"),
        dict(user_id="u2", age="40", load_timestamp=T0, source_file_name="b.csv"),
        dict(user_id="u3", age=None, load_timestamp=T0),
        dict(user_id="u3", age="5", load_timestamp=T0),
        dict(user_id=None, age="99"),
    ])
    got = {r.user_id: r.age for r in S.silver_current_build(raw).collect()}
    assert {k: (None if v is None else int(v)) for k, v in got.items()} == {"u1": 20, "u2": 40, "u3": 5}


states = st.dictionaries(st.sampled_from("abcdefgh"), st.one_of(st.none(), st.integers(0, 3)), max_size=8)


def test_recompute_touched_deletes_users_without_rows(spark):
    raw = raw_rows(spark, [dict(user_id="u1", age="1"), dict(user_id="u2", age="2"), dict(user_id="u2", age="3",
                                                                                        source_file_name="z.csv")])
    silver = S.silver_current_build(raw)
    after = raw.where(~((F.col("user_id") == "u2") & (F.col("age") == "3"))).where(F.col("user_id") != "u1")
    touched = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    got = {(r.user_id, r._action, int(r.age)) for r in S.recompute_touched(silver, after, touched).collect()}
    assert got == {("u1", "delete", 1), ("u2", "update", 2)}
