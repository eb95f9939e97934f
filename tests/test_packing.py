"""Packed texts keep their values and their order, and carry wide rows through shuffles."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import re

from pyspark.sql import functions as F

from strata.functions.packing import pack_texts, unpack_texts
from strata.jobs import reports
from strata.plans import audits as A
from strata.plans import silver as S
from tests.helpers import SEVEN_USERS, T0, raw_rows, widths

# Made up for the test: texts with the characters that packing uses itself.
TEXTS = [None, "", "\0", "\0\1", "\1", "\1\0", "\1\1", "\1\2", "\2", "a", "a\0", "a\1b", "ab", "é"]


def test_packed_texts_come_back_and_sort_like_their_columns(spark):
    pairs = [(x, y) for x in TEXTS for y in TEXTS]
    packed = spark.createDataFrame(pairs, "x string, y string").select("x", "y", pack_texts(["x", "y"]).alias("packed"))
    back = unpack_texts(packed.select("packed"), "packed", ["x", "y"]).collect()
    assert [tuple(row) for row in back] == pairs
    order = [tuple(row) for row in packed.orderBy(F.struct("x", "y")).select("x", "y").collect()]
    assert [tuple(row) for row in packed.orderBy("packed").select("x", "y").collect()] == order


def test_newest_versions_are_aggregated_packed(spark):
    newest = S.newest_versions(raw_rows(spark, SEVEN_USERS))
    node = newest._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Aggregate":
        node = node.children().apply(0)
    greatest = json.loads(node.schema().json())["fields"][1]["type"]
    assert len(greatest["fields"]) == 2
    assert sorted(r.user_id for r in newest.collect()) == [u["user_id"] for u in SEVEN_USERS]


def test_newest_versions_are_sorted_packed(spark):
    # A repeated record, one without texts and one with an empty text; rows without a user are left out.
    rows = [dict(user_id="u1", age="1"), dict(user_id="u1", age="1"), dict(user_id="u1"), dict(user_id="u1", age=""), dict(user_id=None, age="9")]
    newest = S.newest_versions(raw_rows(spark, rows))
    assert set(widths(newest, "Sort")) == {2}
    assert [(r.user_id, r.age) for r in newest.collect()] == [("u1", "1")]


def test_repeated_records_are_found_by_digest(spark):
    row = dict(user_id="u1", age="1", gender=None)
    raw = raw_rows(spark, [row, row, dict(row, age=None, gender="1"), dict(row, gender=""), dict(user_id=None), dict(user_id=None)])
    report = A.duplicate_record_report(raw)
    assert sorted((r.user_id or "", r.copies) for r in report.collect()) == [("", 2), ("u1", 2)]
    assert max(widths(report, "Exchange")) <= 5


def test_stale_overwrites_are_found_by_lineage_alone(spark, scratch):
    late = dict(user_id="u1", source_file_name="exports/profiles_20261101_a.csv", load_timestamp=T0 + dt.timedelta(days=2))
    rows = [dict(late, source_file_name="exports/profiles_20261102_a.csv", load_timestamp=T0), late, dict(late, age="1"), dict(user_id="u2")]
    raw_rows(spark, rows).write.parquet(f"{scratch}/profile_raw.parquet")
    report = reports.stale_overwrite_report(spark, scratch)
    found = [(r.user_id, r.winning_export_date.day, r.newest_export_date.day) for r in report.collect()]
    assert found == [("u1", 1, 2)]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        report.explain("formatted")
    assert {c for c in ("age", "country") if re.search(rf"ReadSchema: .*\b{c}:", plan.getvalue())} == set()
