"""Loads that set broken records aside, on made-up lines and on the landed test files."""

from __future__ import annotations

import csv

import pytest

from strata.jobs import landing
from strata.plans import quarantine as Q
from strata.schemas import CSV_HEADER, PROFILE_COLUMNS
from strata.sources.tables import append_rows, read_table, table_path
from tests.helpers import raw_rows

REST = ",x" * 55


def test_fields_and_reasons(spark):
    lines = [
        CSV_HEADER,
        'u1,NULL,"NULL"' + REST,  # only the bare token is missing
        ',"",null' + REST,
        'u3,"a,""b""","c"' + REST,
        'u4, pad ,a"b' + REST,
        CSV_HEADER,
        "",
        "u5,x",
        "u6,x,x,x" + REST,
        "u7,x" + ",x" * 55 + ',"open, with commas',
        "u8,x" + ",x" * 55 + ',"closed, with commas"',
        "u9,x" + ",x" * 55 + ',"open ""',
        'u10,"' + "long " * 100_000 + '",y' + REST,
        "," * 57,
    ]
    df = spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(lines)] + [("b.csv", 1, "u0,x,x" + REST)],
                               "file_name string, line_no long, line string")
    problems = Q.record_problems(df).cache()
    reasons = {(r.file_name, r.line_no): r.reason for r in problems.collect() if r.reason}
    assert reasons == {("b.csv", 1): "first_line", ("a.csv", 6): "header",
                       **{("a.csv", n): "malformed" for n in (7, 8, 9, 10, 12)}}
    rows = {r.user_id: r for r in Q.sound_records(problems).collect() if r.subscription_status}
    first = {key: (r.app_name, r.age) for key, r in rows.items() if key != "u10"}
    assert first == {"u1": (None, "NULL"), None: (None, None), "u3": ('a,"b"', "c"), "u4": (" pad ", 'a"b'), "u8": ("x", "x")}
    assert rows["u8"].user_engagement_score == "closed, with commas" and len(rows["u10"].app_name) == 500_000


def test_rerun_and_stop_between_the_writes(spark, scratch, monkeypatch):
    root, out = f"{scratch}/root", f"{scratch}/out"
    append_rows(raw_rows(spark, [{"user_id": "old", "source_file_name": "old.csv"}]), root, "profile_raw")
    lines = [("old.csv", 2, "broken"), ("new.csv", 1, CSV_HEADER), ("new.csv", 2, "u1,x,x" + REST), ("new.csv", 3, "broken"),
             ("bad.csv", 1, CSV_HEADER), ("bad.csv", 2, "")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(table_path(root, "landing_lines"))
    spark.createDataFrame([("old.csv",), ("new.csv",), ("bad.csv",)], "file_name string").write.parquet(table_path(root, "landing_files"))

    def stopping(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(landing, "load_lineage", stopping)
        landing.quarantine_load(spark, root, out)
    for _ in range(2):
        held = landing.quarantine_load(spark, root, out)
        assert sorted(tuple(r) for r in held.collect()) == [("bad.csv", 2, "", "malformed"), ("new.csv", 3, "broken", "malformed")]
        assert [r.user_id for r in read_table(spark, out, "profile_raw").collect()] == ["u1"]


def test_every_landed_record_is_loaded_or_set_aside(spark, sf001, scratch):
    held = landing.quarantine_load(spark, sf001, scratch).collect()
    loaded = read_table(spark, scratch, "profile_raw").select("source_file_name", *PROFILE_COLUMNS).collect()
    old = {r[0] for r in read_table(spark, sf001, "profile_raw").select("source_file_name").distinct().collect()}
    lines = [r for r in read_table(spark, sf001, "landing_lines").collect() if r.file_name not in old]
    aside = {(r.file_name, r.line_no) for r in held}
    sound = [r for r in lines if (r.file_name, r.line_no) not in aside and not (r.line_no == 1 and r.line == CSV_HEADER)]
    empty = lambda value: None if value in ("", "NULL", "null") else value
    wanted = [(r.file_name, *map(empty, next(csv.reader([r.line])))) for r in sound]
    assert len(aside) == len(held) and loaded and sorted(map(repr, wanted)) == sorted(repr(tuple(r)) for r in loaded)
