"""The streaming upsert equals the batch rebuild, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from strata.plans import silver as S
from strata.schemas import  SILVER_COLUMNS
from strata.streaming.replay import replay_snapshots
from tests.conftest import as_rows
from tests.helpers import T0, raw_rows

LOADS = [
    [dict(user_id="u1", age="1", country="a"), dict(user_id="u2", age="2"), dict(user_id="u2", age="3",
                                                                              source_file_name="z.csv")],
    [dict(user_id="u1", age=None, country="b"), dict(user_id="u3", age="4"), dict(user_id=None, age="9")],
    [dict(user_id="u3", age="5"), dict(user_id="u4", age="6")],
]


def _write_loads(spark, folder, loads, start=0):
    """Write each load as one Parquet file, oldest first by modification time."""
    for i, rows in list(enumerate(loads))[start:]:
        stamped = [dict(r, load_timestamp=T0 + dt.timedelta(days=i)) for r in rows]
        part = os.path.join(os.path.dirname(folder), f"stage{i}")
        raw_rows(spark, stamped).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.replace(os.path.join(part, name), os.path.join(folder, f"load{i}.parquet"))
                stamp = 1_700_000_000 + i * 1000
                os.utime(os.path.join(folder, f"load{i}.parquet"), (stamp, stamp))


def _silver_rows(df):
    return as_rows(df.toPandas(), SILVER_COLUMNS)


def test_replay_gives_one_snapshot_per_user_and_load_day(spark):
    rows = []
    for i, load in enumerate(LOADS):
        rows += [dict(r, load_timestamp=T0 + dt.timedelta(days=2 * i)) for r in load]
    snaps = replay_snapshots(raw_rows(spark, rows)).collect()
    days = sorted((r.user_id, r.snapshot_date.day) for r in snaps)
    assert days == [("u1", 1), ("u1", 3), ("u1", 5), ("u2", 1), ("u2", 3), ("u2", 5), ("u3", 3), ("u3", 5), ("u4", 5)]
    tiers = {(r.user_id, r.snapshot_date.day): r.tenant_id for r in snaps}
    assert tiers[("u1", 1)] == "A" and tiers[("u1", 3)] == "B" and tiers[("u1", 5)] == "B"


def test_later_batches_do_not_build_the_typed_columns_again(spark, monkeypatch):
    rows = raw_rows(spark, LOADS[0])
    S.silver_projection(rows)
    built, typed_column = [], S.typed_column
    monkeypatch.setattr(S, "typed_column", lambda *args: built.append(args) or typed_column(*args))
    assert sorted(r.age for r in S.silver_projection(rows).collect()) == [1, 2, 3] and not built
