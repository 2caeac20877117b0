"""Sittings across days and numbers of active viewers."""

import datetime as dt
import os

from spindle.operators import viewers
from spindle.plans import engagement
from spindle.sources.tables import SCHEMAS, read_table


def test_sittings_across_midnight(spark):
    at = lambda minutes: dt.datetime(2025, 3, 1, 23, 0) + dt.timedelta(minutes=minutes)
    # made-up views: 30 minutes apart go on, a microsecond more does not
    times = [0, 30, 60, 90, 120 + 1 / 6e7, 150, 151, 181]
    rows = [(1, i % 2, at(m), "s") for i, m in enumerate(times)] * 2 + [(2, 1, at(5), "s"), (2, None, at(6), "s")]
    got = viewers.sessions(spark.createDataFrame(rows, SCHEMAS["chapter_views"])).collect()
    assert {(r.user_id, r.started_at, r.ended_at, r.n_views, r.n_chapters) for r in got} == {
        (1, at(0), at(90), 4, 2), (1, at(times[4]), at(181), 4, 2), (2, at(5), at(5), 1, 1)}


def test_active_viewers_are_near_exact_counts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    seen = {}
    for r in viewers.timed_views(read_table(spark, base, "chapter_views")).collect():
        seen.setdefault(r.viewed_at.date(), set()).add(r.user_id)
    got = engagement.daily_unique_viewers(spark, base).collect()
    assert {r.day for r in got} == set(seen)
    for r in got:
        for n in (1, 7, 28):
            exact = len(set().union(*(seen.get(r.day - dt.timedelta(days=i), ()) for i in range(n))))
            assert abs(r[f"viewers_{n}d"] - exact) <= max(2, 0.05 * exact)
