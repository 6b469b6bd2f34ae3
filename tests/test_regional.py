"""Local days in regions whose clocks change, against Python's time zone database."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from daylake.model import DayWindow
from daylake.plans.regional import REGIONS, regional_rows


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_every_hour_falls_on_its_local_day(spark, session_zone, zone):
    session_zone(zone)
    window = DayWindow.of("2024-03-08", "2024-04-09")
    start = int(dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc).timestamp())
    times = [start + 1800 * i for i in range(38 * 48)]
    members = spark.createDataFrame([(t,) for t in times[::5]] + [(None,)], "signup_at long")
    logs = spark.createDataFrame([(t, i % 7 or None) for i, t in enumerate(times)] + [(None, 1)], "created_at long, member_id long")
    expected = defaultdict(lambda: [0, 0, set()])
    for i, t in enumerate(times):
        for name in REGIONS:
            row = expected[dt.datetime.fromtimestamp(t, ZoneInfo(name)).date(), name]
            row[0] += i % 5 == 0
            row[1] += 1
            row[2] |= {i % 7} - {0}
    found = {(r.bdate, r.timezone_type): r for r in regional_rows(members, logs, window).collect()}
    assert len(found) == 3 * 32
    for key, r in found.items():
        signups, events, active = expected[key]
        assert (r.signups, r.events, r.active_members, 2 * r.hours) == (signups, events, len(active), events)
    assert {r.hours for r in found.values()} == {23, 24, 25}
