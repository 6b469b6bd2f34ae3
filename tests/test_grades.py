"""The history of grades is the same however its nights are added."""

import datetime as dt

import pytest

from daylake.model import DayWindow
from daylake.plans.grades import activity_by_grade_held, add_snapshots, grade_history
from daylake.plans.raw import run_lake

NIGHTS = DayWindow.of("2024-03-01", "2024-03-06")
# Made-up members, a letter a night: `-` is a night without them, `?` one with an unknown grade.
GRADES = {1: "aaaaa", 2: "aabba", 3: "--a-a", 4: "a??bb", 5: "aaa--", 6: "-b---"}


def _day(number: int) -> dt.date:
    return NIGHTS.start + dt.timedelta(days=number)


def _snapshots(spark, grades=GRADES):
    rows = [(_day(night), member, None if grade == "?" else grade, "x") for member, held in grades.items()
            for night, grade in enumerate(held) if grade != "-"]
    return spark.createDataFrame(rows + [rows[0], (_day(1), None, "a", "x")], "snapshot_day date, member_id long, grade string, until string")


def _spans(grades=GRADES) -> set:
    """The spans worked out night by night in plain Python."""
    found = set()
    for member, held in grades.items():
        start = 0
        for night in range(1, len(held) + 1):
            if night == len(held) or held[night] != held[start]:
                if held[start] != "-":
                    found.add((member, None if held[start] == "?" else held[start], _day(start), _day(night) if night < len(held) else None))
                start = night
    return found


def _history(spark, lake) -> list:
    return sorted(map(tuple, grade_history(spark, lake).collect()), key=repr)


def test_nights_one_by_one_together_and_again(spark):
    snapshots, expected = _snapshots(spark), sorted(_spans(), key=repr)
    nightly, together = run_lake(spark, "test"), run_lake(spark, "test")
    for night in NIGHTS.days():
        add_snapshots(spark, nightly, snapshots, DayWindow.day(night))
    add_snapshots(spark, together, snapshots, NIGHTS)
    assert _history(spark, nightly) == _history(spark, together) == expected
    assert [tuple(r) for r in nightly.ledger.read(spark).select("start_date", "status").orderBy("start_date").collect()] == \
        [tuple(r) for r in together.ledger.read(spark).select("start_date", "status").orderBy("start_date").collect()] == [(d, 1) for d in NIGHTS.days()]

    add_snapshots(spark, nightly, snapshots, DayWindow.day(_day(4)))
    assert _history(spark, nightly) == expected
    corrected = GRADES | {1: "aaaac", 4: "a??b-", 5: "aaaaa"}
    add_snapshots(spark, nightly, _snapshots(spark, corrected), DayWindow(_day(3), NIGHTS.end))
    assert _history(spark, nightly) == sorted(_spans(corrected), key=repr)


def test_refused_nights_leave_the_history_as_it_was(spark):
    snapshots, lake = _snapshots(spark), run_lake(spark, "test")
    add_snapshots(spark, lake, snapshots, NIGHTS)
    before = _history(spark, lake)
    with pytest.raises(ValueError, match="no snapshot of 2024-03-06"):
        add_snapshots(spark, lake, snapshots, DayWindow.day("2024-03-06"))
    with pytest.raises(ValueError, match="add all from 2024-03-02"):
        add_snapshots(spark, lake, snapshots, DayWindow.day("2024-03-02"))
    assert _history(spark, lake) == before
    assert lake.ledger.read(spark).where("status = 0").count() == 2


def test_activity_counts_under_the_grade_of_its_day(spark):
    lake = run_lake(spark, "test")
    add_snapshots(spark, lake, _snapshots(spark), NIGHTS)
    second = lambda day: int(dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc).timestamp())
    times = [(2, second(1)), (2, second(3) - 1), (2, second(3)), (2, second(3)), (2, second(20)), (2, 0), (2, None), (None, second(2)), (9, second(2))]
    found = activity_by_grade_held(grade_history(spark, lake), spark.createDataFrame(times, "member_id long, created_at long"))
    assert [(r.grade, r.events) for r in found.where("member_id = 2").orderBy("valid_from").collect()] == [("a", 2), ("b", 2), ("a", 1)]
    assert found.count() == len(_spans()) and found.where("member_id <> 2 AND events > 0").count() == 0
