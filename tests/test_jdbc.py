"""JDBC read planning: URLs, quoting, per-day predicates and encodings (no database needed)."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daylake.model import DayWindow
from daylake.sources.jdbc import MYSQL, POSTGRESQL, DBConfig, JdbcSource, jdbc_dataframe_options, read_arguments

# Made-up connection details for the test.
CONFIG = DBConfig("db.internal", 5432, "shop", "reader", "not-a-real-password")


def test_profiles_build_urls_and_drivers(spark):
    pg = JdbcSource(spark, POSTGRESQL, CONFIG)
    my = JdbcSource(spark, "mysql", DBConfig("db", 3306, "shop", "u", "p"))
    assert pg.url == "jdbc:postgresql://db.internal:5432/shop"
    assert my.url == "jdbc:mysql://db:3306/shop"
    assert pg.options["driver"] == "org.postgresql.Driver" and my.options["driver"] == "com.mysql.cj.jdbc.Driver"
    assert "not-a-real-password" not in repr(CONFIG)


def test_windowed_extract_is_split_per_day(spark):
    my = JdbcSource(spark, MYSQL, CONFIG)
    read = my.plan_extract("app_logs", "created_at", DayWindow.of("2024-03-01", "2024-03-04"))
    assert read.tasks == 3
    assert read.predicates[0] == "__event_time >= 1709251200 AND __event_time < 1709337600"
    assert read.dbtable == "(SELECT *, `created_at` AS __event_time FROM app_logs) q"


def test_timestamp_encoding_and_extra_predicate_is_parenthesised(spark):
    pg = JdbcSource(spark, POSTGRESQL, CONFIG)
    read = pg.plan_extract("payments", "created_at", DayWindow.of("2024-03-01", "2024-03-02"),
                           columns=["payment_id", "amount"], predicate="status = 'paid' OR status = 'refunded'")
    assert read.predicates == ("__event_time >= TIMESTAMP '2024-03-01 00:00:00' AND "
                               "__event_time < TIMESTAMP '2024-03-02 00:00:00'",)
    assert "WHERE (status = 'paid' OR status = 'refunded')" in read.dbtable
    assert '"payment_id" AS "payment_id"' in read.dbtable
    epoch = pg.plan_extract("payments", "created_at", DayWindow.of("2024-03-01", "2024-03-02"), encoding="epoch")
    assert "1709251200" in epoch.predicates[0]


def test_snapshot_joined_relation_and_key_range_scan(spark):
    my = JdbcSource(spark, MYSQL, CONFIG)
    snap = my.plan_extract("members", "signup_at", DayWindow.cutoff("2024-03-16"))
    assert snap.predicates == ("__event_time < 1710547200",)
    joined = my.plan_extract("payments p JOIN members m ON p.member_id = m.member_id", "p.created_at",
                             DayWindow.of("2024-03-01", "2024-03-02"), columns=["p.payment_id", "m.grade"])
    assert joined.dbtable.startswith("(SELECT `p`.`payment_id` AS `payment_id`, `m`.`grade` AS `grade`, "
                                     "`p`.`created_at` AS __event_time FROM payments p JOIN members m")
    scan = my.plan_scan("members", options={"partitionColumn": "member_id", "lowerBound": "1",
                                            "upperBound": "100000", "numPartitions": "8"})
    assert scan.dbtable == "`members`" and scan.tasks == 8
    assert jdbc_dataframe_options(scan)["password"] == "***"


def test_identifiers_are_checked(spark):
    my = JdbcSource(spark, MYSQL, CONFIG)
    with pytest.raises(ValueError):
        my.plan_extract("app_logs", "created_at; DROP TABLE x", DayWindow.of("2024-03-01", "2024-03-02"))
    assert my.plan_extract("t", "c", DayWindow.of("2024-03-02", "2024-03-01")).predicates == ("1 = 0",)


def test_days_cut_into_equal_slices(spark):
    my = JdbcSource(spark, MYSQL, CONFIG)
    read = my.plan_extract("app_logs", "created_at", DayWindow.of("2024-03-01", "2024-03-03"), slices_per_day=4)
    assert read.tasks == 8
    bounds = [tuple(int(x.split()[-1]) for x in p.split(" AND ")) for p in read.predicates]
    assert bounds[0] == (1709251200, 1709251200 + 21600)
    assert all(hi == next_lo for (_, hi), (next_lo, _) in zip(bounds, bounds[1:]))
    assert bounds[-1][1] == 1709251200 + 2 * 86400
    pg = JdbcSource(spark, POSTGRESQL, CONFIG)
    odd = pg.plan_extract("payments", "created_at", DayWindow.of("2024-03-01", "2024-03-02"), slices_per_day=7)
    assert len(odd.predicates) == 7
    assert odd.predicates[1] == ("__event_time >= TIMESTAMP '2024-03-01 03:25:42' AND "
                                 "__event_time < TIMESTAMP '2024-03-01 06:51:25'")
    assert odd.predicates[-1].endswith("TIMESTAMP '2024-03-02 00:00:00'")
    with pytest.raises(ValueError):
        pg.plan_extract("payments", "created_at", DayWindow.of("2024-03-01", "2024-03-02"), slices_per_day=0)


def test_snapshot_is_split_by_key_when_asked(spark):
    my = JdbcSource(spark, MYSQL, CONFIG)
    keyed = {"partitionColumn": "member_id", "lowerBound": "1", "upperBound": "100000", "numPartitions": "8"}
    snap = my.plan_extract("members", "signup_at", DayWindow.cutoff("2024-03-16"), options=keyed)
    assert snap.tasks == 8
    dbtable, predicates = read_arguments(snap)
    assert predicates == ()
    assert dbtable == ("(SELECT * FROM (SELECT *, `signup_at` AS __event_time FROM members) q "
                       "WHERE __event_time < 1710547200) s")
    daily = my.plan_extract("app_logs", "created_at", DayWindow.of("2024-03-01", "2024-03-03"))
    assert read_arguments(daily) == (daily.dbtable, daily.predicates)


@settings(max_examples=60, deadline=None)
@given(slices=st.integers(1, 1000), days=st.integers(1, 5), first=st.dates(dt.date(1990, 1, 1), dt.date(2040, 1, 1)))
def test_slices_cover_the_window_once(spark, slices, days, first):
    my = JdbcSource(spark, MYSQL, CONFIG)
    window = DayWindow(first, first + dt.timedelta(days=days))
    read = my.plan_extract("app_logs", "created_at", window, slices_per_day=slices)
    bounds = [tuple(int(x.split()[-1]) for x in p.split(" AND ")) for p in read.predicates]
    assert len(bounds) == slices * days
    assert all(lo < hi for lo, hi in bounds)
    assert all(hi == next_lo for (_, hi), (next_lo, _) in zip(bounds, bounds[1:]))
    midnight = dt.datetime.combine(first, dt.time(), dt.timezone.utc)
    assert bounds[0][0] == int(midnight.timestamp())
    assert bounds[-1][1] == int(midnight.timestamp()) + 86_400 * days
