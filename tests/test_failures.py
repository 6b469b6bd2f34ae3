"""What a failed or conflicting job leaves behind: the data, the ledger and other jobs' tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daylake.model import DayWindow, JobInfo, LakeTable, as_date
from daylake.operators.quality import invalid_payloads
from daylake.plans.lakeops import catalog_table_scan, checked_reconcile
from daylake.plans.marts import publish_activity
from daylake.plans.raw import APP_LOGS_STAMPED, load_app_logs, run_lake
from daylake.publish import publish
from daylake.sinks.writers import read_table, replace_table, write_table
from daylake.sources import JdbcSource
from daylake.sources.files import read_source
from daylake.streaming.jobs import read_latest_state

WINDOW = DayWindow.of("2024-03-01", "2024-03-03")


@pytest.mark.parametrize("value", ["2024-03-03junk", "2024-03-03 12:00:00", dt.datetime(2024, 3, 3, 12),
                                   dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)])
def test_only_whole_days_bound_a_window(value):
    with pytest.raises(ValueError):
        as_date(value)


def test_a_whole_day_is_taken_as_it_is():
    assert as_date(" 2024-03-03 ") == as_date(dt.datetime(2024, 3, 3)) == dt.date(2024, 3, 3)


def frame(spark, *rows, schema="id long, dt_utc date"):
    return spark.createDataFrame([(*r[:-1], dt.date.fromisoformat(r[-1])) for r in rows], schema)


def test_registration_never_drops_or_moves_a_table(spark):
    lake = run_lake(spark, "managed")
    table = lake.table("shop", "dl", "logs")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.database}")
    spark.range(3).write.saveAsTable(table.catalog_name)
    with pytest.raises(ValueError, match="already registered"):
        publish(spark, frame(spark, (1, "2024-03-01")), table, WINDOW, lake.ledger)
    assert spark.table(table.catalog_name).count() == 3
    assert [r.status for r in lake.ledger.read(spark).collect()] == [0]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, table)  # nothing was written
    spark.sql(f"DROP TABLE {table.catalog_name}")


def test_jobs_on_the_same_table_keep_their_own_results(spark, sf001):
    first = catalog_table_scan(spark, sf001)
    count = first.count()
    load_app_logs(spark, read_source(spark, sf001, "app_logs"), run_lake(spark, "other"), DayWindow.of("2024-03-01", "2024-03-02"))
    assert first.count() == count > 0


def test_an_added_column_is_visible_by_name(spark):
    lake = run_lake(spark, "added")
    table = lake.table("shop", "dl", "logs")
    publish(spark, frame(spark, (1, "2024-03-01")), table, WINDOW, lake.ledger)
    publish(spark, frame(spark, (2, "new", "2024-03-02"), schema="id long, note string, dt_utc date"), table, WINDOW, lake.ledger)
    assert sorted((r.id, r.note) for r in spark.table(table.catalog_name).collect()) == [(1, None), (2, "new")]


def test_a_missing_upstream_day_fails_in_the_ledger(spark, sf001):
    lake = run_lake(spark, "upstream")
    logs = read_table(spark, load_app_logs(spark, read_source(spark, sf001, "app_logs"), lake, WINDOW), APP_LOGS_STAMPED)
    with pytest.raises(RuntimeError, match="not loaded through"):
        publish_activity(spark, lake, logs, DayWindow.of("2024-03-01", "2024-03-09"))
    assert [r.status for r in lake.ledger.read(spark).where("data_layer = 'mart'").collect()] == [0]


def test_a_load_that_does_not_reconcile_fails_in_the_ledger(spark, sf001):
    lake, source = run_lake(spark, "reconcile"), read_source(spark, sf001, "app_logs")
    fewer = source.where("log_id % 2 = 0")
    with pytest.raises(Exception, match="landed rows differ"):
        load_app_logs(spark, fewer, lake, WINDOW, verify=lambda rows: checked_reconcile(
            spark, source, "created_at", rows, WINDOW))
    assert [r.status for r in lake.ledger.read(spark).collect()] == [0]


def test_the_first_error_is_raised_when_the_ledger_fails_too(spark):
    class Broken:
        def record(self, *_):
            raise OSError("ledger is away")

    bad = frame(spark, (1, "2024-03-01")).withColumn("id", F.raise_error(F.lit("first failure")).cast("long"))
    with pytest.raises(Exception, match="first failure") as caught:
        publish(spark, bad, run_lake(spark, "broken").table("shop", "dl", "x"), WINDOW, Broken())
    assert "ledger is away" in caught.value.__notes__[0]


def test_a_failed_whole_write_leaves_nothing_behind(spark, tmp_path):
    table = LakeTable(str(tmp_path), "shop", "dl", "whole", partition_by=())
    replace_table(spark, spark.range(3), table)
    with pytest.raises(Exception, match="broken"):
        replace_table(spark, spark.range(3).select(F.raise_error(F.lit("broken")).alias("id")), table)
    assert read_table(spark, table).count() == 3
    assert [p.name for p in (tmp_path / "results/shop/dl").iterdir()] == ["dl_whole"]


def test_guarded_modes(spark, lake_root):
    table = LakeTable(lake_root, "shop", "dl", "guarded")
    write_table(spark, frame(spark, (1, "2024-03-01")), table, "error")
    write_table(spark, frame(spark, (2, "2024-03-02")), table, "ignore")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark, frame(spark, (3, "2024-03-03")), table, "error")
    assert [r.id for r in read_table(spark, table).collect()] == [1]


def test_a_new_checkpoint_does_not_bring_back_old_state(spark, lake_root):
    row = "'shop' schema_name, 'dl' data_layer, 'logs' table_name, date'2024-03-01' start_date, date'2024-03-02' end_date"
    for batch, attempts, status in ((5, 3, 1), (0, 4, 0)):
        spark.sql(f"SELECT {row}, timestamp_ntz'2024-03-0{attempts} 00:00:00' last_batch_ts, {status} status, {attempts}L attempts, "
                  f"{batch}L batch_id").write.mode("append").partitionBy("batch_id").parquet(f"{lake_root}latest")
    assert [(r.attempts, r.status) for r in read_latest_state(spark, f"{lake_root}latest").collect()] == [(4, 0)]


def test_select_lists_and_instants_in_database_queries(spark):
    source = JdbcSource(spark, "postgresql", url="jdbc:postgresql://db/shop")
    assert "SELECT COALESCE(a, b, 0) AS c FROM t" in source.relation("t", "COALESCE(a, b, 0) AS c")
    assert "TIMESTAMP WITH TIME ZONE '2024-03-01 00:00:00+00:00'" in source.window_predicates(WINDOW, "timestamptz")[0]


def test_only_whole_json_values_are_valid_payloads(spark):
    # Made-up payloads, some deliberately broken.
    texts = ['{"a":1}', '{"a":1} junk', '{"a":1}}', '{"a":1,"a":2}', '{"a"', None]
    logs = spark.createDataFrame([(i, 1, "view", 1709280000, t) for i, t in enumerate(texts)],
                                 "log_id long, member_id long, action string, created_at long, payload string")
    assert sorted(r.log_id for r in invalid_payloads(logs, WINDOW).collect()) == [1, 2, 4]


def test_a_snapshot_whose_latest_load_failed_is_not_loaded(spark):
    lake = run_lake(spark, "snapshot")
    job = JobInfo("shop", "dl", "members", DayWindow.cutoff("2024-03-16"))
    for day, status, last in ((1, 1, dt.date(2024, 3, 15)), (2, 0, None), (3, 1, dt.date(2024, 3, 15)), (3, 0, None)):
        lake.ledger.record(spark, job, status, dt.datetime(2024, 3, day))
        assert lake.ledger.loaded_through(spark, "shop", "members") == last
