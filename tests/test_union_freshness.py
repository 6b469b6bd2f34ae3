"""Union by name and freshness checks."""

import datetime as dt

import pytest

from daylake.operators.combine import union_by_name
from daylake.operators.freshness import compare_maxima, freshness_frame, require_loaded_through


@pytest.fixture()
def frames(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "i int, v string")
    b = spark.createDataFrame([("z", 3)], "v string, i bigint")
    return a, b


def test_union_cases(spark, frames):
    a, b = frames
    out = union_by_name(a, None, b)
    assert out.columns == ["i", "v"] and dict(out.dtypes)["i"] == "bigint"
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "y"), (3, "z")]
    assert union_by_name(a, a).count() == 4
    assert union_by_name(a) is a
    assert union_by_name() is None and union_by_name(None, None) is None
    with pytest.raises(TypeError):
        union_by_name(a, "text")
    with pytest.raises(TypeError):
        union_by_name([a, b])


def test_freshness_cases(spark):
    day = spark.createDataFrame([(dt.date(2024, 1, 12),), (dt.date(2024, 1, 10),)], "d date")
    older = spark.createDataFrame([(dt.date(2024, 1, 11),)], "d date")
    empty = spark.createDataFrame([], "d date")
    text = spark.createDataFrame([("2024-01-12",)], "d string")
    assert compare_maxima(spark, day, day, "d", "d") is True
    assert compare_maxima(spark, day, older, "d", "d") is False
    assert compare_maxima(spark, empty, day, "d", "d") is False
    assert compare_maxima(spark, empty, empty, "d", "d") is True
    assert compare_maxima(spark, day, text, "d", "d") is True
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 12, 0, 0, 0, 1),)], "d timestamp_ntz")
    ts0 = spark.createDataFrame([(dt.datetime(2024, 1, 12),)], "d timestamp_ntz")
    assert compare_maxima(spark, ts, ts0, "d", "d") is False
    row = freshness_frame(spark, day, older, "d", "d").first()
    assert (row["left_max"], row["right_max"], row["fresh"]) == (dt.date(2024, 1, 12), dt.date(2024, 1, 11), False)


def test_freshness_by_table_name(spark):
    spark.createDataFrame([(dt.date(2024, 1, 12),)], "d date").createOrReplaceTempView("fresh_left")
    spark.createDataFrame([(dt.date(2024, 1, 12),)], "d date").createOrReplaceTempView("fresh_right")
    assert compare_maxima(spark, "fresh_left", "fresh_right", "d", "d") is True


def test_require_loaded_through(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 3),)], "dt_utc date")
    require_loaded_through(spark, df, "dt_utc", "2024-03-03")
    with pytest.raises(RuntimeError):
        require_loaded_through(spark, df, "dt_utc", "2024-03-04")
    with pytest.raises(RuntimeError):
        require_loaded_through(spark, df.where("false"), "dt_utc", "2024-03-01")


def test_a_name_and_a_frame_give_the_same_answer(spark, tmp_path):
    from daylake.catalog import register_table
    from daylake.model import LakeTable
    from daylake.sinks.writers import read_table, replace_days

    t = LakeTable(str(tmp_path), "freshcat", "dl", "days")
    df = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 3))], "id int, dt_utc date")
    replace_days(spark, df, t)
    name = register_table(spark, t, df.schema)
    for file in (tmp_path / "results/freshcat/dl/dl_days/dt_utc=2024-03-03").iterdir():
        file.unlink()  # the catalog still lists the day
    spark.catalog.refreshTable(name)
    row = freshness_frame(spark, name, read_table(spark, t), "dt_utc", "dt_utc").first()
    assert row["left_max"] == row["right_max"] == dt.date(2024, 3, 1)
