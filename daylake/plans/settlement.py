"""Daily settlement per currency, in which closed days never change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import column_type, to_utc_clock, window_condition
from daylake.model import DEFAULT_ZONES, DayWindow, LakeTable
from daylake.plans.raw import SNAPSHOT_END, Lake, run_lake
from daylake.publish import publish
from daylake.sinks.writers import read_table
from daylake.sources.files import read_source

_MONEY = T.DecimalType(22, 2)
SETTLEMENT = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("sales", T.LongType()),
    T.StructField("reversals", T.LongType()),
    T.StructField("sales_amount", _MONEY),
    T.StructField("reversed_amount", _MONEY),
    T.StructField("balance", _MONEY),
])


def settlement_rows(payments: DataFrame, window: DayWindow, settled: DataFrame | None = None) -> DataFrame:
    """Sales by the KST day of their approval, reversals by the KST day of the cancel or refund.

    Only payments that were approved count; currencies are told apart without regard to case, and a missing one is a group of its own. `balance` adds up what
    each currency took less what it gave back. `settled` holds the days settled before the window, whose
    last balances are carried on; both time columns then bound the scan to the window's payments.
    """
    kst = DEFAULT_ZONES["kst"]
    start, end = (day and dt.datetime.combine(day, dt.time()) - kst for day in (window.start, window.end))

    def within(field: str) -> Column:
        return F.coalesce(window_condition(F.col(field), column_type(payments, field), start, end), F.lit(False))

    def day(field: str) -> Column:
        return (to_utc_clock(F.col(field), column_type(payments, field)) + F.lit(kst)).cast("date")

    approved = F.col("approved_at").isNotNull()
    reversed_ = approved & F.col("status").isin("cancelled", "refunded")
    moves = F.array(F.struct((within("approved_at")).alias("due"), day("approved_at").alias("bdate"), F.lit(False).alias("back")),
                    F.struct((reversed_ & within("updated_at")).alias("due"), day("updated_at").alias("bdate"), F.lit(True).alias("back")))
    moved = payments.where(approved & (within("approved_at") | within("updated_at"))) \
        .select(F.upper("currency").alias("currency"), "amount", F.inline(moves)).where("due")
    amount = lambda back: F.coalesce(F.sum(F.when(F.col("back") == back, F.col("amount"))), F.lit(0)).cast(_MONEY)
    days = moved.groupBy("bdate", "currency").agg(
        F.count_if(~F.col("back")).alias("sales"), F.count_if("back").alias("reversals"),
        amount(False).alias("sales_amount"), amount(True).alias("reversed_amount"))
    change = days.withColumn("change", F.col("sales_amount") - F.col("reversed_amount"))
    if settled is not None:
        before = settled.where(F.col("bdate") < F.lit(window.start)).groupBy("currency").agg(
            F.max("bdate").alias("bdate"), F.max_by("balance", "bdate").alias("change"))
        change = change.unionByName(before, allowMissingColumns=True)
    so_far = F.sum("change").over(Window.partitionBy("currency").orderBy("bdate"))
    return change.withColumn("balance", so_far.cast(_MONEY)).where("sales IS NOT NULL").select(*SETTLEMENT.fieldNames())


def publish_settlement(spark: SparkSession, lake: Lake, payments: DataFrame, window: DayWindow,
                       clock: dt.datetime | None = None) -> LakeTable:
    """Publish the settlement of the window's days; with a start, it carries on the balances published before."""
    table = lake.table("pay", "mart", "settlement_d")
    settled = None if window.start is None else read_table(spark, table, SETTLEMENT)
    publish(spark, settlement_rows(payments, window, settled), table, window, lake.ledger, clock=clock, schema=SETTLEMENT)
    return table


def mart_settlement_d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The settlement of every day up to the snapshot end, published and read back."""
    table = publish_settlement(spark, run_lake(spark, "mart_settlement_d"), read_source(spark, sf_dir, "payments"),
                               DayWindow.cutoff(SNAPSHOT_END))
    return read_table(spark, table, SETTLEMENT)
