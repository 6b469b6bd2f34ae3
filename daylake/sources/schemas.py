"""Declared schemas of the source tables the batch loads read.

Reading with a declared schema (instead of inferring it) keeps every run's types fixed,
skips a footer/metadata pass, and makes a drifted source fail loudly.
"""

from pyspark.sql import types as T

APP_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("inserted_at", T.LongType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("device_os", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("payload", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("approved_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("memo", T.StringType()),
])

MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("grade", T.StringType()),
    T.StructField("signup_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
    T.StructField("deleted_at", T.LongType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
])

# The status ledger as older runs wrote it: days and run times as text.
LEDGER_TEXT = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("batch_bdate", T.StringType()),
    T.StructField("batch_ts", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("data_layer", T.StringType()),
])

# The typed status ledger this library writes, in column order.
LEDGER = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("data_layer", T.StringType()),
    T.StructField("batch_bdate", T.DateType()),
    T.StructField("batch_ts", T.TimestampNTZType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
])

SOURCE_SCHEMAS = {
    "app_logs": APP_LOGS,
    "payments": PAYMENTS,
    "members": MEMBERS,
    "load_ledger": LEDGER_TEXT,
}


def stamped(schema: T.StructType) -> T.StructType:
    """A source schema followed by the four stamp columns."""
    return T.StructType(list(schema.fields) + [
        T.StructField("ts_utc", T.TimestampNTZType()),
        T.StructField("dt_utc", T.DateType()),
        T.StructField("ts_kst", T.TimestampNTZType()),
        T.StructField("dt_kst", T.DateType()),
    ])
