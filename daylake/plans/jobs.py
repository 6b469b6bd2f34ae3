"""Job descriptions: who a job is, derived from its file name and description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def job_info(job_specs: DataFrame) -> DataFrame:
    """Layer, table, alias, lake path and effective partition columns of each job.

    The layer is the file name before its first `_`; the rest without `.py` is the name,
    whose first word is the table and the remainder an alias. Partition columns: NULL
    means the default (`bdate` for a daily `_d` table, `dt_utc` otherwise); an empty list
    means unpartitioned; any other list is kept as given.
    """
    layer = F.substring_index("job_file", "_", 1)
    rest = F.regexp_replace(F.expr("substr(job_file, instr(job_file, '_') + 1)"), r"\.py$", "")
    table = F.substring_index(rest, " ", 1)
    info = job_specs.select("job_file", "schema_name", "partition_cols",
                            layer.alias("data_layer"), rest.alias("rest"))
    info = info.withColumn("table_name", table)
    is_daily = F.col("table_name").endswith("_d")
    default_parts = F.when(is_daily, F.array(F.lit("bdate"))).otherwise(F.array(F.lit("dt_utc")))
    return info.select(
        "job_file",
        "data_layer",
        "table_name",
        F.when(F.instr("rest", " ") > 0, F.expr("substr(rest, instr(rest, ' ') + 1)"))
        .alias("table_alias"),
        F.concat(F.lit("results/"), F.col("schema_name"), F.lit("/"), F.col("data_layer"), F.lit("/"),
                 F.col("data_layer"), F.lit("_"), F.col("table_name"), F.lit("/")).alias("lake_path"),
        F.coalesce(F.col("partition_cols"), default_parts).alias("partition_cols"),
        is_daily.alias("is_daily"),
    )
