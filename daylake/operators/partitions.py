"""Which partitions a write of a frame touches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def partition_values(df: DataFrame, partition_cols) -> DataFrame:
    """Distinct combinations of the partition columns, as tuples (not per column).

    Values are kept exactly as stored: text differing only in case or blanks stays
    distinct, and NULL is a value of its own. The aggregate is partial on each task,
    so only distinct combinations are shuffled.
    """
    cols = list(partition_cols)
    if not cols:
        raise ValueError("no partition columns given")
    return df.select(*cols).distinct()
