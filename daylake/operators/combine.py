"""Stacking frames by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame | None) -> DataFrame | None:
    """UNION ALL of the frames by column name, in the first frame's column order.

    `None` inputs are skipped (a step that produced nothing); no frames at all gives
    `None`; a single frame is returned as it is. Any other non-frame is a `TypeError`,
    and a frame lacking a column of the first is an `AnalysisException` from Spark.
    Catalyst flattens the chain into one `Union`.
    """
    def stacked(above: DataFrame | None, df: DataFrame | None) -> DataFrame | None:
        if df is not None and not isinstance(df, DataFrame):
            raise TypeError(f"union_by_name takes DataFrames or None, got {type(df).__name__}")
        return above if df is None else df if above is None else above.unionByName(df)

    return reduce(stacked, dfs, None)
