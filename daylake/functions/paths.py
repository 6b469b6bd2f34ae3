"""Partition directory names: `col=value` segments as Hive-style writers escape them."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory value that Hive-style writers use for a NULL (or empty) partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def decode_partition_value(raw: Column) -> Column:
    """Decode a partition directory value: `%XX` escapes as UTF-8 bytes, the default name as NULL.

    `url_decode` would also turn `+` into a blank, which partition writers never mean, so a
    literal `+` is protected first. A malformed escape leaves the text as it is.
    """
    protected = F.replace(raw, F.lit("+"), F.lit("%2B"))
    decoded = F.coalesce(F.try_url_decode(protected), raw)
    return F.when(raw == F.lit(DEFAULT_PARTITION_NAME), F.lit(None).cast("string")).otherwise(decoded)


def partition_dir_value(segment: str) -> tuple[str, str | None]:
    """`'action=web%3Akr'` -> `('action', 'web:kr')`; the default name decodes to None."""
    name, _, value = segment.partition("=")
    if value == DEFAULT_PARTITION_NAME:
        return unquote(name), None
    return unquote(name), unquote(value)
