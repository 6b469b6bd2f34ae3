"""daylake: daily batch loads into a day-partitioned lake, on Spark's DataFrame API.

Extract date windows and snapshots from relational databases or files, stamp rows with
their UTC and business-zone times and days, cut and combine tables by those days, and
publish them with writes that are safe to rerun, backed by a status ledger, catalog
registration and freshness checks.
"""

from daylake.model import DEFAULT_ZONES, DayWindow, JobInfo, LakeTable

__all__ = ["DEFAULT_ZONES", "DayWindow", "JobInfo", "LakeTable"]
