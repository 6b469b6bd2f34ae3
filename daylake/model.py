"""Plain value objects shared by every operator: day windows, zone maps and lake tables.

Nothing here touches Spark. Operators take these as arguments so that a job's
parameters (its window, its target table) are checked once, up front.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Fixed UTC offsets of the business-day zones. KST is a fixed +09:00: no daylight
# saving and no historical rule, so a day never depends on the zone database.
DEFAULT_ZONES: dict[str, dt.timedelta] = {
    "utc": dt.timedelta(0),
    "kst": dt.timedelta(hours=9),
}

DayLike = "dt.date | str"


def as_date(value) -> dt.date:
    """A `YYYY-MM-DD` string, a date, or a midnight without a zone as a `datetime.date`.

    Anything that isn't a whole day is refused, as cutting it would move a window's bound.
    """
    if value is None:
        raise ValueError("a day is required, got None")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None or value.time() != dt.time():
            raise ValueError(f"not a whole day: {value!r}")
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip())
    raise TypeError(f"not a day: {value!r}")


@dataclass(frozen=True)
class DayWindow:
    """A half-open day window `[start, end)`; no start means a cutoff (all history before end)."""

    start: dt.date | None
    end: dt.date

    @classmethod
    def of(cls, start, end) -> "DayWindow":
        return cls(None if start is None else as_date(start), as_date(end))

    @classmethod
    def cutoff(cls, end) -> "DayWindow":
        return cls(None, as_date(end))

    @classmethod
    def day(cls, day) -> "DayWindow":
        d = as_date(day)
        return cls(d, d + dt.timedelta(days=1))

    @classmethod
    def yesterday(cls, clock: dt.datetime | None = None) -> "DayWindow":
        """The default batch: yesterday up to today, by the UTC calendar."""
        now = clock or dt.datetime.now(dt.timezone.utc)
        if now.tzinfo is not None:
            now = now.astimezone(dt.timezone.utc)
        today = now.date()
        return cls(today - dt.timedelta(days=1), today)

    @property
    def is_empty(self) -> bool:
        return self.start is not None and self.start >= self.end

    def days(self) -> list[dt.date]:
        if self.start is None:
            raise ValueError("a cutoff has no finite list of days")
        n = (self.end - self.start).days
        return [self.start + dt.timedelta(days=i) for i in range(max(n, 0))]

    def __str__(self) -> str:
        return f"[{self.start or '-inf'}, {self.end})"


def zone_offset(zone: str, zones: dict[str, dt.timedelta] | None = None) -> dt.timedelta:
    zones = DEFAULT_ZONES if zones is None else zones
    if zone not in zones:
        raise ValueError(f"unknown zone {zone!r}; known zones: {sorted(zones)}")
    return zones[zone]


def utc_days_for_local_window(window: DayWindow, offset: dt.timedelta) -> DayWindow:
    """UTC days that hold every instant of the local-day window (for partition pruning).

    A local day d covers UTC instants [d 00:00 - offset, d+1 00:00 - offset). East of
    UTC the first UTC day is start-1; west of UTC the last is end (so the bound is end+1).
    """
    def utc_day(day: dt.date, micros_back: int = 0) -> dt.date:
        t = dt.datetime.combine(day, dt.time()) - offset - dt.timedelta(microseconds=micros_back)
        return t.date()

    start = None if window.start is None else utc_day(window.start)
    end = utc_day(window.end, micros_back=1) + dt.timedelta(days=1)
    return DayWindow(start, end)


def split_table_name(name: str) -> tuple[str, str | None]:
    """`'activity_d a'` -> `('activity_d', 'a')`: a job may carry an alias after a space."""
    name = name.strip()
    table, _, alias = name.partition(" ")
    return table, (alias.strip() or None)


@dataclass(frozen=True)
class LakeTable:
    """A table of the layered lake: `<root>/results/<schema>/<layer>/<layer>_<name>/`.

    `partition_by=None` means the default: `bdate` for a daily table (name ends in
    `_d`) and `dt_utc` otherwise; `()` means unpartitioned; any other sequence is used
    as given, in order. `database` names the catalog database, the schema's own by default.
    """

    root: str
    schema: str
    layer: str
    name: str
    partition_by: tuple[str, ...] | None = None
    format: str = "parquet"
    options: tuple[tuple[str, str], ...] = field(default=())
    database: str | None = None

    def __post_init__(self):
        table, _ = split_table_name(self.name)
        object.__setattr__(self, "name", table)
        if self.partition_by is not None:
            object.__setattr__(self, "partition_by", tuple(self.partition_by))
        object.__setattr__(self, "options", tuple(sorted(dict(self.options).items())))
        for part, value in (("schema", self.schema), ("layer", self.layer), ("name", table)):
            if not value or "/" in value:
                raise ValueError(f"bad {part} for a lake table: {value!r}")

    @property
    def is_daily(self) -> bool:
        return self.name.endswith("_d")

    @property
    def partitions(self) -> tuple[str, ...]:
        if self.partition_by is None:
            return ("bdate",) if self.is_daily else ("dt_utc",)
        return self.partition_by

    @property
    def folder(self) -> str:
        return f"{self.layer}_{self.name}"

    @property
    def relative_path(self) -> str:
        return f"results/{self.schema}/{self.layer}/{self.folder}/"

    @property
    def path(self) -> str:
        return self.root.rstrip("/") + "/" + self.relative_path

    @property
    def catalog_name(self) -> str:
        return f"`{self.database or self.schema}`.`{self.folder}`"


@dataclass(frozen=True)
class JobInfo:
    """Who a load is: target schema, layer and table, plus the window it covers."""

    schema_name: str
    data_layer: str
    table_name: str
    window: DayWindow

    @classmethod
    def from_file(cls, job_file: str, schema_name: str, window: DayWindow) -> "JobInfo":
        """`mart_activity_d a.py` -> layer `mart`, table `activity_d` (alias dropped)."""
        base = job_file.rsplit("/", 1)[-1]
        if base.endswith(".py"):
            base = base[:-3]
        layer, sep, rest = base.partition("_")
        if not sep or not rest:
            raise ValueError(f"job file must look like <layer>_<table>.py: {job_file!r}")
        table, _ = split_table_name(rest)
        return cls(schema_name, layer, table, window)
