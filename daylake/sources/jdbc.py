"""Relational sources over JDBC: connector profiles, scans and parallel windowed extracts.

Every read goes through the `dbtable` option (never `query`), so any read can be split
across tasks. A windowed extract is split into one task per UTC day (or per equal slice of
a day, for days too large for one task) with predicates on the raw time column; a snapshot
or a whole-table scan can be split by a numeric key through the standard
`partitionColumn`/`lowerBound`/`upperBound`/`numPartitions` options.
The stamps are computed in Spark after the rows arrive, with the same expressions as
for files, so they do not depend on the database's or the JVM's time zone.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from daylake.functions.time import epoch_seconds_of
from daylake.model import DayWindow
from daylake.operators.days import stamp

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_$]*(\.[A-Za-z_][A-Za-z0-9_$]*)*$")
EVENT_TIME = "__event_time"


@dataclass(frozen=True)
class DBConfig:
    """Where a source database is and who reads it. Credentials come from the caller."""

    host: str
    port: int
    dbname: str
    user: str
    password: str = field(repr=False)


@dataclass(frozen=True)
class ConnectorProfile:
    """What differs between vendors: URL prefix, driver class, quoting and time encoding."""

    name: str
    url_prefix: str
    driver: str
    quote: str
    time_encoding: str  # "timestamp" or "epoch"

    def url(self, config: DBConfig) -> str:
        return f"{self.url_prefix}://{config.host}:{config.port}/{config.dbname}"


# Connector profiles of the two supported vendors (URL prefix, driver class, identifier
# quote, how event times are stored).
POSTGRESQL = ConnectorProfile("postgresql", "jdbc:postgresql", "org.postgresql.Driver", '"', "timestamp")
MYSQL = ConnectorProfile("mysql", "jdbc:mysql", "com.mysql.cj.jdbc.Driver", "`", "epoch")
PROFILES = {p.name: p for p in (POSTGRESQL, MYSQL)}


@dataclass(frozen=True)
class JdbcRead:
    """A fully planned JDBC read: the relation text, per-task predicates and options."""

    url: str
    dbtable: str
    predicates: tuple[str, ...] = ()
    options: tuple[tuple[str, str], ...] = ()

    @property
    def tasks(self) -> int:
        return max(len(self.predicates), int(dict(self.options).get("numPartitions", 1)))


class JdbcSource:
    """Reads tables of one database through a connector profile.

    `relation` and `predicate` arguments are trusted SQL in the source's dialect (a
    joined relation with aliases, an extra filter); identifiers passed as column names
    and time fields are checked and quoted.
    """

    def __init__(
        self,
        spark: SparkSession,
        profile: ConnectorProfile | str,
        config: DBConfig | None = None,
        url: str | None = None,
        options: dict | None = None,
    ):
        self.spark = spark
        self.profile = PROFILES[profile] if isinstance(profile, str) else profile
        if url is None and config is None:
            raise ValueError("give a DBConfig or a JDBC URL")
        self.url = url or self.profile.url(config)
        base = {"driver": self.profile.driver, "preferTimestampNTZ": "true"}
        if config is not None:
            base.update({"user": config.user, "password": config.password})
        base.update(options or {})
        self.options = base

    # -- SQL text -----------------------------------------------------------------

    def quote(self, ident: str) -> str:
        if not _IDENT.match(ident):
            raise ValueError(f"not a plain identifier: {ident!r}")
        q = self.profile.quote
        return ".".join(f"{q}{part}{q}" for part in ident.split("."))

    def _select_list(self, columns) -> str:
        if not columns or columns == "*":
            return "*"
        if isinstance(columns, str):
            return columns  # a select list in SQL, whose commas may belong to function calls
        return ", ".join(self._column(c) for c in columns)

    def _column(self, expr: str) -> str:
        if _IDENT.match(expr):
            return f"{self.quote(expr)} AS {self.quote(expr.split('.')[-1])}"
        return expr  # an expression with its own alias, trusted

    def relation(self, table: str, columns=None, predicate: str | None = None,
                 time_field: str | None = None) -> str:
        """`(SELECT ... FROM <table> [WHERE (<predicate>)]) q`, or the bare table.

        A time field is carried as a hidden column so that per-task predicates can
        reference it whatever the select list.
        """
        select = self._select_list(columns)
        if time_field:
            select += f", {self.quote(time_field)} AS {EVENT_TIME}"
        if select == "*" and predicate is None and _IDENT.match(table):
            return self.quote(table)
        where = f" WHERE ({predicate})" if predicate else ""
        return f"(SELECT {select} FROM {table}{where}) q"

    def _time_literal(self, day: dt.date, encoding: str, second: int = 0) -> str:
        """The instant `second` seconds after midnight UTC of `day`, in the column's encoding."""
        if encoding == "epoch":
            return str(epoch_seconds_of(day) + second)
        clock = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=second)
        if encoding == "timestamp":
            return f"TIMESTAMP '{clock.isoformat(sep=' ')}'"
        if encoding == "timestamptz":  # an instant, whatever the database session's zone
            return f"TIMESTAMP WITH TIME ZONE '{clock.isoformat(sep=' ')}+00:00'"
        raise ValueError(f"unknown time encoding {encoding!r}")

    def window_predicates(self, window: DayWindow, encoding: str, split_days: bool = True,
                          slices_per_day: int = 1, first_day: dt.date | None = None) -> list[str]:
        """One predicate per UTC day of the window on the raw time column (or one for all).

        `slices_per_day` cuts each day into that many equal, contiguous time ranges, so a day
        holding a large share of the rows is read by several tasks. A snapshot is one range, or
        is split like a window from `first_day` on, with one more range for all that is earlier.
        """
        col = EVENT_TIME
        if window.start is None and first_day is not None and first_day < window.end:
            return [f"{col} < {self._time_literal(first_day, encoding)}"] + self.window_predicates(
                DayWindow(first_day, window.end), encoding, split_days, slices_per_day)
        if window.start is None:
            return [f"{col} < {self._time_literal(window.end, encoding)}"]
        if window.is_empty:
            return ["1 = 0"]
        if not split_days:
            return [f"{col} >= {self._time_literal(window.start, encoding)} "
                    f"AND {col} < {self._time_literal(window.end, encoding)}"]
        if slices_per_day < 1:
            raise ValueError("slices_per_day must be at least 1")
        day_seconds = 86_400
        cuts = [day_seconds * k // slices_per_day for k in range(slices_per_day)]
        predicates = []
        for day in window.days():
            for lo, hi in zip(cuts, cuts[1:] + [day_seconds]):
                predicates.append(f"{col} >= {self._time_literal(day, encoding, lo)} "
                                  f"AND {col} < {self._time_literal(day, encoding, hi)}")
        return predicates

    # -- planning -----------------------------------------------------------------

    def plan_scan(self, table: str, columns=None, predicate: str | None = None,
                  options: dict | None = None) -> JdbcRead:
        opts = dict(self.options)
        opts.update(options or {})
        return JdbcRead(self.url, self.relation(table, columns, predicate), (), tuple(sorted(opts.items())))

    def plan_extract(
        self,
        table: str,
        time_field: str,
        window: DayWindow,
        columns=None,
        predicate: str | None = None,
        encoding: str | None = None,
        split_days: bool = True,
        options: dict | None = None,
        slices_per_day: int = 1,
        first_day: dt.date | None = None,
    ) -> JdbcRead:
        encoding = encoding or self.profile.time_encoding
        opts = dict(self.options)
        opts.update(options or {})
        preds = self.window_predicates(window, encoding, split_days, slices_per_day, first_day)
        rel = self.relation(table, columns, predicate, time_field=time_field)
        return JdbcRead(self.url, rel, tuple(preds), tuple(sorted(opts.items())))

    # -- reading ------------------------------------------------------------------

    def load(self, read: JdbcRead) -> DataFrame:
        """Run a planned read: one task per predicate, or key-range tasks from the options.

        A single predicate (a snapshot, or an unsplit window) with `partitionColumn` options
        is folded into the relation, so the key range splits it instead of one task.
        """
        props = dict(read.options)
        dbtable, predicates = read_arguments(read)
        if predicates:
            return self.spark.read.jdbc(read.url, dbtable, predicates=list(predicates), properties=props)
        return self.spark.read.format("jdbc").options(**props).option("url", read.url) \
            .option("dbtable", dbtable).load()

    def scan(self, table: str, columns=None, predicate: str | None = None,
             options: dict | None = None) -> DataFrame:
        """Whole table, a projection or a filtered relation; parallel when key-range options are given."""
        return self.load(self.plan_scan(table, columns, predicate, options))

    def extract(
        self,
        table: str,
        time_field: str,
        window: DayWindow,
        columns=None,
        predicate: str | None = None,
        encoding: str | None = None,
        split_days: bool = True,
        options: dict | None = None,
        slices_per_day: int = 1,
        first_day: dt.date | None = None,
    ) -> DataFrame:
        """Window (or snapshot, when the window has no start) extract, stamped in UTC and KST.

        Each UTC day of the window is read by its own task (or `slices_per_day` tasks). A
        snapshot is split the same way from `first_day` on, or by key when `partitionColumn` options
        are given; with neither, one task reads it all. The encoding defaults to the vendor's (epoch seconds for MySQL, timestamps for PostgreSQL) and can be given
        independently of the vendor.
        """
        read = self.plan_extract(table, time_field, window, columns, predicate, encoding,
                                 split_days, options, slices_per_day, first_day)
        df = self.load(read)
        stamped = stamp(df, EVENT_TIME)
        payload = [c for c in df.columns if c != EVENT_TIME]
        return stamped.select(*payload, "ts_utc", "dt_utc", "ts_kst", "dt_kst")


def read_arguments(read: JdbcRead) -> tuple[str, tuple[str, ...]]:
    """The relation and per-task predicates Spark is given for a planned read.

    A lone predicate meets key-range options by moving into the relation, since Spark
    ignores `partitionColumn` when predicates are given.
    """
    if len(read.predicates) == 1 and "partitionColumn" in dict(read.options):
        return f"(SELECT * FROM {read.dbtable} WHERE {read.predicates[0]}) s", ()
    return read.dbtable, read.predicates


def jdbc_dataframe_options(read: JdbcRead) -> dict:
    """The options as Spark receives them, for logging or plan checks (password masked)."""
    opts = dict(read.options)
    if "password" in opts:
        opts["password"] = "***"
    opts.update({"url": read.url, "dbtable": read.dbtable})
    return opts


__all__ = [
    "DBConfig", "ConnectorProfile", "JdbcRead", "JdbcSource", "MYSQL", "POSTGRESQL", "PROFILES",
    "jdbc_dataframe_options",
]
