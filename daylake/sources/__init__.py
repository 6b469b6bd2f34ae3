"""Where rows come from: relational databases over JDBC, files and the catalog."""

from daylake.sources.files import extract_window, read_source, table_path
from daylake.sources.jdbc import MYSQL, POSTGRESQL, DBConfig, JdbcRead, JdbcSource

__all__ = [
    "DBConfig",
    "JdbcRead",
    "JdbcSource",
    "MYSQL",
    "POSTGRESQL",
    "extract_window",
    "read_source",
    "table_path",
]
