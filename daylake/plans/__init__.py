"""Jobs built from the operators: raw loads, marts, exports and operational reports.

Each job takes source DataFrames (from JDBC, files or the catalog) and a lake root; the
functions named after a job and taking `(spark, source_dir)` read the source tables
from `<source_dir>/<table>.parquet` and run the job into a fresh run folder.
"""
