"""Planning live scans of the paginated query service from the control tables.

For every enabled object the configuration gives the fields to request, the incremental column
and the current checkpoint; the next run scans ``(checkpoint, run_ts]`` in time slices, or
everything up to ``run_ts`` on a full load. The plan lists the request each slice's task sends
first, which is what a run would fetch, so it can be reviewed before any call is made.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.time import NEVER_LOADED
from lakesync.operators.control import join_load_config
from lakesync.plans.replication import from_micros
from lakesync.sources.paged_api import query_url, slice_bounds, slice_query

PLAN_SCHEMA = ("object_name STRING, mode STRING, slice_no INT, slice_lower TIMESTAMP, slice_upper TIMESTAMP, "
               "query STRING, request_url STRING, problem STRING")


def paged_scan_requests(tables: DataFrame, columns: DataFrame, checkpoints: DataFrame, endpoint: str,
                        run_ts: datetime, slices: int = 8, start: datetime | None = None) -> DataFrame:
    """One row per enabled object and time slice: the window, the query text and the first request.

    An object whose configuration cannot be turned into a query (no mapped field, an unsafe
    name) gets one row with the problem and no request. The configuration is a few rows per
    object and is read on the driver to build the plan.
    """
    spark = tables.sparkSession
    rows = []
    # Instants travel as microseconds: collected timestamps would depend on the local time zone.
    config = join_load_config(tables, columns, checkpoints).withColumn("checkpoint", F.unix_micros("checkpoint"))
    for cfg in sorted(config.collect(), key=lambda r: r["src_tbl_nm"]):
        name, incr_col, checkpoint = cfg["src_tbl_nm"], cfg["incr_col"], from_micros(cfg["checkpoint"])
        full = incr_col is None or checkpoint is None or checkpoint <= NEVER_LOADED
        mode = "full" if full else "incremental"
        fields = list(cfg["source_columns"] or [])
        if not fields:
            rows.append((name, mode, None, None, None, None, None, "no mapped field"))
            continue
        windows = slice_bounds(None if full else checkpoint, run_ts, slices, start) if incr_col else [(None, None)]
        try:
            for i, (lo, hi) in enumerate(windows):
                query = slice_query(name, fields, incr_col, lo, hi)
                rows.append((name, mode, i, lo, hi, query, query_url(endpoint, query), None))
        except ValueError as err:
            rows.append((name, mode, None, None, None, None, None, str(err)))
    return spark.createDataFrame(rows, PLAN_SCHEMA)
