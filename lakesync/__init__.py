"""lakesync: config-driven, incremental replication of CRM objects into stage tables on Spark.

Control tables (registry, column mapping, checkpoint log) say which objects and columns to copy.
Operators are plain DataFrame-to-DataFrame functions; jobs in ``lakesync.plans`` and
``lakesync.streaming`` chain them and write lake folders, JDBC tables and checkpoint rows.
"""

__all__ = ["session", "functions", "operators", "sources", "sinks", "plans", "streaming"]

import sys

from pyspark import cloudpickle

# Code of this library travels to the executors inside the jobs, which need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
