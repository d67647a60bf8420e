"""Ranges of a time column that hold similar numbers of rows, so that parallel readers finish together.

A quantile sketch proposes fine cuts, one pass counts the rows between them exactly, and neighbours
are put together. Only the counts of the fine ranges, a few per range wanted, pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.session import utc
from lakesync.sources.tables import read

RANGES_SCHEMA = "range_no INT, lower_us BIGINT, upper_us BIGINT, rows BIGINT"
FINE = 8  # fine ranges per range wanted


def fine_range(value: Column, cuts: list[int]) -> Column:
    """Number of cuts that lie below a value, found by halving."""
    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value <= cuts[middle], between(low, middle)).otherwise(between(middle + 1, high))

    return between(0, len(cuts))


def merge_ranges(rows: list[int], wanted: int) -> list[int]:
    """Put neighbouring fine ranges together into at most ``wanted`` ranges; returns the last fine range of each.

    The limit on a range starts at the mean and grows until the number fits. At twice the mean it always
    does, as any two neighbours then hold more than that together.
    """
    total = sum(rows)
    for eighths in range(8, 17):
        ends, held = [], 0
        for i, n in enumerate(rows):
            if n and held and 8 * wanted * (held + n) > eighths * total:
                ends.append(i - 1)
                held = 0
            held += n
        ends.append(len(rows) - 1)
        if len(ends) <= wanted:
            break
    return ends


def balanced_ranges(df: DataFrame, column: str, wanted: int) -> DataFrame:
    """At most ``wanted`` ranges of a time column: ``range_no, lower_ts`` (excluded), ``upper_ts`` (included), ``rows``.

    Together the ranges from 1 on hold every instant once. None has more than twice the mean number
    of rows, unless all its rows share one instant. Range 0 has the rows without a time.
    """
    value = F.unix_micros(F.col(column))
    times = df.select(value.alias("t"))
    shares = F.array(*(F.lit(i / (FINE * wanted)) for i in range(1, FINE * wanted)))
    sketch = times.agg(F.percentile_approx("t", shares, 100 * FINE * wanted)).first()[0] or []
    # A frequent instant is cut off on both sides, so that it can stand alone.
    cuts = sorted({cut for t in sketch for cut in (t - 1, t)})
    counts = {r["i"]: r["count"] for r in times.groupBy(F.when(F.col("t").isNotNull(), fine_range(F.col("t"), cuts)).alias("i")).count().collect()}
    found, before, start = [(0, None, None, counts.pop(None, 0))], None, 0
    if counts:
        rows = [counts.get(i, 0) for i in range(len(cuts) + 1)]
        ends = merge_ranges(rows, wanted)
        for number, end in enumerate(ends, 1):
            upper = None if number == len(ends) else cuts[end]
            found.append((number, before, upper, sum(rows[start : end + 1])))
            before, start = upper, end + 1
    return df.sparkSession.createDataFrame(found, RANGES_SCHEMA).select(
        "range_no", F.timestamp_micros("lower_us").alias("lower_ts"), F.timestamp_micros("upper_us").alias("upper_ts"), "rows")


def range_predicate(column: str) -> Column:
    """SQL text of the condition that a row lies in a range of :func:`balanced_ranges`, times in UTC."""
    quoted = '"' + column.replace('"', '""') + '"'
    bound = lambda sign, ts: F.concat(F.lit(f"{quoted} {sign} '"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    inside = F.concat_ws(" AND ", F.lit(f"{quoted} IS NOT NULL"), bound(">", "lower_ts"), bound("<=", "upper_ts"))
    return F.when(F.col("range_no") == 0, F.lit(f"{quoted} IS NULL")).otherwise(inside)


def balanced_scan_ranges_report(spark: SparkSession, root: str) -> DataFrame:
    """32 ranges of modification time for reading the contacts."""
    utc(spark)
    return balanced_ranges(read(spark, root, "contact_src"), "LastModifiedDate", 32)
