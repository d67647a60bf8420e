"""The paginated query service as a Spark data source, for batch reads and streams.

::

    register_service(spark, "crm", http_connection(endpoint, new_token))
    options = {"table": "contact", "columns": "Id,Email", "time_column": "LastModifiedDate"}
    changed = spark.read.format("crm").options(**options).load().where("changed_at > '2025-06-01'")
    stream = spark.readStream.format("crm").options(start="2025-06-01T00:00:00Z", **options).load()

Every requested field is a text column, as sent; ``changed_at`` is the instant of the time column and
``read_until`` the end of the slice that the record came with. A filter on ``changed_at`` becomes part
of the query sent. Each task reads one slice of time, page by page, and
fails on any answer that is not a whole page, so no part of an object passes for all of it. Every
evaluation asks the service again: write the result once if several steps need it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

from lakesync.functions.time import as_utc
from lakesync.sources.paged_api import Fetch, count_query, query_url, slice_query

CHANGED_AT, READ_UNTIL = "changed_at", "read_until"
MILLISECOND = timedelta(milliseconds=1)  # times in queries are no finer
FIRST_DAY = datetime(1970, 1, 1, tzinfo=timezone.utc)  # where the search for the oldest records begins

Window = tuple["datetime | None", datetime]  # start excluded (none: open below), end included
Windows = Callable[[str, "datetime | None", datetime], list[Window]]


class Number(str):
    """A JSON number in the digits it was sent in."""


def json_text(value) -> str:
    """JSON text of a parsed value, nulls and digits kept."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def field_text(value) -> str | None:
    """A field as text: strings and numbers as sent, true or false, objects and lists as JSON."""
    return value if value is None or type(value) is str else json_text(value)


def read_chain(first_url: str, fetch: Fetch) -> Iterator[list[dict]]:
    """The records of every page of a chain, however many pages follow. Any unusable answer raises."""
    url, seen = first_url, set()
    while url:
        if url in seen:
            raise RuntimeError(f"continuation links of {first_url} repeat at {url}")
        seen.add(url)
        status, body = fetch(url)
        page = json.loads(body, parse_float=Number, parse_int=Number) if status == 200 else None
        if not isinstance(page, dict):
            raise RuntimeError(f"no usable page at {url}: status {status}")
        yield page.get("records") or []
        url = page.get("nextRecordsUrl")


def balanced_windows(count: Callable[[datetime | None, datetime], int], lower: datetime | None, upper: datetime,
                     slices: int) -> list[Window]:
    """Cut ``(lower, upper]`` into about ``slices`` windows with similar numbers of records.

    ``count`` gives the number of records in a window. Windows are halved until they hold little,
    then neighbours are put together again, so a busy hour is cut as finely as it needs. Records of
    one millisecond, and those without a time, can't be parted.
    """
    total = count(lower, upper)

    def halves(lo: datetime | None, hi: datetime, records: int) -> Iterator[tuple[Window, int]]:
        first = FIRST_DAY if lo is None else lo
        middle = first + (hi - first) // (2 * MILLISECOND) * MILLISECOND
        if 4 * slices * records <= total or not first < middle < hi:
            yield (lo, hi), records
            return
        before = count(lo, middle)
        yield from halves(lo, middle, before)
        yield from halves(middle, hi, records - before)

    windows: list[tuple[Window, int]] = []
    for (lo, hi), records in halves(lower, upper, total):
        if windows and slices * (windows[-1][1] + records) <= total:
            (lo, _), held = windows.pop()
            records += held
        windows.append(((lo, hi), records))
    return [window for window, _ in windows]


@dataclass
class Slice(InputPartition):
    """What one task reads: the window's bounds and the request it starts with."""
    object_name: str
    lower: datetime | None
    upper: datetime
    first_url: str


def instant(text: str | None) -> datetime | None:
    """An ISO time with offset; a time without one is UTC."""
    return as_utc(datetime.fromisoformat(text)) if text else None


class _Slices:
    """Planning and reading of slices, which batch reads and streams share."""

    def __init__(self, source: ServiceSource, schema: StructType) -> None:
        self.connect, self.windows, options = source.connect, source.windows, source.options
        self.fields = [name for name in schema.names if name not in (CHANGED_AT, READ_UNTIL)]
        self.names = schema.names
        self.table, self.time_column = options["table"], options.get("time_column", "LastModifiedDate")
        self.slices = int(options.get("slices", 8))
        self.upper = instant(options.get("upper"))

    def count(self, lower: datetime | None, upper: datetime) -> int:
        """Number of records in a window, as the service counts them."""
        url = query_url("", count_query(self.table, self.time_column, lower, upper))
        status, body = self.connect({"object_name": self.table, "lower": lower, "upper": upper})(url)
        if status != 200:
            raise RuntimeError(f"no count at {url}: status {status}")
        return int(json.loads(body)["totalSize"])

    def plan(self, lower: datetime | None, upper: datetime) -> list[Slice]:
        requested = list(dict.fromkeys([*self.fields, self.time_column]))
        if self.windows:
            windows = self.windows(self.table, lower, upper)
        else:
            windows = balanced_windows(self.count, lower, upper, self.slices)
        return [Slice(self.table, lo, hi, query_url("", slice_query(self.table, requested, self.time_column, lo, hi)))
                for lo, hi in windows]

    def read(self, part: Slice) -> Iterator[pa.RecordBatch]:
        for records in read_chain(part.first_url, self.connect(vars(part))):
            columns = {name: pa.array([field_text(r.get(name)) for r in records], pa.string()) for name in self.fields}
            times = {CHANGED_AT: [instant(r.get(self.time_column)) for r in records], READ_UNTIL: [part.upper] * len(records)}
            columns |= {name: pa.array(values, pa.timestamp("us", "UTC")) for name, values in times.items()}
            yield pa.RecordBatch.from_arrays([columns[name] for name in self.names], self.names)


class ServiceReader(_Slices, DataSourceReader):
    """Batch reads: from the option ``lower`` (none: everything) up to ``upper`` (none: now)."""

    def __init__(self, source: ServiceSource, schema: StructType) -> None:
        super().__init__(source, schema)
        self.lower = instant(source.options.get("lower"))
        self.upper = self.upper or datetime.now(timezone.utc)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrow the window to what filters on ``changed_at`` ask for. Spark still applies them itself."""
        for f in filters:
            if getattr(f, "attribute", None) == (CHANGED_AT,) and isinstance(getattr(f, "value", None), datetime):
                value = as_utc(f.value)
                value -= timedelta(microseconds=value.microsecond % 1000)
                if isinstance(f, (GreaterThan, GreaterThanOrEqual, EqualTo)):
                    least = value if isinstance(f, GreaterThan) else value - MILLISECOND
                    self.lower = max(self.lower or least, least)
                if isinstance(f, (LessThan, LessThanOrEqual, EqualTo)):
                    self.upper = min(self.upper, value + MILLISECOND)
            yield f

    def partitions(self) -> list[Slice]:
        if self.lower is not None and self.lower >= self.upper:
            return []
        return self.plan(self.lower, self.upper)


class ServiceStreamReader(_Slices, DataSourceStreamReader):
    """A stream whose position is an instant: each trigger reads what changed after the last one.

    The option ``start`` is the first position (none: before all records). A trigger reads up to
    ``delay`` seconds ago, so that records still being saved aren't missed, or up to ``upper``.
    """

    def __init__(self, source: ServiceSource, schema: StructType) -> None:
        super().__init__(source, schema)
        self.start = instant(source.options.get("start"))
        self.delay = timedelta(seconds=float(source.options.get("delay", 60)))

    def initialOffset(self) -> dict:
        return {"until": self.start.isoformat() if self.start else ""}

    def latestOffset(self) -> dict:
        until = self.upper or datetime.now(timezone.utc) - self.delay
        return {"until": max(until, self.start or until).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        lower, upper = instant(start["until"]), instant(end["until"])
        return [] if lower is not None and lower >= upper else self.plan(lower, upper)


class ServiceSource(DataSource):
    """See :func:`register_service`."""

    connect: Callable[[dict], Fetch]
    windows: Windows | None = None

    def schema(self) -> str:
        fields = [name.strip() for name in self.options["columns"].split(",")]
        return ", ".join(f"`{name}` string" for name in fields) + f", {CHANGED_AT} timestamp, {READ_UNTIL} timestamp"

    def reader(self, schema: StructType) -> ServiceReader:
        return ServiceReader(self, schema)

    def streamReader(self, schema: StructType) -> ServiceStreamReader:
        return ServiceStreamReader(self, schema)


def register_service(spark: SparkSession, name: str, connect: Callable[[dict], Fetch], windows: Windows | None = None) -> None:
    """Make the service known to a session as the format ``name``.

    ``connect`` gets a slice (``object_name, lower, upper``) and returns the connection to read it
    with. ``windows`` may choose the slices of a table between two instants; otherwise the service is
    asked for counts, and the slices hold similar numbers of records. Both run on Spark's workers.
    """
    named = classmethod(lambda cls: name)
    chosen = windows and staticmethod(windows)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(
        type("NamedServiceSource", (ServiceSource,), {"name": named, "connect": staticmethod(connect), "windows": chosen}))
