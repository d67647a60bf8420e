"""Reading an object from the remote paginated query service, in parallel time slices.

The service answers ``GET <endpoint>/services/data/v57.0/query?q=<query>`` (bearer token) with
a page of records and, while more remain, a ``nextRecordsUrl`` relative to the endpoint. A
continuation link is only known once its page has arrived, so one chain of pages is read in
order; parallelism comes from splitting the time window ``(lower, upper]`` of the incremental
column into slices, one Spark task per slice, each with its own query and chain.

Pages come back as landings with the columns of the landing table (``page_url``,
``object_name``, ``status``, ``body``, ``landed_at``), so the page checks, unnesting and
staging of landed pages apply to a live scan unchanged. A task that fails (network error,
timeout) is retried by Spark from the start of its slices; a page with a status other than 200
ends its chain, and :func:`scanned_records` then refuses the scan.

How a page is fetched is up to the caller: a *connection* takes a URL relative to the endpoint
and returns status and body. :func:`http_connection` opens one to the live service, which renews its
token and waits while the service is busy.
"""

from __future__ import annotations

import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.time import as_utc
from lakesync.session import staged
from lakesync.sources.pages import check_pages, field_or_null, unnest_pages

# The query resource of the service, relative to the endpoint.
QUERY_PATH = "/services/data/v57.0/query"
LANDING_SCHEMA = "page_url STRING, object_name STRING, status INT, body STRING, landed_at TIMESTAMP"

_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def checked_name(name: str) -> str:
    """An object or field name that may go into a query: letters, digits and underscores."""
    if not name or not _IDENT.fullmatch(name):
        raise ValueError(f"unsafe identifier: {name!r}")
    return name


def time_literal(ts: datetime) -> str:
    """A query-language instant: UTC ISO-8601 with a ``Z`` suffix."""
    return as_utc(ts).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def slice_bounds(lower: datetime | None, upper: datetime, slices: int,
                 start: datetime | None = None) -> list[tuple[datetime | None, datetime]]:
    """Split ``(lower, upper]`` into ``slices`` half-open windows of equal length.

    Adjacent windows share a bound that only the earlier one includes, so every instant falls
    into exactly one window. A full load (no ``lower``) is cut from ``start`` instead, and its
    first window is open below so it also takes older rows and rows whose incremental column is
    NULL; without ``start`` a full load is one window.
    """
    upper = as_utc(upper)
    if lower is None and start is None:
        return [(None, upper)]
    first = as_utc(lower if lower is not None else start)
    if slices <= 1 or upper <= first:
        return [(None if lower is None else first, upper)]
    step = (upper - first) / slices
    cuts = [first + step * i for i in range(slices)] + [upper]
    windows = list(zip(cuts[:-1], cuts[1:]))
    if lower is None:
        windows[0] = (None, windows[0][1])
    return windows


def slice_query(table: str, columns: list[str], incr_col: str | None,
                lower: datetime | None, upper: datetime | None) -> str:
    """The query text of one slice."""
    text = f"SELECT {', '.join(checked_name(c) for c in columns)} FROM {checked_name(table)}"
    return text if incr_col is None or upper is None else text + _in_window(incr_col, lower, upper)


def count_query(table: str, incr_col: str, lower: datetime | None, upper: datetime) -> str:
    """A query for the number of records in a slice; the answer has it as ``totalSize``."""
    return f"SELECT COUNT() FROM {checked_name(table)}{_in_window(incr_col, lower, upper)}"


def _in_window(incr_col: str, lower: datetime | None, upper: datetime) -> str:
    col = checked_name(incr_col)
    if lower is None:
        return f" WHERE ({col} = null OR {col} <= {time_literal(upper)})"
    return f" WHERE {col} > {time_literal(lower)} AND {col} <= {time_literal(upper)}"


def query_url(endpoint: str, query: str) -> str:
    """Full URL of the first page of ``query``, its parameter percent-encoded."""
    return endpoint.rstrip("/") + QUERY_PATH + "?" + urllib.parse.urlencode({"q": query})


Answer = tuple[int, str]  # status and body
Fetch = Callable[[str], Answer]  # from a URL relative to the endpoint


def http_connection(endpoint: str, token: str | Callable[[], str], timeout: float = 60) -> Callable[[dict], Fetch]:
    """Connections to the live service, the bearer token sent with every request.

    ``token`` may be a function that gets a new token, which is called whenever one has expired.
    """
    def send(url: str, bearer: str) -> Answer:
        headers = {"Authorization": f"Bearer {bearer}", "Accept": "application/json"}
        request = urllib.request.Request(endpoint.rstrip("/") + url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return patient_connection(send, token)


def patient_connection(send: Callable[[str, str], Answer], token: str | Callable[[], str], tries: int = 5,
                       wait: float = 1.0) -> Callable[[dict], Fetch]:
    """Connections that bear with a busy service and with tokens that expire.

    ``send`` gets a URL and a token. After 429 or 503 a request is sent again, up to ``tries`` times
    in all, after ``wait`` seconds at first and twice as long each further time. After 401 it is sent
    again with a new token, unless the refused one was never accepted or can't be renewed. Any
    other answer, and the last of the tries, is returned as it is.
    """
    def connect(_slice: dict) -> Fetch:
        bearer, accepted = None, False

        def fetch(url: str) -> Answer:
            nonlocal bearer, accepted
            busy = 0
            while True:
                if bearer is None:
                    bearer, accepted = token() if callable(token) else token, False
                status, body = send(url, bearer)
                if status == 401 and accepted and callable(token):
                    bearer = None
                    continue
                accepted = accepted or status != 401
                busy += status in (429, 503)
                if status not in (429, 503) or busy == tries:
                    return status, body
                time.sleep(wait * 2 ** (busy - 1))

        return fetch

    return connect


def walk_chain(first_url: str, fetch: Fetch) -> Iterator[tuple[str, int, str]]:
    """URL, status and body of every page from the first one on, however many follow.

    A page without a link, with another status than 200 or without a readable body is the last. A
    link back to a page of the same chain would never end and fails the scan.
    """
    url, seen = first_url, set()
    while url:
        if url in seen:
            raise RuntimeError(f"continuation links of {first_url} repeat at {url}")
        seen.add(url)
        status, body = fetch(url)
        yield url, status, body
        try:
            url = json.loads(body).get("nextRecordsUrl") if status == 200 else None
        except (ValueError, AttributeError):
            return


def read_pages(slices: DataFrame, connect: Callable[[dict], Fetch], tasks: int) -> DataFrame:
    """All pages of the given slices as landings, the slices spread over ``tasks`` tasks.

    ``slices`` has ``object_name`` and ``first_url`` (relative to the endpoint). ``connect`` gets the
    whole row of a slice and returns the connection to read it with.
    """
    def walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.to_dict("records"):
                for url, status, body in walk_chain(row["first_url"], connect(row)):
                    page = (url, row["object_name"], status, body, pd.Timestamp.now("UTC"))
                    yield pd.DataFrame([page], columns=["page_url", "object_name", "status", "body", "landed_at"])

    return slices.repartition(tasks).mapInPandas(walk, LANDING_SCHEMA)


def scanned_records(landings: DataFrame, columns: list[str]) -> DataFrame:
    """One row per record of a scan, one text column per requested field.

    The pages are fetched once and kept in the shared folder; a scan with any page that is not
    usable (status, unreadable body, missing continuation) is refused as a whole.
    """
    landings = staged(landings, "pages")
    problems = check_pages(landings).limit(5).collect()
    if problems:
        raise RuntimeError(f"scan has unusable pages: {[tuple(p) for p in problems]}")
    records = field_or_null(unnest_pages(landings).select("record"), columns)
    return records.select(*[F.col(c) for c in columns])


def scan_paged_api(spark: SparkSession, endpoint: str, token: str, table: str, columns: list[str],
                   incr_col: str | None = None, lower: datetime | None = None, upper: datetime | None = None,
                   slices: int = 8, start: datetime | None = None,
                   connect: Callable[[dict], Fetch] | None = None) -> DataFrame:
    """Records of ``table`` changed in ``(lower, upper]``, read from the service in ``slices`` slices.

    A full load (no ``lower``) is sliced from ``start`` on; records older than that, or without a
    time, come with the first slice.
    """
    windows = slice_bounds(lower, upper, slices, start) if incr_col and upper else [(None, None)]
    urls = [query_url("", slice_query(table, columns, incr_col, lo, hi)) for lo, hi in windows]
    first = spark.createDataFrame([(table, url) for url in urls], "object_name string, first_url string")
    return scanned_records(read_pages(first, connect or http_connection(endpoint, token), len(urls)), columns)
