"""Fetching over a caller-supplied transport, inside Spark tasks.

A transport is a function ``(url, params) -> (status, body)`` (it may raise on
timeouts or connection errors). Requests are rows; every attempt becomes a
row with its status, body, latency and error, so failures are data rather
than exceptions. Attempts run on executors, ``partitions`` bounds how many
callers run at once, and results should be written before anything reads
them, since Spark may run a task twice.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.session import ship_package

Transport = Callable[[str, dict], tuple[int, str | None]]

# Statuses worth retrying, and the default retry policy of the standings fetcher.
RETRY_STATUSES = (429, 500, 502, 503, 504)
ATTEMPT_SCHEMA = "request_id string, attempt int, http_status int, latency_ms int, error string, body string"
PAGE_SCHEMA = "term string, page_no int, url string, http_status int, html string, error string, usable boolean"
# The same columns as Arrow types.
ARROW_TYPES = {"int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
# Answers leave a task in batches of about this many characters.
BATCH_CHARS = 4_000_000
LIST_ITEM = re.compile(r"<li[\s>/]", re.IGNORECASE)


def _requests(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """The rows of ``batches``, one at a time: requests may carry long texts."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield [value.as_py() for value in values]


def _in_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches that are handed on as soon as their texts fill one, so that a task never holds many answers."""
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    fields = pa.schema(list(zip(names, map(ARROW_TYPES.get, kinds))))
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str)) + 100
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)


def _attempts(transport: Transport, url: str, params: dict, retries: int, backoff_s: float, sleep) -> list[tuple]:
    rows = []
    for attempt in range(1, retries + 2):
        start = time.monotonic()
        try:
            status, body = transport(url, params)
            error = None if status == 200 else f"HTTP {status}"
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        latency = int((time.monotonic() - start) * 1000)
        rows.append((attempt, status, latency, error, body))
        retry = status is None or status in RETRY_STATUSES
        if not retry or attempt > retries:
            break
        sleep(backoff_s * 2 ** (attempt - 1))
    return rows


def fetch_requests(
    requests: DataFrame,
    transport: Transport,
    retries: int = 3,
    backoff_s: float = 1.0,
    partitions: int | None = None,
    sleep=time.sleep,
) -> DataFrame:
    """One row per attempt for each request (``request_id``, ``url``, ``params`` as JSON text).

    Retries follow the standings policy: up to ``retries`` more attempts on
    429 and 5xx replies or transport errors, with exponential backoff.
    """
    ship_package(requests.sparkSession)

    def answers(batches):
        for rid, url, params in _requests(batches):
            for attempt in _attempts(transport, url, json.loads(params or "{}"), retries, backoff_s, sleep):
                yield rid, *attempt

    src = requests.select(F.col("request_id").cast("string"), "url", "params")
    if partitions:
        src = src.repartition(partitions, "request_id")
    return src.mapInArrow(lambda batches: _in_batches(answers(batches), ATTEMPT_SCHEMA), ATTEMPT_SCHEMA)


def fetch_pages(terms: DataFrame, transport: Transport, url_template: str, pages_limit: int = 3, page_size: int = 25, partitions: int | None = None) -> DataFrame:
    """Search result pages per term: offsets 0, 25, 50… up to ``pages_limit`` pages.

    Paging for a term stops at the first page that fails, errors or holds no
    ``<li>`` element; that page is returned too, with ``usable`` false.
    ``url_template`` is formatted with ``term`` and ``start``. A column
    ``params`` of ``terms`` (JSON text) is handed to the transport.
    """
    ship_package(terms.sparkSession)

    def answers(batches):
        for term, params in _requests(batches):
            for page_no in range(pages_limit):
                url = url_template.format(term=term, start=page_no * page_size)
                try:
                    status, html = transport(url, json.loads(params or "{}"))
                    error = None
                except Exception as exc:
                    status, html, error = None, None, f"{type(exc).__name__}: {exc}"
                usable = status == 200 and bool(LIST_ITEM.search(html or ""))
                yield term, page_no, url, status, html, error, usable
                if not usable:
                    break

    params = F.col("params") if "params" in terms.columns else F.lit(None).cast("string").alias("params")
    src = terms.select("term", params).distinct()
    if partitions:
        src = src.repartition(partitions, "term")
    return src.mapInArrow(lambda batches: _in_batches(answers(batches), PAGE_SCHEMA), PAGE_SCHEMA)
