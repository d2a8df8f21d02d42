"""Fetching pages: one GET per request row, run on the executors.

Requests are hash-partitioned by host key so that every request to one host
is handled by one task, which bounds the load a crawl puts on any single
site (``per_host`` requests in flight at most).  Inside a task a thread pool
of ``concurrency`` workers overlaps network waits; Arrow batches stream
through ``mapInPandas`` and responses leave a task in chunks of
``chunk_rows``, so memory stays bounded by the chunk size and the body cap
whatever the number of rows.

The network client is injectable: a *transport* is any picklable callable
``transport(url, timeout) -> Response`` that raises :class:`FetchError` (or a
standard network exception) on failure.  :class:`HttpTransport` is the
default, built on the standard library.
"""

from __future__ import annotations

import socket
import ssl
import urllib.error
import urllib.request
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacklens.functions.keys import domain_key
from stacklens.schemas import CAPTURES
from stacklens.storage import broadcast_up_to, run_dir, written


@dataclass
class Response:
    status: int
    headers: list[tuple[str, str]] = field(default_factory=list)
    body: str = ""
    final_url: str | None = None


class FetchError(Exception):
    """A failed request with one of the capture error codes."""

    def __init__(self, code: str, message: str = ""):
        super().__init__(message or code)
        self.code = code


def classify_error(exc: BaseException) -> str:
    """Map an exception raised by a transport to a capture error code."""
    if isinstance(exc, FetchError):
        return exc.code
    if isinstance(exc, urllib.error.URLError) and not isinstance(exc, urllib.error.HTTPError):
        exc = exc.reason if isinstance(exc.reason, BaseException) else exc
    if isinstance(exc, (TimeoutError, socket.timeout)):
        return "timeout"
    if isinstance(exc, socket.gaierror):
        return "dns_failure"
    if isinstance(exc, ConnectionRefusedError):
        return "connection_refused"
    if isinstance(exc, ssl.SSLError):
        return "tls_error"
    if isinstance(exc, urllib.error.HTTPError) and 300 <= exc.code < 400:
        return "too_many_redirects"
    return "connection_error"


class HttpTransport:
    """GET over HTTPS with the standard library; follows redirects.

    Repeated response headers are kept apart and in wire order.  Bodies are
    read whole and decoded with the declared charset, UTF-8 by default.
    """

    def __init__(self, user_agent: str = "stacklens/1.0", proxy: str | None = None):
        self.user_agent = user_agent
        self.proxy = proxy

    def _opener(self):
        handlers = []
        if self.proxy:
            handlers.append(urllib.request.ProxyHandler({"http": self.proxy, "https": self.proxy}))
        return urllib.request.build_opener(*handlers)

    def _response(self, resp, status: int) -> Response:
        raw = resp.read()
        charset = resp.headers.get_content_charset() or "utf-8"
        try:
            body = raw.decode(charset, errors="replace")
        except LookupError:
            body = raw.decode("utf-8", errors="replace")
        return Response(status, list(resp.headers.items()), body, resp.geturl())

    def __call__(self, url: str, timeout: float) -> Response:
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with self._opener().open(req, timeout=timeout) as resp:
                return self._response(resp, resp.status)
        except urllib.error.HTTPError as err:
            if 300 <= err.code < 400:
                raise
            return self._response(err, err.code)


def fetch_pages(
    requests: DataFrame,
    transport=None,
    timeout: float = 10.0,
    concurrency: int = 16,
    per_host: int = 2,
    partitions: int | None = None,
    chunk_rows: int = 128,
) -> DataFrame:
    """Fetch every request row once and return capture rows.

    ``requests`` holds ``entry_id``, ``domain``, ``url`` and ``error`` (see
    :func:`stacklens.operators.crawl.build_requests`); rows that already carry
    an error are passed through without a request.  There is no retry.  The
    result has the captures schema; ``capture_id`` is a 63-bit hash of the
    entry, URL and request time, assigned once, so the result must be written
    out once and read back rather than recomputed (a re-run fetches again).
    """
    transport = transport or HttpTransport()
    spark = requests.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    # Rows that need no request, such as all without a domain, have no host to be polite to.
    host = F.when(F.col("error").isNull(), domain_key("domain"))
    by_host = requests.select("entry_id", "domain", "url", "error").repartition(
        n, F.coalesce(host, F.col("entry_id").cast("string"))
    )
    columns = [f.name for f in CAPTURES.fields]

    def fetch_partition(batches):
        # Defined inline so executors receive it (and the transport) by value.
        import threading
        import time
        from collections import defaultdict
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd
        import xxhash

        slots = defaultdict(lambda: threading.BoundedSemaphore(per_host))

        def one(entry_id, domain, url, error):
            started = time.time()
            out = {"entry_id": entry_id, "domain": domain, "url": url, "fetched_at": pd.Timestamp(int(started * 1e6), unit="us", tz="UTC"),
                   "status": None, "error": error, "final_url": None, "elapsed_ms": None,
                   "headers": None, "body": None}
            if error is None and url:
                key = (domain or "").lower().rstrip(".")
                with slots[key]:
                    t0 = time.monotonic()
                    try:
                        resp = transport(url, timeout)
                        out.update(status=int(resp.status), final_url=resp.final_url, body=resp.body,
                                   headers=[{"name": k, "value": v} for k, v in resp.headers])
                    except Exception as exc:
                        out["error"] = classify_error(exc)
                    out["elapsed_ms"] = int((time.monotonic() - t0) * 1000)
            elif error is None:
                out["error"] = "invalid_domain"
            ident = f"{entry_id}|{url}|{started!r}|{threading.get_ident()}"
            out["capture_id"] = xxhash.xxh64_intdigest(ident) >> 1
            out["ingested_at"] = pd.Timestamp(int(time.time() * 1e6), unit="us", tz="UTC")
            return out

        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                # Responses are yielded in small chunks, so a task holds at
                # most chunk_rows bodies whatever the Arrow batch size is.
                for start in range(0, len(pdf), chunk_rows):
                    part = pdf.iloc[start:start + chunk_rows]
                    rows = list(pool.map(one, part["entry_id"], part["domain"], part["url"], part["error"]))
                    frame = pd.DataFrame(rows, columns=columns)
                    frame["entry_id"] = frame["entry_id"].astype("Int64")
                    frame["status"] = frame["status"].astype("Int32")
                    frame["elapsed_ms"] = frame["elapsed_ms"].astype("Int32")
                    yield frame

    return by_host.mapInPandas(fetch_partition, CAPTURES)


def _latest_captures(captures: DataFrame) -> DataFrame:
    """The latest capture of every ``entry_id``, the greater id of two at the same time; stored."""
    newest = F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id")
    return written(captures.where("entry_id is not null").groupBy("entry_id").agg(newest), "archive")


def from_archive(captures: DataFrame):
    """A function that answers request rows from stored captures instead of the web.

    A row gets the latest capture of its ``entry_id`` (the greater id of two at
    the same time), and a timeout if there is none.  Which captures those are
    is worked out once, from the id columns.
    """
    latest = _latest_captures(captures)

    def answer(requests: DataFrame) -> DataFrame:
        asked = written(requests.select("entry_id", "domain", "url").join(latest, "entry_id", "left"), "archive")
        stored = captures.drop("entry_id", "domain", "url").join(broadcast_up_to(asked.select("capture_id"), 1_000_000), "capture_id", "left_semi")
        answered = asked.join(stored.dropDuplicates(["capture_id"]), "capture_id", "left")
        return answered.withColumn("error", F.when(F.col("capture_id").isNull(), "timeout").otherwise(F.col("error")))

    return answer


def from_archive_by_batch(captures: DataFrame, requests: DataFrame):
    """As :func:`from_archive`, for ``requests`` whose ``batch`` is known beforehand.

    The stored pages are laid out by batch once, so that each batch opens its
    own pages alone, however many batches there are.
    """
    asked = written(requests.select("batch", "entry_id", "domain", "url").join(_latest_captures(captures), "entry_id", "left"), "archive")
    known = broadcast_up_to(asked.where("capture_id is not null"), 1_000_000)
    found = captures.drop("entry_id", "domain", "url").join(known, "capture_id")
    missing = asked.where("capture_id is null").withColumn("error", F.lit("timeout"))
    # Four files a batch, so that as many tasks search its pages.
    by_file = found.unionByName(missing, allowMissingColumns=True).withColumn("file", F.pmod(F.hash("entry_id"), F.lit(4))).repartition("batch", "file")
    pages = by_file.dropDuplicates(["batch", "file", "entry_id"]).drop("file")
    folder = run_dir(captures.sparkSession, "archive")
    pages.write.partitionBy("batch").parquet(folder)
    stored = captures.sparkSession.read.schema(pages.schema).parquet(folder)

    def answer(requests: DataFrame) -> DataFrame:
        return stored.join(F.broadcast(requests.select("batch", "entry_id")), ["batch", "entry_id"], "left_semi")

    return answer
