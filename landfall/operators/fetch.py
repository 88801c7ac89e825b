"""Fetch the manifest's URLs and classify the responses.

A *web* is either a DataFrame of captured responses (``url``, ``status_code``,
``body``, ``failure``; one row per url, matched byte for byte) or a transport
callable ``transport(url) -> (status_code | None, body | None, failure | None)``
that executors call over the network; a body is bytes or a stream.  Either way each distinct url is
fetched once, so a url that a tenth of all requests name costs one fetch,
and per-request results come from joining the small per-url answers back to
the requests.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import is_blank
from landfall.functions.zipread import CHUNK, describe
from landfall.session import materialize, ship_package
from landfall.sources.downloads import RESPONSE_SQL, store_answers, strong_tag

Transport = Callable[[str], tuple]

RESPONSE_SCHEMA = "url string, status_code int, body binary, failure string"
_RESPONSE_ARROW = pa.schema(
    [("url", pa.string()), ("status_code", pa.int32()), ("body", pa.binary()), ("failure", pa.string())]
)

#: Bodies that a task holds before it passes them on.
OUTPUT_BYTES = 16 << 20
#: Urls that one task fetches, at most about twice as many.
URLS_PER_TASK = 200

#: Urls are sent to every task up to so many bytes.
BROADCAST_BYTES = 32 << 20

#: The only status that counts as a successful download.
ACCEPTED_STATUS = 200


def http_transport(timeout: float = 60.0) -> Transport:
    """A GET over HTTP(S) with a finite timeout.

    Any status is returned with its body (error pages included); a
    connection failure gives ``(None, None, error text)``.
    """

    def get(url: str) -> tuple:
        try:
            with urllib.request.urlopen(urllib.request.Request(url, method="GET"), timeout=timeout) as resp:
                return resp.status, resp.read(), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read(), None
        except Exception as exc:  # DNS, TLS, refused, timed out, bad scheme
            return None, None, describe(exc)

    return get


class _Download:
    """A response's body that goes on after a broken connection, as long as its content is the same."""

    def __init__(self, url: str, answer, timeout: float, attempts: int):
        self.url, self.answer, self.timeout, self.attempts = url, answer, timeout, attempts
        self.at, self.tag = 0, answer.headers.get("ETag")
        length = answer.headers.get("Content-Length")
        self.length = int(length) if length and length.isdigit() else None

    def read(self, size: int) -> bytes:
        while True:
            try:
                data = self.answer.read(size)
                if data or self.length is None or self.at >= self.length:
                    self.at += len(data)
                    return data
                raise ConnectionError(f"{self.at} of {self.length} bytes arrived")
            except Exception:
                self.attempts -= 1
                if self.attempts <= 0 or not strong_tag(self.tag):
                    raise
                self._go_on()

    def _go_on(self) -> None:
        self.answer.close()
        headers = {"Range": f"bytes={self.at}-", "If-Range": self.tag}
        self.answer = urllib.request.urlopen(urllib.request.Request(self.url, headers=headers), timeout=self.timeout)
        if self.answer.status != 206:
            self.attempts = 0
            raise ConnectionError("the content changed during the download")

    def close(self) -> None:
        self.answer.close()


def http_download(timeout: float = 60.0, attempts: int = 3) -> Transport:
    """Like :func:`http_transport`, with the body of status 200 as a stream, for archives of any size.

    A connection that breaks off is taken up again at the byte reached, where the
    server gives a strong entity tag, up to ``attempts`` tries in all.
    """

    def get(url: str) -> tuple:
        try:
            answer = urllib.request.urlopen(urllib.request.Request(url, method="GET"), timeout=timeout)
        except urllib.error.HTTPError as exc:
            exc.close()
            return exc.code, b"", None
        except Exception as exc:
            return None, None, describe(exc)
        return answer.status, _Download(url, answer, timeout, attempts), None

    return get


def _transport_partition(transport: Transport):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = {name: [] for name in _RESPONSE_ARROW.names}, 0
            for url in batch.column("url").to_pylist():
                try:
                    status, body, failure = transport(url)
                    if hasattr(body, "read"):
                        with closing(body):
                            body = b"".join(iter(lambda body=body: body.read(CHUNK), b""))
                except Exception as exc:
                    status, body, failure = None, None, describe(exc)
                out["url"].append(url)
                out["status_code"].append(status)
                out["body"].append(body if status is not None else None)
                out["failure"].append(failure if status is None else None)
                held += len(body or b"")
                if held >= OUTPUT_BYTES:
                    yield pa.RecordBatch.from_pydict(out, schema=_RESPONSE_ARROW)
                    out, held = {name: [] for name in _RESPONSE_ARROW.names}, 0
            yield pa.RecordBatch.from_pydict(out, schema=_RESPONSE_ARROW)

    return fetch


def request_key(url: str = "url"):
    """The url as a join key: null for a null or blank url, which matches nothing."""
    return F.when(~is_blank(url), F.col(url))


def responses(requests: DataFrame, web: DataFrame | Transport) -> DataFrame:
    """One response per distinct usable url that the requests name.

    With a response table the table itself is the answer (matched later by a
    join).  With a transport the distinct urls are spread over many tasks and
    fetched once, and the result is stored so no later action fetches again.
    """
    if isinstance(web, DataFrame):
        return web.select("url", F.col("status_code").cast("int").alias("status_code"), "body", "failure")
    ship_package(requests.sparkSession)
    return materialize(_spread(_usable_urls(requests)).mapInArrow(_transport_partition(web), RESPONSE_SCHEMA))


def _usable_urls(requests: DataFrame) -> DataFrame:
    """The distinct urls that requests name, as a stored table."""
    return materialize(requests.select(request_key("url").alias("url")).where(F.col("url").isNotNull()).distinct(), "urls")


def _spread(urls: DataFrame) -> DataFrame:
    return urls.repartition(max(urls.sparkSession.sparkContext.defaultParallelism, urls.count() // URLS_PER_TASK))


def stored_responses(requests: DataFrame, web: DataFrame | Transport, folder: str) -> DataFrame:
    """:func:`responses` with bodies of status 200 as files: url, status_code, failure, and ``path`` below ``folder``.

    Bodies go into their files in pieces, and none is shuffled.  Where the urls
    are few enough to be sent to every task, only their bodies are stored;
    otherwise all that the response table holds.
    """
    ship_package(requests.sparkSession)
    urls = _usable_urls(requests)
    if not isinstance(web, DataFrame):

        def fetch(batch: pa.RecordBatch) -> Iterator[tuple]:
            for url in batch.column("url").to_pylist():
                try:
                    yield url, *web(url)
                except Exception as exc:
                    yield url, None, None, describe(exc)

        return materialize(_spread(urls).mapInArrow(store_answers(folder, fetch, ACCEPTED_STATUS), RESPONSE_SQL), "responses")

    def captured(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in zip(*(batch.column(n) for n in _RESPONSE_ARROW.names), strict=True):
            yield tuple(value.as_py() for value in row)

    answers = responses(requests, web)
    if (urls.agg(F.sum(F.octet_length("url") + 16)).first()[0] or 0) <= BROADCAST_BYTES:
        answers = answers.join(F.broadcast(urls), "url", "left_semi")
    needed = answers.withColumn("body", F.when(is_accepted(), F.col("body")))
    return materialize(needed.mapInArrow(store_answers(folder, captured, ACCEPTED_STATUS), RESPONSE_SQL), "responses")


def response_digests(resp: DataFrame) -> DataFrame:
    """Per url: status_code, body_bytes and body_sha256 (no body)."""
    body = F.coalesce(F.col("body"), F.lit(b"").cast("binary"))
    answered = F.col("status_code").isNotNull()
    return resp.select(
        "url",
        "status_code",
        F.when(answered, F.octet_length(body).cast("long")).alias("body_bytes"),
        F.when(answered, F.sha2(body, 256)).alias("body_sha256"),
    )


def fetch_urls(requests: DataFrame, web: DataFrame | Transport) -> DataFrame:
    """Fetch each request's url and keep status and body digest; reject nothing.

    ``requests`` has one row per request (``request_id``, ``url``, any other
    columns are carried along).  A null, blank or unmatched url, or a
    response without status, is a transport failure: status, size and hash
    are null and ``transport_error`` is true.  Every status is kept.
    Columns added: status_code, body_bytes, body_sha256, transport_error.
    """
    digests = response_digests(responses(requests, web)).withColumnRenamed("url", "_url")
    joined = requests.withColumn("_key", request_key("url")).join(
        digests, F.col("_key") == F.col("_url"), "left"
    )
    return joined.drop("_key", "_url").withColumn("transport_error", F.col("status_code").isNull())


def fetch_status(requests: DataFrame, resp: DataFrame) -> DataFrame:
    """Each request's response status, without touching bodies.

    Adds status_code (null on a transport failure) and accepted.
    """
    status = resp.select(F.col("url").alias("_url"), "status_code")
    joined = requests.withColumn("_key", request_key("url")).join(status, F.col("_key") == F.col("_url"), "left")
    return joined.drop("_key", "_url").withColumn("accepted", is_accepted())


def is_accepted(status: str = "status_code"):
    """True only for status exactly 200; false for every other code and for null."""
    return F.col(status).eqNullSafe(F.lit(ACCEPTED_STATUS))


def split_by_status(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): status exactly 200, and everything else.

    204, 206 and other 2xx codes are rejected, as is a null status.  The two
    outputs partition the input.
    """
    return fetched.where(is_accepted()), fetched.where(~is_accepted())


def tag_by_status(fetched: DataFrame) -> DataFrame:
    """The union of both outputs of :func:`split_by_status`, tagged ``accepted``."""
    accepted, rejected = split_by_status(fetched)
    return accepted.withColumn("accepted", F.lit(True)).unionByName(rejected.withColumn("accepted", F.lit(False)))


def fetch_status_counts(fetched: DataFrame) -> DataFrame:
    """Requests per status received, with a null-status row for no response.

    Columns: status_code, request_count, accepted.  One pass: a partial
    aggregate on each task, then a tiny final aggregate.
    """
    return fetched.groupBy("status_code").agg(F.count(F.lit(1)).alias("request_count")).withColumn(
        "accepted", is_accepted()
    )
