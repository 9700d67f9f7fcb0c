"""Distributed HTTP fetching for a DataFrame of URLs, run on the executors."""

import base64
import queue
import string
import threading
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESPONSE_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "content": pa.binary(),
        "error": pa.string(),
    }
)
_RESPONSE_DDL = "fetched_at timestamp_ntz, status int, content binary, error string"

# A task flushes its buffered responses as soon as either limit is reached.
_MAX_BATCH_BYTES = 16 * 2**20
_MAX_BATCH_RESPONSES = 4096

_READ_CHUNK_BYTES = 2**16
_TIMEOUT_ERROR = "no whole reply in time"

# Request IDs use a 2020 epoch, with enough sequence bits for four million rows per millisecond.
_ID_EPOCH_MS = 1_577_836_800_000
_ID_SEQUENCE_BITS = 22


@dataclass(frozen=True)
class HttpClient:
    """HTTP request settings. At most ``tasks * threads`` requests are in flight at once.

    ``timeout_s`` is a deadline for the whole request, from connecting to the last byte.
    ``credentials`` are a username and password for basic authentication; they are not forwarded
    on redirects. ``handlers`` are extra ``urllib`` handlers, for example for cookies.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    credentials: tuple[str, str] | None = field(default=None, repr=False)
    timeout_s: float = 10.0
    tasks: int | None = None
    threads: int = 8
    handlers: Sequence[urllib.request.BaseHandler] = ()

    def opener(self) -> urllib.request.OpenerDirector:
        """Build an HTTP(S)-only opener, since a scraped link could point to a local file."""
        opener = urllib.request.OpenerDirector()
        for handler in (
            *self.handlers,
            urllib.request.ProxyHandler(),
            urllib.request.HTTPHandler(),
            urllib.request.HTTPSHandler(),
            urllib.request.UnknownHandler(),
            urllib.request.HTTPRedirectHandler(),
            urllib.request.HTTPDefaultErrorHandler(),
            urllib.request.HTTPErrorProcessor(),
        ):
            opener.add_handler(handler)
        return opener

    def request(self, url: str) -> urllib.request.Request:
        """Build a GET request for ``url``, percent-encoding spaces and non-ASCII characters."""
        request = urllib.request.Request(
            quote(url, string.punctuation), headers=dict(self.headers)
        )
        if self.credentials:
            token = base64.b64encode(":".join(self.credentials).encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        return request


def _transcode_to_utf8(content: bytes, charset: str | None) -> bytes:
    try:
        return content.decode(charset or "utf-8", "replace").encode()
    except LookupError:
        return _transcode_to_utf8(content, None)


def _read_with_deadline(response, deadline: float) -> bytes:
    """Read the response body, failing if it is truncated or ``deadline`` passes.

    Socket timeouts apply per read, so on their own they would let a slow response run forever.
    """
    chunks = []
    while chunk := response.read1(_READ_CHUNK_BYTES):
        if time.monotonic() > deadline:
            raise TimeoutError(_TIMEOUT_ERROR)
        chunks.append(chunk)
    if missing_bytes := getattr(response, "length", None):
        raise ConnectionError(f"the reply ends {missing_bytes} bytes early")
    return b"".join(chunks)


def _fetch_url(
    client: HttpClient, opener: urllib.request.OpenerDirector, text: bool, url: str
) -> dict:
    deadline = time.monotonic() + client.timeout_s
    try:
        try:
            response = opener.open(client.request(url), timeout=client.timeout_s)
        except HTTPError as http_error:
            response = http_error
        with response:
            content = _read_with_deadline(response, deadline)
            if text:
                content = _transcode_to_utf8(
                    content, response.headers.get_content_charset()
                )
            return {"status": response.status, "content": content}
    except (OSError, HTTPException, ValueError) as error:
        return {"error": f"{type(error).__name__}: {error}"}


def _fetch_concurrently(
    requests: Iterator[pa.RecordBatch], fetch: Callable[[str], dict], client: HttpClient
) -> Iterator[tuple[pa.RecordBatch, dict]]:
    """Yield each single-row request with its response, in completion order.

    A new request starts as soon as a slot is free. A request still in flight at its deadline is
    abandoned, regardless of what its thread is blocked on.
    """
    pending = enumerate(requests)
    in_flight = {}
    completed = queue.SimpleQueue()

    def run_request(index: int, url: str) -> None:
        completed.put((index, fetch(url)))

    while True:
        for index, row in islice(pending, client.threads - len(in_flight)):
            in_flight[index] = (
                time.monotonic() + client.timeout_s,
                datetime.now(timezone.utc),
                row,
            )
            url = row["url"][0].as_py() or ""
            threading.Thread(target=run_request, args=(index, url), daemon=True).start()
        if not in_flight:
            return
        oldest_index, (deadline, _, _) = next(iter(in_flight.items()))
        try:
            index, response = completed.get(timeout=max(deadline - time.monotonic(), 0))
        except queue.Empty:
            index, response = oldest_index, {"error": f"TimeoutError: {_TIMEOUT_ERROR}"}
        if index in in_flight:
            _, started_at, row = in_flight.pop(index)
            yield row, {"fetched_at": started_at, **response}


def _to_record_batch(results: list[tuple[pa.RecordBatch, dict]]) -> pa.RecordBatch:
    rows = pa.concat_batches([row for row, _ in results])
    responses = pa.RecordBatch.from_pylist(
        [response for _, response in results], _RESPONSE_SCHEMA
    )
    return pa.record_batch(
        rows.columns + responses.columns, rows.schema.names + _RESPONSE_SCHEMA.names
    )


def fetch_batches(
    batches: Iterator[pa.RecordBatch], client: HttpClient, text: bool = False
) -> Iterator[pa.RecordBatch]:
    """Fetch the URLs of one partition; the ``mapInArrow`` function behind :func:`fetch_urls`."""
    requests = (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    )
    buffer, buffered_bytes = [], 0
    for row, response in _fetch_concurrently(
        requests, partial(_fetch_url, client, client.opener(), text), client
    ):
        buffer.append((row, response))
        buffered_bytes += len(response.get("content", b""))
        if buffered_bytes >= _MAX_BATCH_BYTES or len(buffer) == _MAX_BATCH_RESPONSES:
            yield _to_record_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def assign_request_ids(
    requests: DataFrame, id_column: str, client: HttpClient
) -> DataFrame:
    """Repartition distinct requests across the client's tasks and add a new ID in ``id_column``.

    IDs are based on the current time, so a later call produces larger ones.
    """
    num_partitions = (
        client.tasks or requests.sparkSession.sparkContext.defaultParallelism
    )
    base_id = (time.time_ns() // 1_000_000 - _ID_EPOCH_MS) << _ID_SEQUENCE_BITS
    # The lower 33 bits of monotonically_increasing_id are the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    return (
        requests.repartition(num_partitions, *requests.columns)
        .sortWithinPartitions(*requests.columns)
        .withColumn(
            id_column, base_id + row_index * num_partitions + F.spark_partition_id()
        )
    )


def fetch_urls(
    requests: DataFrame, client: HttpClient, *, text: bool = False, dealt: bool = False
) -> DataFrame:
    """GET each ``url``, adding ``fetched_at``, ``status``, ``content`` and ``error``.

    A connection failure affects only its own row, which gets an error and a null status. With
    ``text``, content is transcoded from its declared charset to UTF-8. Set ``dealt`` to skip the
    shuffle for rows already repartitioned by :func:`assign_request_ids`. Every action repeats the
    requests, so write or materialize the result before reusing it.
    """
    if not dealt:
        default_parallelism = requests.sparkSession.sparkContext.defaultParallelism
        requests = requests.repartition(client.tasks or default_parallelism)
    schema = f"{requests.schema.toNullable().toDDL()}, {_RESPONSE_DDL}"
    return requests.mapInArrow(partial(fetch_batches, client=client, text=text), schema)
