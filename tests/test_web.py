"""Tests for HTTP polling and fetching, using stub handlers and fake credentials (no network)."""

import io
import json
import time
import urllib.request
from email import message_from_string
from urllib.response import addinfourl

import pyarrow as pa

from skyledger import schemas
from skyledger.jobs.harvest import compact_images, fetch_sites, harvest_images
from skyledger.sources.feeds import read_feed, read_feed_stream
from skyledger.sources.image_store import ImageStore
from skyledger.sources.web import HttpClient, fetch_batches, fetch_urls
from skyledger.streaming.loggers import poll_stream, read_records, record_stream


class StubHttpHandler(urllib.request.BaseHandler):
    """Serve a canned (status, body, headers) response per URL and time out on unknown URLs."""

    handler_order = 0

    def __init__(self, replies):
        self.replies = replies

    def http_open(self, request):
        if request.host == "echo.example":
            request_info = {**dict(request.header_items()), "timeout": request.timeout}
            status = 200
            body = json.dumps(request_info).encode()
            headers = ""
        elif request.full_url in self.replies:
            status, body, headers = self.replies[request.full_url]
        else:
            raise TimeoutError("timed out")
        response = addinfourl(
            io.BytesIO(body), message_from_string(headers), request.full_url, status
        )
        response.msg = ""
        return response


def fetch_by_url(frame, urls, client):
    rows = fetch_urls(frame([(url,) for url in urls], "url string"), client).collect()
    return {row.url: row for row in rows}


def test_fetch_failures_are_isolated_per_row(frame):
    handler = StubHttpHandler(
        {"http://a/%C3%A9%20%20": (200, b"\xff", ""), "http://a/x": (404, b"gone", "")}
    )
    failing_urls = [
        "http://a/slow",
        "http://[broken/",
        "file:///etc/hostname",
        "x",
        None,
    ]
    client = HttpClient(handlers=[handler])
    rows = fetch_by_url(frame, ["http://a/é %20", "http://a/x", *failing_urls], client)
    assert (rows["http://a/é %20"].status, rows["http://a/é %20"].content) == (
        200,
        b"\xff",
    )
    assert (rows["http://a/x"].status, rows["http://a/x"].content) == (404, b"gone")
    assert all(rows[url].status is None and rows[url].error for url in failing_urls)


def test_client_applies_headers_timeout_and_auth_but_drops_auth_on_redirect(frame):
    handler = StubHttpHandler(
        {"http://a/": (302, b"", "Location: http://echo.example/")}
    )
    client = HttpClient(
        {"User-Agent": "wx"}, ("user", "made-up"), timeout_s=3, handlers=[handler]
    )
    urls = ["http://echo.example/", "http://a/"]
    rows = fetch_by_url(frame, urls, client)
    direct, redirected = (json.loads(rows[url].content) for url in urls)
    assert (direct["User-agent"], direct["timeout"]) == ("wx", 3)
    assert direct["Authorization"] == "Basic dXNlcjptYWRlLXVw"
    assert "Authorization" not in redirected


def test_record_stream_ingests_polled_responses(spark, frame, tmp_path):
    landing_path = str(tmp_path / "in")
    target_path = str(tmp_path / "records")
    query_string = "command=DataQuery&mode=most-recent&format=json&p1=1&uri=dl:Wx"
    body = b'{"head":{"fields":[]},"data":[{"time":"t","no":4,"vals":[]}]}'
    client = HttpClient(
        handlers=[
            StubHttpHandler({f"http://logger-1/csapi/?{query_string}": (200, body, "")})
        ]
    )
    stations_df = frame([(1,), (2,)], "station_id bigint")
    for _ in range(2):
        poll_stream(
            stations_df,
            "http://logger-{station_id}",
            "Wx",
            landing_path,
            client,
            str(tmp_path / "a"),
            None,
        ).awaitTermination()
    responses_df = read_feed_stream(spark, landing_path, schemas.RESPONSES_SCHEMA)
    record_stream(
        responses_df, target_path, str(tmp_path / "b"), None
    ).awaitTermination()

    records_df, rejected_df = read_records(spark, target_path)
    assert records_df.select("station_id", "no").collect() == [(1, 4)] * 2
    assert rejected_df.select("station_id", "reason").collect() == [(2, "no_reply")] * 2


class SlowResponseBody(io.BytesIO):
    """An endless response body whose individual bytes arrive well within the read timeout."""

    def read1(self, size=-1):
        time.sleep(0.05)
        return b"."


class SlowHttpHandler(StubHttpHandler):
    def http_open(self, request):
        if request.host == "dead":
            time.sleep(10 * request.timeout)
        if request.host != "dripping":
            return super().http_open(request)
        response = addinfourl(
            SlowResponseBody(), message_from_string(""), request.full_url, 200
        )
        response.msg = ""
        return response


def run_fetch_task(urls, body=b"", **client_kwargs):
    """Run a single fetch task and return its output batches and elapsed time in seconds."""
    client = HttpClient(
        handlers=[SlowHttpHandler({"http://a/": (200, body, "")})], **client_kwargs
    )
    start_time = time.monotonic()
    batches = list(fetch_batches(iter([pa.record_batch({"url": urls})]), client))
    return batches, time.monotonic() - start_time


def test_interleaved_unresponsive_loggers_time_out_concurrently():
    urls = (["http://dead/"] + ["http://a/"] * 127) * 8
    batches, elapsed_s = run_fetch_task(urls, timeout_s=3, threads=8)
    statuses = pa.Table.from_batches(batches)["status"].to_pylist()
    assert (statuses.count(200), statuses.count(None)) == (1016, 8)
    assert elapsed_s < 2 * 3


def test_slow_response_body_times_out_at_deadline():
    [batch], elapsed_s = run_fetch_task(["http://dripping/"], timeout_s=1)
    assert batch["error"][0].as_py().startswith("TimeoutError") and elapsed_s < 2


def test_large_responses_are_yielded_untruncated_in_small_batches():
    batches, _ = run_fetch_task(["http://a/"] * 6, bytes(9 * 2**20))
    sizes = [
        [len(content) for content in batch["content"].to_pylist()] for batch in batches
    ]
    assert sizes == [[9 * 2**20] * 2] * 3


def test_rerun_overwrites_images_and_skips_sites_with_failed_pages(
    spark, frame, tmp_path
):
    pages_path, replies_path, store_path = (
        str(tmp_path / name) for name in ("pages", "replies", "store")
    )
    site_rows = [
        (site, rank, f"http://s{site}/{rank}") for site in (1, 2) for rank in (0, 1)
    ]
    sites_df = frame(site_rows, schemas.SITES_SCHEMA)
    initial_responses = {
        "http://s1/0": (200, b"<img src=IDY1.png><img src=IDY1.png>", ""),
        "http://s1/1": (
            200,
            b"<img src=\xe9.jpg>",
            "Content-Type: text/html; charset=latin-1",
        ),
        "http://s1/IDY1.png": (200, b"chart", ""),
        "http://s1/%C3%A9.jpg": (200, b"morning", ""),
        "http://s2/0": (200, b"<img src=IDY2.png>", ""),
        "http://s2/1": (503, b"", ""),
    }
    updated_responses = {
        "http://s1/IDY1.png": (500, b"", ""),
        "http://s1/%C3%A9.jpg": (200, b"noon", ""),
    }
    for responses in (initial_responses, initial_responses | updated_responses):
        fetch_sites(
            sites_df,
            pages_path,
            replies_path,
            HttpClient(handlers=[StubHttpHandler(responses)]),
        )

    replies_df = read_feed(spark, replies_path, schemas.REPLIES_SCHEMA)
    assert replies_df.select("reply_id").distinct().count() == replies_df.count() == 4
    harvest_images(
        read_feed(spark, pages_path, schemas.PAGES_SCHEMA),
        replies_df,
        store_path,
        str(tmp_path / "reports"),
    )
    images = dict(ImageStore(spark, store_path).read().collect())
    assert images == {"IDY1.png": b"chart", "é.jpg": b"noon"}

    compact_images(spark, store_path)
    assert dict(ImageStore(spark, store_path).read().collect()) == images
