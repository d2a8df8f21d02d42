"""Fetching through a fake transport: every outcome becomes one capture row."""

import socket
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import T0
from stacklens.operators import crawl, detect, fetch
from stacklens.schemas import DOMAIN_LIST

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeTransport:
    """Answers by host name; no network is touched.  Headers and pages are
    made up for the test."""

    def __call__(self, url, timeout):
        host = url.split("//", 1)[1].split("/", 1)[0].lower()
        if host == "ok.test":
            headers = [("Server", "nginx"), ("Set-Cookie", "a=1"), ("Set-Cookie", "b=2"), ("server", "cloudflare")]
            return fetch.Response(200, headers, "<script src=/jquery.js></script>", url + "/")
        if host == "empty.test":
            return fetch.Response(204, [("Server", "nginx")], "", url)
        if host == "missing.test":
            return fetch.Response(404, [("Server", "apache")], "<p>jquery</p>", url)
        if host == "down.test":
            return fetch.Response(503, [], "busy", url)
        if host == "slow.test":
            raise socket.timeout("read timed out")
        if host == "nxdomain.test":
            raise socket.gaierror("no such host")
        if host == "refused.test":
            raise ConnectionRefusedError()
        if host == "badcert.test":
            raise fetch.FetchError("tls_error")
        raise RuntimeError("unexpected")


def test_fetch_outcomes_with_fake_transport(spark, rules):
    domains = ["ok.test", "OK.test", "empty.test", "missing.test", "down.test", "slow.test", "nxdomain.test",
               "refused.test", "badcert.test", "weird.test", None, "", "bad domain", "x.test/path"]
    dl = spark.createDataFrame([(i, d, "l", None, T0) for i, d in enumerate(domains)], DOMAIN_LIST)
    caps = fetch.fetch_pages(crawl.build_requests(dl), transport=FakeTransport(), concurrency=4).cache()
    rows = {r.entry_id: r for r in caps.collect()}
    assert sorted(rows) == list(range(len(domains)))
    assert len({r.capture_id for r in rows.values()}) == len(domains)
    outcome = {domains[i]: (r.status, r.error) for i, r in rows.items()}
    assert outcome == {
        "ok.test": (200, None), "OK.test": (200, None), "empty.test": (204, None), "missing.test": (404, None),
        "down.test": (503, None), "slow.test": (None, "timeout"), "nxdomain.test": (None, "dns_failure"),
        "refused.test": (None, "connection_refused"), "badcert.test": (None, "tls_error"),
        "weird.test": (None, "connection_error"), None: (None, "invalid_domain"), "": (None, "invalid_domain"),
        "bad domain": (None, "invalid_domain"), "x.test/path": (None, "invalid_domain"),
    }
    ok = rows[0]
    assert [(h.name, h.value) for h in ok.headers] == [
        ("Server", "nginx"), ("Set-Cookie", "a=1"), ("Set-Cookie", "b=2"), ("server", "cloudflare")]
    assert rows[10].url is None and rows[5].headers is None and rows[5].body is None
    stacks = {r.capture_id: list(r.technologies) for r in detect.technology_stacks(caps, rules).collect()}
    by_entry = {r.entry_id: r.capture_id for r in rows.values()}
    assert stacks[by_entry[0]] == ["Cloudflare", "jQuery"]
    assert stacks[by_entry[2]] == ["Nginx"]
    assert len(stacks) == 3


def test_http_transport_keeps_whole_bodies(monkeypatch):
    from stacklens.operators.fetch import HttpTransport

    import email.message
    import io

    class Reply(io.BytesIO):
        status, headers = 200, email.message.Message()

        def geturl(self):
            return "https://big.test/"

    class Opener:
        def open(self, request, timeout):
            return Reply(b"x" * 3_000_000)

    monkeypatch.setattr(HttpTransport, "_opener", lambda self: Opener())
    assert len(HttpTransport()("https://big.test", 1.0).body) == 3_000_000


def test_rows_without_a_domain_do_not_share_one_task(spark):
    dl = spark.createDataFrame([(i, None, "l", None, T0) for i in range(200)], DOMAIN_LIST)
    caps = fetch.fetch_pages(crawl.build_requests(dl), transport=FakeTransport(), partitions=4)
    sizes = [r["count"] for r in caps.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200 and len(sizes) == 4 and max(sizes) < 100
