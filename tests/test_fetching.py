"""Test per-host connection reuse and rate limiting. Hosts and responses are fake; no port is opened."""

from contextlib import contextmanager, nullcontext
from datetime import date
from email.message import Message
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from ratemill import schemas
from ratemill.sources import fetch
from ratemill.sources.http import HttpSession
from ratemill.sources.landing import read_landed
from tests.builders import day, make_df
from tests.compare import get_physical_plan, rows

REQUESTS_SCHEMA = schemas.build_schema(*schemas.REQUEST_KEY, "url")


def make_fake_connection(*responses):
    """Return a scheme mapping to a fake connection class that replays `responses`, and its event log."""
    pending_responses, events = list(responses), []

    class FakeConnection:
        def __init__(self, address, timeout):
            events.append(f"open {address}")

        def request(self, method, target, headers):
            events.append(f"{method} {target}")

        def getresponse(self):
            if isinstance(response := pending_responses.pop(0), Exception):
                raise response
            status, text = response
            headers = Message()
            headers["Location"] = text
            return SimpleNamespace(status=status, headers=headers, read=text.encode)

        def close(self):
            events.append("close")

    return {"https": FakeConnection}, events


def test_session_reuses_connection_across_errors_and_redirects():
    schemes, events = make_fake_connection(
        (200, "[]"), (503, "busy"), (301, "/moved"), (200, '["ж"]')
    )
    with HttpSession("a.invalid", schemes) as get:
        responses = [get({"url": f"https://a.invalid/{n}?q=1#part"}) for n in range(3)]
    assert responses == [("[]", None), (None, "HTTP 503"), ('["ж"]', None)]
    expected_requests = ["GET /0?q=1", "GET /1?q=1", "GET /2?q=1", "GET /moved"]
    assert events == ["open a.invalid", *expected_requests, "close"]


def test_session_reconnects_after_connection_reset():
    schemes, events = make_fake_connection(
        (200, "1"), ConnectionResetError(), (200, "2")
    )
    with HttpSession("a.invalid", schemes) as get:
        assert [get({"url": "https://a.invalid/"})[0] for _ in range(2)] == ["1", "2"]
    assert events.count("open a.invalid") == events.count("close") == 2


def test_local_files_are_never_fetched(tmp_path):
    (tmp_path / "private").write_text("not for the landing folder")
    file_url = (tmp_path / "private").as_uri()
    with pytest.raises(ValueError, match="scheme 'file'"):
        HttpSession("")({"url": file_url})
    with pytest.raises(ValueError, match="scheme 'file'"):
        HttpSession("a.invalid", make_fake_connection((302, file_url))[0])(
            {"url": "https://a.invalid/"}
        )


def test_requests_are_sent_in_date_order_over_one_connection_per_host(spark, tmp_path):
    @contextmanager
    def connect(host):
        def get(request):
            log.write(request["url"][-1])
            if request["requested_date"] == date(2024, 1, 1):
                raise TimeoutError
            return "[]", None

        with (tmp_path / host).open("a") as log:
            log.write("open ")
            yield get
            log.write(" close")

    url_prefixes = {
        1: "https://A.invalid/",
        2: "http://a.INVALID?day=",
        3: "x://b#",
        4: "nowhere/",
    }
    requests = [
        {
            "feed_id": feed_id,
            "requested_date": day(day_offset),
            "url": f"{url_prefix}{day_offset}",
        }
        for feed_id, url_prefix in url_prefixes.items()
        for day_offset in (2, 0, 1)
    ]
    collector = fetch.Collector(
        f"{tmp_path}/landing", connect=connect, wait=lambda seconds: None
    )
    collector.fetch(make_df(spark, REQUESTS_SCHEMA, requests))
    assert (tmp_path / "a.invalid").read_text() == "open 001122 close"
    landed_df = read_landed(spark, collector.landing)
    host_stats = [
        (*row[:-1], float(row[-1])) for row in rows(fetch.summarize_by_host(landed_df))
    ]
    assert host_stats == [("a.invalid", 2, 6, 2, 1, 4.2), ("b", 1, 3, 1, 1, 2.1)]
    assert (
        rows(landed_df.filter("feed_id = 4"), "fetch_error") == [(fetch.NO_HOST,)] * 3
    )


def test_rate_limit_applies_per_host(monkeypatch):
    waits, request_times = [], {}
    monkeypatch.setattr(fetch, "time", SimpleNamespace(monotonic=lambda: sum(waits)))

    def connect(host):
        return nullcontext(
            lambda _: (request_times.setdefault(host, []).append(sum(waits)), None)
        )

    interleaved_requests = [
        {"host": host, "party": host, "batch_seq": 0} for host in "abcabca"
    ]
    list(fetch._fetch_from_hosts(None, connect, 2, waits.append, interleaved_requests))
    assert (
        request_times == {"a": [0, 2, 4], "b": [0, 2], "c": [0, 2]} and sum(waits) == 6
    )


def test_undated_url_uses_latest_url_or_template_without_date(spark):
    feeds = [
        {
            "feed_id": 1,
            "url_template": "https://a.invalid/{date}",
            "latest_url": "https://now",
        },
        {"feed_id": 2, "url_template": "https://a.invalid/json/{date}/"},
        {"feed_id": 3, "url_template": "https://a.invalid/?on={date}&all=1"},
        {"feed_id": 4},
    ]
    requests_df = fetch.undated_requests(make_df(spark, schemas.FEEDS, feeds), day(6))
    expected = [
        "https://now",
        "https://a.invalid/json/",
        "https://a.invalid/?all=1",
        None,
    ]
    assert [url for *_, url in rows(requests_df)] == expected


def make_multi_host_requests(spark):
    requests = [
        {
            "feed_id": feed_id,
            "requested_date": day(day_offset),
            "url": f"https://h{feed_id}.invalid/",
        }
        for feed_id in range(12)
        for day_offset in (1, 0)
    ]
    return make_df(spark, REQUESTS_SCHEMA, requests)


def test_task_count_scales_with_requests_within_concurrency_limit(
    spark, tmp_path, monkeypatch
):
    def echo_stage_and_partition(request):
        return f"{TaskContext.get().stageId()} {TaskContext.get().partitionId()}", None

    monkeypatch.setattr(fetch, "_REQUESTS_PER_TASK", 4)
    requests_df = make_multi_host_requests(spark)
    fetch.Collector(
        str(tmp_path), echo_stage_and_partition, parallel_requests=2, pause_seconds=0
    ).fetch(requests_df)
    landed_rows = rows(
        read_landed(spark, str(tmp_path)), *REQUESTS_SCHEMA.names, "body"
    )
    assert [row[:-1] for row in landed_rows] == rows(requests_df)
    stage_ids, partition_ids = map(set, zip(*(row[-1].split() for row in landed_rows)))
    assert (len(stage_ids), partition_ids) == (3, {"0", "1"})


def test_fetch_batches_sort_twice_and_use_one_connection_per_host(
    spark, tmp_path, monkeypatch
):
    sort_counts = []
    original_land_in_place = fetch.land_in_place

    def spy_land_in_place(responses_df, landing_dir):
        sort_counts.append(get_physical_plan(responses_df).count(") Sort"))
        original_land_in_place(responses_df, landing_dir)

    monkeypatch.setattr(fetch, "land_in_place", spy_land_in_place)
    monkeypatch.setattr(fetch, "_REQUESTS_PER_TASK", 6)
    fetch.Collector(
        str(tmp_path),
        parallel_requests=2,
        connect=lambda host: nullcontext(lambda request: ("[]", None)),
        wait=lambda seconds: None,
    ).fetch(make_multi_host_requests(spark))
    assert sort_counts == [2, 2]
    host_stats_df = fetch.summarize_by_host(read_landed(spark, str(tmp_path)))
    assert rows(host_stats_df, "requests", "connections") == [(2, 1)] * 12
