"""Fetch rates from feeds on the executors.

A *fetcher* executes a single request. A *payload source* maps a DataFrame of requests to a
DataFrame of payloads, so the load jobs work the same way against live feeds and archives.
"""

import math
import string
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    dense_rank,
    floor,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ratemill.ingest.parsing import last_attempts, get_latest_payloads
from ratemill.schemas import REQUEST_KEY
from ratemill.sources.http import HttpSession
from ratemill.sources.landing import LANDING_SCHEMA, land_in_place, read_landed
from ratemill.sources.scratch import Scratch
from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

PAUSE_SECONDS = 0.7
MAX_PARALLEL_REQUESTS = 1024
NO_RESPONSE = "no response"
NO_HOST = "not sent: the address names no host"

# Takes the columns of a request; returns (body, fetch_error) or raises.
Fetcher = Callable[[Mapping[str, Any]], tuple[str | None, str | None]]
# Takes a host; returns a context manager that opens a connection and yields a fetcher for it.
Connector = Callable[[str], AbstractContextManager[Fetcher]]
PayloadSource = Callable[[DataFrame], DataFrame]

_EMPTY_ARRAY_PATTERN = r"\A[ \t\n\r]*+\[[ \t\n\r]*+\][ \t\n\r]*+\z"
_RESPONSES_PER_BATCH = 256
_OPEN_HOSTS_PER_TASK = 256
# Each task sorts its responses by date before writing, so this determines its memory usage.
_REQUESTS_PER_TASK = 100_000


def recorded_fetcher(request: Mapping[str, Any]) -> tuple[str | None, str | None]:
    """Return the response attached by `with_recorded_answers`, to replay a fetch offline."""
    return request["recorded_body"], request["recorded_error"]


def recorded_connection(host: str) -> AbstractContextManager[Fetcher]:
    """Return a stub connection that yields `recorded_fetcher`."""
    return nullcontext(recorded_fetcher)


@dataclass(frozen=True)
class Collector:
    """Sends requests with per-host rate limiting and writes the responses to the landing folder.

    Each host is assigned to one of `parallel_requests` tasks. Its requests are sent sequentially,
    oldest date first, over one connection from `connect`, with a `pause_seconds` cooldown after
    each. A task interleaves its hosts, so it only calls `wait` when all of them are in cooldown.

    If set, `fetcher` is used instead of `connect` and also receives requests that have no host.
    A request that raises is written with its `fetch_error` and does not stop the others. Requests
    are resent when a task is retried, so they must be idempotent.
    """

    landing: str
    fetcher: Fetcher | None = None
    parallel_requests: int = 8
    pause_seconds: float = PAUSE_SECONDS
    connect: Connector = HttpSession
    wait: Callable[[float], object] = time.sleep

    def __post_init__(self) -> None:
        if not 1 <= self.parallel_requests <= MAX_PARALLEL_REQUESTS:
            raise ValueError(
                f"parallel_requests must be from 1 to {MAX_PARALLEL_REQUESTS}"
            )

    def fetch(self, requests: DataFrame) -> None:
        """Send `requests`, which must have `feed_id`, `requested_date` and `url` columns.

        Each task writes its own responses, so bodies are never shuffled. Larger inputs produce
        more tasks rather than larger ones, and the tasks run in waves of `parallel_requests`.
        """
        num_tasks = self.parallel_requests
        num_waves = max(
            1, math.ceil(requests.count() / (num_tasks * _REQUESTS_PER_TASK))
        )
        bucketed_df = (
            requests.withColumn("host", extract_host(col("url")))
            .withColumn("party", coalesce("host", concat(lit("/"), "feed_id")))
            .withColumn("lane", pmod(F.hash("party"), lit(num_waves * num_tasks)))
        )
        if num_waves == 1:
            self._fetch_wave(bucketed_df)
            return
        with Scratch(requests.sparkSession) as scratch:
            # One file per `lane` lets each wave skip the other waves' files via Parquet statistics.
            bucketed_df = scratch.hold(
                bucketed_df.repartitionById(num_waves * num_tasks, "lane")
            )
            for start in range(0, num_waves * num_tasks, num_tasks):
                self._fetch_wave(
                    bucketed_df.where(col("lane").between(start, start + num_tasks - 1))
                )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Send `requests` and return their payloads, read back from the landing folder."""
        self.fetch(requests)
        date_range = requests.agg(
            F.min("requested_date"), F.max("requested_date")
        ).first()
        landed_df = read_landed(requests.sparkSession, self.landing)
        return last_attempts(
            landed_df.where(col("requested_date").between(*date_range)), requests
        )

    def source(self, feeds: DataFrame) -> PayloadSource:
        """Return a payload source that fetches from the URL templates in `feeds`."""
        return lambda requests: self.answers(with_urls(requests, feeds))

    def _fetch_wave(self, requests: DataFrame) -> None:
        host_index = dense_rank().over(Window.partitionBy("lane").orderBy("party")) - 1
        oldest_first = Window.partitionBy("lane", "party").orderBy(
            "requested_date", "feed_id"
        )
        # One sort serves both windows; each would otherwise hold a sorted copy of the requests.
        scheduled_df = (
            requests.withColumn("lane", col("lane") % self.parallel_requests)
            .repartitionById(self.parallel_requests, "lane")
            .sortWithinPartitions("lane", "party", "requested_date", "feed_id")
            .withColumn("shift", floor(host_index / _OPEN_HOSTS_PER_TASK))
            .withColumn("turn", row_number().over(oldest_first))
            .sortWithinPartitions("shift", "turn", "party")
        )
        fetch_group = partial(
            _fetch_from_hosts, self.fetcher, self.connect, self.pause_seconds, self.wait
        )
        land_in_place(
            scheduled_df.mapInArrow(
                partial(_fetch_batches, fetch_group), LANDING_SCHEMA
            ),
            self.landing,
        )


def build_replay_collector(
    spark: SparkSession, landing: str, fetcher: Fetcher | None = None, **options
) -> Collector:
    """Build a collector that replays the responses attached to its requests, without sleeping."""
    num_tasks = min(spark.sparkContext.defaultParallelism, MAX_PARALLEL_REQUESTS)
    return Collector(
        landing,
        fetcher,
        num_tasks,
        connect=recorded_connection,
        wait=lambda seconds: None,
        **options,
    )


def archive_source(payloads: DataFrame) -> PayloadSource:
    """Return a payload source that serves the latest archived attempt for each request, if any."""
    return partial(last_attempts, payloads)


def extract_host(url: Column) -> Column:
    """Extract the text after the first '://' up to a '/', '?' or '#', or null if there is none.

    Only ASCII letters are lowercased.
    """
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return nullif(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def summarize_by_host(landed_df: DataFrame) -> DataFrame:
    """Aggregate feed, request, error and connection counts and total pause time per host."""
    total_pause = F.sum(col("pause_seconds").cast("decimal(12,6)"))
    return (
        landed_df.where(isnotnull("host"))
        .groupBy("host")
        .agg(
            count_distinct("feed_id").alias("feed_count"),
            count("*").alias("requests"),
            count("fetch_error").alias("fetch_errors"),
            count_distinct("connection").alias("connections"),
            total_pause.cast("decimal(18,1)").alias("pause_seconds"),
        )
    )


def with_urls(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add `url`: the feed's template with every '{date}' replaced by the ISO date."""
    url = replace("url_template", lit("{date}"), col("requested_date").cast("string"))
    joined_df = requests.join(
        feeds.select("feed_id", "url_template"), "feed_id", "left"
    )
    return joined_df.withColumn("url", url).drop("url_template")


def undated_requests(feeds: DataFrame, today: date) -> DataFrame:
    """Build one request per feed for its latest publication, with `today` as the requested date.

    The URL is the feed's `latest_url`, falling back to its template with the date removed.
    """
    undated_url = regexp_replace(
        "url_template", r"(?<=[?&])\w+=\{date\}&?|\{date\}/?", ""
    )
    url = coalesce("latest_url", undated_url).alias("url")
    return feeds.select("feed_id", lit(today).alias("requested_date"), url)


def with_recorded_answers(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Attach the latest recorded response to each request, for use by `recorded_fetcher`."""
    return _join_recorded_answers(
        requests, last_attempts(payloads, requests), REQUEST_KEY
    )


def with_latest_answers(
    requests: DataFrame, payloads: DataFrame, today: date
) -> DataFrame:
    """Attach each feed's latest response other than '[]' as of `today`.

    This simulates what the feed would have returned for an undated request on that day.
    """
    is_empty = isnull("fetch_error") & col("body").rlike(_EMPTY_ARRAY_PATTERN)
    candidates_df = payloads.where(
        (col("requested_date") <= today) & ~is_empty.eqNullSafe(True)
    )
    return _join_recorded_answers(
        requests, get_latest_payloads(candidates_df), ["feed_id"]
    )


def _join_recorded_answers(
    requests: DataFrame, responses: DataFrame, key: list[str]
) -> DataFrame:
    error = when(isnull("batch_seq"), NO_RESPONSE).otherwise(col("fetch_error"))
    responses = responses.select(*key, "batch_seq", "body", "fetch_error")
    return requests.join(responses, key, "left").select(
        *requests.columns,
        col("body").alias("recorded_body"),
        error.alias("recorded_error"),
    )


def _fetch_batches(
    fetch_group: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requests = (request for batch in batches for request in batch.to_pylist())
    numbered = (
        row | {"batch_seq": seq}
        for row, seq in zip(requests, _generate_arrival_numbers())
    )
    responses = (
        row
        for _, group in groupby(numbered, itemgetter("shift"))
        for row in fetch_group(group)
    )
    while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(LANDING_SCHEMA))


def _fetch_from_hosts(
    fetcher: Fetcher | None,
    connect: Connector,
    pause_seconds: float,
    wait: Callable[[float], object],
    requests: Iterable[dict[str, Any]],
) -> Iterator[dict[str, Any]]:
    """Send requests to a group of hosts in order, rate limiting each host.

    A connection's ID is the `batch_seq` of its first request.
    """
    connections: dict[str, tuple[Fetcher, int]] = {}
    cooldown_until: dict[str, float] = {}

    def wait_for_cooldown(throttle_key: str) -> None:
        if (
            throttle_key in cooldown_until
            and (remaining := cooldown_until[throttle_key] - time.monotonic()) > 0
        ):
            wait(remaining)

    with ExitStack() as stack:
        for request in requests:
            host, throttle_key, connection_id = request["host"], request["party"], None
            wait_for_cooldown(throttle_key)
            response = request | {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}
            if fetcher is None and host is None:
                yield response | {"fetch_error": NO_HOST}
                continue
            try:
                if fetcher is None and host not in connections:
                    connection = stack.enter_context(connect(host))
                    connections[host] = connection, request["batch_seq"]
                send_request, connection_id = connections.get(host, (fetcher, None))
                body, fetch_error = send_request(request)
            except Exception as error:
                body, fetch_error = None, f"{type(error).__name__}: {error}"
            cooldown_until[throttle_key] = time.monotonic() + pause_seconds
            metadata = {"connection": connection_id, "pause_seconds": pause_seconds}
            yield response | metadata | {"body": body, "fetch_error": fetch_error}
        for throttle_key in cooldown_until:
            wait_for_cooldown(throttle_key)


def _generate_arrival_numbers() -> Iterator[int]:
    """Yield increasing sequence numbers built from a microsecond timestamp and the partition ID.

    This avoids having to look up the numbers used by earlier runs.
    """
    partition_id = TaskContext.get().partitionId()
    timestamp_us = 0
    while True:
        timestamp_us = max(timestamp_us + 1, time.time_ns() // 1000)
        yield timestamp_us * MAX_PARALLEL_REQUESTS + partition_id
