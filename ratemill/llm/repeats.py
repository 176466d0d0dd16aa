"""Exact substring deduplication across the corpus, using one suffix array per shard.

A window is `length` consecutive bytes of a text. A suffix array groups equal windows, but only
within its own shard, so the data is partitioned by content rather than by document:

1. Winnowing assigns each window an anchor, the hash of an n-gram inside it. Equal windows have
   equal anchors, and consecutive windows with the same anchor form a segment.
2. A segment with a unique anchor cannot contain duplicates. The other segments are candidates.
3. Identical candidates are deduplicated, keeping the earliest, and then sharded by anchor.
4. Each shard builds a suffix array by induced sorting and uses its longest common prefixes (LCP)
   to find the first occurrence of each window. All other candidate windows are duplicates.

Hashes are only used to route the data. The bytes themselves are compared, so the result is exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    regexp_extract,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratemill.llm.corpus import (
    join_annotations,
    join_to_documents,
    map_slices,
    deduplicate_by_key,
    select_texts,
    replace_text,
)
from ratemill.llm.ragged import (
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    unpack,
)
from ratemill.llm.suffix_array import permuted_lcp, suffix_array
from ratemill.llm.winnowing import SelectedGrams, select_grams
from ratemill.operators.skew import lookup_join, get_shuffle_partitions
from ratemill.sources.files import observe_aggregates
from ratemill.sources.scratch import Scratch, materialize

_SPANS_SCHEMA = "doc_id long, start int, stop int"


def find_repeated_spans(
    docs: DataFrame, length: int = 100, *, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Find the byte spans covered by `length`-byte substrings that also start earlier in the corpus.

    Earlier means in a smaller `doc_id`, or at a smaller offset in the same text. Matches may overlap
    but never cross documents. Returns `doc_id` and `spans`, the sorted maximal [start, stop) byte
    ranges, for each document that has any.

    Texts that are null, empty or shorter than `length` have no windows. A long text is distributed
    across shards like many short ones. Null and duplicate ids are handled by `deduplicate_by_key`.
    """
    texts = deduplicate_by_key(select_texts(docs))
    with Scratch(docs.sparkSession) as scratch:
        candidates = scratch.hold(_find_candidate_windows(texts, length))
        segments = map_slices(
            join_annotations(texts, candidates, "doc_id"),
            partial(_find_candidate_segments, length),
            "anchor long, bytes binary, doc_id long, start int",
        )
        first_occurrences = scratch.hold(
            _assign_shards(
                _keep_first_occurrences(segments), length, shard_bytes, scratch
            )
            .repartitionById(get_shuffle_partitions(docs), "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_first_occurrence_spans(shard, length), _SPANS_SCHEMA
            )
            .groupBy("doc_id")
            .agg(_collect_sorted_spans().alias("firsts"))
        )
        duplicate_spans_udf = arrow_udf(
            lambda candidate_spans, first_spans: _compute_duplicate_byte_spans(
                candidate_spans, first_spans, length
            ),
            "array<struct<start: int, stop: int>>",
        )
        spans = candidates.join(first_occurrences, "doc_id", "left").select(
            "doc_id",
            duplicate_spans_udf.asNondeterministic()("suspects", "firsts").alias(
                "spans"
            ),
        )
        return materialize(spans.filter(F.size("spans") > 0), "repeats")


def split_on_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return each document as a `doc` struct, with its removed `spans` and `kept` byte runs."""
    spans = coalesce("spans", array())
    joined = join_to_documents(
        deduplicate_by_key(docs), find_repeated_spans(docs, length), "left"
    ).select(
        "doc_id",
        "doc",
        spans.alias("spans"),
        coalesce(col("doc.text"), lit("")).cast("binary").alias("bytes"),
    )
    starts = array_prepend(col("spans.stop"), 0)
    stops = array_append(col("spans.start"), F.length("bytes"))

    def extract_kept_runs(text: Column) -> Column:
        return zip_with(
            starts, stops, lambda start, stop: substring(text, start + 1, stop - start)
        )

    # Binding the text to a lambda argument copies it out of the row once instead of once per run.
    return joined.withColumn(
        "kept", transform(array("bytes"), extract_kept_runs)[0]
    ).drop("bytes")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` and any partial UTF-8 characters left behind.

    A fully duplicated document is kept, with an empty text.
    """
    runs = transform("kept", lambda run: _trim_partial_utf8(run).cast("string"))
    text = when(F.size("spans") > 0, array_join(runs, "")).otherwise(col("doc.text"))
    return replace_text(split_on_repeats(docs, length), text)


def _trim_partial_utf8(run: Column) -> Column:
    """Strip incomplete UTF-8 sequences from both ends of a byte run."""
    continuation = "(?:[89AB].)"
    head = regexp_extract(F.hex(substring(run, 1, 3)), f"^{continuation}*", 0)
    incomplete_pattern = f"^(?:..)*?([CD].|E.{continuation}?|F.{continuation}{{0,2}})$"
    tail = regexp_extract(F.hex(substring(run, -3, 3)), incomplete_pattern, 1)
    head_bytes, tail_bytes = (
        shiftright(F.length(hex_digits), 1) for hex_digits in (head, tail)
    )
    return substring(run, head_bytes + 1, F.length(run) - head_bytes - tail_bytes)


def _collect_sorted_spans() -> Column:
    return sort_array(collect_list(struct("start", "stop")))


def _find_candidate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's spans of windows whose anchor occurs more than once in the corpus."""
    schema = f"anchor long, sure boolean, {_SPANS_SCHEMA}"
    anchors = map_slices(
        texts, partial(_extract_anchors, length), schema, sorted_by="doc_id"
    )
    salted = anchors.withColumn(
        "anchor", coalesce("anchor", xxhash64("doc_id", "start"))
    )
    is_shared = count("*").over(Window.partitionBy("anchor")) > 1
    candidates = salted.withColumn("suspect", col("sure") | is_shared).filter("suspect")
    return candidates.groupBy("doc_id").agg(_collect_sorted_spans().alias("suspects"))


def _keep_first_occurrences(segments: DataFrame) -> DataFrame:
    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    deduplicated = segments.groupBy("anchor", "bytes").agg(earliest)
    return deduplicated.select("anchor", "bytes", "earliest.*")


def _assign_shards(
    segments: DataFrame, length: int, shard_bytes: int, scratch: Scratch
) -> DataFrame:
    """Assign each segment a `shard`, co-locating equal windows in shards of about `shard_bytes`.

    A phrase that appears in many different contexts creates a hot anchor with too many distinct
    segments for one shard. These are split into single windows, each keyed by a hash of its bytes.
    """
    observed, segment_metrics = observe_aggregates(
        segments, bytes="coalesce(sum(length(bytes)), 0)"
    )
    segments = scratch.hold(observed)
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("bytes")).alias("load"),
        F.sum(F.length("bytes") - length + 1).alias("windows"),
    )
    hot_anchors, skew_metrics = observe_aggregates(
        anchor_sizes.filter(col("load") > shard_bytes // 8),
        windows="coalesce(sum(windows), 0)",
    )
    hot_anchors = scratch.hold(hot_anchors)
    if skew_metrics.get["windows"]:
        flagged = lookup_join(
            segments, hot_anchors, "anchor", "left", split_by=["doc_id", "start"]
        )
        window = substring("bytes", col("shift") + 1, length)
        exploded_windows = (
            flagged.filter("load IS NOT NULL")
            .withColumn("shift", explode(sequence(lit(0), F.length("bytes") - length)))
            .select(
                xxhash64(window).alias("anchor"),
                window.alias("bytes"),
                "doc_id",
                (col("start") + col("shift")).alias("start"),
            )
        )
        unskewed = flagged.filter("load IS NULL").select(*segments.columns)
        segments = unskewed.unionByName(_keep_first_occurrences(exploded_windows))
    total_bytes = segment_metrics.get["bytes"] + skew_metrics.get["windows"] * length
    n_shards = max(total_bytes // shard_bytes + 1, get_shuffle_partitions(segments))
    return segments.withColumn("shard", pmod(F.hash("anchor"), lit(n_shards))).drop(
        "anchor"
    )


def _select_anchor_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> SelectedGrams:
    """Winnow with n-grams a third of the window long: rare enough, yet giving long segments."""
    return select_grams(data, offsets, -(-length // 3), length)


def _extract_anchors(length: int, texts: pa.RecordBatch) -> dict:
    """Emit each anchor once per batch. Its later segments are flagged `sure`, with a null anchor."""
    segments = _select_anchor_segments(*unpack(texts["text"]), length)
    anchors, first_indices, counts = np.unique(
        segments.hash, return_index=True, return_counts=True
    )
    spans = segments.row, segments.start, segments.stop
    later_spans = merge_spans(*(np.delete(values, first_indices) for values in spans))
    rows, starts, stops = (
        np.append(values[first_indices], later)
        for values, later in zip(spans, later_spans)
    )
    n_later = len(later_spans[0])
    return {
        "anchor": pa.concat_arrays(
            [pa.array(anchors.view(np.int64)), pa.nulls(n_later, "int64")]
        ),
        "sure": np.append(counts > 1, np.ones(n_later, bool)),
        "doc_id": texts["doc_id"].take(rows),
        "start": starts,
        "stop": stops,
    }


def _find_candidate_segments(length: int, texts: pa.RecordBatch) -> dict:
    """Return the segments within each text's `suspects` spans, deduplicated to the earliest."""
    data, offsets = unpack(texts["text"])
    segments = _select_anchor_segments(data, offsets, length)
    starts, stops = _flatten_spans(texts["suspects"])
    positions = segments.row << 32 | segments.start
    n_started = starts.searchsorted(positions, "right")
    n_ended = stops.searchsorted(positions, "right")
    candidates = np.flatnonzero(n_started > n_ended)
    doc_ids = texts["doc_id"].to_numpy()[segments.row]
    candidates = candidates[np.argsort(doc_ids[candidates], kind="stable")]

    sizes = (segments.stop - segments.start + length - 1)[candidates]
    byte_starts = (offsets[segments.row] + segments.start)[candidates]
    raw_bytes = data.tobytes()
    first_index_by_bytes = {}
    for index, byte_start, size in zip(
        candidates.tolist(), byte_starts.tolist(), sizes.tolist()
    ):
        first_index_by_bytes.setdefault(
            raw_bytes[byte_start : byte_start + size], index
        )
    first_indices = np.fromiter(first_index_by_bytes.values(), np.int64)
    return {
        "anchor": segments.hash[first_indices].view(np.int64),
        "bytes": list(first_index_by_bytes),
        "doc_id": doc_ids[first_indices],
        "start": segments.start[first_indices],
    }


def _find_first_occurrence_spans(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans covering the first occurrence of each distinct window in a shard."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = unpack(shard["bytes"])
    suffixes = suffix_array(data)
    group_ids = np.cumsum(
        permuted_lcp(data, suffixes).take(suffixes) < length, dtype=np.int32
    )

    # Exclude windows that cross a segment boundary, since they do not come from any text.
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    ranks = np.flatnonzero(is_window.take(suffixes))
    group_starts = np.flatnonzero(np.diff(group_ids[ranks], prepend=0))
    first_positions = np.sort(np.minimum.reduceat(suffixes[ranks], group_starts))

    rows = np.searchsorted(offsets, first_positions, "right") - 1
    starts = (shard["start"].to_numpy()[rows] + first_positions - offsets[rows]).astype(
        np.int32
    )
    spans = merge_spans(shard["doc_id"].to_numpy()[rows], starts, starts + 1)
    return pa.table(list(spans), names=["doc_id", "start", "stop"])


def _compute_duplicate_byte_spans(
    candidate_spans: pa.Array, first_spans: pa.Array, length: int
) -> pa.Array:
    """Subtract `first_spans` from the enclosing `candidate_spans`; expand the rest to byte spans."""
    candidate_starts, candidate_stops = _flatten_spans(candidate_spans)
    first_starts, first_stops = _flatten_spans(first_spans)
    starts = np.sort(np.append(candidate_starts, first_stops))
    stops = np.sort(np.append(candidate_stops, first_starts))
    starts, stops = starts[starts < stops], stops[starts < stops]
    rows, *bounds = merge_spans(
        starts >> 32, starts.astype(np.int32), stops.astype(np.int32) + length - 1
    )
    offsets = lengths_to_offsets(
        np.bincount(rows, minlength=len(candidate_spans))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
    )


def _flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten span lists into starts and stops, with the row index packed in the high 32 bits."""
    row_bits = (
        offsets_to_row_indices(
            lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
        )
        << 32
    )
    starts, stops = span_lists.flatten().flatten()
    return row_bits | starts.to_numpy(), row_bits | stops.to_numpy()
