"""Group near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are indexed by each (coordinate, value) term of their signature. A document's
   prefix is all of its terms except the T - 1 most frequent, and two documents that collide on T
   terms must share a prefix term. Most documents have no shared prefix term and are filtered out.
3. The remaining documents are assigned to blocks of bounded size. For each block pair, one task
   receives the documents with common prefix terms, counts collisions, verifies matches against the
   full sets and returns only a spanning forest (`MinHash.connect`). Document pairs are never
   materialized as rows.
4. The first pass pairs each block only with the first block of each term, which connects a very
   large near-duplicate group in linear work. The second pass pairs all blocks on the terms that
   still span multiple components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ratemill.llm.corpus import (
    join_annotations,
    join_to_documents,
    map_slices,
    deduplicate_by_key,
    select_texts,
)
from ratemill.llm.minhash import MinHash
from ratemill.llm.ragged import as_binary, as_lists, lengths_to_offsets, unpack
from ratemill.operators.components import component_roots
from ratemill.operators.skew import lookup_join, salted_join, get_shuffle_partitions
from ratemill.sources.scratch import Scratch, materialize

# Each document counts as at least this many shingles, which also bounds the documents per block.
_MIN_DOC_WEIGHT = 512
_MEETINGS_PER_LANE = 1024
_POSTINGS_PER_LANE = 4096
_DOC_METADATA_COLUMNS = ["doc_id", "family", "n_shingles"]


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), *, block_shingles: int = 1 << 18
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each document.

    Matches are transitive: `component_id` is the minimum id in the connected component, and `kept`
    flags the document with that id. A text that is null or has no words has no shingles and matches
    nothing. Texts are compared in full regardless of length, and the threshold is inclusive. See
    `deduplicate_by_key` for null and duplicate ids. Other columns are ignored.
    """
    texts = deduplicate_by_key(select_texts(docs))
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.hold(
            map_slices(
                texts,
                partial(_compute_sketches, minhash),
                "doc_id long, n_shingles long, digest binary, signature array<long>",
            )
        )
        members = scratch.hold(
            _with_representative(sketches.drop("signature"), scratch)
        )
        representatives = members.filter("doc_id = representative").select("doc_id")
        prefixes = scratch.hold(
            _build_prefixes(sketches.join(representatives, "doc_id"), minhash, scratch)
        )
        candidates = scratch.hold(
            map_slices(
                join_annotations(texts, prefixes, "doc_id"),
                partial(_compute_shingle_sets, minhash),
                "doc_id long, family long, prefix array<long>, "
                "n_shingles long, signature binary, shingles binary",
            )
        )

        blocks = scratch.hold(_assign_blocks(candidates, lit(None), block_shingles))
        assignments = _assign_docs_to_block_pairs(
            blocks, _pair_with_first_block(blocks), scratch
        )
        edges = _links(
            assignments.withColumn("label", col("doc_id")), candidates, minhash
        )
        roots = component_roots(edges, [], scratch)

        unresolved = scratch.hold(
            _filter_unresolved_terms(_with_component_label(blocks, roots), scratch)
        )
        if not unresolved.isEmpty():
            blocks = scratch.hold(_isolate_large_components(unresolved, block_shingles))
            assignments = _assign_docs_to_block_pairs(
                blocks, _pair_remaining_blocks(blocks), scratch
            )
            edges = _links(
                _with_component_label(assignments, roots), candidates, minhash
            )
            roots = component_roots(roots.unionByName(edges), [], scratch)

        parents = roots.withColumnRenamed("node", "representative")
        groups = lookup_join(
            members, parents, "representative", "left", split_by=["doc_id"]
        )
        groups = groups.withColumn("component_id", coalesce("parent", "representative"))
        is_kept = (col("doc_id") == col("component_id")).alias("kept")
        return materialize(
            groups.select("doc_id", "n_shingles", "component_id", is_kept), "groups"
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns."""
    kept_ids = find_near_duplicate_groups(docs, minhash).filter("kept").select("doc_id")
    return join_to_documents(deduplicate_by_key(docs), kept_ids, "left_semi").select(
        "doc.*"
    )


def _with_representative(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `representative`, the minimum id with the same shingle set. Empty sets are not merged."""
    duplicate_digests = scratch.hold(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(
        sketches, duplicate_digests, "digest", "left", split_by=["doc_id"]
    )
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(original, doc_id) AS representative"
    )


def _build_prefixes(
    sketches: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return the documents that can reach the match threshold, with their shared `prefix` terms.

    `family` is the minimum id indexed under any of those terms. Similar documents tend to share it.
    """
    postings = sketches.select("doc_id", explode("signature").alias("term"))
    term_stats = postings.groupBy("term").agg(
        count("*").alias("count"), F.min("doc_id").alias("least")
    )
    rarest_first = sort_array(collect_list(struct("count", "term", "least")))
    n_extra_terms = size("terms") - minhash.least_matches
    return (
        _join_posting_lists(postings, term_stats.filter("count > 1"), scratch)
        .groupBy("doc_id")
        .agg(rarest_first.alias("terms"))
        .filter(n_extra_terms >= 0)
        .select("doc_id", F.slice("terms", 1, n_extra_terms + 1).alias("terms"))
        .selectExpr(
            "doc_id", "array_min(terms.least) AS family", "terms.term AS prefix"
        )
    )


def _join_posting_lists(
    postings: DataFrame, term_stats: DataFrame, scratch: Scratch
) -> DataFrame:
    """Inner join `postings` on `term` to `term_stats`, which holds each term's posting `count`.

    A large near-duplicate group skews the postings towards a few terms, so the join is salted.
    """
    term_stats = scratch.hold(term_stats)
    return salted_join(
        postings,
        term_stats.hint("shuffle_hash"),
        ["term"],
        split_by=["doc_id"],
        rows_per_lane=_POSTINGS_PER_LANE,
        counts=term_stats,
    )


def _weight(block_shingles: int) -> Column:
    return least(greatest("n_shingles", lit(_MIN_DOC_WEIGHT)), lit(block_shingles))


def _assign_blocks(
    docs: DataFrame, component: Column, block_shingles: int
) -> DataFrame:
    """Assign each document a `block`, a hash bucket within its group.

    The group is `component`, or `family` if that is null. Blocks sort by descending group weight.
    """
    group_id = coalesce(component, col("family")).alias("name")
    grouped = docs.select(
        *_DOC_METADATA_COLUMNS,
        "prefix",
        struct(component.isNotNull().alias("joined"), group_id).alias("group")
    )
    group_weights = grouped.groupBy("group").agg(
        F.sum(_weight(block_shingles)).alias("load")
    )
    bucket = pmod(xxhash64("doc_id"), ceil(col("load") / block_shingles))
    block = struct((-col("load")).alias("rank"), "group", bucket.alias("lane"))
    joined = lookup_join(grouped, group_weights, "group", split_by=["doc_id"])
    return joined.select(*_DOC_METADATA_COLUMNS, "prefix", block.alias("block"))


def _isolate_large_components(docs: DataFrame, block_shingles: int) -> DataFrame:
    """Reassign blocks, giving each component that fills at least half a block its own group."""
    is_large = (2 * F.sum(_weight(block_shingles)) >= block_shingles).alias("is_large")
    large_components = docs.groupBy("label").agg(is_large).filter("is_large")
    flagged = lookup_join(docs, large_components, "label", "left", split_by=["doc_id"])
    return _assign_blocks(flagged, when(col("is_large"), col("label")), block_shingles)


def _filter_unresolved_terms(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the prefix terms that span multiple blocks and labels, dropping documents with none."""
    postings = blocks.withColumn("term", explode("prefix"))
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("block") < F.max("block")
    )
    term_stats = postings.groupBy("term").agg(
        is_unresolved.alias("is_open"), count("*").alias("count")
    )
    return (
        _join_posting_lists(postings, term_stats.filter("is_open"), scratch)
        .groupBy(*_DOC_METADATA_COLUMNS, "label")
        .agg(collect_list("term").alias("prefix"))
    )


def _build_block_postings(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        explode("prefix").alias("term"), "block.group", "block"
    ).distinct()


def _pair_with_first_block(blocks: DataFrame) -> DataFrame:
    """For each `term`, pair every `block` with the term's first block, as `other`."""
    postings = _build_block_postings(blocks)
    return postings.join(
        postings.groupBy("term").agg(F.min("block").alias("other")), "term"
    )


def _pair_remaining_blocks(blocks: DataFrame) -> DataFrame:
    """For each `term`, return all (`block`, `other`) pairs except those within a single component."""
    postings = _build_block_postings(blocks)
    groups = postings.select("term", "group").distinct()
    return (
        groups.join(groups.toDF("term", "other_group"), "term")
        .filter("group != other_group OR NOT group.joined")
        .join(postings, ["term", "group"])
        .join(postings.toDF("term", "other_group", "other"), ["term", "other_group"])
        .filter("block >= other")
    )


def _assign_docs_to_block_pairs(
    blocks: DataFrame, block_pairs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map each block pair id (`meeting`) to the `doc_id`s in its blocks that have one of its terms."""
    pair_blocks = scratch.hold(
        block_pairs.groupBy("block", "other")
        .agg(collect_list("term").alias("terms"))
        .select(
            xxhash64("block", "other").alias("meeting"),
            "terms",
            explode(array_distinct(array("block", "other"))).alias("block"),
        )
    )
    pair_docs = salted_join(
        pair_blocks,
        blocks,
        ["block"],
        split_by=["meeting"],
        rows_per_lane=_MEETINGS_PER_LANE,
    )
    matching_docs = pair_docs.filter(arrays_overlap("prefix", "terms"))
    return scratch.hold(matching_docs.select("meeting", "doc_id"))


def _links(
    assignments: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Group documents by block pair and return edges between the labels of near-duplicates."""
    return (
        assignments.join(
            candidates.select("doc_id", "prefix", "signature", "shingles"), "doc_id"
        )
        .repartition(get_shuffle_partitions(assignments), "meeting")
        .groupBy("meeting")
        .applyInArrow(
            lambda pair_docs: _find_spanning_edges(pair_docs, minhash),
            "node long, parent long",
        )
    )


def _with_component_label(docs: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `label`, the minimum id in each document's current component."""
    joined = docs.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", coalesce("parent", "doc_id")).drop("parent")


def _compute_sketches(minhash: MinHash, texts: pa.RecordBatch) -> dict:
    shingles, offsets = minhash.shingles(texts["text"])
    sizes = np.diff(offsets)
    terms = minhash.signatures(shingles, offsets).ravel()
    return {
        "doc_id": texts["doc_id"],
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "signature": as_lists(
            terms, lengths_to_offsets((sizes > 0) * minhash.coordinates)
        ),
    }


def _compute_shingle_sets(minhash: MinHash, texts: pa.RecordBatch) -> dict:
    shingles, offsets = minhash.shingles(texts["text"])
    terms = minhash.signatures(shingles, offsets).ravel()
    return {
        **{name: texts[name] for name in ("doc_id", "family", "prefix")},
        "n_shingles": np.diff(offsets),
        "signature": as_binary(terms, np.arange(len(offsets)) * minhash.coordinates),
        "shingles": as_binary(shingles, offsets),
    }


def _find_spanning_edges(docs: pa.Table, minhash: MinHash) -> pa.Table:
    old_labels = docs["label"].to_numpy()
    prefixes = docs["prefix"].combine_chunks()
    new_labels = minhash.connect(
        old_labels,
        unpack(docs["signature"], np.int64)[0].reshape(len(docs), -1),
        (
            prefixes.flatten().to_numpy(),
            lengths_to_offsets(prefixes.value_lengths().to_numpy()),
        ),
        unpack(docs["shingles"], np.uint64),
    )
    return pa.table(
        {
            "node": old_labels[old_labels != new_labels],
            "parent": new_labels[old_labels != new_labels],
        }
    )
