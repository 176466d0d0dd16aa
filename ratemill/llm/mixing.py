"""Mix sources to target weights with exact word counts.

Each source gets a word budget and is repeated for as many full epochs as fit. The remainder is
sampled from its documents in hash order: they are range-partitioned, a distributed prefix sum is
computed over their sizes, and the document that crosses the budget is truncated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from ratemill.llm.corpus import (
    WHITESPACE,
    join_to_documents,
    deduplicate_by_key,
    select_texts,
    replace_text,
)
from ratemill.llm.ordering import with_exclusive_prefix_sum
from ratemill.operators.skew import lookup_join, repartition_small_input
from ratemill.sources.scratch import Scratch, materialize


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"[^{WHITESPACE}]+")).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    with Scratch(docs.sparkSession) as scratch:
        indexed_sources = with_exclusive_prefix_sum(
            sources.withColumn("is_null", isnull("source")),
            scratch,
            value=lit(1),
            order=["is_null", "source"],
            name="place",
        )
        weight_index = (col("place") % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return materialize(
            indexed_sources.select("source", weight.alias("weight")), "weights"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    `weights` has one (`source`, `weight`) row per source. The mix size is `share` times the corpus
    word count. Each source is capped at `max_epochs` times its own word count, and any shortfall is
    redistributed to the others by weight. Returns `doc_id`, `source`, `size`, `source_size`, the
    source's `target`, and `taken`, which sums per source to the target rounded to whole words.

    Null is a valid source, and a source without a positive weight contributes nothing. A null or
    empty text has size 0. Hash ties are broken by `doc_id`, so the plan depends only on the rows
    and `seed`. See `deduplicate_by_key` for null and duplicate ids. Other columns are ignored.
    """
    # Wrap the source in a struct to make it a null-safe join key.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    deduplicated = deduplicate_by_key(
        select_texts(docs, source_key), order=["text", "origin"]
    )
    size = word_count(col("text")).alias("size")
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.hold(
            repartition_small_input(deduplicated).select("doc_id", "origin", size)
        )
        source_weights = (
            weights.filter("weight > 0")
            .groupBy(source_key)
            .agg(F.max("weight").alias("weight"))
        )
        sources = scratch.hold(
            doc_sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "origin", "left")
            .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
        )
        doc_offsets = with_exclusive_prefix_sum(
            doc_sizes.withColumn("key", xxhash64("doc_id", lit(seed))),
            scratch,
            value=col("size"),
            group=["origin"],
            order=["key", "doc_id"],
            name="before",
        )
        targets = _with_targets(sources, share, max_epochs).drop("weight")
        budget = F.round("target").cast("long")
        full_epochs = expr("budget DIV greatest(source_size, 1)")
        remaining_budget = (
            col("budget") - full_epochs * col("source_size") - col("before")
        )
        sampled_words = full_epochs * col("size") + greatest(
            lit(0), least("size", remaining_budget)
        )
        plan = (
            lookup_join(doc_offsets, targets, "origin", split_by=["doc_id"])
            .withColumn("budget", budget)
            .withColumn("taken", sampled_words)
            .select("doc_id", "origin.source", "size", "source_size", "target", "taken")
        )
        return materialize(plan, "mix")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus with the columns of `docs`, one row per document copy in `plan`.

    In each source, the one copy that crosses the budget is truncated after its last sampled word.
    """
    sampled = plan.filter("taken > 0").select("doc_id", "size", "taken")
    copies = join_to_documents(
        deduplicate_by_key(docs, order=["text", "source"]), sampled
    ).withColumn("words", explode(sequence("taken", lit(1), -col("size"))))
    text = col("doc.text")
    word_segments = split(text, f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])")
    truncated_text = array_join(F.slice(word_segments, 1, col("words").cast("int")), "")
    return replace_text(
        copies, when(col("words") < col("size"), truncated_text).otherwise(text)
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until no new source is capped."""
    cap = col("source_size") * max_epochs
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        totals = sources.agg(
            count_if(is_capped).alias("exhausted"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("given"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if totals.exhausted <= n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        n_capped = totals.exhausted
        words_per_weight = (share * totals.words - totals.given) / totals.open_weight
