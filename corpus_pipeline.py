"""Turn raw documents into packed training sequences using the `ratemill.llm` operators.

Each stage consumes the output of the previous one. All stages except the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession

from ratemill.llm import mixing, near_duplicates, packing, quality, queries, repeats
from ratemill.sources.scratch import Scratch, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table in `sf_dir`."""
    network = queries.train_holdout_network(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality_score(docs, network, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. Repeated documents keep their id."""
    return mixing.apply_mix(docs, queries.weighted_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    packed = packing.pack_pieces(
        queries.checksummed_pieces(docs), queries.SEQUENCE_LENGTH
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
