"""Named queries that run the corpus operators on `documents`, `labels` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    left,
    length,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
)

from ratemill.llm import (
    language_model,
    mixing,
    neighbours,
    packing,
    quality,
    token_store,
)
from ratemill.llm.byte_network import ByteNetwork
from ratemill.llm.corpus import assign_fold, deduplicate_by_key, select_texts
from ratemill.llm.licences import scan_licences
from ratemill.llm.near_duplicates import find_near_duplicate_groups
from ratemill.llm.ordering import with_cyclic_lag
from ratemill.llm.repeats import split_on_repeats
from ratemill.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from ratemill.llm.winnowing import fingerprint, jaccard_similarity
from ratemill.operators.skew import repartition_small_input
from ratemill.sources.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of those with an id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.find_nearest_neighbours(
        index, vectors.filter("vec_id % 100 = 0"), k=10
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or declares."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("licences", array_join("licences", ","))


def token_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token id planes, then read them back and checksum them."""
    store_path = new_scratch_path(spark, "tokens")
    encoder = TextEncoder(spark, resolve_tokenizer_path(TOKENIZER), end_id=2)
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), store_path, encoder
    )
    stored = token_store.read_token_store(spark, store_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint similarity to the `next` document and an edited copy.

    `next` is the document with the next smaller id. The edited copy replaces the second half of the
    text with an equally long prefix of that document.
    """
    texts = deduplicate_by_key(select_texts(read_table(spark, data_dir, "documents")))
    paired = with_cyclic_lag(texts, key="doc_id", value="text", name="next")
    half_length = shiftright("n_chars", 1)
    edited = concat(
        left("text", col("n_chars") - half_length), left("next", half_length)
    )
    fingerprints = (
        paired.withColumn("n_chars", length("text"))
        .withColumn("edited", edited)
        .select(
            "doc_id",
            col("n_chars").cast("long"),
            sha2("edited", 256).alias("edited_sha256"),
            *(
                fingerprint(col(name)).alias(name)
                for name in ("text", "edited", "next")
            ),
        )
    )
    return fingerprints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        col("text.code").alias("fingerprint"),
        col("edited.code").alias("edited_fingerprint"),
        jaccard_similarity(col("text"), col("edited")).alias("near_edited"),
        jaccard_similarity(col("text"), col("next")).alias("near_next"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document with round-robin source weights 5, 2, 1."""
    return weighted_plan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 100-byte substrings that also occur earlier."""
    n_bytes = coalesce(octet_length("doc.text"), lit(0)).cast("long")
    kept_bytes = array_join(col("kept").cast("array<string>"), "").cast("binary")
    deduplicated = split_on_repeats(
        read_table(spark, data_dir, "documents")
    ).withColumn("kept", kept_bytes)
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the document pieces into 2048-token sequences and return each piece's position."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    network = train_holdout_network(docs, read_table(spark, data_dir, "labels"))
    scored = repartition_small_input(select_texts(docs)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        quality.quality_score(network, col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a hidden Markov model, holding out a seventh."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 7) == 2
    model = language_model.train_language_model(docs.filter(~is_holdout))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of near duplicates sharing 75% of their 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_holdout_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train a quality network, excluding the labels in the holdout fold (one of five)."""
    return quality.train_quality_network(docs, labels.filter(~_is_quality_holdout()))


def weighted_plan(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix weighted by `SOURCE_WEIGHTS` and capped at three epochs."""
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` with end id 0 and split them into checksummed pieces for `SEQUENCE_LENGTH`."""
    encoder = TextEncoder(
        docs.sparkSession, resolve_tokenizer_path(TOKENIZER), end_id=0
    )
    pieces = packing.split_into_pieces(docs, encoder, SEQUENCE_LENGTH)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0
