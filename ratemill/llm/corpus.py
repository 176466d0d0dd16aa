"""Document schema conventions and batch processing helpers shared by the corpus operators.

A document is a row with an integer `doc_id` and a `text`; null text is treated as empty. Operators
select only the columns they need, so extra input columns never collide with their internal ones.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, length, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill.llm.ragged import SLICE_BYTES, iter_slices
from ratemill.operators.skew import repartition_small_input

# Word separators, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order=("text",)
) -> DataFrame:
    """Return one row per `key`, for operators whose results are looked up by id.

    Rows with a null key cannot be identified and are dropped. Among duplicates, the row with the
    greatest values in the `order` columns is kept. If all keys are already unique and non-null,
    only the key column is shuffled.
    """
    key_counts = df.groupBy(col(key).alias("key")).count()
    if key_counts.where("count > 1 OR key IS NULL").isEmpty():
        return df
    max_row = max_by(struct("*"), struct(*order)).alias("row")
    return df.where(col(key).isNotNull()).groupBy(key).agg(max_row).select("row.*")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and `extra_cols`."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def join_annotations(
    wide_df: DataFrame, annotations: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow `annotations`, at most one row per `key`, to `wide_df` without sorting it.

    Annotations grow with the corpus and compress so well that file sizes greatly underestimate
    their size in memory, so always use a shuffle hash join rather than a broadcast join.
    """
    return wide_df.join(annotations.hint("shuffle_hash"), key, how)


def join_to_documents(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `annotations` to documents on `doc_id`, nesting document columns in a `doc` struct."""
    return join_annotations(
        docs.select("doc_id", struct("*").alias("doc")), annotations, "doc_id", how
    )


def replace_text(joined: DataFrame, text: Column) -> DataFrame:
    """Unnest the documents from `join_to_documents`, updating `text` and, if present, `n_chars`."""
    docs = joined.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Return a deterministic fold index: the CRC-32 of the id's decimal string modulo `num_folds`."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    *,
    size_col: str = "text",
    limit: int = SLICE_BYTES,
    sorted_by: str | None = None,
) -> DataFrame:
    """Apply `kernel` to slices of consecutive rows holding about `limit` bytes in `size_col`.

    The kernel returns a dict of columns matching `schema`. An oversized row gets its own slice. If
    the output depends on slice boundaries, set `sorted_by` to a unique column so that a retried
    task produces the same slices regardless of input row order.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[size_col], limit):
                yield pa.RecordBatch.from_pydict(kernel(batch[row_slice]), arrow_schema)

    partitioned = repartition_small_input(df)
    return (
        partitioned.sortWithinPartitions(sorted_by) if sorted_by else partitioned
    ).mapInArrow(process_partition, schema)
