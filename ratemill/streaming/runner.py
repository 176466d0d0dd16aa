"""Helpers for running a stream over all available input and replaying archived data as a stream.

The jobs do not use watermarks because a rate of any age can still be corrected. Instead, every
batch handler is idempotent, so replaying a micro-batch after a failure is safe.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratemill.operators.skew import repartition_small_input
from ratemill.sources.files import append_writer
from ratemill.sources.landing import BYTES_PER_BATCH
from ratemill.sources.scratch import Scratch

Result = TypeVar("Result")

# Called with the micro-batch DataFrame, its scratch space and the batch ID.
BatchHandler = Callable[[DataFrame, Scratch, int], object]


def drain(stream: DataFrame, checkpoint: str, handler: BatchHandler) -> None:
    """Process all available input, then stop. The next call resumes from `checkpoint`."""
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            handler(batch_df, scratch, batch_id)

    (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def replay(
    archive: DataFrame,
    arrival_column: str,
    landing_dir: str,
    job: Callable[[DataFrame], Result],
    instalments: int = 2,
    batch_bytes: int = BYTES_PER_BATCH,
) -> Result:
    """Replay an archive through a streaming `job` and return the result of its last run.

    The archive is split into `instalments` chunks by `arrival_column` and appended to `landing_dir`
    in order. The job runs after each chunk, as it would on a schedule, and reads the new files in
    micro-batches of at most `batch_bytes`. A larger file gets a micro-batch of its own.
    """
    probabilities = [i / instalments for i in range(1, instalments)]
    boundaries = (
        archive.approxQuantile(arrival_column, probabilities, 0.01)
        if probabilities
        else []
    )
    reader = archive.sparkSession.readStream.schema(archive.schema)
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        in_range = (col(arrival_column) > lower) & (col(arrival_column) <= upper)
        append_writer(repartition_small_input(archive.filter(in_range))).parquet(
            landing_dir, compression="zstd"
        )
        result = job(reader.parquet(landing_dir))
    return result
