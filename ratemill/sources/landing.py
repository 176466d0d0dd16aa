"""The landing folder: raw responses stored as JSON Lines, partitioned by `requested_date`.

Each line holds one response with its body as an escaped string, so any body is preserved exactly
and the file count scales with data volume rather than with the number of requests.
"""

from pyspark.sql import DataFrame, SparkSession

from ratemill.schemas import PAYLOADS, build_schema
from ratemill.sources.files import append_writer

LANDING_SCHEMA = build_schema(
    *(name for name in PAYLOADS.names if name != "requested_date"),
    *("url", "host", "connection", "pause_seconds", "requested_date"),
)
# Maximum input size per micro-batch, which limits how much is reprocessed after a failure.
BYTES_PER_BATCH = 8 << 30

_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}
_READ_OPTIONS = {**_FORMAT_OPTIONS, "mode": "FAILFAST", "maxStringLen": 2**31 - 1}


def land_payloads(payloads: DataFrame, folder: str) -> None:
    """Append payloads to the landing folder, splitting high-volume dates across tasks and files."""
    land_in_place(payloads.repartitionByRange("requested_date", "batch_seq"), folder)


def land_in_place(payloads: DataFrame, folder: str) -> None:
    """Append payloads without repartitioning, so they are computed only once."""
    columns = [name for name in LANDING_SCHEMA.names if name in payloads.columns]
    writer = append_writer(payloads.select(*columns)).partitionBy("requested_date")
    writer.options(**_FORMAT_OPTIONS).json(folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed payloads. Filtering on `requested_date` prunes partitions."""
    return spark.read.schema(LANDING_SCHEMA).options(**_READ_OPTIONS).json(folder)


def stream_landed(
    spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the landed payloads as a stream that picks up new files."""
    reader = spark.readStream.schema(LANDING_SCHEMA).options(**_READ_OPTIONS)
    return reader.option("maxBytesPerTrigger", batch_bytes).json(folder)
