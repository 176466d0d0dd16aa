"""The serving export: the Parquet dataset that dashboards read.

A full export is a plain Parquet dataset. Incremental changes are stored in its
`_changes/refresh=<n>/` subdirectories, which `read_export` merges and other Parquet readers ignore.
"""

import logging
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.operators.merge import latest_per_key
from ratemill.operators.sieve import bloom_anti_join
from ratemill.schemas import FACT_KEY, SERIES_KEY, SERVING, SERVING_MEASURES
from ratemill.sources import files
from ratemill.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Changed rows are clustered: a late-arriving rate also changes the next row, and a currency name
# change affects its whole series.
_SERIES_MONTH = [*SERIES_KEY, "trunc(rate_date, 'month')"]


@dataclass(frozen=True)
class RefreshResult:
    """Counts of the rows inserted and replaced by an incremental export refresh."""

    inserted: int
    replaced: int


def write_export(serving: DataFrame, path: str, *, floats: bool = False) -> int:
    """Overwrite the export with `serving`, sorted by series and date, and return the row count.

    Measures are written as decimals, or as doubles if `floats` is True.
    """
    df = serving.select(*SERVING.names)
    row_count = files.write_dataset(
        (_cast_measures_to_double(df) if floats else df).orderBy(*FACT_KEY), path
    )
    log.info("Exported %d rows to %s", row_count, path)
    return row_count


def apply_changes(changes: DataFrame, path: str) -> RefreshResult:
    """Upsert serving rows into the decimal export at `path`, writing only the changed rows.

    `changes` must have an `outcome` column. The rows are committed atomically by a single rename.
    If no row is 'inserted' or 'updated', the export directory is left unchanged.
    """
    spark = changes.sparkSession
    changed_rows, observation = files.observe_aggregates(
        changes.filter("outcome != 'unchanged'"),
        inserted="count_if(outcome = 'inserted')",
        replaced="count_if(outcome = 'updated')",
    )
    with Scratch(spark) as scratch:
        changed_rows = scratch.hold(changed_rows.select(*SERVING.names))
        result = RefreshResult(**observation.get)
        if result.inserted or result.replaced:
            folder = f"{files.resolve_dataset_path(spark, path)}/{files.CHANGES_FOLDER}"
            files.overwrite(changed_rows.orderBy(*FACT_KEY), f"{folder}/_pending")
            refresh_id = len(_list_change_folders(spark, folder))
            files.move(spark, f"{folder}/_pending", f"{folder}/refresh={refresh_id}")
    log.info("Refreshed %s: %s", path, result)
    return result


def read_export(spark: SparkSession, path: str, *, floats: bool = False) -> DataFrame:
    """Read a decimal or floating-point export and cast it to the serving schema.

    Measures are returned as decimals, or as doubles if `floats` is True.
    """
    types = {field.name: field.dataType.simpleString() for field in SERVING}
    if floats:
        types |= dict.fromkeys(SERVING_MEASURES, "double")
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in types.items()
    )
    path = files.resolve_dataset_path(spark, path)
    df = spark.read.parquet(path)
    folder = f"{path}/{files.CHANGES_FOLDER}"
    if change_paths := _list_change_folders(spark, folder):
        changes = spark.read.option("basePath", folder).parquet(*change_paths)
        latest_changes = latest_per_key(changes, FACT_KEY, ["refresh"]).drop("refresh")
        df = bloom_anti_join(df, changes, FACT_KEY, _SERIES_MONTH).unionByName(
            latest_changes
        )
    return df.selectExpr(*cast_exprs)


def _list_change_folders(spark: SparkSession, folder: str) -> list[str]:
    candidate_paths = (f"{folder}/refresh={refresh_id}" for refresh_id in count())
    return list(takewhile(lambda path: files.exists(spark, path), candidate_paths))


def _cast_measures_to_double(serving: DataFrame) -> DataFrame:
    """Cast the five serving measures to double, preserving nulls."""
    return serving.withColumns(
        {name: col(name).cast("double") for name in SERVING_MEASURES}
    )
