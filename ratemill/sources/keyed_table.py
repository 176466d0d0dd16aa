"""Merge-on-read upserts for a partitioned Parquet dataset, which has no native MERGE.

An upsert compares the incoming rows with the table and appends only the changes. Inserts go to base
files (`part-*`). Updates go to correction files (`correction-*`) with the key's next `revision`,
and readers filter out the superseded rows. Once corrections exceed a threshold share of a
partition, it is compacted with dynamic partition overwrite, which bounds write amplification.

Spark stages all files and commits them only after all tasks succeed, so a lost executor or a failed
job cannot corrupt the table, and rerunning the upsert completes it. The commit is not atomic for
readers, and a table supports only one writer at a time.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from ratemill.ingest.constraints import ConstraintError
from ratemill.operators.merge import OUTCOMES, classify_upsert
from ratemill.operators.ranking import top_per_group
from ratemill.operators.sieve import bloom_semi_join, bloom_anti_join
from ratemill.operators.skew import is_auto_broadcast, get_shuffle_partitions
from ratemill.sources.files import (
    append_writer,
    file_sizes,
    recover_interrupted_overwrite,
    has_glob_match,
    observe_aggregates,
    find_uncommitted_partitions,
)
from ratemill.sources.scratch import Scratch

log = logging.getLogger(__name__)

_PLAIN, _CORRECTION = "part", "correction"
# Compact a partition when its corrections exceed this fraction of its base size, plus a margin.
_COMPACTION_THRESHOLD = 0.25
_COMPACTION_MARGIN_BYTES = 4 << 20
# Estimated cost of opening a file, so that many small correction files also trigger compaction.
_BYTES_PER_FILE = 64 << 10
# Writes of up to this many rows do not need to split a partition across tasks.
_ROWS_PER_TASK = 1_000_000


class InterruptedWriteError(OSError):
    """A partition is missing because its writer was killed. The next load recovers it."""


@dataclass(frozen=True)
class PartitionLayout:
    """An integer partition column, the SQL that derives it, and key columns to sort files by.

    The expression must be deterministic per key and have low enough cardinality to collect.
    `scatters` indicates that a batch of any size is likely to touch all partitions. `delivery`
    lists the key columns shared by rows that typically arrive together.
    """

    column: str
    expression: str
    order: Sequence[str]
    scatters: bool = False
    delivery: Sequence[str] = ()


def monthly_layout(
    date_column: str, column: str, order: Sequence[str], delivery: Sequence[str] = ()
) -> PartitionLayout:
    """Return a layout partitioned by the month of `date_column`, as yyyyMM."""
    month_expr = f"year({date_column}) * 100 + month({date_column})"
    return PartitionLayout(column, month_expr, order, delivery=delivery)


# A date prunes partitions. Within a month, file and page statistics prune by currency, then date.
RATES_BY_MONTH = monthly_layout(
    "rate_date",
    "rate_month",
    ["currency_code", "rate_date", "feed_id"],
    ["feed_id", "rate_date"],
)

# For tables with one row per series.
SERIES_BY_FEED = PartitionLayout(
    "feed_block", "pmod(hash(feed_id), 8)", ["feed_id", "currency_code"], scatters=True
)


@dataclass(frozen=True)
class MergeResult:
    """The result of comparing incoming rows with a table.

    `rows` holds the incoming rows with their `outcome` and is readable only while its `Scratch` is
    open. `updated_in` lists the partitions that receive a correction.
    """

    rows: DataFrame
    inserted: int
    updated: int
    unchanged: int
    updated_in: Sequence[int]

    @property
    def written(self) -> int:
        """The number of incoming keys."""
        return self.inserted + self.updated + self.unchanged


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet dataset that returns at most one row per `key` when read.

    `version` lists the columns of `schema` that identify which batch a row came from.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    layout: PartitionLayout
    version: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the current rows with the partition column; empty if nothing has been written.

        Raises `InterruptedWriteError` rather than silently omit a partition that needs recovery.
        """
        df = self._files()
        if (superseded_df := self._superseded()) is not None:
            df = df.join(superseded_df, superseded_df.columns, "left_anti")
        return df.select(*self.schema.names, self.layout.column)

    def read_all(self) -> DataFrame:
        """Return the same rows as `read`, optimized for a full table scan.

        Reads all correction files regardless of downstream filters, but shuffles only the rows
        that share their `delivery` columns with a corrected row.
        """
        df = self._files()
        if (superseded_df := self._superseded()) is not None:
            df = bloom_anti_join(
                df, superseded_df, superseded_df.columns, self._delivery
            )
        return df.select(*self.schema.names, self.layout.column)

    def keys(self) -> DataFrame:
        """Return the key columns without a join. A key is repeated once per correction."""
        return self._files().select(*self.key)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows of only the partitions that the keys in `keys_df` map to."""
        partitions_df = keys_df.selectExpr(
            f"{self.layout.expression} AS {self.layout.column}"
        )
        return self._within(self.read(), self._partitions_of(partitions_df))

    def is_empty(self) -> bool:
        """Return whether the table has no rows. Raises `InterruptedWriteError` like `read`."""
        if find_uncommitted_partitions(self.spark, self.path, self.layout.column):
            raise InterruptedWriteError(
                f"A write to {self.path} was killed; run the load again"
            )
        return not has_glob_match(self.spark, self.path, f"{self.layout.column}=*")

    def recover(self) -> None:
        """Complete any interrupted partition overwrite. Called at the start of every load."""
        recover_interrupted_overwrite(self.spark, self.path, self.layout.column)

    def upsert(self, df: DataFrame) -> int:
        """Upsert `df`, whose keys are assumed to be unique, and return its row count."""
        self.recover()
        if self.is_empty():
            return self._append(self._conformed(df))
        with Scratch(self.spark) as scratch:
            return self.apply(self.compare(scratch.hold(df), scratch)).written

    def compare(
        self,
        df: DataFrame,
        scratch: Scratch,
        *,
        order: Sequence[str] = (),
        newer_only: bool = False,
        broken_rule: Column | None = None,
        partitions: Collection[int] | None = None,
    ) -> MergeResult:
        """Compute the changes that upserting `df` would make, without applying them.

        Duplicate keys are resolved by keeping the last row by `order`. With `newer_only`, a stored
        row is replaced only by a greater version, so batches can be applied in any order. Raises
        `ConstraintError` if there are duplicate keys and no `order`, or if `broken_rule` is
        non-null for a row that remains after deduplication. The keys of `df` are scanned more than
        once; passing the `partitions` they can fall in saves one scan.
        """
        self.recover()
        group_cols = [self.layout.column, *self.key]
        value_cols = [name for name in self.schema.names if name not in self.key]
        compare_cols = (
            self.version
            if newer_only
            else [name for name in value_cols if name not in self.version]
        )
        value_struct, compare_struct = (
            f"struct({', '.join(names)})" for names in (value_cols, compare_cols)
        )
        incoming_df = self._conformed(df, f"struct({', '.join(order) or 0}) AS turn")
        stored_df = self._near(incoming_df, partitions).selectExpr(
            *group_cols, f"{compare_struct} AS old", "revision"
        )

        # One aggregation deduplicates incoming keys and pairs each with its latest stored revision.
        paired_df = (
            incoming_df.selectExpr(*group_cols, f"{value_struct} AS new", "turn")
            .unionByName(stored_df, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                expr("max_by(new, turn) AS new"),
                expr("max_by(old, revision) AS old"),
                expr("max(revision) + 1 AS revision"),
                expr("count(turn) AS copies"),
            )
            .filter("copies > 0")
        )
        new, old = (
            struct(*(f"{side}.{name}" for name in compare_cols))
            for side in ("new", "old")
        )
        outcome = classify_upsert(new, when(isnotnull("old"), old), newer_only).alias(
            "outcome"
        )
        unique_violation = (
            lit(None) if order else expr("if(copies > 1, 'unique_key', NULL)")
        )
        compared_df, observation = observe_aggregates(
            paired_df.select(
                *group_cols, "new.*", "revision", "copies", outcome
            ).withColumn(
                "broken", coalesce(lit(broken_rule), unique_violation).cast("string")
            ),
            broken="max(broken)",
            updated_in=f"collect_set(if(outcome = 'updated', {self.layout.column}, NULL))",
            **{name: f"count_if(outcome = '{name}')" for name in OUTCOMES},
        )
        compared_df = scratch.hold(compared_df.drop("copies", "broken"))
        metrics = observation.get
        if violated_rule := metrics.pop("broken"):
            raise ConstraintError(
                f"Rows for {self.path} break the rule {violated_rule}"
            )
        return MergeResult(compared_df, **metrics)

    def apply(self, result: MergeResult) -> MergeResult:
        """Write the inserts and updates found by `compare`. A replayed batch writes nothing."""
        if result.inserted:
            inserts_df = result.rows.filter("outcome = 'inserted'").drop(
                "outcome", "revision"
            )
            self._append(inserts_df, _PLAIN, result.inserted)
        if result.updated:
            corrections_df = result.rows.filter("outcome = 'updated'").drop("outcome")
            self._append(corrections_df, _CORRECTION, result.updated)
            self.compact(
                [part for part in result.updated_in if self._is_cluttered(part)]
            )
        log.info(
            "%s gained %d rows and %d corrections",
            self.path,
            result.inserted,
            result.updated,
        )
        return result

    def append_new(self, df: DataFrame) -> int:
        """Append rows whose key is not yet stored and return their count. Keys must be unique."""
        self.recover()
        with Scratch(self.spark) as scratch:
            incoming_df = scratch.hold(self._conformed(df))
            return self._append(
                incoming_df.join(self._near(incoming_df), [*self.key], "left_anti")
            )

    def compact(self, partitions: Collection[int] | None = None) -> None:
        """Rewrite `partitions`, by default all that have corrections, with one row per key."""
        self.recover()
        if partitions is None:
            partitions = self._partitions_of(self._files(f"{_CORRECTION}-*"))
        if partitions:
            # Range partitioning by file order co-locates a key's revisions, so no join is needed.
            revisions_df = self._in_ranges(self._within(self._files(), partitions))
            latest_df = top_per_group(
                revisions_df, self._file_order, [desc("revision")], 1
            )
            self._write(latest_df.drop("revision", "place"), None)

    def _files(self, pattern: str = "*") -> DataFrame:
        """Read files matching `pattern`, including superseded rows. Base rows have revision 0."""
        extra_fields = (
            StructField(name, IntegerType())
            for name in ("revision", self.layout.column)
        )
        schema = StructType([*self.schema, *extra_fields])
        if self.is_empty():
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(self.path, pathGlobFilter=pattern)
        return df.withColumn("revision", expr("coalesce(revision, 0)"))

    def _superseded(self) -> DataFrame | None:
        """Return the partition, key and revision of each superseded row; None if there are none."""
        if not has_glob_match(
            self.spark, self.path, f"{self.layout.column}=*/{_CORRECTION}-*"
        ):
            return None
        corrections_df = self._files(f"{_CORRECTION}-*")
        return corrections_df.selectExpr(
            self.layout.column, *self.key, "revision - 1 AS revision"
        )

    def _near(
        self, incoming_df: DataFrame, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Prefilter the stored rows to those that may match `incoming_df`, without a shuffle."""
        stored_df = self._files()
        if self.is_empty():
            return stored_df
        if not self.layout.scatters:
            stored_df = self._within(
                stored_df, partitions or self._partitions_of(incoming_df)
            )
        keys_df = incoming_df.select(*self.key)
        if is_auto_broadcast(keys_df):
            return stored_df.join(keys_df, [*self.key], "left_semi")
        return bloom_semi_join(stored_df, keys_df, self._delivery)

    def _conformed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `df` to the table schema and add the partition column.

        Missing version columns are filled with nulls.
        """
        missing_cols = set(self.version) - set(df.columns)
        cast_exprs = (
            f"CAST({'NULL' if field.name in missing_cols else field.name}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        partition_expr = expr(self.layout.expression)
        return df.selectExpr(*cast_exprs, *extra_exprs).withColumn(
            self.layout.column, partition_expr
        )

    def _partitions_of(self, df: DataFrame) -> list[int]:
        return df.agg(collect_set(self.layout.column)).first()[0]

    def _within(self, df: DataFrame, partitions: Collection[int]) -> DataFrame:
        in_list = ", ".join(str(partition) for partition in sorted(partitions))
        return df.filter(f"{self.layout.column} IN ({in_list})" if in_list else "false")

    def _is_cluttered(self, partition: int) -> bool:
        folder = f"{self.path}/{self.layout.column}={partition}"
        correction_sizes = file_sizes(self.spark, folder, f"{_CORRECTION}-*")
        excess_bytes = (
            sum(correction_sizes)
            + len(correction_sizes) * _BYTES_PER_FILE
            - _COMPACTION_MARGIN_BYTES
        )
        if excess_bytes <= 0:
            return False
        return excess_bytes > _COMPACTION_THRESHOLD * sum(
            file_sizes(self.spark, folder, f"{_PLAIN}-*")
        )

    @property
    def _delivery(self) -> Sequence[str]:
        return self.layout.delivery or self.key

    @property
    def _file_order(self) -> list[str]:
        remaining_key_cols = [
            name for name in self.key if name not in self.layout.order
        ]
        return [self.layout.column, *self.layout.order, *remaining_key_cols]

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        """Repartition by range so a large partition spans many tasks and a small one, one file."""
        return df.repartitionByRange(*self._file_order)

    def _append(
        self, df: DataFrame, name: str = _PLAIN, count: int | None = None
    ) -> int:
        if count is not None and count <= _ROWS_PER_TASK:
            return self._write(
                df.repartition(get_shuffle_partitions(df), self.layout.column), name
            )
        return self._write(self._in_ranges(df), name)

    def _write(self, df: DataFrame, append_prefix: str | None) -> int:
        """Append `df` as files prefixed `append_prefix`, or overwrite its partitions if None."""
        sorted_df, observation = observe_aggregates(
            df.sortWithinPartitions(*self._file_order), count="count(*)"
        )
        if append_prefix:
            writer = append_writer(sorted_df).option(
                "mapreduce.output.basename", append_prefix
            )
        else:
            writer = sorted_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.partitionBy(self.layout.column).parquet(self.path, compression="zstd")
        return observation.get["count"]
