"""Star-schema warehouse: a currency dimension and a rate fact table, queryable through Spark SQL.

    <root>/dim_currency/feed_block=<n>/     one current row per series
    <root>/fact_rates/rate_month=<yyyyMM>/  one current row per series and publication date
    <root>/serving/                         the serving export
    <root>/logs/<name>/run_id=<id>/         rejected rows and reports for each run

The catalog tables `dim_currency_revisions` and `fact_rates_revisions` point at those directories
and include all stored revisions. The views `dim_currency` and `fact_rates` expose the current rows,
and `v_rates_with_change` exposes the serving rows. All of them persist across Spark sessions.
"""

import hashlib
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratemill.analytics.serving import (
    VIEW_NAME,
    serving_rows,
    build_serving_sql,
    build_sorted_serving_rows,
)
from ratemill.concurrency import run_concurrently
from ratemill.ingest.constraints import first_violated_rule
from ratemill.operators.merge import with_upsert_outcome
from ratemill.operators.series import prune_to_series
from ratemill.operators.skew import estimate_sort_partitions
from ratemill.schemas import (
    ARRIVAL_ORDER,
    CURRENCIES,
    FACT_KEY,
    FACTS,
    RATE_COLUMNS,
    SERIES_KEY,
    build_schema,
)
from ratemill.session import joining_in_place
from ratemill.sources.export import (
    RefreshResult,
    apply_changes,
    read_export,
    write_export,
)
from ratemill.sources.files import make_folder, overwrite, qualify_path
from ratemill.sources.keyed_table import (
    RATES_BY_MONTH,
    SERIES_BY_FEED,
    KeyedTable,
    MergeResult,
)
from ratemill.sources.scratch import Scratch

DEFAULT_NOMINAL = 1

_TABLE_COMMENTS = {
    "dim_currency": "The currencies of each feed, with the names and nominal loaded last",
    "fact_rates": "Published rates, one row per feed, currency and day of publication",
    VIEW_NAME: "Every rate with the names of its currency and its change since the one before",
    "revision": "How often the key had been corrected when the row was written; null if never",
    "feed_id": "The publisher",
    "currency_code": "Alphabetic code of up to three characters; case matters",
    "iso_numeric": "Numeric code; leading zeros matter",
    "nominal": "How many units of the currency one rate pays for",
    "rate_date": "Day of publication, as the record states it",
    "rate": "Price of the nominal in the home currency of the feed",
    "rate_per_unit": "Price of one unit, by the nominal of that day",
    "diff": "Change of rate as the publisher stated it",
    "batch_seq": "The payload that delivered the row; null if it came another way",
    "pos": "Position of the record in its delivery",
}


@dataclass(frozen=True)
class StoreResult:
    """Merge results for the dimension and fact tables after upserting one batch of rates."""

    currencies: MergeResult
    facts: MergeResult


def compare_rates(
    table: KeyedTable,
    rates: DataFrame,
    order: Sequence[str],
    scratch: Scratch,
    **options,
) -> MergeResult:
    """Compute the changes from upserting `rates`, keeping the last row per key by `order`.

    Raises `ConstraintError` if a row to be written violates a constraint, or if `order` is empty
    and there are duplicate keys. `options` are passed to `KeyedTable.compare`.
    """
    violated_rule = first_violated_rule(
        [name for name in table.schema.names if name in RATE_COLUMNS]
    )
    return table.compare(
        rates, scratch, order=order, broken_rule=violated_rule, **options
    )


def new_run_id() -> str:
    """Generate a unique, chronologically sortable ID for a run's logs."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def short_hash(path: str) -> str:
    """Return a short, deterministic hash of `path` for use in alphanumeric identifiers."""
    return hashlib.sha256(path.encode()).hexdigest()[:12]


class Warehouse:
    """Tables stored under `root` and registered in `database` (derived from `root` by default)."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"rates_{short_hash(self.root)}"
        self.export_path = f"{self.root}/serving"
        self.currencies = KeyedTable(
            spark,
            f"{self.root}/dim_currency",
            build_schema(*CURRENCIES.names, *ARRIVAL_ORDER),
            SERIES_KEY,
            SERIES_BY_FEED,
            version=ARRIVAL_ORDER,
        )
        self.facts = KeyedTable(
            spark,
            f"{self.root}/fact_rates",
            build_schema(*FACTS.names, *ARRIVAL_ORDER),
            FACT_KEY,
            RATES_BY_MONTH,
            version=ARRIVAL_ORDER,
        )
        self._tables = {"dim_currency": self.currencies, "fact_rates": self.facts}

    def recover(self) -> None:
        """Recover from interrupted writes. Loads call this before reading any data."""
        for table in self._tables.values():
            table.recover()

    def bootstrap(self) -> None:
        """Prepare for a load by calling `recover`, then `register`. Safe to call on every run."""
        self.recover()
        self.register()

    def register(self) -> None:
        """Create both tables in the catalog if absent, and create or replace the views."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {self._at(self.root)}"
        )
        for name, table in self._tables.items():
            make_folder(self.spark, table.path)
            self.spark.sql(self._create_table(name, table))
            self._create_view(name, self._current_rows(name, table))
        star_tables = self.table_name("fact_rates"), self.table_name("dim_currency")
        self._create_view(VIEW_NAME, build_serving_sql(*star_tables))
        self.refresh_catalog()

    def refresh_catalog(self) -> None:
        """Refresh the catalog so that new partitions and files are visible to SQL queries."""
        if self.spark.catalog.databaseExists(self.database):
            for name in self._tables:
                self.spark.catalog.recoverPartitions(
                    self.table_name(f"{name}_revisions")
                )

    def table_name(self, name: str) -> str:
        """Return the qualified name of a table or view in this warehouse."""
        return f"`{self.database}`.{name}"

    def import_currencies(self, currencies: DataFrame, *, trusted: bool = False) -> int:
        """Upsert dimension rows like `import_facts`; a missing `nominal` column defaults to 1."""
        if "nominal" not in currencies.columns:
            currencies = currencies.withColumn("nominal", lit(DEFAULT_NOMINAL))
        return self._import(self.currencies, currencies, trusted)

    def import_facts(self, facts: DataFrame, *, trusted: bool = False) -> int:
        """Upsert prepared fact rows, failing on any constraint violation or duplicate key.

        `trusted` skips validation and is intended for migrating an existing warehouse table as is.
        """
        return self._import(self.facts, facts, trusted)

    def store(
        self,
        rates: DataFrame,
        order: Sequence[str],
        scratch: Scratch,
        *,
        newer_only: bool = False,
        months: Collection[int] | None = None,
    ) -> StoreResult:
        """Upsert typed rates into both tables, keeping the last row per key by `order`.

        Nothing is written if a rate violates a constraint. The dimension is written first to
        preserve referential integrity. If the job fails between the two writes, retrying with the
        same rates completes the load. Call `publish` or `refresh_catalog` after the last batch.
        `months` optionally lists the month partitions (yyyyMM) that the rates fall in.
        """
        compare = partial(
            compare_rates, order=order, scratch=scratch, newer_only=newer_only
        )
        currency_changes, fact_changes = run_concurrently(
            self.spark,
            lambda: compare(self.currencies, rates),
            lambda: compare(self.facts, rates, partitions=months),
        )
        return StoreResult(
            self.currencies.apply(currency_changes), self.facts.apply(fact_changes)
        )

    def compact(self) -> None:
        """Compact all revisions, leaving both directories as plain Parquet tables."""
        for table in self._tables.values():
            table.compact()
        self.refresh_catalog()

    def star(self) -> tuple[DataFrame, DataFrame]:
        """Return the current fact and dimension tables with the schemas the analytics expect."""
        facts = self.facts.read_all()
        currencies = self.currencies.read()
        return facts.select(*FACTS.names), currencies.select(*CURRENCIES.names)

    def rates(self) -> DataFrame:
        """Return the facts inner-joined to the currency dimension, with all its attributes."""
        return (
            self.facts.read_all()
            .join(self.currencies.read(), SERIES_KEY)
            .select(*RATE_COLUMNS)
        )

    def facts_between(
        self, start: date, end: date, code: str | None = None
    ) -> DataFrame:
        """Return facts in a date range, optionally for one currency, pruning month partitions."""
        month_bounds = (day.year * 100 + day.month for day in (start, end))
        facts = self.facts.read().filter(
            col("rate_month").between(*month_bounds)
            & col("rate_date").between(start, end)
        )
        filtered = facts if code is None else facts.filter(col("currency_code") == code)
        return filtered.select(*FACTS.names)

    def serving_rows(self) -> DataFrame:
        """Return the serving view computed from the current tables."""
        return serving_rows(*self.star())

    def export(self) -> int:
        """Overwrite the export with the full serving view and return the row count.

        A fixed lookback window is not enough: a late or corrected rate affects the change of the
        next observation regardless of the gap, and renaming a currency affects every date.
        """
        return write_export(build_sorted_serving_rows(*self.star()), self.export_path)

    def refresh_export(self, loaded_rates: DataFrame) -> RefreshResult:
        """Incrementally refresh the export for the series in `loaded_rates`, writing only changes.

        The tables are diffed against the export itself, so retrying after a partial failure is
        safe. One shuffle by series key is reused for the rate changes, dimension join and diff.
        """
        facts, currencies = self.star()
        inputs = *prune_to_series(loaded_rates, facts, self.read_export()), currencies
        num_partitions = estimate_sort_partitions(self.facts.keys())
        current, exported, dimension = (
            df.repartition(num_partitions, *SERIES_KEY) for df in inputs
        )
        with joining_in_place(self.spark):
            changes = with_upsert_outcome(
                serving_rows(current, dimension), exported, FACT_KEY
            )
            return apply_changes(changes, self.export_path)

    def publish(self) -> int:
        """Write the export and refresh the catalog, returning the number of rows exported."""
        return run_concurrently(self.spark, self.export, self.refresh_catalog)[0]

    def read_export(self) -> DataFrame:
        """Read the latest export."""
        return read_export(self.spark, self.export_path)

    def write_log(self, name: str, run_id: str, df: DataFrame) -> DataFrame:
        """Overwrite the `run_id` partition of the log `name` with `df` and read it back."""
        path = f"{self.root}/logs/{name}/run_id={run_id}"
        overwrite(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_log(self, name: str) -> DataFrame:
        """Read the log `name` across all runs, including the `run_id` partition column."""
        return self.spark.read.parquet(f"{self.root}/logs/{name}")

    def _import(self, table: KeyedTable, df: DataFrame, trusted: bool) -> int:
        if trusted:
            return table.upsert(df)
        with Scratch(self.spark) as scratch:
            return table.apply(compare_rates(table, df, (), scratch)).written

    def _create_view(self, name: str, query: str) -> None:
        view = self.table_name(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{_TABLE_COMMENTS[name]}' AS {query}"
        )

    def _current_rows(self, name: str, table: KeyedTable) -> str:
        join_keys = table.layout.column, *table.key
        revisions_table = self.table_name(f"{name}_revisions")
        return f"""
            SELECT {", ".join((*table.schema.names, table.layout.column))}
            FROM {revisions_table} stored
            LEFT ANTI JOIN {revisions_table} later
              ON {" AND ".join(f"later.{column} = stored.{column}" for column in join_keys)}
             AND later.revision = coalesce(stored.revision, 0) + 1
        """

    def _create_table(self, name: str, table: KeyedTable) -> str:
        column_defs = ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            + (f" DEFAULT {DEFAULT_NOMINAL}" if field.name == "nominal" else "")
            + (
                f" COMMENT '{_TABLE_COMMENTS[field.name]}'"
                if field.name in _TABLE_COMMENTS
                else ""
            )
            for field in table.schema
        )
        return f"""
            CREATE TABLE IF NOT EXISTS {self.table_name(f"{name}_revisions")}
            ({column_defs}, revision INT COMMENT '{_TABLE_COMMENTS["revision"]}')
            USING parquet
            PARTITIONED BY ({table.layout.column} INT)
            COMMENT '{_TABLE_COMMENTS[name]}'
            {self._at(table.path)}
        """

    def _at(self, path: str) -> str:
        """Build a LOCATION clause with a fully qualified path.

        The catalog would otherwise resolve a relative path against its own directory.
        """
        escaped_path = (
            qualify_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"
