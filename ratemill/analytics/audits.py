"""Data quality checks on the stored tables, and reconstruction of history lost to upserts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from ratemill.functions.money import unit_price_of
from ratemill.operators.merge import latest_per_key
from ratemill.operators.ranking import compute_range_bounds, range_bucket_index
from ratemill.operators.series import series_window, with_feed_latest_date
from ratemill.schemas import (
    ARRIVAL_ORDER,
    ATTRIBUTE_COLUMNS,
    FACT_KEY,
    MEASURE_COLUMNS,
    SERIES_KEY,
    STAGING_ORDER,
)

_FEED_DATE_KEY = ["feed_id", "rate_date"]
_DELIVERIES_PER_BUCKET = 1 << 24


def build_series_inventory(facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return every dimension row with the row count and date range of its facts."""
    fact_stats = facts.groupBy(*SERIES_KEY).agg(
        count("*").alias("fact_rows"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
    )
    dimension = currencies.select(*SERIES_KEY, *ATTRIBUTE_COLUMNS)
    return dimension.join(fact_stats, SERIES_KEY, "left").fillna({"fact_rows": 0})


def find_diff_mismatches(facts: DataFrame) -> DataFrame:
    """Find facts whose published `diff` does not match the change from the previous stored `rate`.

    A mismatch suggests a missing day or a correction. Like `rate`, `diff` is quoted per nominal.
    """
    return (
        facts.select(
            *FACT_KEY,
            lag("rate_date").over(series_window()).alias("prev_date"),
            "diff",
            (col("rate") - lag("rate").over(series_window())).alias("expected_diff"),
        )
        .filter(col("diff") != col("expected_diff"))
        .withColumn("discrepancy", col("diff") - col("expected_diff"))
    )


def nominal_drift(facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Find series whose stored unit prices are inconsistent with the dimension's current nominal."""
    is_consistent = unit_price_of(col("rate"), col("nominal")).eqNullSafe(
        col("rate_per_unit")
    )
    return (
        facts.join(currencies.select(*SERIES_KEY, "nominal"), SERIES_KEY)
        .withColumn("drift_date", when(~is_consistent, col("rate_date")))
        .groupBy(*SERIES_KEY, "nominal")
        .agg(
            count("*").alias("fact_rows"),
            count("drift_date").alias("drift_rows"),
            F.min("drift_date").alias("first_date"),
            F.max("drift_date").alias("last_date"),
        )
        .filter(col("drift_rows") > 0)
    )


def publication_coverage(facts: DataFrame) -> DataFrame:
    """Count missed weekdays and added or dropped currencies for each feed and loaded date.

    A currency is retained if its previous date equals the feed's previous date, so counting by
    previous date avoids comparing the currency lists of the two dates.
    """
    daily_counts = (
        facts.withColumn("seen_before", lag("rate_date").over(series_window()))
        .groupBy(*_FEED_DATE_KEY, "seen_before")
        .count()
        .groupBy(*_FEED_DATE_KEY)
        .agg(
            F.sum("count").alias("currencies"),
            F.max("seen_before").alias("last_seen"),
            max_by("count", "seen_before").alias("seen_then"),
        )
    )
    # After the aggregation, each feed has only one row per date.
    feed_window = Window.partitionBy("feed_id").orderBy("rate_date")
    prev_date = lag("rate_date").over(feed_window)
    retained_count = when(col("last_seen") == prev_date, col("seen_then")).when(
        prev_date.isNotNull(), 0
    )
    missed_weekdays = _count_weekdays_before(col("rate_date")) - _count_weekdays_before(
        date_add(prev_date, 1)
    )
    return daily_counts.select(
        *_FEED_DATE_KEY,
        "currencies",
        missed_weekdays.cast("int").alias("missed_weekdays"),
        (col("currencies") - retained_count).alias("added"),
        (lag("currencies").over(feed_window) - retained_count).alias("dropped"),
    )


def stale_series(facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Find currencies with no rate on their feed's latest date. The reports exclude these."""
    latest_rates = facts.groupBy(*SERIES_KEY).agg(
        F.max("rate_date").alias("last_date"),
        max_by("rate_per_unit", "rate_date").alias("last_rate_per_unit"),
    )
    days_behind = datediff("latest_date", "last_date").alias("days_behind")
    return (
        currencies.join(with_feed_latest_date(latest_rates, facts), SERIES_KEY, "left")
        .select(*SERIES_KEY, "name_en", "last_date", "last_rate_per_unit", days_behind)
        .filter(~col("days_behind").eqNullSafe(0))
    )


def reconcile_with_archive(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the keys where the stored facts differ from the latest delivered `rates`.

    `finding` is 'not_stored', 'differs', or 'not_published' for a stored rate that is missing from
    that date's publication. Dates not covered by the archive are ignored.
    """
    measures = struct(*MEASURE_COLUMNS)
    stored = col("stored")
    published = col("published")
    deliveries = rates.select(*FACT_KEY, *ARRIVAL_ORDER, measures.alias("published"))
    covered_facts = facts.join(
        rates.select(*_FEED_DATE_KEY).distinct(), _FEED_DATE_KEY, "left_semi"
    )
    finding = (
        when(stored.isNull(), "not_stored")
        .when(published.isNull(), "not_published")
        .otherwise("differs")
    )
    return (
        covered_facts.select(*FACT_KEY, measures.alias("stored"))
        .join(latest_per_key(deliveries, FACT_KEY, ARRIVAL_ORDER), FACT_KEY, "full")
        .filter(~stored.eqNullSafe(published))
        .select(
            *FACT_KEY,
            finding.alias("finding"),
            stored["rate"].alias("stored_rate"),
            published["rate"].alias("published_rate"),
        )
    )


def arrival_bucket(rates: DataFrame, stretches: int) -> Column:
    """Split `batch_seq` into `stretches` quantile buckets, or more if they would be too large.

    Quantile bounds keep bucket sizes balanced even when the sequence numbers are unevenly spaced.
    """
    num_buckets = max(stretches, rates.count() // _DELIVERIES_PER_BUCKET)
    return coalesce(
        range_bucket_index(
            "batch_seq", compute_range_bounds(rates, "batch_seq", num_buckets)
        ),
        lit(0),
    )


def find_rate_revisions(rates: DataFrame, stretches: int = 256) -> DataFrame:
    """Find deliveries that changed the measures of a previously delivered rate, numbered per key.

    Deliveries per key are unbounded, so `batch_seq` is split into `stretches` or more range buckets.
    A key's deliveries are compared within each bucket; one summary row per bucket then carries the
    last value and the running revision count across bucket boundaries.
    """
    bucket_key = [*FACT_KEY, "stretch"]
    new = col("new")
    old = col("old")
    arrival = struct(*ARRIVAL_ORDER)
    bucket_window = Window.partitionBy(*bucket_key).orderBy(*ARRIVAL_ORDER)
    changes = (
        rates.select(
            *FACT_KEY,
            *ARRIVAL_ORDER,
            arrival_bucket(rates, stretches).alias("stretch"),
            struct(*MEASURE_COLUMNS).alias("new"),
        )
        .withColumn("old", lag(new).over(bucket_window))
        .filter(~new.eqNullSafe(old))
        .withColumn("step", count(old).over(bucket_window))
    )
    key_window = Window.partitionBy(*FACT_KEY).orderBy("stretch")
    revised_at_boundary = coalesce(
        (col("opening") != col("carried")).cast("int"), lit(0)
    )
    cumulative_revisions = F.sum(col("steps") + revised_at_boundary).over(key_window)
    bucket_summaries = (
        changes.groupBy(*bucket_key)
        .agg(
            min_by(new, arrival).alias("opening"),
            max_by(new, arrival).alias("closing"),
            count(old).alias("steps"),
        )
        .withColumn("carried", lag("closing").over(key_window))
        .select(*bucket_key, "carried", "steps", cumulative_revisions.alias("so_far"))
        .filter(col("so_far") > 0)
    )
    revision_no = col("so_far") - col("steps") + col("step")
    return (
        changes.join(bucket_summaries, bucket_key)
        .withColumn("old", coalesce(old, "carried"))
        .filter(new != old)
        .select(
            *FACT_KEY,
            revision_no.cast("int").alias("revision_no"),
            *ARRIVAL_ORDER,
            old["rate"].alias("old_rate"),
            new["rate"].alias("new_rate"),
            old["diff"].alias("old_diff"),
            new["diff"].alias("new_diff"),
        )
    )


def build_currency_versions(rates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each currency's names and nominal from loadable staged rates.

    `valid_from` is inclusive. `valid_to` is exclusive and equals the next version's `valid_from`.
    """
    staged = rates.select(*FACT_KEY, *ATTRIBUTE_COLUMNS, *STAGING_ORDER)
    attributes = struct(*ATTRIBUTE_COLUMNS)
    return (
        latest_per_key(staged, FACT_KEY, STAGING_ORDER)
        .withColumn(
            "starts", ~attributes.eqNullSafe(lag(attributes).over(series_window()))
        )
        .filter("starts")
        .select(
            *SERIES_KEY,
            *ATTRIBUTE_COLUMNS,
            col("rate_date").alias("valid_from"),
            lead("rate_date").over(series_window()).alias("valid_to"),
        )
    )


def _count_weekdays_before(day: Column) -> Column:
    """Count weekdays (Monday to Friday) from a fixed reference Monday up to `day`, exclusive."""
    weekday = F.weekday(day)
    return floor((unix_date(day) - weekday) / 7) * 5 + least(weekday, lit(5))
