"""The serving view: every rate with its currency names and day-over-day change.

The change is computed once, here. Exports, reports and dashboards reuse it rather than
recomputing it, so it is consistent everywhere.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    first,
    isnotnull,
    isnull,
    last,
    struct,
    when,
)

from ratemill.functions.money import percent_change_sql
from ratemill.operators.merge import latest_per_key
from ratemill.operators.series import series_window, prune_to_series, with_change
from ratemill.schemas import (
    FACT_KEY,
    FACTS,
    MEASURE_COLUMNS,
    SERIES_KEY,
    SERVING,
    SERVING_LABELS,
    STAGING_ORDER,
)

VIEW_NAME = "v_rates_with_change"


def serving_rows(facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return each fact that has a dimension row, with its change and current names and nominal.

    The window and the join use the same partitioning, and the names are never shuffled with the
    facts.
    """
    labels = currencies.select(*SERIES_KEY, *SERVING_LABELS)
    return (
        with_change(facts.select(*FACTS.names))
        .join(labels, SERIES_KEY)
        .select(*SERVING.names)
    )


def build_sorted_serving_rows(facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Build `serving_rows` sorted by series and date, using a single shuffle.

    Sorting after the join would reshuffle all the data, including the names. Instead, dimension
    rows are unioned in with a null date, so each sorts first in its series and its labels are
    forward-filled onto the facts.
    """
    dimension_rows = currencies.select(
        *SERIES_KEY, struct(*SERVING_LABELS).alias("labels")
    )
    combined = facts.select(*FACTS.names).unionByName(
        dimension_rows, allowMissingColumns=True
    )
    cumulative_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        combined.repartitionByRange(*SERIES_KEY)
        .withColumn("labels", first("labels").over(cumulative_window))
        .transform(with_change)
        .filter(isnotnull("rate_date") & isnotnull("labels"))
        .select("*", "labels.*")
        .select(*SERVING.names)
        .orderBy(*FACT_KEY)
    )


def register_view(facts: DataFrame, currencies: DataFrame) -> None:
    """Open the serving rows to SQL in this session as `v_rates_with_change`."""
    serving_rows(facts, currencies).createOrReplaceTempView(VIEW_NAME)


def build_serving_sql(facts: str, currencies: str) -> str:
    """Build the SQL equivalent of `serving_rows` over two catalog tables, for a persistent view."""
    series_key_sql = ", ".join(SERIES_KEY)
    return f"""
        SELECT {", ".join(name for name in SERVING.names if name != "pct_change")},
               {percent_change_sql("rate_per_unit", "prev_rate_per_unit")} AS pct_change
        FROM (
            SELECT *, lag(rate_per_unit) OVER (PARTITION BY {series_key_sql} ORDER BY rate_date)
                          AS prev_rate_per_unit
            FROM {facts}
        )
        JOIN {currencies} USING ({series_key_sql})
    """


def compute_serving_delta(
    rates: DataFrame, facts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return the serving rows that upserting the staged `rates` would insert or update.

    `rates` must have unique keys. `reason` is 'new', 'corrected', 'previous_changed' (the row after
    a late-arriving or corrected rate) or 'relabelled'. The before and after states of each series
    are computed in a single pass.
    """
    labels = struct(*SERVING_LABELS)
    measures = struct(*MEASURE_COLUMNS)
    affected_series = latest_per_key(
        rates.select(*SERIES_KEY, *STAGING_ORDER, labels.alias("labels")),
        SERIES_KEY,
        STAGING_ORDER,
    ).join(
        currencies.select(*SERIES_KEY, labels.alias("old_labels")), SERIES_KEY, "left"
    )
    old_measures, new_measures = (
        first(col_name, ignorenulls=True) for col_name in ("old", "new")
    )
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    reason = (
        when(isnull("old") | isnull("old_labels"), "new")
        .when(measures != col("old"), "corrected")
        .when(~equal_null("prev_rate_per_unit", "old_previous"), "previous_changed")
        .when(col("labels") != col("old_labels"), "relabelled")
    )
    (facts,) = prune_to_series(rates, facts)
    return (
        facts.select(*FACT_KEY, measures.alias("old"))
        .unionByName(
            rates.select(*FACT_KEY, measures.alias("new")), allowMissingColumns=True
        )
        .repartition(*SERIES_KEY)
        .groupBy(*FACT_KEY)
        .agg(
            old_measures.alias("old"), coalesce(new_measures, old_measures).alias("new")
        )
        .select(*FACT_KEY, "old", "new.*")
        .withColumn(
            "old_previous",
            last("old.rate_per_unit", ignorenulls=True).over(preceding_window),
        )
        .transform(with_change)
        .join(affected_series, SERIES_KEY)
        .select("*", "labels.*", reason.alias("reason"))
        .filter(isnotnull("reason"))
        .select(*SERVING.names, "reason")
    )
