"""As-of join against the stored facts, with month pruning to limit the data it scans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    collect_set,
    explode,
    expr,
    last,
    lit,
    pmod,
    sort_array,
    struct,
    year,
)

from ratemill.operators.series import prune_to_series
from ratemill.schemas import FACT_KEY, SERIES_KEY

_SALT_BUCKETS = 256


def with_fact_as_of(
    df: DataFrame, facts: DataFrame, *, same_day: bool = True
) -> DataFrame:
    """Add `fact`: the `rate_date` and `rate_per_unit` of the series' latest fact as of each row.

    `fact` is null if there is no match. A fact on the row's own date matches only if `same_day` is
    true. A fact with a null date is treated as earlier than any date.

    The lookup dates are unioned with the facts, which are then forward-filled, so each row matches
    at most one fact. To handle hot dates, lookups are salted, deduplicated per salt bucket and
    joined back on the salted key.
    """
    salted_df = df.withColumn("_lane", pmod(F.hash(*df.columns), lit(_SALT_BUCKETS)))
    salted_key = [*FACT_KEY, "_lane"]
    same_day_order = asc_nulls_first("_lane") if same_day else asc_nulls_last("_lane")
    fill_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("rate_date", same_day_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fact_structs_df = facts.select(
        *FACT_KEY, struct("rate_date", "rate_per_unit").alias("fact")
    )
    filled_df = (
        salted_df.select(*salted_key)
        .distinct()
        .unionByName(fact_structs_df, allowMissingColumns=True)
        .withColumn("fact", last("fact", ignorenulls=True).over(fill_window))
    )
    return salted_df.join(filled_df, salted_key, "left").drop("_lane")


def to_year_month(date_col: str) -> Column:
    """Convert a date column to a yyyyMM integer."""
    return year(date_col) * 100 + F.month(date_col)


def quoted_months(facts: DataFrame) -> DataFrame:
    """Return one row per series with the sorted `months` in which it has facts."""
    months = sort_array(collect_set(to_year_month("rate_date")))
    return facts.groupBy(*SERIES_KEY).agg(months.alias("months"))


def facts_in_adjacent_months(
    facts: DataFrame,
    stored_months_df: DataFrame,
    incoming_months_df: DataFrame,
    *,
    look_ahead: bool,
) -> DataFrame:
    """Prune `facts` to the months of the incoming rates and the nearest months that have facts.

    `stored_months_df` and `incoming_months_df` are the `quoted_months` of the facts and of the
    incoming rates. The fact preceding each rate is always included; `look_ahead` also includes the
    following one. No other months are read.
    """
    month_exprs = ["month", "array_max(filter(months, other -> other < month))"]
    if look_ahead:
        month_exprs.append("array_min(filter(months, other -> other > month))")
    required_months_df = (
        incoming_months_df.withColumnRenamed("months", "arriving")
        .join(stored_months_df, SERIES_KEY)
        .withColumn("month", explode("arriving"))
        .selectExpr(f"explode(array({', '.join(month_exprs)})) AS month")
    )
    (months,) = required_months_df.agg(collect_set("month")).first()
    if "rate_month" in facts.columns:
        month_filter = col("rate_month").isin(months)
    else:
        # Date ranges can be pushed down to file statistics; a filter on a derived month cannot.
        month_starts = (
            f"make_date({month // 100}, {month % 100}, 1)" for month in months
        )
        date_ranges = (
            f"rate_date BETWEEN {start} AND last_day({start})" for start in month_starts
        )
        month_filter = expr(" OR ".join(date_ranges) or "false")
    return prune_to_series(incoming_months_df, facts.filter(month_filter))[0]
