"""Streaming jobs over staged rates.

Each job processes the data that has arrived since its last run, then stops. It stores its output
table and checkpoint in `folder` and returns the table's current contents. Invalid rows are dropped.
Stored rows include `load_seq` and `pos`, so results are independent of arrival order and
micro-batch boundaries.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DateType, IntegerType, StringType

from ratemill.functions.display import direction_color
from ratemill.functions.money import percent_change
from ratemill.ingest.constraints import filter_loadable_rates
from ratemill.operators.as_of import (
    facts_in_adjacent_months,
    quoted_months,
    with_fact_as_of,
)
from ratemill.operators.merge import latest_per_key
from ratemill.operators.series import (
    series_window,
    collect_history,
    latest_rows_per_series,
    with_change,
)
from ratemill.schemas import (
    FACT_KEY,
    PERCENT,
    SERIES_KEY,
    STAGING_ORDER,
    UNIT_PRICE,
    build_schema,
)
from ratemill.sources.keyed_table import (
    RATES_BY_MONTH,
    SERIES_BY_FEED,
    KeyedTable,
    monthly_layout,
)
from ratemill.sources.scratch import Scratch
from ratemill.streaming.runner import drain

_QUOTE_COLUMNS = ["rate_date", "rate_per_unit", *STAGING_ORDER]
_CHANGES_SCHEMA = build_schema(
    *SERIES_KEY, *_QUOTE_COLUMNS, "prev_rate_per_unit", "pct_change"
)
_MONTHS_SCHEMA = build_schema(*SERIES_KEY, months=ArrayType(IntegerType()))
_CARDS_SCHEMA = build_schema(
    *FACT_KEY,
    "rate_per_unit",
    "pct_change",
    color=StringType(),
    quotes=ArrayType(build_schema(*_QUOTE_COLUMNS)),
)
_ALERTS_SCHEMA = build_schema(
    *STAGING_ORDER,
    *FACT_KEY,
    "rate_per_unit",
    baseline_date=DateType(),
    baseline_rate=UNIT_PRICE,
    move_pct=PERCENT,
)


def keep_daily_changes(staged: DataFrame, folder: str) -> DataFrame:
    """Maintain each rate's change, recomputing the row that follows a late or corrected rate.

    The previous and next rates can be in any month, so a small index table tracks the months of
    each series. A batch reads only the partitions holding its rates and their neighbours, and
    upserts only its rates and the rows immediately after them.
    """
    spark = staged.sparkSession
    table = KeyedTable(
        spark, f"{folder}/changes", _CHANGES_SCHEMA, FACT_KEY, RATES_BY_MONTH
    )
    month_index = KeyedTable(
        spark, f"{folder}/months", _MONTHS_SCHEMA, SERIES_KEY, SERIES_BY_FEED
    )

    def upsert_changes(batch_df: DataFrame, scratch: Scratch, _: int) -> None:
        incoming = scratch.hold(_latest_quotes(batch_df)).withColumn(
            "arrived", lit(True)
        )
        batch_months = scratch.hold(quoted_months(incoming))
        # Update the index first: a failure between the writes only leaves a harmless extra month.
        joined = batch_months.join(
            month_index.read().selectExpr(*SERIES_KEY, "months AS known"),
            SERIES_KEY,
            "left",
        )
        merged_months = expr("sort_array(array_union(months, coalesce(known, months)))")
        month_index.upsert(joined.withColumn("months", merged_months))

        stored = facts_in_adjacent_months(
            table.read(), month_index.read(), batch_months, look_ahead=True
        )
        # On replay, a rate may already be stored while the following row is still stale.
        merged = _merge_quotes(
            incoming,
            stored.select(*SERIES_KEY, *_QUOTE_COLUMNS),
            F.max("arrived").alias("arrived"),
        )
        needs_update = coalesce("arrived", lag("arrived").over(series_window()))
        table.upsert(
            with_change(merged).withColumn("outdated", needs_update).filter("outdated")
        )

    table.recover()
    month_index.recover()
    drain(staged, f"{folder}/progress", upsert_changes)
    return table.read().select(
        *FACT_KEY, "rate_per_unit", "prev_rate_per_unit", "pct_change"
    )


def keep_latest_rates(staged: DataFrame, folder: str) -> DataFrame:
    """Maintain a summary card per series with its latest rate, percent change and display colour.

    Dates are never deleted, so each card only needs to store its two most recent quotes.
    """
    table = KeyedTable(
        staged.sparkSession,
        f"{folder}/cards",
        _CARDS_SCHEMA,
        SERIES_KEY,
        SERIES_BY_FEED,
    )
    latest, previous = (try_element_at("quotes", lit(index)) for index in (-1, -2))
    card_columns = {
        "rate_date": latest["rate_date"],
        "rate_per_unit": latest["rate_per_unit"],
        "pct_change": percent_change(
            latest["rate_per_unit"], previous["rate_per_unit"]
        ),
    }

    def upsert_cards(batch_df: DataFrame, scratch: Scratch, _: int) -> None:
        incoming = scratch.hold(
            latest_rows_per_series(_latest_quotes(batch_df), 2).drop("recency")
        )
        affected = table.read().join(incoming, SERIES_KEY, "left_semi")
        cards = (
            latest_rows_per_series(
                _merge_quotes(incoming, affected.select(*SERIES_KEY, inline("quotes"))),
                2,
            )
            .groupBy(*SERIES_KEY)
            .agg(collect_history("rate_per_unit", *STAGING_ORDER).alias("quotes"))
            .withColumns(card_columns)
            .withColumn("color", direction_color(col("pct_change")))
        )
        table.upsert(cards)

    table.recover()
    drain(staged, f"{folder}/progress", upsert_cards)
    return table.read().select(*FACT_KEY, "rate_per_unit", "pct_change", "color")


def raise_move_alerts(
    staged: DataFrame, facts: DataFrame, folder: str, min_move_pct: float = 5
) -> DataFrame:
    """Append an alert for each rate that moves at least `min_move_pct` percent from its baseline.

    The baseline is the latest fact strictly before the rate's date. The months of each series are
    indexed once per run, so each batch reads only the months that contain its baselines.
    """
    layout = monthly_layout("rate_date", "rate_month", STAGING_ORDER)
    table = KeyedTable(
        staged.sparkSession, f"{folder}/alerts", _ALERTS_SCHEMA, STAGING_ORDER, layout
    )
    baseline_columns = {
        "baseline_date": col("fact.rate_date"),
        "baseline_rate": col("fact.rate_per_unit"),
        "move_pct": percent_change(col("rate_per_unit"), col("fact.rate_per_unit")),
    }
    with Scratch(staged.sparkSession) as run_scratch:
        get_month_index = cache(lambda: run_scratch.hold(quoted_months(facts)))

        def append_alerts(batch_df: DataFrame, scratch: Scratch, _: int) -> None:
            quotes = scratch.hold(_select_quotes(batch_df).distinct())
            pruned_facts = facts_in_adjacent_months(
                facts, get_month_index(), quoted_months(quotes), look_ahead=False
            )
            moves = with_fact_as_of(quotes, pruned_facts, same_day=False).withColumns(
                baseline_columns
            )
            table.append_new(moves.filter(F.abs("move_pct") >= min_move_pct))

        drain(staged, f"{folder}/progress", append_alerts)
    return table.read().select(*_ALERTS_SCHEMA.names)


def _select_quotes(batch_df: DataFrame) -> DataFrame:
    return filter_loadable_rates(batch_df).select(*SERIES_KEY, *_QUOTE_COLUMNS)


def _latest_quotes(batch_df: DataFrame) -> DataFrame:
    return latest_per_key(_select_quotes(batch_df), FACT_KEY, STAGING_ORDER)


def _merge_quotes(
    incoming: DataFrame, stored: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge incoming and stored quotes, keeping the latest per series and date.

    The result is partitioned by series key for downstream window functions.
    """
    combined = incoming.unionByName(stored, allowMissingColumns=True).repartition(
        *SERIES_KEY
    )
    latest = F.max(struct(*STAGING_ORDER, "rate_per_unit")).alias("last")
    return (
        combined.groupBy(*FACT_KEY)
        .agg(latest, *extra_aggs)
        .select("*", "last.*")
        .drop("last")
    )
