"""Dashboard refresh job: write the serving export and derive each page's dataset from it."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from ratemill.analytics import dashboard
from ratemill.concurrency import run_concurrently
from ratemill.sources.export import read_export, write_export
from ratemill.sources.files import write_and_read
from ratemill.sources.scratch import Scratch

PAGES = {
    "kpi_cards": dashboard.kpi_cards,
    "selection_movers": dashboard.movers,
    "selection_history": dashboard.history,
    "selection_indexed": dashboard.indexed,
    "selection_change": dashboard.period_change,
}


def refresh_dashboard(
    serving: DataFrame, selections: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Overwrite `<folder>/serving` and `<folder>/<page>` for all `PAGES`, and return the pages.

    The selections are applied to the export once, and the result is reused for every page.
    """
    spark = serving.sparkSession
    write_export(serving, f"{folder}/serving")
    exported = read_export(spark, f"{folder}/serving")
    with Scratch(spark) as scratch:
        selected = scratch.hold(dashboard.get_selected_series(exported, selections))

        def write_page(name: str) -> DataFrame:
            return write_and_read(PAGES[name](selected), f"{folder}/{name}")

        return dict(
            zip(
                PAGES,
                run_concurrently(spark, *(partial(write_page, name) for name in PAGES)),
            )
        )


def page_sizes(pages: dict[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct currencies per `dataset` and selection."""
    labelled_pages = (
        page_df.select(lit(name).alias("dataset"), "selection_id", "currency_code")
        for name, page_df in pages.items()
    )
    all_pages = reduce(DataFrame.unionByName, labelled_pages)
    return all_pages.groupBy("dataset", "selection_id").agg(
        count("*").alias("row_count"),
        count_distinct("currency_code").alias("currencies"),
    )
