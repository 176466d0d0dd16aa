"""Daily reject trends per feed, used to detect changes in a publisher's format."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    lag,
    lit,
    posexplode,
    struct,
)

from ratemill.ingest.parsing import REJECT_REASONS
from ratemill.schemas import REQUEST_KEY


def reject_trends(records: DataFrame) -> DataFrame:
    """Count rejects per feed, requested date and reason, with their share of that day's records.

    `prev_share` is the same reason's share on `prev_date`, the feed's most recent earlier day with
    any records. Each day is aggregated to one row of counts before the shuffle, so a feed's window
    partition is bounded by its number of days.
    """
    reason_counts = array(
        *(count_if(col("reject_reason") == name) for name in REJECT_REASONS)
    )
    daily_counts = records.groupBy(*REQUEST_KEY).agg(
        count("pos").alias("total_records"), reason_counts.alias("counts")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("requested_date")
    previous_day = lag(struct("requested_date", "total_records", "counts")).over(
        feed_window
    )
    return (
        daily_counts.filter("total_records > 0")
        .withColumn("before", previous_day)
        .select("*", posexplode("counts").alias("reason", "rejected_records"))
        .filter("rejected_records > 0")
        .select(
            *REQUEST_KEY,
            get(lit(list(REJECT_REASONS)), "reason").alias("reject_reason"),
            "rejected_records",
            "total_records",
            expr("rejected_records / total_records AS reject_share"),
            expr("before.requested_date AS prev_date"),
            expr("before.counts[reason] / before.total_records AS prev_share"),
        )
    )
