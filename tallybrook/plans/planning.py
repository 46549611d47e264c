"""Planning reports: order stream volume forecasting and customer clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallybrook.operators.clustering import cluster_profiles
from tallybrook.operators.windows import aggregate_tumbling_windows
from tallybrook.sources.tables import read_table, create_small_df
from tallybrook.storage import truncate_lineage

# Half-life of the exponential decay that weights historical days in the forecast.
HALF_LIFE_DAYS = 28

# Statuses whose proportions are used as the customer clustering features.
PROFILE_STATUSES = ("PENDING_PAYMENT", "PROCESSING", "COMPLETE", "CLOSED")


def forecast_last_week(records_df: DataFrame) -> DataFrame:
    """Return the ``actual`` and ``forecast`` hourly record counts for the last seven days.

    The forecast uses exponentially weighted means of the data before that week: the mean volume
    for the weekday, scaled by an hour-of-day seasonal factor.
    """
    counts_df = truncate_lineage(
        aggregate_tumbling_windows(
            records_df, "arrived_at", "1 hour", [], "count(*) AS actual"
        )
    )
    first_hour, last_day = counts_df.selectExpr(
        "min(window_start)", "date(max(window_start))"
    ).first()
    if first_hour is None:
        schema = "window_start timestamp_ntz, actual bigint, forecast double"
        return create_small_df(records_df.sparkSession, schema)

    num_days = max(7, (last_day - first_hour.date()).days + 1)
    calendar_df = records_df.sparkSession.range(24 * num_days).selectExpr(
        f"timestampadd(HOUR, 23 - id, timestamp_ntz '{last_day}') AS window_start",
        "id DIV 24 - 7 AS days_before_week",
    )
    is_history = (
        f"days_before_week >= 0 AND window_start >= timestamp_ntz '{first_hour}'"
    )
    hourly_df = calendar_df.join(counts_df, "window_start", "left").selectExpr(
        "window_start",
        "days_before_week",
        "coalesce(actual, 0) AS actual",
        f"if({is_history}, pow(0.5, days_before_week / {HALF_LIFE_DAYS}), 0) AS weight",
    )

    def weighted_mean_expr(date_part: str) -> str:
        window = f"OVER (PARTITION BY {date_part}(window_start))"
        return f"try_divide(sum(weight * actual) {window}, sum(weight) {window}) AS {date_part}_mean"

    hour_factor = (
        "try_divide(hour_mean, avg(hour_mean) OVER (PARTITION BY days_before_week))"
    )
    return (
        hourly_df.selectExpr(
            "*", weighted_mean_expr("weekday"), weighted_mean_expr("hour")
        )
        .filter("days_before_week < 0")
        .selectExpr(
            "window_start",
            "actual",
            # Round to six decimals so floating-point summation order does not affect the result.
            f"double(CAST(coalesce(weekday_mean * {hour_factor}, hour_mean, 0) AS decimal(28, 6)))"
            " AS forecast",
        )
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly volume for the last week of the order stream."""
    return forecast_last_week(read_table(spark, data_dir, "order_records"))


def cluster_customers(
    records_df: DataFrame, num_clusters: int = 4, min_records: int = 5
) -> DataFrame:
    """Cluster customers with at least ``min_records`` records by their status distribution."""
    share_columns = {f"{status.lower()}_share": status for status in PROFILE_STATUSES}
    profiles_df = (
        records_df.filter("order_customer_id IS NOT NULL")
        .filter(col("order_status").isin(*PROFILE_STATUSES))
        .groupBy("order_customer_id")
        .agg(
            expr("count(*) AS records"),
            *(
                expr(f"count_if(order_status = '{status}') / count(*) AS {column}")
                for column, status in share_columns.items()
            ),
        )
        .filter(f"records >= {min_records}")
    )
    return cluster_profiles(profiles_df, list(share_columns), num_clusters).drop(
        *share_columns
    )


def customer_status_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters, from reliable payers to those who abandon orders."""
    return cluster_customers(read_table(spark, data_dir, "order_records"))
