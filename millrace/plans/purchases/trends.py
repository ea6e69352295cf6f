"""Sales trends: incremental daily and monthly aggregates, and a linear forecast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.amounts import round_to_cents, total
from millrace.functions.dates import month_number, month_start
from millrace.operators.totals import add_up
from millrace.scratch import materialize, scratch_scope
from millrace.sources.table import Table
from millrace.streaming.sinks import IncrementalAggregate

# Both aggregates store unrounded totals so that results do not depend on how uploads are batched.
DAILY_SALES_SCHEMA = (
    "purchasedate date, region string, purchase_count bigint, total_sales double"
)
MONTHLY_SALES_SCHEMA = "sales_month date, region string, purchase_count bigint, total_sales double, upload string"


class DailySales:
    """Sales aggregated by day and region, stored in a table with `DAILY_SALES_SCHEMA`."""

    def __init__(self, table: Table):
        self._totals = IncrementalAggregate.of_totals(table, ["purchasedate", "region"])

    def add(self, purchases: DataFrame, batch_label: str) -> None:
        """Aggregate a batch by purchase date, including any late-arriving purchases."""
        self._totals.add(
            _select_sales_measures(purchases, F.col("purchasedate")), batch_label
        )

    def read(self) -> DataFrame:
        """Return the daily aggregates with totals rounded to cents."""
        return self._totals.read().withColumn(
            "total_sales", round_to_cents("total_sales")
        )


class MonthlySales:
    """Sales by month and region, in a month-partitioned table with `MONTHLY_SALES_SCHEMA`."""

    def __init__(self, table: Table):
        self._table = table

    def refresh(self, purchases: DataFrame, upload_id: str) -> None:
        """Idempotently merge one upload into the aggregates, skipping purchases with a null date.

        The affected month partitions are overwritten together. Other partitions are left
        unchanged, and previously loaded purchases are not rescanned.
        """
        if self._table.ever_held(upload_id):
            return
        keys = ["sales_month", "region"]
        partition_key = F.date_format("sales_month", "yyyy-MM")
        measures = _select_sales_measures(
            purchases, F.trunc("purchasedate", "month").alias("sales_month")
        )
        with scratch_scope():
            batch_totals = materialize(add_up(measures, keys)).dropna(
                subset="sales_month"
            )
            affected_partitions = {
                name
                for (name,) in batch_totals.select(partition_key).distinct().collect()
            }
            existing = self._table.read_parts(affected_partitions).drop("upload")
            merged = add_up(existing.unionByName(batch_totals), keys).withColumn(
                "upload", F.lit(upload_id)
            )
            self._table.replace_parts(
                affected_partitions, merged, partition_key, upload_id
            )

    def read(self) -> DataFrame:
        """Return the aggregates rounded to cents, with the last `upload` to update each month."""
        return self._table.read().withColumn(
            "total_sales", round_to_cents("total_sales")
        )


def forecast_by_region(purchases: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast `months_ahead` months of sales per region using least squares linear regression.

    All regions are fitted over the same range, from the first month with a purchase to the last.
    Months without sales count as 0. They do not affect the regression sums, so no gap filling is
    needed.
    """
    month, sales = F.col("month"), F.col("sales")
    monthly = materialize(
        purchases.groupBy(
            "region", month_number(F.col("purchasedate")).alias("month")
        ).agg(total("totalsales").alias("sales"))
    ).dropna()
    first_month, last_month = (
        bound or 0 for bound in monthly.agg(F.min(month), F.max(month)).first()
    )
    num_months = last_month - first_month + 1
    mean_month = (first_month + last_month) / 2
    sum_of_squares = num_months * (num_months**2 - 1) / 12
    slope = (
        F.sum(sales * (month - mean_month)) / sum_of_squares
        if num_months > 1
        else F.lit(0.0)
    )
    return (
        monthly.groupBy("region")
        .agg((total(sales) / num_months).alias("mean"), slope.alias("slope"))
        .withColumn(
            "month",
            F.explode(
                F.sequence(F.lit(last_month + 1), F.lit(last_month + months_ahead))
            ),
        )
        .select(
            "region",
            month_start(month).alias("forecast_month"),
            (F.col("mean") + F.col("slope") * (month - mean_month)).alias(
                "forecast_sales"
            ),
        )
    )


def _select_sales_measures(purchases: DataFrame, period: Column) -> DataFrame:
    return purchases.select(
        period,
        "region",
        F.lit(1).alias("purchase_count"),
        F.col("totalsales").alias("total_sales"),
    )
