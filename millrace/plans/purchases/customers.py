"""Customer analytics on flattened purchases. A null `customerid` is not treated as a customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.amounts import round_to_cents, total
from millrace.operators.components import connected_components
from millrace.operators.joins import Lookup
from millrace.operators.ranking import top
from millrace.operators.totals import add_up
from millrace.scratch import materialize
from millrace.sources.table import Table, as_struct
from millrace.streaming.sinks import IncrementalAggregate

CUSTOMER_SCHEMA = (
    "customerid bigint, name string, email string, region string, country string, "
    "last_purchase_date date"
)
# The dimension also stores each row's source purchase, as a tiebreaker for later upserts.
CUSTOMER_DIMENSION_SCHEMA = f"{CUSTOMER_SCHEMA}, doc_id bigint, element_index bigint"

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14


def top_customers(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` customers by total spend."""
    customer_spend = purchases.groupBy("customerid").agg(
        F.count("*").alias("purchase_count"), total("totalsales").alias("total_spend")
    )
    valid_spend = customer_spend.filter(
        F.col("customerid").isNotNull() & F.col("total_spend").isNotNull()
    )
    return top(valid_spend, count, round_to_cents("total_spend"), ["customerid"])


def customers_by_country(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and a HyperLogLog estimate of distinct customers per country."""
    sketch = F.hll_sketch_agg("customerid", _HLL_PRECISION_BITS)
    return purchases.groupBy("country").agg(
        F.count("*").alias("purchase_count"),
        F.hll_sketch_estimate(sketch).alias("customer_estimate"),
    )


def create_customer_dimension(table: Table) -> IncrementalAggregate:
    """Create an aggregate that keeps each customer's latest `select_customer_details` row in `table`.

    Rows are ordered by purchase date, so late-arriving data never overwrites a newer record.
    """
    order_by = ["last_purchase_date", "doc_id", "element_index"]
    return IncrementalAggregate.of_latest(table, ["customerid"], order_by)


def select_customer_details(purchases: DataFrame) -> DataFrame:
    """Project purchases with a non-null `customerid` onto `CUSTOMER_DIMENSION_SCHEMA`."""
    return (
        purchases.filter(F.col("customerid").isNotNull())
        .withColumnRenamed("purchasedate", "last_purchase_date")
        .select(as_struct(CUSTOMER_DIMENSION_SCHEMA).names)
    )


def resolve_identities(purchases: DataFrame) -> DataFrame:
    """Group the customer ids that share an email, directly or transitively.

    `group_id` is the group's minimum id. Emails are trimmed and lowercased before matching. Each id
    is linked only to the minimum id for its email, so an email shared by n ids produces n edges.
    """
    normalized_email = F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email")
    customer_emails = materialize(
        purchases.select("customerid", normalized_email)
        .dropna(subset="customerid")
        .distinct()
    )
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(F.min("customerid").alias("first_user"), F.count("email").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = (
        Lookup(shared_emails, "email")
        .join(customer_emails, "inner")
        .select("customerid", "first_user")
    )
    components = connected_components(edges).toDF("customerid", "group_id")

    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customers = (
        components.union(customer_emails.select("customerid", "customerid"))
        .groupBy("customerid")
        .agg(F.min("group_id").alias("group_id"))
    )
    return Lookup(group_sizes, "group_id").join(customers).fillna({"group_size": 1})


def spend_by_person(purchases: DataFrame) -> DataFrame:
    """Return the purchase count, total spend and customer id count per `resolve_identities` group."""
    totals_by_email = materialize(
        purchases.groupBy("customerid", "email").agg(
            F.count("*").alias("purchase_count"),
            total("totalsales").alias("total_spend"),
        )
    )
    totals_by_id = add_up(totals_by_email.drop("email"), ["customerid"])
    totals_with_group = totals_by_id.join(
        resolve_identities(totals_by_email), "customerid"
    ).drop("customerid")
    return add_up(totals_with_group, ["group_id", "group_size"])
