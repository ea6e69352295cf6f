"""Look up product dimension IDs for purchases, which reference products by name rather than ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import Lookup
from millrace.scratch import materialize

SALES_FACT_SCHEMA = (
    "doc_id bigint, element_index bigint, purchasedate date, customerid bigint, productid string, "
    "match_count bigint, quantity bigint, totalsales double"
)


def link_to_products(purchases: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Return each purchase with its lowest matching `productid` and the `match_count` of matching IDs.

    Products match on name, and also on category unless it is null on either side. Matches are
    pre-aggregated on the dimension side so that the joins cannot duplicate purchases.
    """
    category = F.col("category")
    product = F.struct("productname", "productid").alias("product")
    product_categories_df = materialize(
        dimension_df.dropna(subset=["productname", "productid"])
        .select(product, category)
        .distinct()
    )
    # A product with a null-category row is a wildcard (`open`): it matches every category but must count once.
    product_lookup = Lookup(
        product_categories_df.groupBy("product").agg(
            F.bool_or(category.isNull()).alias("open")
        ),
        "product",
    )
    product_id = F.col("product.productid")
    wildcard_id = F.when(F.col("open"), F.col("product.productid"))
    by_name_df = product_lookup.rows.groupBy("product.productname").agg(
        F.count(product_id).alias("all_count"),
        F.min(product_id).alias("all_least"),
        F.count(wildcard_id).alias("open_count"),
        F.min(wildcard_id).alias("open_least"),
    )
    by_category_df = (
        product_lookup.join(product_categories_df)
        .filter("NOT open")
        .groupBy(F.struct("product.productname", category).alias("shelf"))
        .agg(
            F.count(product_id).alias("own_count"), F.min(product_id).alias("own_least")
        )
    )

    keyed_purchases_df = purchases.withColumn(
        "shelf", F.struct("productname", category)
    )
    joined_by_name_df = Lookup(by_name_df, "productname").join(keyed_purchases_df)
    category_match_count = F.zeroifnull("open_count") + F.zeroifnull("own_count")
    match_count = F.when(category.isNull(), F.zeroifnull("all_count")).otherwise(
        category_match_count
    )
    category_min_id = F.least("open_least", "own_least")
    min_id = F.when(category.isNull(), F.col("all_least")).otherwise(category_min_id)
    return (
        Lookup(by_category_df, "shelf")
        .join(joined_by_name_df, keys_from=keyed_purchases_df)
        .select(
            *purchases.columns,
            min_id.alias("productid"),
            match_count.alias("match_count")
        )
    )
