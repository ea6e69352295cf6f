"""Customer segmentation based on recency, frequency and monetary (RFM) metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.amounts import round_to_cents, total
from millrace.scratch import materialize

_PROFILE_COLUMNS = ["customerid", "recency_days", "purchase_count", "total_spend"]


def build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Compute recency, purchase count and net spend per customer.

    `recency_days` is relative to the latest purchase date across all customers, and is null if the
    customer has no dated purchases. `total_spend` is null if none of their purchases has an amount.
    """
    customers = materialize(
        purchases.groupBy("customerid")
        .agg(
            F.max("purchasedate").alias("last_purchase"),
            F.count("*").alias("purchase_count"),
            round_to_cents(total("totalsales")).alias("total_spend"),
        )
        .filter(F.col("customerid").isNotNull())
        .sortWithinPartitions("customerid")
    )
    latest_date = customers.agg(F.max("last_purchase")).first()[0]
    recency = F.datediff(F.lit(latest_date).cast("date"), "last_purchase")
    return customers.withColumn("recency_days", recency).select(_PROFILE_COLUMNS)


@dataclass(frozen=True)
class SegmentationModel:
    """A k-means model of customer profiles; segment 1 has the highest combined RFM score.

    Features are log-transformed and standardized so that no single feature or outlier dominates.
    Missing recency is imputed with the training maximum, and missing spend with zero.
    """

    model: PipelineModel | None
    best_first: list[int]
    longest_recency: int

    @classmethod
    def learn(
        cls, profiles: DataFrame, count: int = 5, seed: int = 1
    ) -> SegmentationModel:
        """Fit `count` segments, or fewer if there aren't enough distinct profiles."""
        max_recency = profiles.agg(F.max("recency_days")).first()[0] or 0
        count = (
            profiles.select(_build_features(max_recency))
            .distinct()
            .limit(count)
            .count()
        )
        if count < 2:
            return cls(None, [], max_recency)
        features_df = profiles.select(
            array_to_vector(_build_features(max_recency)).alias("measures")
        )
        scaler = StandardScaler(
            inputCol="measures", outputCol="features", withMean=True
        )
        scaler_model = scaler.fit(features_df)
        kmeans = KMeans(k=count, seed=seed, tol=0.01, predictionCol="cluster")
        kmeans_model = kmeans.fit(scaler_model.transform(features_df))
        scores = [centroid.sum() for centroid in kmeans_model.clusterCenters()]
        ranked_clusters = sorted(
            range(len(scores)), key=scores.__getitem__, reverse=True
        )
        return cls(
            PipelineModel([scaler_model, kmeans_model]), ranked_clusters, max_recency
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a `segment` column to `profiles`, which need not be the training data."""
        if self.model is None:
            return profiles.withColumn("segment", F.lit(1))
        segment = F.array_position(F.lit(self.best_first), F.col("cluster")).cast("int")
        features_df = profiles.withColumn(
            "measures", array_to_vector(_build_features(self.longest_recency))
        )
        return self.model.transform(features_df).select(
            *profiles.columns, segment.alias("segment")
        )


def _build_features(max_recency: int) -> Column:
    spend = F.when(F.abs("total_spend") < float("inf"), F.col("total_spend")).otherwise(
        0.0
    )
    return F.array(
        -F.log1p(F.coalesce("recency_days", F.lit(max_recency))),
        F.ln("purchase_count"),
        F.signum(spend) * F.log1p(F.abs(spend)),
    )
