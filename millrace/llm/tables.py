"""Read corpus tables from a folder and split their labels into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout, whose labels must not be used for training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return fold.eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, folder: str, docs: DataFrame, label_col: str
) -> DataFrame:
    """Read `doc_id` and the non-null 0/1 `label_col` for the `docs` that are not held out."""
    labels = read_table(spark, folder, "labels").select("doc_id", label_col).dropna()
    return labels.filter(~held_out()).join(docs.select("doc_id"), "doc_id", "left_semi")
