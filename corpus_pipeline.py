"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Empty input
produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.folder import Folder
from millrace.llm import decontamination, mixing, queries, sharding, simhash
from millrace.llm.corpus import stored_size, wrap_rows
from millrace.llm.tables import read_table
from millrace.scratch import scratch_scope, materialize_with_cleanup
from millrace.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `labels`. Null and empty texts are kept."""
    return queries.train_toxicity_model(spark, sf_dir, docs).without_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group. All texts without words form one group."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Null and empty texts are kept."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle rows, weighting each source (even null) by the square root of its size."""
    wrapped_df = wrap_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    return mixing.replicate(wrapped_df, mixing.compute_sampling_rates(docs)).select(
        "row.*"
    )


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the mixed corpus, in shuffled order, into 16 shards of roughly equal byte size.

    Adds or replaces `size`, `copy`, `shuffle_key`, `shard` and `slot`. `copy` distinguishes
    duplicate rows so that they don't end up adjacent. A null text has size 1.
    """
    keyed_df = mixing.with_shuffle_keys(docs.withColumn("size", stored_size()))
    sort_key = F.col("shuffle_key"), F.col("doc_id")
    return sharding.assign_shards(keyed_df, queries.NUM_SHARDS, sort_key, F.col("size"))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each output as Parquet until the next stage ends."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in PIPELINE_STAGES:
        docs, output_dir = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir)
        )
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, write the shards and clean up intermediate data."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args(argv)
    spark = build_session()
    if Folder.at(spark, options.output).exists():
        parser.error(f"{options.output} exists already")
    with scratch_scope():
        sharding.write_shards(run(spark, options.tables), options.output)


if __name__ == "__main__":
    main()
