"""Queries that run each corpus operator with production settings on a full table in `sf_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    decontamination,
    line_dedup,
    mixing,
    quality,
    sharding,
    simhash,
    top_k,
)
from millrace.llm.corpus import text_as_utf8
from millrace.llm.html.extraction import fit_extractor
from millrace.llm.substrings.dedup import remove_duplicate_substrings
from millrace.llm.tables import held_out, read_table, read_training_labels
from millrace.llm.toxicity import ToxicityModel, fit_toxicity
from millrace.scratch import materialize

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 16


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents")
    return _predict(
        docs, train_toxicity_model(spark, sf_dir, docs).score(), TOXICITY_THRESHOLD
    )


def train_toxicity_model(
    spark: SparkSession, sf_dir: str, docs: DataFrame
) -> ToxicityModel:
    """Train on the `docs` labelled toxic. Labels of 0 are only used to estimate the class prior."""
    labels = read_training_labels(spark, sf_dir, docs, "toxic")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(docs, labels.filter("toxic = 1"), prior)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find every 20th embedding's top 20 neighbours by inner product, quantizing to 1/64 steps."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matched item and word range."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "item_id", "first_word", "last_word"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines it shares with earlier documents."""
    deduped = line_dedup.remove_duplicate_blocks(read_table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50+ byte substrings seen in earlier documents; return counts and a result digest."""
    deduped = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=50
    )
    n_bytes = F.length(text_as_utf8()).cast("bigint")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest of 16 byte-balanced shards: each document's location, size and checksum."""
    return sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_as_utf8()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = pages.select(
        "page_id", "url", fit_extractor(pages).main_text().alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, scaled so that the corpus's cutoff quantile scores 0.3."""
    docs = read_table(spark, sf_dir, "documents")
    labels = materialize(
        read_training_labels(spark, sf_dir, docs, "quality").withColumn(
            "good", F.col("quality") == 1
        )
    )
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    scored = materialize(docs.select("doc_id", ranker.strength().alias("strength")))

    corpus_ranking = quality.Ranking.of(scored)
    good_ranking, bad_ranking = (
        quality.Ranking.of(scored.join(labels.filter(condition), "doc_id", "left_semi"))
        for condition in ("good", "not good")
    )
    cutoff = corpus_ranking.quantile(
        corpus_ranking.share_to_drop(good_ranking, bad_ranking)
    )
    score = quality.quality_score(
        F.col("strength"), cutoff, at_cutoff=QUALITY_THRESHOLD
    )
    return _predict(scored, score, QUALITY_THRESHOLD)


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
