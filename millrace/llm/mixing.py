"""Mix sources to target weights by Poisson replication.

A source's sampling rate is its target size in the mix divided by its current size. Each document is
replicated a Poisson-distributed number of times with that mean. The count is drawn by inverse
transform sampling from a hash of the document, so reruns and task retries produce the same copies.
Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import stored_size, uniform, unwrap_rows, wrap_rows
from millrace.operators.joins import Lookup
from millrace.scratch import materialize


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the `size` in bytes, `target_weight` and sampling `rate` of each `source`.

    Weights are normalized to sum to 1 over the sources present, and a source without one gets 0.
    By default, a source's weight is its size to the power 1 / `temperature`, which upsamples small
    sources. The mix is `epochs` times the size of the corpus. Null is treated as its own source,
    and a null or empty text has size 1.
    """
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    elif any(value < 0 for value in weights.values()):
        raise ValueError("a weight must not be negative")
    else:
        weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
        for source, value in weights.items():
            weight = weight.when(F.col("source") == source, float(value))
        weight = weight.otherwise(0.0)

    source_sizes = materialize(
        docs.groupBy("source").agg(F.sum(stored_size()).alias("size"))
    )
    # Decimal sums are order-independent, so the rates don't depend on the partitioning.
    decimal_weight = weight.cast("decimal(38, 18)")
    total_size, total_weight = source_sizes.agg(
        F.sum("size"), F.sum(decimal_weight)
    ).first()
    target_weight = weight / float(total_weight or 1)
    rate = target_weight * epochs * (total_size or 0) / F.col("size")
    return source_sizes.withColumns({"target_weight": target_weight, "rate": rate})


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate `docs` at the `rate` of each `source` and shuffle the result globally.

    Adds a one-based `copy` number and the `shuffle_key` used for ordering, replacing any existing
    columns with those names. Sources without a rate are dropped. Nulls are hashed like other
    values, and duplicate rows get the same copy count. Empty input returns an empty result.
    """
    poisson_params = rates.filter("rate > 0").select(
        "source", "rate", _poisson_normalizer(F.col("rate")).alias("mass")
    )
    rows = wrap_rows(docs, source=F.col("source"), identity=_document_hash(seed))
    with_rates = Lookup(poisson_params, "source").join(rows, "inner", match_null=True)

    num_copies = poisson_quantile(uniform("identity"), F.col("rate"), F.col("mass"))
    copies = with_rates.select(
        "row", "identity", F.posexplode(F.array_repeat(F.lit(True), num_copies))
    )
    copy_number = F.col("pos") + 1
    mixed = unwrap_rows(
        copies, copy=copy_number, shuffle_key=F.xxhash64("identity", copy_number)
    )
    return mixed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def with_shuffle_keys(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Recompute `copy` and `shuffle_key` for a mix that was stored without them."""
    copy_number = F.row_number().over(
        Window.partitionBy("identity").orderBy("identity")
    )
    numbered = wrap_rows(mixed, identity=_document_hash(seed)).withColumn(
        "copy", copy_number
    )
    return unwrap_rows(
        numbered, copy=F.col("copy"), shuffle_key=F.xxhash64("identity", "copy")
    )


def poisson_quantile(
    probability: Column, rate: Column, normalizer: Column | None = None
) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`.

    Terms are computed upward from the lower tail using the ratio rate / count, and scaled by their
    sum, `normalizer`. Unlike exp(-rate), this does not underflow however high the rate is.
    """
    threshold = probability * (
        _poisson_normalizer(rate) if normalizer is None else normalizer
    )
    return _accumulate_poisson_terms(rate, threshold)["count"]


def _poisson_normalizer(rate: Column) -> Column:
    return _accumulate_poisson_terms(rate, F.lit(0.0))["total"]


def _accumulate_poisson_terms(rate: Column, threshold: Column) -> Column:
    """Sum the unnormalized terms into `total` and find the `count` where it exceeds `threshold`."""
    # Counts further than this from the mean are too unlikely for a 53-bit uniform draw to resolve.
    max_deviation = 9 * F.sqrt(rate) + 20
    min_count = F.greatest(F.floor(rate - max_deviation), F.lit(0)).cast("int")

    def make_state(term: Column, total: Column, count: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"), count.alias("count"))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * rate / count
        quantile = F.when(acc["total"] <= threshold, count).otherwise(acc["count"])
        return make_state(term, acc["total"] + term, quantile)

    counts = F.sequence(min_count + 1, F.ceil(rate + max_deviation).cast("int"))
    return F.aggregate(counts, make_state(F.lit(1.0), F.lit(1.0), min_count), add_term)


def _document_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")
