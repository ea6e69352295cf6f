"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import document_key, unwrap_rows, text_as_utf8, wrap_rows
from millrace.llm.pivots import find_spanning_edges
from millrace.llm.words import iter_text_batches
from millrace.operators.components import connected_components
from millrace.operators.joins import Lookup
from millrace.scratch import materialize, materialize_with_cleanup

SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts. A
    text with too few words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(shingle_words: int) -> Column:
    """Return the `simhash` of each row's full `text`, treating null as empty."""

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [
            simhash(text, shingle_words)
            for _, batch in iter_text_batches(texts)
            for text in batch
        ]
        return pa.array(hashes, pa.int64())

    return compute_fingerprints(text_as_utf8())


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (bigint) and `component_id` for each row of `docs`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the minimum id in the connected component. Null, empty and blank texts have
    fingerprint zero and are matched as usual. Rows with null ids are matched too, but
    `component_id` is null only if every id in the component is. Duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the minimum id.

    See `find_near_duplicate_groups` for how groups are formed.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance)
    leaders_df = (
        groups_df.filter(F.col("key") == F.col("leader")).select("key").distinct()
    )
    # Spark also applies this limit before the shuffle, so duplicate rows don't create a hot key.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    numbered_df = wrap_rows(docs, key=document_key()).withColumn(
        "repeat_no", row_number
    )
    return unwrap_rows(
        numbered_df.filter("repeat_no = 1").join(leaders_df, "key", "left_semi")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (its group's representative key)."""

    def build_groups() -> DataFrame:
        fingerprints_df = materialize(
            docs.select(
                document_key().alias("key"), fingerprint(shingle_words).alias("node")
            )
        )
        nulls_last = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
        nodes_df = materialize(
            fingerprints_df.groupBy("node").agg(F.min(nulls_last).alias("first"))
        )
        roots_df = connected_components(
            find_spanning_edges(nodes_df.select("node"), max_distance)
        )
        components_df = materialize(
            nodes_df.join(roots_df, "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
        )
        leader_by_root = Lookup(
            components_df.groupBy("root").agg(F.min("first")["key"].alias("leader")),
            "root",
        )
        leader_by_node = Lookup(
            leader_by_root.join(components_df).select("node", "leader"), "node"
        )
        return leader_by_node.join(fingerprints_df).withColumnRenamed(
            "node", "fingerprint"
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups).rows
