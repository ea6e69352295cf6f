"""Extract the main text of web pages with boosted trees and hierarchical decoding.

The trees score each DOM node independently on whether it contains main text. Decoding then selects
the most likely set of nodes, with the constraint that dropping a node drops its descendants. A long
user comment is thus dropped with the comment section, and a one-word paragraph is kept with its
article.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import bounded_sample
from millrace.llm.html.boosting import BoostedTrees, fit_trees
from millrace.llm.html.dom import parse
from millrace.llm.html.features import NodeArrays
from millrace.llm.html.supervision import (
    SyntheticLayouts,
    augment_markup,
    derive_weak_labels,
)
from millrace.llm.words import iter_text_batches

BYTES_PER_BATCH = 1 << 20
MAX_NODES_PER_EXAMPLE = 200


@dataclass(frozen=True)
class Extractor:
    """A main text extractor backed by a DOM node classifier."""

    trees: BoostedTrees

    def main_text(self, html: Column | str = "html") -> Column:
        """Extract a full page's main text blocks in document order, separated by blank lines.

        Character references are decoded and whitespace within a block is collapsed. Null and empty
        pages return an empty string, and malformed markup is parsed on a best-effort basis. The
        result does not depend on any other row or column.
        """

        @F.arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            batches = iter_text_batches(pages, BYTES_PER_BATCH)
            texts = [pa.array(self.extract(batch), pa.string()) for _, batch in batches]
            return pa.chunked_array(texts, pa.string()).combine_chunks()

        return main_text(html)

    def extract(self, pages: list[str]) -> list[str]:
        """Extract the main text of one or more in-memory pages. See `main_text`."""
        nodes = NodeArrays(list(map(parse, pages)))
        is_selected = decode(nodes.parents, self.trees.log_odds(nodes.features()))
        blocks_by_root: dict[int, list[str]] = {
            root: [] for root in np.unique(nodes.roots)
        }
        for node in np.flatnonzero(is_selected & nodes.is_text):
            blocks_by_root[nodes.roots[node]].append(nodes.texts[node])
        return ["\n\n".join(texts) for texts in blocks_by_root.values()]


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total `log_odds`, selecting a node only with its parent.

    Parents must precede their children, and a root is its own parent.
    """
    edges = list(enumerate(parents.tolist()))
    scores = log_odds.tolist()
    for node, parent in reversed(edges):
        if parent != node and scores[node] > 0:
            scores[parent] += scores[node]
    is_selected = [score > 0 for score in scores]
    for node, parent in edges:
        is_selected[node] &= is_selected[parent]
    return np.array(is_selected)


def fit_extractor(
    pages: DataFrame, max_pages: int = 500, num_layouts: int = 1_200
) -> Extractor:
    """Train an extractor on up to `max_pages` real pages and `num_layouts` synthetic layouts.

    Pages are sampled by a hash of `page_id`, and those without an `<article>` are skipped. If none
    remain, as with an empty table, a generic model is trained on the synthetic layouts alone.
    """
    sampled_ids = bounded_sample(pages.select("page_id").dropna(), max_pages)
    real = (
        pages.select("page_id", "html")
        .join(F.broadcast(sampled_ids), "page_id")
        .groupBy(F.xxhash64("page_id").alias("seed"))
        .agg(F.max("html").alias("html"))
        .dropna()
    )
    synthetic = pages.sparkSession.range(num_layouts).withColumn(
        "html", F.lit(None).cast("string")
    )
    examples = (
        real.union(synthetic)
        .mapInArrow(
            _build_training_examples, "seed bigint, labels binary, features binary"
        )
        .toArrow()
        .sort_by("seed")
    )
    labels = np.frombuffer(b"".join(examples["labels"].to_pylist()), bool)
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    return Extractor(fit_trees(features.reshape(len(labels), -1).T, labels))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield labels and features for each page's sampled nodes, synthesizing pages for null HTML."""
    for batch in batches:
        for seed, html in zip(batch["seed"].to_pylist(), batch["html"]):
            rng = Random(seed)
            tree = parse(
                html.as_py() if html.is_valid else SyntheticLayouts(rng).page()
            )
            labels = derive_weak_labels(NodeArrays([tree]))
            if labels.any():
                sample = rng.sample(
                    range(len(labels)), min(len(labels), MAX_NODES_PER_EXAMPLE)
                )
                features = NodeArrays([augment_markup(tree, rng)]).features().T[sample]
                row = {
                    "labels": labels[sample].tobytes(),
                    "features": features.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([{"seed": seed, **row}])
