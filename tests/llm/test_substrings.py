"""Test suffix sorting and substring deduplication against brute-force implementations."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import GroupedData

from millrace.llm import queries
from millrace.llm.substrings import parcels, screening
from millrace.llm.substrings.dedup import remove_duplicate_substrings
from millrace.llm.substrings.difference_cover import (
    Level,
    find_first_occurrences_in_block,
    build_sort_steps,
)
from millrace.llm.substrings.sample_sort import sample_sort
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def deduplicate_substrings_brute_force(rows, width):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - width + 1):
            first_doc_ids.setdefault(text[offset : offset + width], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[offset : offset + width]] < doc_id
            ):
                removal_mask[offset : offset + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def assert_matches_brute_force(deduped_df, rows, width):
    result_rows = deduped_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_substrings_brute_force(rows, width), key=repr
    )


def test_suffix_ranks_match_naive_sort(spark):
    rng, top_level = Random(0), Level(0, 50)
    fragments = ["".join(rng.choices("ab\0", k=length)) for length in (1, 7, 20, 31)]
    text = "".join(rng.choices(fragments, k=150)).encode()
    block = {"text": np.frombuffer(text, np.uint8), "lengths": np.array([len(text)])}
    packed = parcels.pack(
        0, [(0, {**block, "doc_ids": np.array([1]), "family": np.array([0])})]
    )
    *inner_steps, (_, last_step) = build_sort_steps(top_level)
    for _, step in inner_steps:
        blocks = spark.createDataFrame(pa.table(packed))
        packed = sample_sort(blocks, step, len(text), ranges=5).toArrow()
    ((*_, ranked_block),) = parcels.unpack(packed)

    prefixes = [text[offset : offset + 50] for offset in range(len(text) - 49)]
    rank_by_prefix = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert len(rank_by_prefix) < len(prefixes)
    assert last_step.rank(last_step.records(ranked_block, 1)).tolist() == list(
        map(rank_by_prefix.get, prefixes)
    )


@pytest.mark.parametrize(
    ("width", "block_bytes", "families"),
    [(8, 900, 1), (21, 900, 2), (50, 700, 1), (50, 700, 5), (61, 5000, 1)],
)
def test_deduplicates_substrings_of_varying_length_across_blocks(
    spark, width, block_bytes, families
):
    rng = Random(width)
    fragments = [
        generate_text(rng, 40)[:length]
        for length in (3, 17, width - 2, width - 1, width, 130)
    ]
    rows = [
        (
            rng.randrange(-500, 500),
            "".join(rng.choices([*fragments, "a" * 40, "|"], k=n % 7)),
        )
        for n in range(120)
    ]
    rows += [
        (n, f"{generate_text(rng, 3)}{fragments[-1]}{generate_text(rng, 3)}")
        for n in range(600, 760)
    ]
    deduped_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), width, block_bytes, families
    )
    assert_matches_brute_force(deduped_df, rows, width)


def test_finds_repeated_passage_across_partitions(spark, settings):
    passage = generate_text(Random(0), 12)
    rows = [(1, passage), *((n, f"{passage} {n}" * 100) for n in range(2, 6))]
    rows.append((6, generate_text(Random(1), 1_000_000)))
    task_per_file_conf = {"spark.sql.files.maxPartitionBytes": "4m"}
    with settings({"spark.sql.adaptive.enabled": "false", **task_per_file_conf}):
        deduped_df = remove_duplicate_substrings(create_documents_df(spark, rows))
    assert_matches_brute_force(deduped_df.filter("doc_id < 6"), rows[:-1], 50)


@pytest.fixture
def group_sizes(spark, monkeypatch):
    """Return an accumulator of the row count of each group processed by applyInArrow."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    apply_in_arrow = GroupedData.applyInArrow

    def patched_apply_in_arrow(grouped_data, func, schema):
        def record_size_and_apply(group):
            sizes.add([len(group)])
            return func(group)

        return apply_in_arrow(grouped_data, record_size_and_apply, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", patched_apply_in_arrow)
    return sizes


def test_shuffled_row_count_scales_linearly_with_corpus_size(spark, group_sizes):
    def count_shuffled_rows(num_pairs):
        rows = [
            (n, f"{n} {generate_text(Random(n // 2), 150)}")
            for n in range(2 * num_pairs)
        ]
        group_sizes.value = []
        deduped_df = remove_duplicate_substrings(
            create_documents_df(spark, rows), block_bytes=4000
        )
        assert_matches_brute_force(deduped_df, rows, 50)
        return sum(group_sizes.value)

    assert 0 < count_shuffled_rows(160) < 5 * count_shuffled_rows(40)


def test_passage_shared_by_all_documents_does_not_cause_skew(spark, group_sizes):
    rng = Random(3)
    passage = generate_text(rng, 15)
    rows = [
        (n, f"{generate_text(Random(n // 2), 12)} {n} {passage}") for n in range(1000)
    ]
    deduped_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), block_bytes=8000
    )
    assert_matches_brute_force(deduped_df, rows, 50)
    assert max(group_sizes.value) < len(rows) / 3


def test_screening_finds_duplicates_across_chunks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(screening, "CHUNK", 300)
    monkeypatch.setattr(screening, "MINIMIZERS_PER_BUCKET", 100)
    rng = Random(4)
    passages = [generate_text(rng, count) for count in (8, 9, 30, 400)]
    rows = [
        (n, generate_text(rng, 5 * n) + passages[n % 4] + generate_text(rng, n))
        for n in range(40)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(create_documents_df(spark, rows)), rows, 50
    )


@pytest.mark.parametrize("count", [0, 3])
def test_corpus_without_duplicates_is_unchanged(spark, count):
    rows = [(n, generate_text(Random(n), 40)) for n in range(count)]
    assert_matches_brute_force(
        remove_duplicate_substrings(create_documents_df(spark, rows)), rows, 50
    )


@pytest.mark.parametrize("width", [8, 9, 16, 17, 21, 50, 61, 200])
def test_first_occurrences_in_block_match_brute_force(width):
    rng = Random(width)
    for count in (1, 2, 60):
        lengths = [width + rng.choice([0, 1, 2, 30]) for _ in range(count)]
        texts = [
            bytes(rng.choices(b"\0a\xff", [width, 1, 1], k=length))
            for length in lengths
        ]
        doc_ids = [rng.randrange(-9, 9) for _ in texts]
        windows = [
            (doc_id, text[offset : offset + width])
            for doc_id, text in zip(doc_ids, texts)
            for offset in range(len(text) - width + 1)
        ]
        first_doc_ids = {
            window: doc_id for doc_id, window in sorted(windows, reverse=True)
        }
        block = {
            "text": np.frombuffer(b"".join(texts), np.uint8),
            "lengths": np.array(lengths),
        }
        actual = find_first_occurrences_in_block(
            block | {"doc_ids": np.array(doc_ids)}, width
        )
        assert actual.tolist() == [first_doc_ids[window] for _, window in windows]


def test_handles_edge_case_rows(spark, settings):
    rows = [
        *make_edge_case_rows(),
        (907, "x" * 150_000),
        (908, make_edge_case_rows()[7][1][5:]),
        (None, "x" * 99),
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = remove_duplicate_substrings(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
        assert_matches_brute_force(deduped_df, rows, 50)
        assert_conflicting_columns_preserved(deduped_df)


def test_query_matches_brute_force(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = []
    for doc_id, spans, kept_bytes in deduplicate_substrings_brute_force(
        docs.collect(), 50
    ):
        num_removed = sum(end - start for start, end in spans)
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert_rows_equal(queries.deduplicated_substrings(spark, sample_tables), expected)
