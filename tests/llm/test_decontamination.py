"""Test that overlaps with a synthetic benchmark are flagged exactly when within tolerance."""

from itertools import combinations, product
from random import Random

import pytest

from millrace.llm.decontamination import (
    SeedScheme,
    flag_contaminated,
    remove_contaminated,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
CONTAMINATION_COLUMNS = ["doc_id", "contaminated", "item_id", "first_word", "last_word"]
BENCHMARK_ITEM_WORDS = [f"w{n}" for n in range(13)]


def test_matches_allow_at_most_two_substitutions(spark):
    patterns = [
        substituted
        for count in range(4)
        for substituted in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            "lead "
            + ", ".join(
                "x" if i in substituted else w.upper()
                for i, w in enumerate(BENCHMARK_ITEM_WORDS)
            ),
        )
        for n, substituted in enumerate(patterns)
    ]
    benchmark = spark.createDataFrame(
        [(4, " ".join(BENCHMARK_ITEM_WORDS)), (9, " ".join(BENCHMARK_ITEM_WORDS))],
        BENCHMARK_SCHEMA,
    )
    expected = [
        (n, True, 4, 1, 13) if len(substituted) <= 2 else (n, False, None, None, None)
        for n, substituted in enumerate(patterns)
    ]
    assert_rows_equal(
        flag_contaminated(create_documents_df(spark, rows), benchmark).select(
            CONTAMINATION_COLUMNS
        ),
        expected,
    )


def test_random_overlaps_match_brute_force(spark, settings):
    rng = Random(0)
    items, texts = (
        [rng.choices("abc", k=size) for _ in range(40)] for size in (16, 30)
    )
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (item_id, doc_start)
            for item_id, item in enumerate(items)
            for doc_start in range(len(text) - 12)
            for item_start in range(len(item) - 12)
            if sum(
                a != b
                for a, b in zip(text[doc_start : doc_start + 13], item[item_start:])
            )
            <= 2
        ]
        starts = [doc_start for _, doc_start in matches]
        match_fields = (
            (min(matches)[0], min(starts), max(starts) + 12) if matches else (None,) * 3
        )
        expected.append((doc_id, bool(matches), *match_fields))
    assert 5 < sum(row[1] for row in expected) < 35

    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = spark.createDataFrame(enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            flag_contaminated(docs, benchmark).select(CONTAMINATION_COLUMNS), expected
        )


def test_short_item_matches_allow_at_most_one_substitution(spark):
    items = {size: [f"i{size}w{n}" for n in range(size)] for size in range(7, 13)}
    rows, expected = [], []
    for (size, item), count, padding in product(items.items(), range(3), (0, 9)):
        for substituted in combinations(range(size), count):
            leaked_words = [
                "x" if i in substituted else word for i, word in enumerate(item)
            ]
            match_fields = (
                (size, padding, padding + size - 1) if count <= 1 else (None,) * 3
            )
            expected.append((len(rows), count <= 1, *match_fields))
            rows.append(
                (
                    len(rows),
                    " ".join(["pad"] * padding + leaked_words + ["pad"] * padding),
                )
            )
    benchmark = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in items.items()], BENCHMARK_SCHEMA
    )
    assert_rows_equal(
        flag_contaminated(create_documents_df(spark, rows), benchmark).select(
            CONTAMINATION_COLUMNS
        ),
        expected,
    )


def test_handles_short_items_text_boundaries_and_edge_case_rows(spark):
    short_item = "s1 s2 s3 s4 s5 s6 s7 s8"
    items = [
        (None, " ".join(BENCHMARK_ITEM_WORDS)),
        (2, short_item),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    clean_rows = [
        (1, " ".join(BENCHMARK_ITEM_WORDS[:11])),
        (2, " ".join(BENCHMARK_ITEM_WORDS[11:])),
        (3, short_item[:-3]),
        (4, "too short"),
    ]
    clean_rows += [(6, short_item[1:-1])]
    contaminated_rows = [
        (None, short_item),
        (1, short_item),
        (1, short_item),
        (5, "pad " * 100_000 + " ".join(BENCHMARK_ITEM_WORDS)),
    ]
    contaminated_rows += [(3, short_item[:-1])]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, clean_rows + contaminated_rows + make_edge_case_rows()
        )
    )
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    with pytest.warns(UserWarning, match="under 7 words: 3$"):
        clean_df = remove_contaminated(docs, benchmark)
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        clean_rows + [row[:2] for row in make_edge_case_rows()],
    )
    assert_conflicting_columns_preserved(clean_df)
    assert remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SeedScheme(masks=("1111111", "111010111"))
