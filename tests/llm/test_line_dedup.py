"""Test that line deduplication removes exactly the blocks that align with an earlier document."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.line_dedup import OverlapConfig, remove_duplicate_blocks
from millrace.llm.patience import find_matching_blocks
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def get_aligned_index_pairs(left, right):
    return [
        (a + n, b + n)
        for a, b, length in find_matching_blocks(left, right)
        for n in range(length)
    ]


def find_removed_lines_brute_force(texts, config):
    """Yield (doc_id, removed line indices) by fully aligning every pair of line lists."""
    for doc_id, later in enumerate(texts):
        size, removed = sum(map(len, later)), set()
        for earlier in texts[:doc_id]:
            for start, _, length in find_matching_blocks(later, earlier):
                block = range(start, start + length)
                if (
                    sum(len(later[n]) for n in block)
                    >= min(size, config.block_chars)
                    > 0
                ):
                    removed.update(block)
        yield doc_id, sorted(removed)


@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_alignment_pairs_equal_items_in_order(left, right):
    pairs = get_aligned_index_pairs(left, right)
    assert all(left[a] == right[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


@given(st.permutations(range(9)))
def test_alignment_of_unique_items_is_longest_common_subsequence(permutation):
    lis_lengths = {}
    for item in permutation:
        lis_lengths[item] = 1 + max(
            (n for prev, n in lis_lengths.items() if prev < item), default=0
        )
    assert len(get_aligned_index_pairs(permutation, range(9))) == max(
        lis_lengths.values()
    )


def test_aligns_repeated_items_between_unique_anchors():
    assert find_matching_blocks("xA--B-y", "A--B-z-") == [(1, 0, 5)]


def test_removes_duplicate_blocks_from_later_documents_only(spark, settings):
    rng = Random(0)
    lines_by_name = {
        name: f"{name} {generate_text(rng, 12)}"[:45] for name in "ABCDEFGHIJKLMNOPQ"
    }
    lines_by_name |= {"s": "Short.", "_": "", "b": f"  {lines_by_name['B']}\r"}
    cases = {
        1: ("AB_CDsN", "AB_CDsN"),
        2: ("Eb_CF", "EF"),
        # D is out of order relative to the longer block, so the alignment excludes it.
        3: ("DGAB", "DG"),
        4: ("HsI", "HsI"),
        5: ("JCDKF", "JK"),
        # N qualifies as a single-line block, regardless of how many documents contain it.
        6: ("LMN", "LM"),
        7: ("OPN", "OP"),
        8: ("AB_CDsN", ""),
        9: ("QQ", "QQ"),
    }
    rows, expected = (
        [
            (n, "\n".join(lines_by_name[name] for name in case[side]))
            for n, case in cases.items()
        ]
        for side in (0, 1)
    )
    rows += [(n, "Hot.\nText.") for n in range(100, 400)]
    expected += [(100, "Hot.\nText."), *((n, "") for n in range(101, 400))]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = remove_duplicate_blocks(create_documents_df(spark, rows))
        assert_rows_equal(deduped_df.select("doc_id", "text"), expected)
        assert deduped_df.filter("doc_id = 5").first().removed_lines == [1, 2, 4]


@pytest.mark.parametrize("holders", [50, 5000])
def test_removes_block_regardless_of_document_frequency(spark, holders):
    rows = [(n, f"{n:a<80}\n{'b' * 60}\n{n:c<80}") for n in range(holders)]
    deduped_df = remove_duplicate_blocks(create_documents_df(spark, rows)).select(
        "doc_id", "removed_lines"
    )
    assert_rows_equal(deduped_df, [(n, [1] if n else []) for n in range(holders)])


def test_removes_block_whose_lines_first_occur_in_different_documents(spark):
    a = "a" * 150
    b = "b" * 150
    x = "x" * 30
    y = "y" * 30
    rows = [(0, a), *((n, f"{n:c<200}\n{a}\n{b}\n{n:d<200}") for n in range(1, 501))]
    rows += [(601, x), (602, y), (603, f"{x}\n{y}\nOne."), (604, f"Two.\n{x}\n{y}")]
    expected = {1: [1], 604: [1, 2]} | {n: [1, 2] for n in range(2, 501)}
    deduped_df = remove_duplicate_blocks(create_documents_df(spark, rows)).select(
        "doc_id", "removed_lines"
    )
    assert_rows_equal(deduped_df, [(n, expected.get(n, [])) for n, _ in rows])


def test_removes_moved_block_if_it_aligns_with_any_earlier_document(spark):
    a, b, c = (letter * 45 for letter in "abc")
    rows = [(n, f"{a}\n{b}\n{c}\n{n}") for n in range(200)]
    rows += [(n, f"{c}\n{n}\n{a}\n{b}") for n in (200, 201)]
    expected = [
        (0, []),
        *((n, [0, 1, 2]) for n in range(1, 200)),
        (200, [2, 3]),
        (201, [0, 2, 3]),
    ]
    deduped_df = remove_duplicate_blocks(create_documents_df(spark, rows))
    assert_rows_equal(deduped_df.select("doc_id", "removed_lines"), expected)


def test_matches_brute_force_with_few_distinct_lines(spark):
    rng = Random(3)
    sizes = [0, 0, 0, 2, 3, 5, 9, 14, 21, 30, 45]
    lines = [letter * size for letter, size in zip("abcdefghijk", sizes)]
    texts = [rng.choices(lines, k=6) for _ in range(400)]
    deduped_df = remove_duplicate_blocks(
        create_documents_df(spark, enumerate(map("\n".join, texts)))
    )
    expected = list(find_removed_lines_brute_force(texts, OverlapConfig()))
    assert_rows_equal(deduped_df.select("doc_id", "removed_lines"), expected)


def test_aligns_concatenated_document_with_each_source_document(spark):
    rng = Random(1)
    poems = [
        f"{generate_text(rng, 9)} {n}\nRefrain.\n{generate_text(rng, 9)}"
        for n in range(3000)
    ]
    combined_text = "\n".join(f"Title {n}\n{poem}" for n, poem in enumerate(poems))
    rows = [(n if n % 2 else -n - 1, poem) for n, poem in enumerate(poems)]
    expected_text = "\n".join(
        f"Title {n}" + f"\n{poem}" * (n % 2) for n, poem in enumerate(poems)
    )
    expected = [(doc_id, poem * (doc_id < 0)) for doc_id, poem in rows]
    deduped_df = remove_duplicate_blocks(
        create_documents_df(spark, [*rows, (0, combined_text)])
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [*expected, (0, expected_text)]
    )


def test_matches_brute_force_with_randomly_copied_blocks(spark):
    rng, texts = Random(2), []
    boilerplate = ["", "Menu", "All rights reserved by the owner of this page."]
    for _ in range(120):
        text = rng.sample(
            [*boilerplate, *(generate_text(rng, 2 + n % 8) for n in range(12))], 9
        )
        for source in rng.sample(texts, min(len(texts), rng.randrange(3))):
            length = rng.choice([1, 2, 4, 9])
            src_start, dst_start = (rng.randrange(10 - length) for _ in range(2))
            text[dst_start : dst_start + length] = source[
                src_start : src_start + length
            ]
        texts.append(text)
    config = OverlapConfig()
    expected = list(find_removed_lines_brute_force(texts, config))
    assert sum(bool(removed) for _, removed in expected) == 101

    deduped_df = remove_duplicate_blocks(
        create_documents_df(spark, enumerate(map("\n".join, texts))), config
    )
    assert_rows_equal(deduped_df.select("doc_id", "removed_lines"), expected)


def test_query_removes_only_lines_seen_in_earlier_documents(spark, sample_tables):
    results_by_id = {
        row.doc_id: row
        for row in queries.deduplicated_lines(spark, sample_tables).collect()
    }
    docs = (
        spark.read.parquet(f"{sample_tables}/documents.parquet")
        .sort("doc_id")
        .collect()
    )
    assert len(results_by_id) == len(docs) and any(
        row.n_removed_lines for row in results_by_id.values()
    )
    seen = set()
    for doc in docs:
        lines, removed = (doc.text or "").split("\n"), results_by_id[
            doc.doc_id
        ].removed_lines
        remaining_lines = (line for i, line in enumerate(lines) if i not in removed)
        assert (results_by_id[doc.doc_id].text or "") == "\n".join(remaining_lines)
        assert {lines[i].strip() for i in removed} <= seen
        seen.update(map(str.strip, lines))


def test_handles_edge_case_rows(spark):
    *unchanged_rows, (last_id, last_text, _) = make_edge_case_rows()
    deduped_df = remove_duplicate_blocks(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    expected = [(*row[:2], []) for row in unchanged_rows] + [
        (last_id, last_text.split("\n")[1], [0])
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text", "removed_lines"), expected)
    assert_conflicting_columns_preserved(deduped_df)
