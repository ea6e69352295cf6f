"""Test SimHash groups against a brute-force comparison of all fingerprint pairs."""

import re
import string
from random import Random

import pytest
import xxhash

from millrace.llm.pivots import find_spanning_edges
from millrace.llm.simhash import (
    find_near_duplicate_groups,
    simhash,
    remove_near_duplicates,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    generate_words,
)


def compute_reference_simhash(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in bits))


def signed(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_hamming_distance(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text", ["", " \x0b", "One", "a\tÉ", "a b\xa0c\x1cd e", "a A a a b c a b"]
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 3) == compute_reference_simhash(text)


@pytest.mark.parametrize(("distance", "slice_rows"), [(2, 1024), (2, 16), (3, 40)])
def test_spanning_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, distance, slice_rows
):
    rng = Random(distance)
    fingerprints = {rng.getrandbits(64) & 0x8103_0000_4112_0853 for _ in range(250)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(
        fingerprints_df, distance, slice_rows=slice_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_groups_and_removes_near_duplicates_with_edge_case_rows(spark, settings):
    rng, rows = Random(0), make_edge_case_rows()
    original = generate_words(rng, 400)
    for doc_id in range(60):
        edited = original.copy()
        edited[rng.randrange(400)] = "edit"
        rows.append(
            (doc_id, " ".join(edited if doc_id % 4 else generate_words(rng, 30)))
        )
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 2)
    )
    assert max(map(len, groups.values())) > 5
    expected = [
        (
            doc_id,
            value,
            min(
                n
                for n, other in doc_fingerprints
                if n is not None and other in groups[value]
            ),
        )
        for doc_id, value in doc_fingerprints
    ]

    docs = with_conflicting_columns(create_documents_df(spark, rows))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(find_near_duplicate_groups(docs), expected)
    deduped_df = remove_near_duplicates(docs)
    canonical_ids = {
        groups[value]: (canonical_id,) for _, value, canonical_id in expected
    }
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id"), canonical_ids.values())
    assert_conflicting_columns_preserved(deduped_df)
