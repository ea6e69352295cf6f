"""Test top-k inner product search against brute-force scoring of all pairs."""

from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, sql
from millrace.llm.top_k import HIGHEST, LOWEST, quantize, top_inner_products
from tests.compare import assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def find_top_k_brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: min(
                max(sum(a * b for a, b in zip(vectors[query_id], vector)), LOWEST),
                HIGHEST,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize(("lists", "block_rows"), [(1, 500), (2, 40), (5, 25)])
def test_handles_ties_and_duplicate_vectors_across_blocks(spark, lists, block_rows):
    rng = Random(lists)
    vectors = {
        n: [3, -1, 0, 2] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(4)]
        for n in range(-50, 100)
    }
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    top_k_df = top_inner_products(df.filter("vec_id % 4 = 0"), df, 7, lists, block_rows)
    assert_rows_equal(top_k_df, find_top_k_brute_force(vectors, range(-48, 100, 4), 7))


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_rows(spark, k):
    valid_vectors = {
        1: [2, 3],
        2: [],
        3: [1],
        4: [2**62, 5, 5],
        5: [-(2**62), 1],
        6: [2**27 + 1, 2**27],
    }
    ignored_rows = [(None, [9, 9]), (7, None), (8, [9, None]), (1, [2, 3]), (3, [0])]
    df = spark.createDataFrame([*valid_vectors.items(), *ignored_rows], VECTOR_SCHEMA)
    df = df.withColumns({name: F.lit("mine") for name in ("score", "rank", "cutoff")})
    assert_rows_equal(
        top_inner_products(df, df, k),
        find_top_k_brute_force(valid_vectors, valid_vectors, k),
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = spark.createDataFrame([(1, [1])], VECTOR_SCHEMA)
    assert top_inner_products(df, df.limit(0), 3).isEmpty()
    assert top_inner_products(df.limit(0), df, 3).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = F.expr("array(-0.01f, 0.5f, float('nan'), float('-inf'), null)")
    assert spark.range(1).select(quantize(vector, 64)).first()[0] == [
        -1,
        32,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW embeddings AS FROM '{sample_tables}/embeddings.parquet'")
        expected = conn.sql(sql.NEAREST_EMBEDDINGS).fetchall()
    assert_rows_equal(queries.nearest_embeddings(spark, sample_tables), expected)
