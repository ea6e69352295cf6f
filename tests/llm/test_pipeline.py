"""Test the full pipeline, and each query on empty tables. Insults and benchmark are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from millrace.llm import queries
from millrace.scratch import materialize
from tests.compare import get_physical_plan
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema).coalesce(1)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    texts = [generate_text(rng, 80) for _ in range(300)]
    passage = generate_text(rng, 20)
    for toxic_id in range(0, 300, 6):
        texts[toxic_id] += " grubnik snarfle"
    texts[2], texts[3], texts[4] = (
        texts[1],
        texts[1].replace(" ", "  "),
        f"{texts[4]} {passage}",
    )
    labels = [(n, 1, int(n % 6 == 0)) for n in range(150)] + [
        (None, 1, 1),
        (151, None, None),
    ]
    data_dir = write_tables(spark, tmp_path, labels=labels, benchmark=[(1, passage)])

    outputs = [
        with_conflicting_columns(
            create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
        )
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    (
        input_ids,
        non_toxic_ids,
        deduped_ids,
        decontaminated_ids,
        mixed_ids,
        sharded_ids,
    ) = ([row.doc_id for row in docs.select("doc_id").collect()] for docs in outputs)
    assert set(input_ids) - set(non_toxic_ids) == set(range(0, 300, 6))
    assert (
        set(non_toxic_ids) - set(deduped_ids) == {2, 3, None, 902, 903}
        and deduped_ids.count(-7) == 1
    )
    assert set(deduped_ids) - set(decontaminated_ids) == {4}
    assert set(mixed_ids) < set(decontaminated_ids) and len(set(mixed_ids)) < len(
        mixed_ids
    )
    assert sorted(sharded_ids) == sorted(mixed_ids)
    assert all(docs.columns == outputs[0].columns for docs in outputs[:-1])
    assert_conflicting_columns_preserved(outputs[-1], replaced=["size"])
    keys = [
        row[0]
        for row in outputs[-1].orderBy("shard", "slot").select("shuffle_key").collect()
    ]
    assert keys == sorted(set(keys))


def test_pipeline_writes_sixteen_balanced_shards(spark, sample_tables, tmp_path):
    output_dir = str(tmp_path / "shards")
    corpus_pipeline.main([sample_tables, output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([sample_tables, output_dir])
    sizes = dict(spark.read.parquet(output_dir).groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) < 1.25 * min(sizes.values())


@pytest.mark.parametrize("query", [queries.balanced_shards, queries.mixed_sources])
def test_sharding_and_mixing_plans_have_no_python_operators(
    spark, sample_tables, query
):
    plan = get_physical_plan(query(spark, sample_tables))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_rows"))


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.nearest_embeddings,
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.balanced_shards,
        queries.mixed_sources,
        queries.page_main_texts,
        queries.deduplicated_lines,
        queries.deduplicated_substrings,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
