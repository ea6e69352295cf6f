"""Tests for JSON parsing and flattening. The malformed documents are synthetic."""

import json
from collections import Counter
from datetime import date
from random import Random

from pyspark.sql import functions as F

from millrace.operators.flatten import flatten_array, flatten_keyed, parse_json
from millrace.operators.paths import LEVELS_PER_PASS, count_paths
from millrace.sources.table import as_struct
from tests.awkward import MINIMAL_JSON_DOCUMENTS, INVALID_JSON_DOCUMENTS
from tests.compare import assert_rows_equal


def parse_json_texts(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return parse_json(df, "text", into="doc")


def test_parse_json_requires_a_single_well_formed_value(spark):
    invalid = [
        *INVALID_JSON_DOCUMENTS,
        "1,2",
        "1,2,3",
        "[1] x",
        '1,"',
        "{}}",
        "[1]//",
        "\ufeff[]",
    ]
    validity_df = parse_json_texts(spark, invalid + MINIMAL_JSON_DOCUMENTS).select(
        "text", F.isnotnull("doc")
    )
    assert_rows_equal(
        validity_df,
        [(t, False) for t in invalid] + [(t, True) for t in MINIMAL_JSON_DOCUMENTS],
    )


def test_fuzzed_json_validity_matches_strict_python_parser(spark):
    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return pairs if len(dict(pairs)) == len(pairs) else reject(pairs)

    def is_valid(text):
        try:
            json.loads(
                text, parse_constant=reject, object_pairs_hook=require_unique_keys
            )
        except ValueError:
            return False
        return True

    rng, texts = Random(1), set()
    for _ in range(20_000):
        text = rng.choice(
            ['[{"a": -10.5e2, "ab": "\\u00e9\\n"}, null, true]', '{"a":{}}', "10"]
        )
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(text) + 1)
            mutation = rng.choice(["", "", *'[]{}",:.-+01eEab/\\ \t\r\n\f\x00\x7f\xa0'])
            text = text[:offset] + mutation + text[offset + rng.randrange(2) :]
        texts.add(text)
    validity_df = parse_json_texts(spark, sorted(texts)).select(
        "text", F.isnotnull("doc")
    )
    assert_rows_equal(validity_df, [(text, is_valid(text)) for text in texts])


def test_parse_json_round_trips_document(spark):
    document = {"b": [1, 2.5, None, {"é\n": True}], "a": "x", "A": {}}
    serialized = (
        parse_json_texts(spark, [json.dumps(document)])
        .select(F.to_json("doc"))
        .first()[0]
    )
    assert json.loads(serialized) == document


def test_flatten_array_explodes_only_arrays(spark):
    docs_df = parse_json_texts(
        spark, ['[7, null, {"a": 1}]', "[]", '{"a": 1}', "7", "["]
    )
    elements_df = flatten_array(docs_df, F.col("doc"), "index", "element")
    expected = [(0, 0, "7"), (0, 1, "null"), (0, 2, '{"a":1}')]
    assert_rows_equal(elements_df.select("id", "index", F.to_json("element")), expected)


def test_flatten_keyed_maps_nested_levels_to_columns(spark):
    levels = {"shops": as_struct("opened date"), "items": as_struct("sold bigint")}
    shops = {
        "a.b": {"opened": "2024-01-02", "items": {"x": {"sold": "2.5"}, "y": 3}},
        "empty": {"items": {}},
        "listed": {"items": [{"sold": 1}, {"sold": 2}]},
    }
    docs_df = parse_json_texts(
        spark, [json.dumps({"shops": shops}), json.dumps({"Shops": shops})]
    )
    leaf_rows = [
        (0, "a.b", date(2024, 1, 2), "x", 3),
        (0, "a.b", date(2024, 1, 2), "y", None),
    ]
    null_padded_rows = [
        (*branch, None, None, None)
        for branch in [(0, "empty"), (0, "listed"), (1, None)]
    ]
    for outer, expected in ((False, leaf_rows), (True, leaf_rows + null_padded_rows)):
        flat_df = flatten_keyed(docs_df, F.col("doc"), levels, outer=outer)
        assert_rows_equal(
            flat_df.select("id", "shops", "opened", "items", "sold"), expected
        )


def test_paths_are_counted_at_any_depth(spark):
    nested = [1, "x"]
    for _ in range(3 * LEVELS_PER_PASS):
        nested = {"a": nested}
    # This dotted key collides with a nested path that a later pass reaches in the same document.
    colliding_key = ".".join("a" * (LEVELS_PER_PASS + 2))
    documents = [{**nested, colliding_key: {}}, [nested, nested, [], None, True], 1.5]
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def visit(value, path):
        yield path, type_names.get(type(value), "number")
        if isinstance(value, dict):
            for key, child in value.items():
                yield from visit(child, f"{path}.{key}")
        elif isinstance(value, list):
            for child in value:
                yield from visit(child, f"{path}[]")

    value_counts = Counter(
        entry for document in documents for entry in visit(document, "$")
    )
    doc_counts = Counter(
        entry for document in documents for entry in set(visit(document, "$"))
    )
    counts_df = count_paths(
        parse_json_texts(spark, [*map(json.dumps, documents), "["]), "id", "doc"
    )
    assert_rows_equal(
        counts_df,
        [(*entry, value_counts[entry], doc_counts[entry]) for entry in value_counts],
    )
