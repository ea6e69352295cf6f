"""Small synthetic test corpora generated from random syllables."""

from random import Random

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns or need special handling in queries.
CONFLICTING_COLUMNS = (
    "row key group position size range hash seed rate mass identity pos col first digest spans "
    "lines removed node leader bytes tag repeat_no count score strength _salt _partner a.b"
).split()

_SYLLABLES = "ka lo mi nu pe ra si to vu wa ze bé dö fi gu ho".split()


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, word_count: int) -> str:
    return " ".join(generate_words(rng, word_count))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = Random(5)
    text = generate_text(rng, 40)
    other_text = generate_text(rng, 40)
    long_text = generate_text(rng, 60_000)
    return [
        (None, None, None),
        (None, text, "web"),
        (-7, text, None),
        (-7, text, None),
        (901, None, "web"),
        (902, "", "web"),
        (903, " \t\n\n", "web"),
        (904, long_text, "books"),
        (905, "x" * 200_000, "books"),
        (906, other_text, "web"),
        (906, "Ünï 😀 文字列\x00\r\nend", "web"),
        (2**62, f"{other_text}\n{long_text[:300]}", "web"),
    ]


def create_documents_df(spark, rows):
    """Create a three-partition DataFrame from (doc_id, text[, source]) rows."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, 3), DOCUMENT_SCHEMA
    )


def with_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(result_df, replaced=()):
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced
    ]
    assert {
        value for row in result_df.select(preserved_columns).collect() for value in row
    } == {"mine"}
