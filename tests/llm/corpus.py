"""Small synthetic corpora for tests."""

import random

from softrec.runtime import local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "start end size spans result document shard member group block epoch weight score _lane count".split()


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def create_documents_df(spark, docs, **columns):
    """Create a documents DataFrame from an ID-to-text mapping and optional ID-to-value mappings for other columns."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: values.get(doc_id) for name, values in columns.items()},
        }
        for doc_id, text in docs.items()
    ]
    return local_table(spark, rows, DOCUMENT_SCHEMA)


def create_edge_case_documents_df(spark, docs, **columns):
    """Create documents with a duplicate and a null-text copy of each, plus a null-ID row and conflicting columns."""
    docs_df = create_documents_df(spark, docs, **columns)
    nulls_df = create_documents_df(
        spark, {**dict.fromkeys(docs), None: next(filter(None, docs.values()))}
    )
    return (
        docs_df.union(nulls_df)
        .union(docs_df)
        .selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
        .coalesce(3)
    )


def make_edge_case_texts(first_id):
    texts = [
        None,
        "",
        " \t\r\n ",
        "\n\n",
        "one",
        "one",
        "é ü\x00\x1c 漢字",
        "x" * 200_000,
    ]
    return dict(enumerate(texts, first_id))
