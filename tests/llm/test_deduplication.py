"""Test line, substring and near-duplicate dedup and decontamination against brute force, using synthetic text."""

import random

import pytest

from softrec.llm.decontamination import compute_benchmark_overlap, remove_contaminated
from softrec.llm.frames import select_doc_texts
from softrec.llm.jaccard_join import near_duplicate_classes
from softrec.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from softrec.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from softrec.runtime import local_table
from tests.llm import brute_force, corpus


def generate_repetitive_texts(n_docs, vocabulary, max_tokens, separators):
    """Generate random texts from a tiny vocabulary, so that repeats are common within and across documents."""
    rng = random.Random(n_docs)
    return {
        doc_id: "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(max_tokens))
        )
        for doc_id in rng.sample(range(-500, 500), n_docs)
    }


def create_items_df(spark, items):
    return local_table(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_remove_repeated_lines_matches_brute_force(spark, min_lines):
    long_text = corpus.generate_text(1, 30_000).replace(" ", "\n")
    docs = generate_repetitive_texts(
        60, ["a", "b b", "c", "é"], 25, ["\n", "\r\n", "\n\n"]
    ) | corpus.make_edge_case_texts(600)
    docs |= {700: long_text, 2**62: f"own line\n{long_text[50_000:]}"}
    rows = remove_repeated_lines(
        corpus.create_edge_case_documents_df(spark, docs), min_lines
    ).collect()
    expected = brute_force.without_repeats(
        docs, brute_force.lines, min_lines, within_documents=True
    )
    assert sorted((row.doc_id, brute_force.lines(row.text)) for row in rows) == sorted(
        expected.items()
    )
    for row in rows:
        assert (
            row.n_lines
            == len(brute_force.lines(docs[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )
        assert row.n_removed or row.text == docs[row.doc_id]
        assert {row[name] for name in corpus.CONFLICTING_COLUMNS} == {"mine"}


def test_one_and_two_line_repeats_are_removed_by_default(spark):
    paragraph = corpus.generate_text(1, 60)
    two_lines = "left\nright"
    three_lines = "a\nb\nc"
    docs = {
        1: f"{paragraph}\nown 1\n{two_lines}\n{three_lines}",
        2: f"own 2\r\n{paragraph}\r\nown 3\n{two_lines}\nown 4",
        3: paragraph,
        4: two_lines,
        5: f"{three_lines}\nown 5\nb\nown 5",
    }
    assert sorted(
        remove_repeated_lines(
            select_doc_texts(corpus.create_documents_df(spark, docs))
        ).collect()
    ) == [
        (1, docs[1], 7, 0),
        (2, "own 2\r\nown 3\nown 4", 6, 3),
        (3, "", 1, 1),
        (4, "", 2, 2),
        (5, "own 5\n", 6, 5),
    ]


def test_find_repeated_runs_extends_matches_in_both_directions(spark):
    run = corpus.generate_text(0, 20).split()
    docs = {
        1: ["first", *run, "end"],
        2: ["a", "b", *run, "c", *run[:2], "d", *run[5:8]],
    }
    docs_df = select_doc_texts(
        corpus.create_documents_df(
            spark, {doc_id: "\n".join(lines) for doc_id, lines in docs.items()}
        )
    )
    assert sorted(find_repeated_runs(docs_df, 3).collect()) == [
        (2, 2, 22, 1, 1),
        (2, 26, 29, 1, 6),
    ]


@pytest.mark.parametrize(
    ("min_words", "block_segments"), [(1, 256), (9, 256), (9, 3), (50, 2)]
)
def test_remove_duplicate_spans_matches_brute_force(spark, min_words, block_segments):
    long_text = corpus.generate_text(1, 30_000)
    passage = corpus.generate_text(2, 60)
    docs = generate_repetitive_texts(
        80, "ab", 70, [" ", "\n", " \t"]
    ) | corpus.make_edge_case_texts(600)
    docs |= {
        700: long_text,
        701: long_text[70_000:],
        702: "la " * 400,
        703: "la " * 300,
        704: corpus.generate_text(3, 70) * 2,
    }
    docs |= {
        800
        + i: f"{corpus.generate_text(i + 9, 30)} {passage} {corpus.generate_text(-i, 9)}"
        for i in range(40)
    }
    rows = remove_duplicate_spans(
        corpus.create_edge_case_documents_df(spark, docs), min_words, block_segments
    ).collect()
    expected = brute_force.without_repeats(
        docs, brute_force.words, min_words, within_documents=False
    )
    assert sorted((row.doc_id, brute_force.words(row.text)) for row in rows) == sorted(
        expected.items()
    )
    for row in rows:
        assert (
            row.n_words
            == len(brute_force.words(docs[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )
        assert row.n_removed or row.text == docs[row.doc_id]
        assert {row[name] for name in corpus.CONFLICTING_COLUMNS} == {"mine"}


def test_window_crossing_factor_boundary_is_matched_to_correct_source(spark):
    words = [f"w{i}" for i in range(90)]
    docs = {1: words[:60], 2: words[35:85], 3: words, 4: words[:49]}
    docs_df = select_doc_texts(
        corpus.create_documents_df(
            spark, {doc_id: " ".join(tokens) for doc_id, tokens in docs.items()}
        )
    )
    spans = find_duplicate_spans(docs_df, 50, 256).collect()
    assert {
        (row.doc_id, pos) for row in spans for pos in range(row.start, row.end)
    } == {(3, pos) for pos in range(85)}
    for row in spans:
        assert (
            words[row.start : row.end]
            == docs[row.source_id][row.source_start :][: row.end - row.start]
        )


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles", "count_links"),
    [(5, 75, 2**19, True), (2, 50, 4096, True), (3, 75, 1024, False)],
)
def test_near_duplicate_classes_match_brute_force(
    spark, width, percent, block_shingles, count_links
):
    rng = random.Random(0)
    base_words = corpus.generate_text(1, 80).split()
    long_text = corpus.generate_text(2, 30_000)
    docs = (
        generate_repetitive_texts(70, "abC", 16, [" ", "\n"])
        | corpus.make_edge_case_texts(600)
        | {700: long_text, 701: long_text[9000:].upper()}
    )
    docs |= dict.fromkeys(range(800, 840), " ".join(base_words))
    for doc_id in range(900, 990):
        edit_positions = rng.sample(range(80), rng.randint(1, 4))
        docs[doc_id] = " ".join(
            f"e{doc_id % 30}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )
    chain_words = corpus.generate_text(3, 300).split()
    docs |= {1100 - step: " ".join(chain_words[10 * step :][:74]) for step in range(20)}
    rows = near_duplicate_classes(
        corpus.create_edge_case_documents_df(spark, docs),
        width,
        percent,
        block_shingles,
        count_links,
    ).collect()
    expected = brute_force.jaccard_components(docs, width, percent)
    assert sorted(rows) == sorted(
        (doc_id, *row[: 2 + count_links]) for doc_id, row in expected.items()
    )


def test_near_duplicate_classes_without_broadcast(spark, as_if_huge):
    docs = generate_repetitive_texts(90, "abc", 14, " ")
    rows = near_duplicate_classes(
        corpus.create_documents_df(spark, docs), 2, 75, block_shingles=2048
    ).collect()
    assert {row[0]: row[1:] for row in rows} == brute_force.jaccard_components(
        docs, 2, 75
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(13, 2**23), (4, 400)])
def test_benchmark_overlap_matches_brute_force(spark, window, block_bytes):
    question = corpus.generate_text(1, 40)
    items = [
        *generate_repetitive_texts(12, "abc", 20, " ").items(),
        (9, question),
        (9, question),
        (10, question.upper()),
        (1000, None),
    ]
    items += [(None, "Nameless item"), (1001, "?!"), (1002, "É ü"), (1003, "la " * 30)]
    docs = (
        generate_repetitive_texts(60, "aBc", 60, [" ", ", ", "-"])
        | corpus.make_edge_case_texts(600)
        | {700: "é ü É_ü", 701: "la " * 5000}
    )
    docs |= {
        702: f"{corpus.generate_text(2, 30_000)} {question}",
        703: "a nameless ITEM",
        704: question[60:],
    }
    rows = compute_benchmark_overlap(
        corpus.create_edge_case_documents_df(spark, docs),
        create_items_df(spark, items),
        window,
        5,
        block_bytes,
    ).collect()
    actual = sorted(
        (row.doc_id, (row.n_words, row.n_hit, row["items"])) for row in rows
    )
    assert actual == sorted(brute_force.overlaps(docs, items, window).items())
    (long_doc_row,) = (row for row in rows if row.doc_id == 702)
    assert (
        long_doc_row.matches,
        long_doc_row.longest_match,
        long_doc_row.contaminated,
    ) == ([(30_000, 30_040)], 40, False)


def test_benchmark_text_is_not_collected_or_broadcast(spark, monkeypatch):
    items = [
        (item_id, f"question {corpus.generate_text(item_id, 20)}")
        for item_id in range(4)
    ]
    docs = {
        doc_id: f"{corpus.generate_text(doc_id + 9, 5)} {items[doc_id % 4][1]}"
        for doc_id in range(9)
    }
    docs_df = corpus.create_documents_df(spark, docs).repartition(4, "doc_id")
    collected = []

    def spy_on(action):
        def wrapper(df):
            collected.append(action(df))
            return collected[-1]

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(type(docs_df), name, spy_on(getattr(type(docs_df), name)))
    # There are more blocks than items, so some blocks are empty.
    overlap_df = compute_benchmark_overlap(
        docs_df, create_items_df(spark, items), block_bytes=110
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row["items"])
        for row in overlap_df.collect()
    }
    assert actual == brute_force.overlaps(docs, items)
    assert "question" not in str(collected)
    assert "Broadcast" not in overlap_df._jdf.queryExecution().executedPlan().toString()


def test_contamination_threshold_is_five_percent_overlap(spark):
    question = corpus.generate_text(1, 13)
    docs_df = corpus.create_documents_df(
        spark,
        {
            n_words: f"{question} {corpus.generate_text(2, n_words - 13)}"
            for n_words in (260, 261)
        }
        | {1: None},
    )
    assert {
        row.doc_id
        for row in remove_contaminated(
            docs_df, create_items_df(spark, [(1, question)])
        ).collect()
    } == {1, 261}
    assert remove_contaminated(docs_df, create_items_df(spark, [])).count() == 3


@pytest.mark.parametrize("docs", [{}, {1: None}], ids=["no rows", "no text"])
def test_handles_empty_input_and_null_text(spark, docs):
    docs_df = corpus.create_documents_df(spark, docs)
    for operator in (
        remove_repeated_lines,
        remove_duplicate_spans,
        near_duplicate_classes,
    ):
        assert [row.doc_id for row in operator(docs_df).collect()] == list(docs)
    assert [
        row.n_hit
        for row in compute_benchmark_overlap(
            docs_df, create_items_df(spark, [(1, "a")])
        ).collect()
    ] == [0] * len(docs)
