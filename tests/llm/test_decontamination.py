import re

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.block_max_wand import InvertedIndex
from tallyhouse.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from tallyhouse.sources.inputs import create_literal_df
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (
        item_id,
        generate_text(f"q{item_id}", 12 + 9 * item_id),
        generate_text(f"a{item_id}", 6),
    )
    for item_id in range(20)
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_literal_df(
        spark, rows, "item_id long, question string, answer string"
    )


@pytest.mark.parametrize("block_entries", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.3, 1.5, 3.0])
def test_block_max_wand_matches_exhaustive_scoring(block_entries, threshold):
    rng = np.random.default_rng(block_entries)
    weights = rng.random((60, 150)) * (
        rng.random((60, 150)) < 1 / np.arange(1, 61)[:, None]
    )
    query_term_mask = rng.random((400, 60)) < 0.4
    terms, entries = np.nonzero(weights)
    index = InvertedIndex(terms * -7, entries, weights[terms, entries], block_entries)
    queries, terms = np.nonzero(query_term_mask)
    term_ids = index.term_numbers(terms * -7)
    hit_batches = index.search(
        queries[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )
    hits = sorted(hit for batch in hit_batches for hit in zip(*batch))
    scores = query_term_mask @ weights
    assert (
        [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold))) != []
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_detects_leaks_regardless_of_offset_and_index_count(spark):
    rows = [
        (
            i,
            f"{generate_text(i, i)} {' '.join(BENCHMARK_ITEMS[i % 20][1:])} {generate_text(i + 0.5, i % 3 * 70)}",
        )
        for i in range(260)
    ] + [(i, generate_text(i, 300)) for i in range(260, 300)]
    docs = make_documents_df(spark, rows)
    expected = sort_rows((i, i % 20, 1.0, 1.0, 1.0) for i in range(260))
    for rules in (LeakRules(), LeakRules(index_words=800)):
        assert sort_rows(find_leaks(docs, items(spark), rules).collect()) == expected
        assert (
            sort_rows(drop_contaminated(docs, items(spark), rules).collect())
            == rows[260:]
        )


def test_detects_perturbed_items_but_not_reordered_words(spark):
    _, question, answer = BENCHMARK_ITEMS[2]
    item_text = f"{question} {answer}"
    texts = {
        1: item_text.upper(),
        2: " — ".join(re.findall(r"\w+", item_text)),
        3: replace_random_words(item_text, 0, 2),
        4: question,
        5: " ".join(reversed(item_text.split())),
        6: answer,
    }
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 90)} {text} {generate_text(doc_id + 0.5, 90)}",
        )
        for doc_id, text in texts.items()
    ]
    leaks = {
        row.doc_id: row
        for row in find_leaks(make_documents_df(spark, rows), items(spark)).collect()
    }
    assert sorted(leaks) == [1, 2, 3, 4]
    assert (leaks[4].question_overlap, leaks[4].answer_overlap) == (1.0, 0.0)


def test_detects_verbatim_excerpts_regardless_of_overlap_ratio(spark):
    words = generate_text("long question", 200).split()
    excerpts = [
        words[40:130],
        *(words[start : start + 13] for start in range(188)),
        words[50:62],
    ]
    rows = [
        (
            i,
            f"{generate_text(i, i)} start {' '.join(excerpt)} end {generate_text(i + 0.5, i % 3 * 70)}",
        )
        for i, excerpt in enumerate(excerpts)
    ]
    docs = make_documents_df(spark, rows)
    same_question_items = items(
        spark,
        [
            (item_id, " ".join(words), generate_text(f"a{item_id}", 6))
            for item_id in (1, 2)
        ],
    )
    leaks = {row[:2]: row for row in find_leaks(docs, same_question_items).collect()}
    assert sorted(leaks) == [
        (doc_id, item_id) for doc_id, _ in rows[:-1] for item_id in (1, 2)
    ]
    assert (leaks[0, 1].score, leaks[0, 1].question_overlap) == (1.0, 0.45)
    assert all(
        0 < row.score <= 1 and row.question_overlap >= 13 / 200
        for row in leaks.values()
    )
    assert (
        sort_rows(drop_contaminated(docs, same_question_items).collect()) == rows[-1:]
    )


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree. "), (2, "Only 3.5 here."), (3, None)]
    result = split_questions_and_answers(
        create_literal_df(spark, rows, "item_id long, text string")
    )
    assert result.collect() == [
        (1, "One. Two?", "\nThree. "),
        (*rows[1], None),
        (3, None, None),
    ]


def test_handles_edge_case_rows_and_items(spark):
    duplicate_excerpt = " ".join(generate_text("twin", 90).split()[20:50])
    tail = make_edge_case_rows()[-1][1][-200:].partition(" ")[2]
    edge_case_items = [
        (1, duplicate_excerpt, None),
        (1, duplicate_excerpt, None),
        (None, None, tail),
        (3, None, None),
        (4, "x", ""),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    leaks = find_leaks(
        docs, with_conflicting_columns(items(spark, edge_case_items))
    ).collect()
    expected = [(doc_id, 1, 1.0, 1.0, None) for doc_id in (20, 20, 21, None)]
    assert sort_rows(leaks) == sort_rows([*expected, (2**62 + 1, None, 1.0, None, 1.0)])
    assert (
        drop_contaminated(docs, items(spark, edge_case_items)).count()
        == len(make_edge_case_rows()) - 5
    )
    assert drop_contaminated(docs, items(spark, [])).count() == len(
        make_edge_case_rows()
    )
    assert find_leaks(docs, items(spark, [])).isEmpty()
    assert find_leaks(make_documents_df(spark, []), items(spark)).isEmpty()


def test_job_detects_leaks_in_sample_data(spark, larger_sample_dir):
    def read_normalized_rows(table, id_column):
        rows = read_stored_rows(larger_sample_dir, table, id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.casefold())))
            for row_id, text in rows
        ]

    benchmark = read_normalized_rows("benchmark", "item_id")
    docs = read_normalized_rows("documents", "doc_id")
    full_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in benchmark
        if item_text in text
    }
    leaks = jobs.benchmark_leaks(spark, larger_sample_dir).collect()
    assert {row[:2] for row in leaks if set(row[3:]) <= {1, None}} == full_matches
    assert 0 < len(leaks) <= 1.1 * len(full_matches)
