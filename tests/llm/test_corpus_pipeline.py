import pytest

import corpus_pipeline
from tallyhouse.llm.jobs import SCHEMAS
from tallyhouse.sources.inputs import input_path, create_literal_df
from tallyhouse.sources.scratch import materialize
from tests.builders import Stopped
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed

# The benchmark item is synthetic.
ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 80)


def make_full_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in rows
    ]
    return create_literal_df(spark, full_rows, SCHEMAS["documents"])


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_literal_df(spark, [(0, ITEM)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(input_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, folder, library_ids):
    texts = {
        1: generate_text(1, 200),
        2: generate_text(2, 20),
        3: "buy now " * 100,
        4: generate_text(1, 200),
        5: replace_random_words(generate_text(1, 200), 0, 2),
        6: f"{generate_text(6, 100)} {PASSAGE}",
        7: f"{generate_text(7, 100)} {PASSAGE} {generate_text(7.5, 100)}",
        8: f"{generate_text(8, 100)} {ITEM} {generate_text(8.5, 100)}",
        9: None,
    }
    docs_df, doc_ids_by_stage = make_full_documents_df(spark, texts.items()), []
    docs_df.write.parquet(input_path(folder, "documents"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [1, 4, 5, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 6, 7],
    ]

    rows = {row.doc_id: row for row in docs_df.collect()}
    assert (rows[1].text, rows[6].text) == (texts[1], texts[6])
    assert PASSAGE[100:200] not in rows[7].text and rows[7].n_chars == len(rows[7].text)
    token_ids = {doc_id: [*library_ids(row.text), 1] for doc_id, row in rows.items()}
    assert_packed(corpus_pipeline.run(spark, folder).collect(), token_ids, 2048)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 9),
        ("near_duplicates", 16),
        ("substring_dedup", 18),
        ("decontamination", 20),
    ],
)
def test_stage_handles_edge_case_rows(spark, folder, name, rows_left):
    docs_df = with_conflicting_columns(
        make_full_documents_df(spark, make_edge_case_rows())
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert (result_df.dtypes, len(result_df.collect())) == (docs_df.dtypes, rows_left)


@pytest.fixture
def stages_run(spark, folder, monkeypatch):
    """Return a runner for three stub stages that each drop one document.

    The runner returns the stages that were called and the remaining document IDs.
    """
    called_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            called_stages.append(doc_id)
            return docs_df.filter(docs_df.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def run_pipeline():
        called_stages.clear()
        output_rows = corpus_pipeline.run(spark, folder, f"{folder}/output").collect()
        return called_stages, sorted(row.doc_id for row in output_rows)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in (1, 2, 3)]
    )
    make_full_documents_df(spark, enumerate("abcd")).write.parquet(
        input_path(folder, "documents")
    )
    return run_pipeline


def test_interrupted_run_resumes_after_last_completed_stage(stages_run, stop_before):
    stop_before("without_2")
    with pytest.raises(Stopped):
        stages_run()
    assert stages_run() == ([2, 3], [0])
    assert stages_run() == ([], [0])


def test_stage_reruns_when_inputs_change(spark, folder, stages_run):
    assert stages_run() == ([1, 2, 3], [0])
    corpus_pipeline.stage_tables(spark, f"{folder}/output")[
        "without_2"
    ].drop_if_exists()
    assert stages_run() == ([2, 3], [0])
    make_full_documents_df(spark, [(9, "late")]).write.parquet(
        input_path(folder, "documents"), "append"
    )
    assert stages_run() == ([1, 2, 3], [0, 9])
    new_benchmark_df = create_literal_df(spark, [(1, ITEM)], SCHEMAS["benchmark"])
    new_benchmark_df.write.parquet(input_path(folder, "benchmark"), "append")
    assert stages_run() == ([1, 2, 3], [0, 9])


def test_empty_corpus_produces_empty_output(spark, folder):
    make_full_documents_df(spark, []).write.parquet(input_path(folder, "documents"))
    assert corpus_pipeline.run(spark, folder).isEmpty()
