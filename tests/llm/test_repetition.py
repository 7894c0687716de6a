import re
from collections import Counter

from tallyhouse.llm import jobs
from tallyhouse.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def brute_force(doc_id, text):
    text, rules = text or "", RepetitionRules()
    words = WORD_PATTERN.findall(text)
    num_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    dup_line_chars = sum(
        (count - 1) * len("".join(WORD_PATTERN.findall(line)))
        for line, count in line_counts.items()
    )

    def find_repeated_word_positions(size, include_first):
        ngrams = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        counts, first_seen = Counter(ngrams), {}
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if (
                counts[ngram] > 1
                if include_first
                else first_seen.setdefault(ngram, start) < start
            )
            for offset in range(size)
        }

    dup_ngram_chars = [
        sum(len(words[i]) for i in find_repeated_word_positions(n, False))
        for n in rules.max_ngram_shares
    ]
    ratios = [count / max(num_chars, 1) for count in (dup_line_chars, *dup_ngram_chars)]
    num_repeated_words = len(find_repeated_word_positions(3, True))
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    passes_filter = not base_failed and all(
        ratio <= limit for ratio, limit in zip(ratios, rules.limits().values())
    )
    num_symbols, num_dup_lines = len(
        re.findall(r"[#*$%&|<>]", text)
    ), line_counts.total() - len(line_counts)
    return (
        doc_id,
        len(words),
        num_chars,
        num_symbols,
        num_dup_lines,
        num_repeated_words,
        *ratios,
        base_failed,
        passes_filter,
    )


def make_numbered_words(start, count):
    return " ".join(f"w{number:03d}" for number in range(start, start + count))


def test_repetition_metrics_match_known_values(spark):
    text = "a b c é#\n \na b c é#\n \nx x x x <\r\nx"
    row = measure_repetition(make_documents_df(spark, [(1, text)])).first()
    assert row[:6] == (1, 14, 16, 3, 1, 12)
    assert row.dup_line_share == 5 / 16


def test_filter_flags_at_threshold_boundaries(spark):
    trigrams = " ".join(f"{make_numbered_words(3 * i, 3)} s{i}" for i in range(5))
    line = f"{make_numbered_words(0, 20)}\n"
    expected_by_text = {
        make_numbered_words(0, 49): (True, False),
        make_numbered_words(0, 50): (False, True),
        f"{trigrams} {make_numbered_words(0, 40)}": (False, True),
        f"{trigrams} {make_numbered_words(0, 39)}": (True, False),
        2 * line + make_numbered_words(100, 60): (False, True),
        2 * line + make_numbered_words(100, 59): (False, False),
    }
    rows = (
        measure_repetition(make_documents_df(spark, enumerate(expected_by_text)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in rows] == list(
        expected_by_text.values()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "spam " * 50_000),
        (31, f"{generate_text(1, 9)}\n" * 4 + generate_text(2, 90)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [brute_force(*r) for r in rows]
    assert sort_rows(measure_repetition(docs).collect()) == sort_rows(expected)
    filtered = drop_repetitive(docs)
    assert filtered.columns == docs.columns
    assert sort_rows(filtered.select("doc_id").collect()) == sort_rows(
        r[:1] for r in expected if r[-1]
    )
    assert measure_repetition(make_documents_df(spark, [])).isEmpty()


def test_job_keeps_high_quality_documents_in_sample_data(spark, larger_sample_dir):
    rows = read_stored_rows(larger_sample_dir, "documents", "doc_id", "text")
    result = jobs.repetition_verdicts(spark, larger_sample_dir).collect()
    assert sort_rows(result) == sort_rows(brute_force(*row) for row in rows)
    quality_labels = dict(
        read_stored_rows(larger_sample_dir, "labels", "doc_id", "quality")
    )
    kept_flags = [
        row.kept
        for row in result
        if quality_labels.get(row.doc_id) and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 0
