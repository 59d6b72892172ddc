"""Tests for line and paragraph deduplication."""

import random
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pytest

from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    cut_rows,
    documents,
    sort_by_doc_rank,
    random_text,
)
from thermoscope.llm import jobs
from thermoscope.llm.line_dedup import MIN_UNIT_CHARS, remove_repeated_units


def line_and_sentence_spans(text: str) -> list[tuple]:
    spans = []
    for line in re.finditer(r"[^\n]*\n|[^\n]+", text):
        start = end = line.start()
        spans.append(line.span())
        for sentence in re.findall(r".*?(?:[.!?][ \t]+|[。！？]|$)", line[0].rstrip()):
            end += len(sentence)
            if len(sentence) >= 40:
                spans.append((start, end))
                start = end
    return spans


def brute_force_line_dedup(rows: list[tuple], min_chars: int) -> Counter:
    def iter_units(text: str | None) -> Iterator[tuple]:
        for start, end in line_and_sentence_spans(text or ""):
            casefolded = unicodedata.normalize("NFKC", text[start:end]).casefold()
            if words := re.findall(
                rf"[^{re.escape(string.punctuation)} \t-\r]+", casefolded
            ):
                yield start, end, " ".join(words)

    occurrences = {
        (normalized, row, start)
        for row in rows
        for start, _, normalized in iter_units(row[1])
    }
    counts = Counter(normalized for normalized, *_ in occurrences)
    first_occurrences = {}
    first_doc_ids = {}
    results = Counter()
    for doc_id, text in rows:
        is_duplicate_doc = first_doc_ids.setdefault(text, doc_id) != doc_id and any(
            iter_units(text)
        )
        removed_offsets = set(range(len(text))) if is_duplicate_doc else set()
        for start, end, normalized in iter_units(text):
            occurrence = (doc_id, text, start)
            is_short_and_rare = len(normalized) < min_chars and counts[normalized] <= 2
            if (
                first_occurrences.setdefault(normalized, occurrence) != occurrence
                and not is_short_and_rare
            ):
                removed_offsets.update(range(start, end))
        results[samples.expected_row_after_removal(doc_id, text, removed_offsets)] += 1
    return results


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark):
    rows = [
        (7, "🙂 own\nＳＩＧＮ  UP, now!\r\nok\nend"),
        (3, "Sign up now\nok\nsign up now."),
    ]
    assert sorted(
        cut_rows(remove_repeated_units(documents(spark, rows), min_chars=11))
    ) == [
        (3, "Sign up now\nok\n", 12, ((15, 27),)),
        (7, "🙂 own\nok\nend", 16, ((6, 22),)),
    ]


def test_removes_duplicate_sentences_within_line(spark):
    first, second = (f"{random_text(random.Random(seed), 12)}." for seed in (1, 2))
    passage = f"{first} Oh! {second}"
    unique_sentence = "A sentence of its own that is long enough to be a unit. "
    rows = [
        (1, passage),
        (2, f"{unique_sentence}{passage} The end.\nNext"),
        (3, f"Oh! Fused {passage}\nNext"),
    ]
    assert sorted(
        row[:2] for row in cut_rows(remove_repeated_units(documents(spark, rows)))
    ) == [
        rows[0],
        (2, f"{unique_sentence}The end.\nNext"),
        (3, f"Oh! Fused {first} \nNext"),
    ]


def test_removes_short_lines_when_frequent_or_in_duplicate_document(spark):
    rows = [(i, f"Page {i}\nRead more\n}}") for i in range(3)]
    rows += [
        (3, "Is it?\nYes."),
        (4, "Was it?\nYes."),
        (5, "Hi\n\nBye"),
        (6, "Hi\n\nBye"),
    ]
    result = remove_repeated_units(documents(spark, [*rows, rows[3], rows[4]]))
    expected_changes = {1: "Page 1\n}", 2: "Page 2\n}", 6: ""}
    assert sorted(row[:2] for row in cut_rows(result)) == sorted(
        (dict(rows) | expected_changes).items()
    )


def test_paragraph_dedup_ignores_line_wrapping(spark):
    rows = [
        (1, "one two\nthree\n\nfour"),
        (2, "one\ntwo three\n \n\nthree\n\nfour five"),
    ]
    result = remove_repeated_units(documents(spark, rows), "paragraph", min_chars=1)
    assert sorted(row[:2] for row in cut_rows(result)) == [
        rows[0],
        (2, "three\n\nfour five"),
    ]


def test_matches_brute_force_with_hot_key_long_document_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (i, f"{random_text(rng, 2, 9)}\nthe common footer\n{random_text(rng, 3)}")
        for i in range(400)
    ]
    rows += [
        (500, "\n".join(random_text(rng, 2, 150) for _ in range(20_000))),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    result = remove_repeated_units(docs, min_chars=1)
    assert Counter(cut_rows(result)) == brute_force_line_dedup(
        sort_by_doc_rank(docs), 1
    )


def test_line_dedup_job_on_full_export(spark, export_dir):
    rows = sorted(samples.read_stored_rows(export_dir, "documents", "doc_id", "text"))
    expected = brute_force_line_dedup(rows, MIN_UNIT_CHARS)
    assert Counter(cut_rows(jobs.line_dedup(spark, export_dir))) == expected


def test_handles_empty_input_and_rejects_unknown_unit(spark):
    assert remove_repeated_units(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="paragraph"):
        remove_repeated_units(documents(spark, []), "page")
