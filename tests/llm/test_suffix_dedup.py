"""Tests for repeated-passage removal against a brute-force sliding-window search."""

import random
import re
from collections import Counter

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
from thermoscope.llm.suffix_dedup import (
    remove_repeated_passages,
    extract_sparse_suffixes,
)


def brute_force_suffix_dedup(rows: list[tuple], min_words: int) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in rows:
        words = list(re.finditer(r"[^ \t-\r]+", text or ""))
        starts = [word.start() for word in words] + [len(text or "")]
        removed_offsets = set()
        for i in range(len(words) - min_words + 1):
            window = " ".join(word[0] for word in words[i : i + min_words])
            if window in seen:
                removed_offsets.update(range(starts[i], starts[i + min_words]))
            seen.add(window)
        results[samples.expected_row_after_removal(doc_id, text, removed_offsets)] += 1
    return results


def test_removes_50_word_repeats_and_keeps_49_word_repeats(spark):
    rng = random.Random(1)
    long_passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    rows = [
        (2, f"é {long_passage} end"),
        (1, f"{long_passage} {short_passage}"),
        (3, f"other {short_passage} words"),
    ]
    assert sorted(cut_rows(remove_repeated_passages(documents(spark, rows)))) == [
        (1, rows[1][1], 0, ()),
        (2, "é end", len(long_passage) + 1, ((2, len(long_passage) + 3),)),
        (3, rows[2][1], 0, ()),
    ]


@pytest.mark.parametrize("seed_words, bucket_rows", [(None, 16_384), (1, 64), (8, 16)])
def test_handles_overlapping_repeats_edge_cases_and_split_seeds(
    spark, seed_words, bucket_rows
):
    rng = random.Random(2)
    # A three-word vocabulary makes matches of all lengths overlap and mask each other when sorted.
    rows = [(i, random_text(rng, rng.randrange(60), n_distinct=3)) for i in range(60)]
    shared_passage = random_text(rng, 12).replace(" ", " \n", 2)
    rows += [
        (
            100 + i,
            f"{random_text(rng, i % 9, 4)} {shared_passage} {random_text(rng, 5, 4)}",
        )
        for i in range(60)
    ]
    rows += [
        (200, "ha " * 300),
        (201, random_text(rng, 30_000) + " " + shared_passage),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    result = remove_repeated_passages(docs, 8, seed_words, bucket_rows)
    assert Counter(cut_rows(result)) == brute_force_suffix_dedup(
        sort_by_doc_rank(docs), 8
    )


def test_suffix_dedup_job_matches_brute_force_on_full_export(spark, export_dir):
    rows = sorted(samples.read_stored_rows(export_dir, "documents", "doc_id", "text"))
    assert Counter(
        cut_rows(jobs.suffix_array_dedup(spark, export_dir))
    ) == brute_force_suffix_dedup(rows, 50)


def test_extracted_suffixes_are_sparse(spark):
    docs = documents(spark, [(1, random_text(random.Random(3), 20_000))])
    assert 20_000 / 34 < extract_sparse_suffixes(docs, 50, 17).count() < 20_000 / 15


def test_handles_empty_input_and_rejects_invalid_seed_length(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="seed"):
        remove_repeated_passages(documents(spark, []), 5, 6)
