"""Tests for BM25 retrieval against brute-force scoring, and leak detection on a synthetic benchmark."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    random_text,
    read_stored_rows,
)
from thermoscope.llm import jobs
from thermoscope.llm.bm25 import Bm25Index
from thermoscope.llm.decontamination import drop_contaminated, find_leaks

QUESTION = "Which river flows through the old town of Velmora and ends in Lake Tarn?"
ANSWER = "The Isker, which rises in the northern hills and freezes each winter."
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, "How many legs do seven spiders have in all?", "56"),
    (3, "Too short?", "Yes."),
    (4, None, None),
    (None, "An item that has lost its id can still leak", None),
]


def make_items_df(spark, rows: list[tuple]):
    schema = pa.schema({"item_id": "int64", "question": "string", "answer": "string"})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


@pytest.mark.parametrize(
    "block_entries, threshold", [(1, 0.5), (4, 0.3), (16, 0.6), (4, 1.0)]
)
def test_wand_search_matches_brute_force_scoring(block_entries, threshold):
    rng = np.random.default_rng(1)
    entries = [(rng.zipf(1.3, rng.integers(1, 12)) % 80).tolist() for _ in range(150)]
    queries = [(rng.zipf(1.2, rng.integers(0, 60)) % 90).tolist() for _ in range(120)]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = np.mean([len(entry) for entry in entries])

    def bm25(query: list[int], entry: list[int]) -> float:
        return sum(
            math.log(1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * (tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(entry) / avg_length)))
            for word, tf in Counter(entry).items()
            if word in query
        )

    normalized_scores = {
        (q, e): bm25(query, entry) / bm25(entry, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    index = Bm25Index(
        np.concatenate(entries), np.array(list(map(len, entries))), block_entries
    )
    terms = index.terms(np.concatenate(queries))
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    hits = list(index.search(query_ids[terms >= 0], terms[terms >= 0], threshold))
    expected = {
        pair: score
        for pair, score in normalized_scores.items()
        if score >= threshold - 1e-9
    }
    assert len(hits) == len(expected) > 100
    assert {(q, e): score for q, e, score in hits} == pytest.approx(expected)


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 250])
def test_detects_and_drops_only_contaminated_documents(spark, max_index_bytes):
    rng = random.Random(2)
    shuffled_question = " ".join(rng.sample(QUESTION.split(), len(QUESTION.split())))
    rows = [
        (1, f"Q: {QUESTION} {random_text(rng, 300)} A: {ANSWER}"),
        (2, f"{random_text(rng, 90_000)} “{QUESTION.upper().replace(' ', '  ')}”"),
        (3, ANSWER.replace("northern", "southern")),
        (4, shuffled_question),
        (5, "Too short? Yes. 56"),
        (6, "how many legs do seven spiders have in all: 56"),
        (None, "An item that has lost its id can still leak"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    items_df = make_items_df(spark, ITEMS)
    leaks = find_leaks(docs, items_df, max_index_bytes=max_index_bytes).collect()
    assert Counter(
        (r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in leaks
    ) == {
        (1, 1, 1.0, 1.0): 1,
        (2, 1, 1.0, 0.0): 1,
        (3, 1, 0.0, 11 / 12): 1,
        (6, 2, 1.0, 1.0): 1,
        (None, None, 1.0, 1.0): 1,
    }
    clean_docs = drop_contaminated(docs, items_df)
    assert clean_docs.dtypes == docs.dtypes
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(
        [*rows[3:5], *EDGE_CASE_ROWS]
    )


def test_detects_leak_at_every_offset_without_shuffle_join(spark):
    rng = random.Random(3)
    items = [(size, random_text(rng, size), None) for size in (8, 32, 33, 200)]
    injected_leaks = [(offset, item) for offset in range(130) for item in items]
    rows = [(offset, f"{'x ' * offset}{item[1]} y") for offset, item in injected_leaks]
    docs = documents(spark, rows)
    leaks = find_leaks(docs, make_items_df(spark, items))
    assert "hashpartitioning" not in get_physical_plan(leaks)
    actual = sorted(
        (row.doc_id, row.item_id, round(row.bm25_share, 6)) for row in leaks.collect()
    )
    assert actual == [(offset, item[0], 1.0) for offset, item in injected_leaks]


def test_detects_either_half_of_short_item_with_null_answer(spark):
    rng = random.Random(4)
    items = [(size, random_text(rng, size), None) for size in range(16, 33)]
    rows, expected = [], []
    for size, text, _ in items:
        question = text.split()[: size // 2]
        answer = text.split()[size // 2 :]
        rows += [
            (size, f"x {' '.join(question)} y"),
            (-size, f"x {' '.join(answer)} y"),
        ]
        expected += [(size, size, 1.0, 0.0), (-size, size, 0.0, 1.0)]
    docs = documents(spark, rows)
    items_df = make_items_df(spark, items)
    leaks = find_leaks(docs, items_df).drop("text_hash", "bm25_share")
    assert sorted(map(tuple, leaks.collect())) == sorted(expected)
    assert drop_contaminated(docs, items_df).isEmpty()


def test_detects_13_gram_overlap_anywhere_in_long_item(spark):
    rng = random.Random(6)
    items = [(size, random_text(rng, size), None) for size in (59, 200)]
    excerpts = [
        (size, n_words, " ".join(text.split()[start : start + n_words]))
        for size, text, _ in items
        for n_words in (12, 13, 30, 55)
        for start in range(size - n_words + 1)
    ]
    docs = documents(
        spark, [(i, f"x {text} y") for i, (*_, text) in enumerate(excerpts)]
    )
    leaks = find_leaks(docs, make_items_df(spark, items)).collect()
    expected = [
        (i, size) for i, (size, n_words, _) in enumerate(excerpts) if n_words >= 13
    ]
    assert sorted((row.doc_id, row.item_id) for row in leaks) == expected


def test_retrieval_matches_brute_force_pairwise_verification(spark):
    def has_leaked(item: list[str], text: str) -> bool:
        def find_shared_ngram_starts(n: int) -> list[int]:
            return [
                i
                for i in range(len(item) - n + 1)
                if f" {' '.join(item[i : i + n])} " in text
            ]

        covered_positions = {
            start + offset
            for start in find_shared_ngram_starts(4)
            for offset in range(4)
        }
        is_covered = [position in covered_positions for position in range(len(item))]
        parts = [is_covered[: len(item) // 2], is_covered[len(item) // 2 :], is_covered]
        return bool(find_shared_ngram_starts(13)) or any(
            len(p) >= 8 and sum(p) / len(p) >= 0.6 for p in parts
        )

    rng = random.Random(5)
    items = [
        random_text(rng, rng.randrange(8, 90), rng.choice([2, 9, 5_000])).split()
        for _ in range(40)
    ]
    texts = []
    for item in items * 10:
        starts = rng.choices(range(len(item)), k=rng.randrange(1, 7))
        excerpts = [
            " ".join(item[start : start + rng.randrange(3, 16)]) for start in starts
        ]
        texts.append(
            "".join(f" {excerpt} {'x ' * rng.randrange(120)}" for excerpt in excerpts)
        )
    items_df = make_items_df(
        spark, [(i, " ".join(item), None) for i, item in enumerate(items)]
    )
    leaks = find_leaks(documents(spark, list(enumerate(texts))), items_df).collect()
    pairs = [(d, i) for d in range(len(texts)) for i in range(len(items))]
    expected = [(d, i) for d, i in pairs if has_leaked(items[i], texts[d])]
    assert sorted((row.doc_id, row.item_id) for row in leaks) == expected
    assert len(expected) > 100


def test_scores_are_independent_of_index_sharding(spark):
    rng = random.Random(7)
    prefixes = [random_text(rng, 14) for _ in range(3)]
    items = [
        (i, f"{rng.choice(prefixes)} {random_text(rng, i, 3)}", None)
        for i in range(10, 40)
    ]
    docs = documents(spark, list(enumerate(prefixes)))
    items_df = make_items_df(spark, items + ITEMS)
    unsharded_scores, sharded_scores = (
        {(r.doc_id, r.item_id): r.bm25_share for r in leaks.collect()}
        for leaks in (
            find_leaks(docs, items_df),
            find_leaks(docs, items_df, max_index_bytes=2_500),
        )
    )
    assert len(unsharded_scores) == len(items)
    assert sharded_scores == pytest.approx(unsharded_scores)


def test_decontamination_job_on_full_export(spark, export_dir):
    def read_normalized_texts(table_name: str, id_column: str) -> list[tuple]:
        rows = read_stored_rows(export_dir, table_name, id_column, "text")
        return [(i, " ".join(re.findall(r"\w+", text.lower()))) for i, text in rows]

    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        (d, i)
        for d, text in read_normalized_texts("documents", "doc_id")
        for i, x in items
        if x in text
    }
    leaks = jobs.benchmark_decontamination(spark, export_dir).collect()
    assert {(row.doc_id, row.item_id) for row in leaks} == expected != set()


def test_empty_inputs_produce_no_leaks(spark):
    assert find_leaks(documents(spark, []), make_items_df(spark, ITEMS)).isEmpty()
    assert find_leaks(
        documents(spark, EDGE_CASE_ROWS), make_items_df(spark, [])
    ).isEmpty()
