"""Detect training documents that contain benchmark questions or answers.

Benchmark items are indexed with BM25, using word n-grams as terms, and each document is a query.
Retrieved candidates are then verified by the verbatim overlap of their question and answer with
the document, or by a long shared word sequence. Both stages use the same n-grams, and each item's
threshold is a lower bound on the score of any leak of that item, so retrieval never misses a
candidate that would pass verification.

The index is broadcast to avoid shuffling document text.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.bm25 import Bm25Index, CollectionStats
from thermoscope.llm.corpus import select_keyed_texts
from thermoscope.llm.tasks import (
    ensure_min_partitions,
    apply_text_udf,
    broadcast_with_code,
    slice_text_batches,
)
from thermoscope.llm.words import Words, hash_ngrams
from thermoscope.workspace import materialize

MAX_INDEX_BYTES = 16 << 20

_ITEM_BYTES = 64
_METRIC_COLUMNS = ["bm25_share", "question_overlap", "answer_overlap"]
_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, " + ", ".join(
    f"{name} double" for name in _METRIC_COLUMNS
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for leak detection. Word comparison ignores case and punctuation.

    Attributes:
        gram_words: n-gram size. A word in an item is matched if it is part of an n-gram that also
            occurs in the document.
        min_overlap: minimum fraction of matched words for a question, an answer or their
            concatenation to count as leaked.
        min_words: minimum length in words. A shorter question or answer could match by chance, so
            it is only checked as part of the full item. Shorter items are never reported.
        run_words: number of consecutive shared words that counts as a leak at any item length.
    """

    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    run_words: int = 13

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.min_words or not 0 < self.min_overlap <= 1:
            raise ValueError(
                "Need 1 <= gram_words <= min_words and 0 < min_overlap <= 1."
            )
        if self.run_words < self.gram_words:
            raise ValueError("Need gram_words <= run_words.")

    def fewest_grams(self, n_words: int, question_len: int) -> int:
        """Return a lower bound on the number of n-grams a leaked item shares with a document."""
        shortest = min(
            n
            for n in (question_len, n_words - question_len, n_words)
            if n >= self.min_words
        )
        min_matched = next(
            n for n in range(shortest + 1) if n / shortest >= self.min_overlap
        )
        return min(
            math.ceil(min_matched / self.gram_words),
            self.run_words - self.gram_words + 1,
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row for each pair of document row and benchmark item leaked into it.

    ``items`` has columns ``item_id, question, answer``. An item whose answer is null or has no
    words is treated as a completion task: its first half is the question and its second half the
    answer. Returns ``doc_id, text_hash, item_id``, ``bm25_share`` (the fraction of the item's BM25
    weight matched by the document), and the ratios ``question_overlap`` and ``answer_overlap``.
    Null and empty texts never match, items are deduplicated, and the result is empty if either
    input is empty.

    Each index holds about ``max_index_bytes`` of item text. Larger benchmarks are sharded across
    several indexes, with one document scan per shard. Sharding does not affect the result.
    """
    texts = ensure_min_partitions(
        select_keyed_texts(docs).select("doc_id", "text_hash", "text")
    )
    shard_leaks = [
        _search_index(texts, index)
        for index in _broadcast_indexes(items, criteria, max_index_bytes)
    ]
    return reduce(lambda acc, df: acc.union(df), shard_leaks)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` would report, using a filter, not a join."""

    def has_leak(index: Broadcast) -> Column:
        return apply_text_udf(lambda texts: index.value.have_leaks(texts), "boolean")

    leak_conditions = map(
        has_leak, _broadcast_indexes(items, criteria, max_index_bytes)
    )
    return ensure_min_partitions(docs).filter(~reduce(operator.or_, leak_conditions))


def _broadcast_indexes(
    items: DataFrame, criteria: LeakCriteria, max_index_bytes: int
) -> list[Broadcast]:
    question, answer = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("long"), question, answer)
    size_bytes = F.octet_length("question") + F.octet_length("answer") + _ITEM_BYTES
    n_indexes = max(
        math.ceil((items.agg(F.sum(size_bytes)).first()[0] or 0) / max_index_bytes), 1
    )
    index_no = F.pmod(F.xxhash64(*items.columns), n_indexes)
    shards = (
        items.filter(index_no == i).distinct().toArrow() for i in range(n_indexes)
    )
    global_stats = (
        _compute_collection_stats(items, criteria, index_no, n_indexes)
        if n_indexes > 1
        else [None]
    )
    indexes = (
        BenchmarkIndex(shard, criteria, stats)
        for shard, stats in zip(shards, global_stats)
    )
    return [broadcast_with_code(items.sparkSession, index) for index in indexes]


def _compute_collection_stats(
    items: DataFrame, criteria: LeakCriteria, index_no: Column, n_indexes: int
) -> Iterator[CollectionStats]:
    """Yield benchmark-wide statistics for each shard, collecting only its n-grams to the driver."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            qa_pairs = zip(
                _word_hashes_by_text(batch["question"]),
                _word_hashes_by_text(batch["answer"]),
            )
            ngrams = [
                hash_ngrams(np.concatenate(pair), criteria.gram_words)
                for pair in qa_pairs
            ]
            ngrams = pa.array(
                [hashes.view(np.int64) for hashes in ngrams], pa.list_(pa.int64())
            )
            yield batch.select(["index_no"]).append_column("grams", ngrams)

    sharded_items = items.distinct().withColumn("index_no", index_no)
    ngram_count = F.size("grams")
    entries = sharded_items.mapInArrow(
        extract_ngrams, "index_no long, grams array<long>"
    )
    entries = materialize(
        entries.filter(ngram_count + criteria.gram_words > criteria.min_words)
    )
    n_entries, mean_ngram_count = entries.agg(F.count("*"), F.avg(ngram_count)).first()
    postings = entries.select(
        "index_no", F.explode(F.array_distinct("grams")).alias("gram")
    )
    doc_freqs = postings.groupBy("gram").agg(
        F.count("*").alias("n"), F.collect_set("index_no").alias("indexes")
    )
    shared_ngrams = materialize(doc_freqs.filter("n > 1"))
    for i in range(n_indexes):
        shard_freqs = (
            shared_ngrams.filter(F.array_contains("indexes", i))
            .drop("indexes")
            .toArrow()
        )
        ngrams = shard_freqs["gram"].to_numpy().view(np.uint64)
        yield CollectionStats(
            n_entries, mean_ngram_count, ngrams, shard_freqs["n"].to_numpy()
        )


def _search_index(texts: DataFrame, index: Broadcast) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            if leaks := list(index.value.leaks_in(batch["text"])):
                rows, item_ids, *metrics = zip(*leaks)
                result = batch.drop_columns("text").take(pa.array(rows))
                result = result.append_column("item_id", pa.array(item_ids, pa.int64()))
                for name, values in zip(_METRIC_COLUMNS, metrics):
                    result = result.append_column(name, pa.array(values, pa.float64()))
                yield result

    return texts.mapInArrow(search_batches, _LEAK_SCHEMA)


class BenchmarkIndex:
    """A shard of benchmark items, indexed for candidate retrieval and verification."""

    def __init__(
        self,
        items: pa.Table,
        criteria: LeakCriteria,
        collection: CollectionStats | None = None,
    ):
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        self.rules = criteria
        self._items: list[tuple[int | None, np.ndarray, int]] = []
        qa_hashes = (
            _word_hashes_by_text(items[name].combine_chunks())
            for name in ("question", "answer")
        )
        for item_id, question, answer in zip(items["item_id"].to_pylist(), *qa_hashes):
            words = np.concatenate([question, answer])
            if len(words) < criteria.min_words:
                continue
            question_len = len(question) if len(answer) else len(words) // 2
            self._items.append((item_id, words, question_len))
        self._index = None
        if ngrams := [
            hash_ngrams(words, criteria.gram_words) for _, words, _ in self._items
        ]:
            ngram_counts = np.array(list(map(len, ngrams)))
            self._index = Bm25Index(
                np.concatenate(ngrams), ngram_counts, collection=collection
            )
            min_ngrams = [
                criteria.fewest_grams(len(words), question_len)
                for _, words, question_len in self._items
            ]
            self._thresholds = self._index.least_scores(np.array(min_ngrams))

    def have_leaks(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain at least one leaked item."""
        return np.isin(np.arange(len(texts)), [row for row, *_ in self.leaks_in(texts)])

    def leaks_in(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield ``(row, item_id, bm25_share, question_overlap, answer_overlap)`` for each leak."""
        if self._index is None:
            return
        words = Words.folded(texts)
        hashes, criteria = words.hashes(), self.rules
        for row, scores in self._retrieve(hashes, words.bounds).items():
            doc_hashes = hashes[words.bounds[row] : words.bounds[row + 1]]
            doc_ngrams = set(hash_ngrams(doc_hashes, criteria.gram_words).tolist())
            long_ngrams = set(hash_ngrams(doc_hashes, criteria.run_words).tolist())
            for item_no, score in scores.items():
                item_id, item_hashes, question_len = self._items[item_no]
                is_shared = [
                    ngram in doc_ngrams
                    for ngram in hash_ngrams(item_hashes, criteria.gram_words).tolist()
                ]
                is_repeated = np.convolve(is_shared, np.ones(criteria.gram_words)) > 0
                question_mask, answer_mask = (
                    is_repeated[:question_len],
                    is_repeated[question_len:],
                )
                masks = [
                    m
                    for m in (question_mask, answer_mask, is_repeated)
                    if len(m) >= criteria.min_words
                ]
                has_long_match = not long_ngrams.isdisjoint(
                    hash_ngrams(item_hashes, criteria.run_words).tolist()
                )
                if (
                    has_long_match
                    or max(map(_overlap_ratio, masks)) >= criteria.min_overlap
                ):
                    yield row, item_id, min(score, 1.0), _overlap_ratio(
                        question_mask
                    ), _overlap_ratio(answer_mask)

    def _retrieve(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return ``{row: {item_no: score}}`` for candidates that meet their BM25 threshold."""
        terms = self._index.terms(hash_ngrams(hashes, self.rules.gram_words))
        starts = np.flatnonzero(terms >= 0)
        rows = np.searchsorted(bounds, starts, side="right") - 1
        is_within_text = starts + self.rules.gram_words <= bounds[rows + 1]
        query_ids = rows[is_within_text]
        term_ids = terms[starts[is_within_text]]

        scores: dict[int, dict[int, float]] = {}
        for row, item_no, score in self._index.search(
            query_ids, term_ids, self._thresholds
        ):
            scores.setdefault(row, {})[item_no] = score
        return scores


def _word_hashes_by_text(texts: pa.Array) -> list[np.ndarray]:
    words = Words.folded(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


def _overlap_ratio(is_repeated: np.ndarray) -> float:
    return float(is_repeated.sum() / max(len(is_repeated), 1))
