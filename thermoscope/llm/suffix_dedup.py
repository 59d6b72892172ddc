"""Removal of long repeated passages, found with a sparse suffix array over words.

1. In every window of ``min_words`` words, the run of ``seed_words`` words with the smallest hash
   is its minimiser, or seed. Equal windows choose the same seed, and neighbouring windows mostly
   do, so keeping only the suffixes that start at a seed loses no repeat and keeps few suffixes.
2. Suffixes whose seed occurs once cannot match. The others are cut out of their texts, together
   with the words before them, as far as the windows that chose them reach.
3. The suffix array is built in buckets by seed. A task sorts a bucket's suffixes and compares
   neighbours, word for word, to see how far they match to the right. It does the same for the
   words to their left. A match that extends over ``min_words`` is a repeat, and the repeats of
   successive seeds join up to passages of any length.

A very frequent seed is dealt over several buckets. Each passes on its own earliest copy of a
window, and of those only the earliest of all stays.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from thermoscope.llm.spans import remove_spans
from thermoscope.llm.tasks import (
    SLICE_BYTES,
    chunk_ranges_by_size,
    ensure_min_partitions,
    slice_text_batches,
)
from thermoscope.llm.words import IS_SPACE, Words, hash_ngrams, ranges
from thermoscope.operators.skew import SaltingPlan, task_count
from thermoscope.workspace import materialize

MIN_WORDS = 50
BUCKET_ROWS = 16_384

_SEEDS_PER_BUCKET = 16
_POSITION_MASK = np.uint64((1 << 32) - 1)
_POSITION_COLUMNS = ["position", "n_before", "n_after"]
_POSITION_SCHEMA = f"{DOC_KEY_SCHEMA}, position int, n_before int, n_after int"
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int, window binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove every word that lies in a run of ``min_words`` words that also starts earlier.

    Earlier means in an earlier document or further up in the same one, so the first copy of a
    passage stays. Words are what stands between ASCII white space, and are compared as written.
    A removed passage takes the white space after it along. ``seed_words`` (by default a third of
    ``min_words``) and ``bucket_rows`` steer the work and do not change the result.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``removed_chars``, and the
    ``removed`` spans as code point offsets into the original text. Null, empty and short texts
    come back as they are, rows equal in id and text give one row, and an empty table gives none.
    """
    seed_words = math.ceil(min_words / 3) if seed_words is None else seed_words
    if not 1 <= seed_words <= min_words:
        raise ValueError("A seed needs from one to min_words words.")
    texts = select_keyed_texts(docs)
    suffixes = materialize(extract_sparse_suffixes(docs, min_words, seed_words))
    seeds = materialize(suffixes.groupBy("seed").count().filter("count > 1"))

    n_candidates = seeds.agg(F.sum("count")).first()[0] or 0
    n_buckets = max(
        math.ceil(n_candidates / bucket_rows), 2 * task_count(docs.sparkSession)
    )
    n_parts = F.ceil(F.col("count") * _SEEDS_PER_BUCKET / bucket_rows)
    part_no = F.pmod(F.xxhash64(*DOC_KEY, "position"), n_parts)
    bucket = F.pmod(F.xxhash64("seed", part_no), n_buckets).alias("bucket")
    candidate = F.struct(*_POSITION_COLUMNS, bucket, (n_parts > 1).alias("is_split"))
    shared = SaltingPlan(suffixes, ["seed"]).join(suffixes, seeds)
    candidates = shared.groupBy(*DOC_KEY).agg(
        F.collect_set(candidate).alias("candidates")
    )

    def search(suffix_bucket: pa.Table) -> pa.Table:
        return _find_matches_in_bucket(suffix_bucket, min_words)

    # Both uses of the texts are in one plan, so that they share one shuffle.
    distinct_texts = texts.dropDuplicates(DOC_KEY)
    contexts = _extract_candidate_contexts(distinct_texts.join(candidates, DOC_KEY))
    matches = contexts.groupBy("bucket").applyInArrow(search, _MATCH_SCHEMA)
    return remove_spans(
        distinct_texts,
        _resolve_cross_bucket_matches(matches),
        _word_spans_to_char_spans,
    )


def extract_sparse_suffixes(
    docs: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """The suffixes that start at a minimiser: ``KEY``, the word ``position`` and the ``seed`` hash.

    The windows that chose it cover ``n_before`` words before the position and ``n_after`` from it.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.verbatim(batch["text"])
            windows = ranges(
                words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
            )
            if not len(windows):
                continue
            seeds = hash_ngrams(words.hashes(), seed_words)
            chosen = _sliding_argmin(seeds, min_words - seed_words + 1)[windows]
            is_new = chosen[1:] != chosen[:-1]
            is_first = np.r_[True, is_new]
            is_last = np.r_[is_new, True]
            start = chosen[is_first]
            row = np.searchsorted(words.bounds, start, side="right") - 1
            place = {
                "position": start - words.bounds[row],
                "n_before": start - windows[is_first],
                "n_after": windows[is_last] + min_words - start,
            }
            found = batch.select(DOC_KEY).take(row)
            for name, values in place.items():
                found = found.append_column(name, pa.array(values, pa.int32()))
            yield found.append_column("seed", pa.array(seeds[start].view(np.int64)))

    texts = ensure_min_partitions(select_keyed_texts(docs).select(*DOC_KEY, "text"))
    return texts.mapInArrow(select, f"{_POSITION_SCHEMA}, seed long")


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the index of the first with the smallest upper half."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered += shift
    return (minima & _POSITION_MASK).astype(np.int64)


def _extract_candidate_contexts(texts: DataFrame) -> DataFrame:
    """One row for each of a text's ``candidates``, with the words around it as ``context``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.verbatim(batch["text"])
            row = np.repeat(np.arange(len(batch)), batch["candidates"].value_lengths())
            found = pa.RecordBatch.from_struct_array(batch["candidates"].flatten())
            for name in reversed(DOC_KEY):
                found = found.add_column(0, name, batch[name].take(row))
            position, n_before, n_after = (
                found[name].to_numpy() for name in _POSITION_COLUMNS
            )
            starts = words.starts[words.bounds[row] + position - n_before]
            ends = words.ends[words.bounds[row] + position + n_after - 1]
            data = words.data.tobytes()
            for a, b in chunk_ranges_by_size(ends - starts, 4 * SLICE_BYTES):
                contexts = [
                    data[i:j] for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist())
                ]
                yield found[a:b].append_column(
                    "context", pa.array(contexts, pa.binary())
                )

    return texts.mapInArrow(
        cut, f"{_POSITION_SCHEMA}, bucket long, is_split boolean, context binary"
    )


class _SortedRuns:
    """Runs of words in sorted order, with the length of each one's match with its predecessor."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, direction: int
    ):
        depths = np.arange(sizes.max() + 1)
        runs = codes.take(starts[:, None] + direction * depths, mode="clip")
        is_past_end = depths >= sizes[:, None]
        runs[is_past_end] = -1
        order = np.argsort(runs.view(f"V{runs.strides[0]}").ravel())
        runs = runs[order]
        stops = (runs[1:] != runs[:-1]) | is_past_end[order[1:]]
        self._n_common = np.r_[0, stops.argmax(axis=1)]
        self._rank = np.argsort(order)

    def classes(self, n_words: int, rows: np.ndarray) -> np.ndarray:
        """A number for each of the runs ``rows``, equal where their first ``n_words`` are."""
        return np.cumsum(self._n_common < n_words)[self._rank[rows]]


def _find_matches_in_bucket(bucket: pa.Table, min_words: int) -> pa.Table:
    """Word spans that repeat an earlier one in the bucket, and windows that other buckets may have.

    The former have a null ``window``, the latter a digest of their words.
    """
    bucket = bucket.sort_by([(name, "ascending") for name in [*DOC_KEY, "position"]])
    position, n_before, n_after = (
        bucket[name].to_numpy() for name in _POSITION_COLUMNS
    )
    is_split = bucket["is_split"].to_numpy()
    contexts = bucket["context"].combine_chunks()
    words = Words.verbatim(contexts)
    codes = words.codes()
    seed_at = words.bounds[:-1] + n_before
    suffixes = _SortedRuns(codes, seed_at, n_after, 1)
    lefts = _SortedRuns(codes, seed_at - 1, n_before, -1)

    # Column n stands for the window that starts n words left of the seed.
    is_repeat = np.zeros((len(bucket), n_before.max() + 1), bool)
    is_first = np.zeros_like(is_repeat)
    for n_left in range(is_repeat.shape[1]):
        rows = np.flatnonzero((n_before >= n_left) & (n_after >= min_words - n_left))
        same = suffixes.classes(min_words - n_left, rows) << 32 | lefts.classes(
            n_left, rows
        )
        is_first[rows[np.unique(same, return_index=True)[1]], n_left] = True
        is_repeat[rows, n_left] = ~is_first[rows, n_left]

    def spans(rows: np.ndarray, most_left, least_left, digests: list) -> pa.Table:
        return (
            bucket.select(DOC_KEY)
            .take(rows)
            .append_column("start", pa.array(position[rows] - most_left, pa.int32()))
            .append_column(
                "end", pa.array(position[rows] - least_left + min_words, pa.int32())
            )
            .append_column("window", pa.array(digests, pa.binary()))
        )

    rows = np.flatnonzero(is_repeat.any(axis=1))
    most_left = is_repeat.shape[1] - 1 - is_repeat[rows, ::-1].argmax(axis=1)
    repeats = spans(rows, most_left, is_repeat[rows].argmax(axis=1), [None] * len(rows))

    rows, n_left = np.nonzero(is_first & is_split[:, None])
    first_word = seed_at[rows] - n_left
    data = words.data.tobytes()
    edges = zip(
        words.starts[first_word].tolist(),
        words.ends[first_word + min_words - 1].tolist(),
    )
    digests = [xxhash.xxh3_128_digest(b" ".join(data[a:b].split())) for a, b in edges]
    return pa.concat_tables([repeats, spans(rows, n_left, n_left, digests)])


def _resolve_cross_bucket_matches(matches: DataFrame) -> DataFrame:
    """Drop the earliest copy of each passed-on window. A window has at most one row per bucket."""
    is_settled = F.col("window").isNull()
    spread = F.when(is_settled, F.xxhash64(*DOC_KEY, "start"))
    copies = Window.partitionBy("window", spread).orderBy(*DOC_KEY, "start")
    ranked = matches.withColumn("copy_no", F.row_number().over(copies))
    return ranked.filter(is_settled | (F.col("copy_no") > 1))


def _word_spans_to_char_spans(text: str, spans: np.ndarray) -> np.ndarray:
    is_space = IS_SPACE.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    word_starts = np.flatnonzero(~is_space & np.r_[True, is_space[:-1]])
    return np.append(word_starts, len(text))[spans]
