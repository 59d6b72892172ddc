"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

Scores are normalised by each entry's self-score, so a threshold is the fraction of the entry's
term weight that a query must match. Thresholds can be set per entry.

Blocks are fixed ranges of entry IDs, as in Dimopoulos et al., "Optimizing Top-k Document
Retrieval Strategies for Block-Max Indexes" (2013). This allows block upper bounds to be vectorized
across queries, and posting lists are only traversed for queries with at least one live block.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from thermoscope.llm.tasks import chunk_ranges_by_size
from thermoscope.llm.words import sizes_to_offsets, ranges

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4

_BOUNDS_BATCH_SIZE = 1 << 16
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Collection-wide statistics for an index that holds a subset of the entries.

    ``words`` lists the index's words that occur in multiple entries of the collection, and
    ``n_having`` holds their document frequencies.
    """

    n_entries: int
    mean_size: float
    words: np.ndarray
    n_having: np.ndarray


class Bm25Index:
    """A BM25 index built from concatenated ``word_hashes`` and entry ``lengths``.

    Entry IDs start at 0. If the entries are part of a larger ``collection``, their scores match
    those from an index of the full collection.
    """

    def __init__(
        self,
        word_hashes: np.ndarray,
        lengths: np.ndarray,
        block_entries: int = BLOCK_ENTRIES,
        collection: CollectionStats | None = None,
    ):
        self.n_entries = len(lengths)
        self.block_entries = block_entries
        self.vocabulary, term_ids = np.unique(word_hashes, return_inverse=True)
        postings = term_ids * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
        postings, term_freq = np.unique(postings, return_counts=True)
        term_ids, entry_ids = np.divmod(postings, len(lengths))

        doc_freq = np.bincount(term_ids)
        stats = collection or CollectionStats(
            len(lengths), lengths.mean(), self.vocabulary, doc_freq
        )
        global_doc_freq = doc_freq.copy()
        global_doc_freq[self.terms(stats.words)] = stats.n_having
        idf = np.log(
            1 + (stats.n_entries - global_doc_freq + 0.5) / (global_doc_freq + 0.5)
        )
        length_norm = K1 * (1 - B + B * lengths[entry_ids] / stats.mean_size)
        weights = idf[term_ids] * term_freq * (K1 + 1) / (term_freq + length_norm)
        self._list_starts = sizes_to_offsets(doc_freq)
        self._frequencies = term_freq.astype(np.int32)
        self._entries = entry_ids
        self._impacts = weights / np.bincount(entry_ids, weights)[entry_ids]
        self._list_maxima = np.maximum.reduceat(self._impacts, self._list_starts[:-1])

        block_ids = entry_ids // block_entries
        offsets = np.flatnonzero(
            np.diff(term_ids * len(lengths) + block_ids, prepend=-1)
        )
        self._block_starts = sizes_to_offsets(np.bincount(term_ids[offsets]))
        self._blocks, self._block_maxima = block_ids[offsets], np.maximum.reduceat(
            self._impacts, offsets
        )

    def terms(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 if it is out of vocabulary."""
        term_ids = np.searchsorted(self.vocabulary, word_hashes)
        return np.where(
            self.vocabulary.take(term_ids, mode="clip") == word_hashes, term_ids, -1
        )

    def least_scores(self, n_matched: np.ndarray) -> np.ndarray:
        """Return a lower bound on each entry's score when ``n_matched`` word positions match."""
        entry_ids = np.repeat(self._entries, self._frequencies)
        weights = np.repeat(self._impacts / self._frequencies, self._frequencies)
        order = np.lexsort((weights, entry_ids))
        is_lowest_weight = (
            ranges(0, np.bincount(entry_ids)) < n_matched[entry_ids[order]]
        )
        return np.bincount(entry_ids[order], weights[order] * is_lowest_weight)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float | np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry_id, score)`` for every score at or above ``threshold``.

        ``threshold`` is a scalar or a per-entry array. Queries are given as parallel arrays of
        query IDs and term IDs; duplicate pairs count once.
        """
        thresholds = np.broadcast_to(threshold, self.n_entries) - _ROUNDING_TOLERANCE
        block_thresholds = np.minimum.reduceat(
            thresholds, np.arange(0, self.n_entries, self.block_entries)
        )
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        query_offsets = np.append(
            np.flatnonzero(np.diff(query_ids, prepend=-1)), len(query_ids)
        )
        n_blocks = len(block_thresholds)
        n_bounds = self._block_starts[term_ids + 1] - self._block_starts[term_ids]
        costs = np.diff(sizes_to_offsets(n_bounds)[query_offsets]) + n_blocks
        for start, end in chunk_ranges_by_size(costs, _BOUNDS_BATCH_SIZE):
            batch = slice(query_offsets[start], query_offsets[end])
            indices = ranges(self._block_starts[term_ids[batch]], n_bounds[batch])
            row_offsets = np.repeat(
                np.arange(end - start) * n_blocks, costs[start:end] - n_blocks
            )
            upper_bounds = np.bincount(
                row_offsets + self._blocks[indices],
                self._block_maxima[indices],
                (end - start) * n_blocks,
            )
            is_live = upper_bounds.reshape(-1, n_blocks) >= block_thresholds
            for i in np.flatnonzero(is_live.any(axis=1)):
                low = query_offsets[start + i]
                high = query_offsets[start + i + 1]
                live_blocks = np.flatnonzero(is_live[i]).tolist()
                for entry_id, score in self._walk(
                    term_ids[low:high], live_blocks, block_thresholds[live_blocks].min()
                ):
                    if score >= thresholds[entry_id]:
                        yield int(query_ids[low]), entry_id, score

    def _walk(
        self, term_ids: np.ndarray, live_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Traverse the posting lists with WAND, skipping blocks pruned by their upper bounds."""
        entry_ids = memoryview(self._entries)
        offsets = self._list_starts[term_ids]
        cursor_fields = (
            self._entries[offsets],
            offsets,
            self._list_starts[term_ids + 1],
        )
        cursors = sorted(
            zip(*(c.tolist() for c in (*cursor_fields, self._list_maxima[term_ids])))
        )
        while (pivot := _find_pivot(cursors, threshold)) is not None:
            next_live = bisect_left(live_blocks, pivot // self.block_entries)
            if next_live == len(live_blocks):
                return
            target = max(pivot, live_blocks[next_live] * self.block_entries)
            if cursors[0][0] == target:
                score = self._impacts[
                    [pos for entry_id, pos, _, _ in cursors if entry_id == target]
                ].sum()
                if score >= threshold:
                    yield target, float(score)
                target += 1
            n_to_advance = bisect_left(cursors, (target,))
            to_advance, cursors = cursors[:n_to_advance], cursors[n_to_advance:]
            for _, pos, end, max_impact in to_advance:
                if (pos := bisect_left(entry_ids, target, pos, end)) < end:
                    cursors.append((entry_ids[pos], pos, end, max_impact))
            cursors.sort()


def _find_pivot(cursors: list[tuple], threshold: float) -> int | None:
    """Return the first entry ID where the cumulative upper bound reaches the threshold, or None."""
    upper_bound = 0.0
    for entry_id, _, _, max_impact in cursors:
        upper_bound += max_impact
        if upper_bound >= threshold:
            return entry_id
    return None
