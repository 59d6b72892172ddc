"""Text span removal, shared by the operators that deduplicate parts of documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.corpus import DOC_KEY
from thermoscope.llm.tasks import slice_text_batches

_RESULT_SCHEMA = "doc_id long, text string, removed_chars long, removed array<struct<start:int,end:int>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_spans(
    texts: DataFrame,
    spans: DataFrame,
    to_char_offsets: Callable[[str, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Remove ``spans`` (``DOC_KEY, start, end``), which may overlap, from the rows of ``texts``.

    Offsets are in code points, unless ``to_char_offsets`` is given to convert a text's
    ``[start, end]`` pairs. Returns ``doc_id``, the remaining ``text``, ``removed_chars``, and
    ``removed``: the merged spans as end-exclusive code point offsets into the original text.
    """

    def apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            remaining = batch["text"].to_pylist()
            removed_spans = [[] for _ in remaining]
            removed_chars = np.zeros(len(batch), np.int64)
            for row in np.flatnonzero(batch["edges"].is_valid()):
                text = remaining[row]
                merged = _merge_spans(
                    batch["edges"][row].values.to_numpy().reshape(-1, 2)
                )
                if to_char_offsets is not None:
                    merged = to_char_offsets(text, merged)
                bounds = [0, *merged.ravel().tolist(), len(text)]
                remaining[row] = "".join(
                    text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
                )
                removed_spans[row] = list(map(tuple, merged.tolist()))
                removed_chars[row] = len(text) - len(remaining[row])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(remaining, pa.string()),
                    "removed_chars": removed_chars,
                    "removed": pa.array(removed_spans, _SPANS_TYPE),
                }
            )

    span_bounds = F.flatten(F.collect_set(F.array("start", "end"))).alias("edges")
    with_spans = texts.join(spans.groupBy(*DOC_KEY).agg(span_bounds), DOC_KEY, "left")
    return with_spans.select("doc_id", "text", "edges").mapInArrow(
        apply_removals, _RESULT_SCHEMA
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""
    starts, ends = spans[np.argsort(spans[:, 0])].T
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    return np.column_stack(
        [starts[np.r_[True, has_gap]], max_ends[np.r_[has_gap, True]]]
    )
