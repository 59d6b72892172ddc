"""Corpus-wide deduplication of lines or paragraphs by grouping on their digests.

Prose often stores a whole paragraph on one line, so line matching alone would miss a passage
copied into the middle of it. The sentences in each line or paragraph are therefore hashed too.
"""

import re
import string
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from thermoscope.llm.spans import remove_spans
from thermoscope.llm.tasks import ensure_min_partitions, slice_text_batches
from thermoscope.operators.skew import SaltingPlan
from thermoscope.workspace import materialize

MIN_UNIT_CHARS = 30
MIN_SENTENCE_CHARS = 40
MAX_INCIDENTAL_OCCURRENCES = 2

# A line ends at a line feed; a paragraph ends at a line feed followed by blank lines.
UNIT_DELIMITERS = {"line": r"\n", "paragraph": r"\n\s*\n"}

_WHOLE_TEXT_SEED = 1
_SENTENCE_END = re.compile(r"[.!?][ \t]+|[。！？]")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = MIN_UNIT_CHARS,
    sentence_chars: int | None = MIN_SENTENCE_CHARS,
    max_chance_count: int = MAX_INCIDENTAL_OCCURRENCES,
) -> DataFrame:
    """Deduplicate the corpus by ``"line"`` or ``"paragraph"``, keeping each first occurrence.

    Units are compared after ``normalise_text``. Occurrences are ordered by document and then by
    offset, so duplicates within a document are removed too. A unit is removed together with its
    trailing line breaks. Short units such as "Yes." can recur by chance, so a unit whose normalised
    text is shorter than ``min_chars`` is kept if it occurs at most ``max_chance_count`` times.
    Units containing only punctuation and whitespace are kept as formatting. A later exact copy of
    a text that contains words is removed in full, including short units and formatting.

    Within a unit, each sentence of at least ``sentence_chars`` forms an additional unit, together
    with any shorter sentences directly before it. Pass ``None`` to compare only whole lines or
    paragraphs.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``removed_chars``, and the
    ``removed`` spans as code point offsets into the original text. Null and empty texts are
    unchanged, rows with the same id and text are deduplicated, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    units = materialize(compute_unit_digests(docs, unit, min_chars, sentence_chars))
    position = F.struct(*DOC_KEY, "start")

    def find_repeated(max_count: int, occurrences: DataFrame) -> DataFrame:
        # Partial aggregation emits one row per digest per task, so frequent lines cause no skew.
        by_digest = occurrences.groupBy("digest")
        by_digest = by_digest.agg(
            F.min(position).alias("earliest"), F.count("*").alias("n")
        )
        return by_digest.filter(F.col("n") > max_count).drop("n")

    # Rows with the same id and text are one document and must not inflate its short-unit counts.
    short_units = units.filter("is_short").distinct()
    long_units = units.filter("not is_short")
    repeated = find_repeated(1, long_units).union(
        find_repeated(max_chance_count, short_units)
    )
    units = units.drop("is_short")
    duplicates = (
        SaltingPlan(units, ["digest"])
        .join(units, repeated)
        .filter(position != F.col("earliest"))
    )
    return remove_spans(texts.dropDuplicates(DOC_KEY), duplicates)


def compute_unit_digests(
    docs: DataFrame, unit: str, min_chars: int, sentence_chars: int | None
) -> DataFrame:
    """Hash every unit and every whole text that contains words.

    Returns the ``DOC_KEY`` columns, ``start, end, is_short`` and a 128-bit ``digest``.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(
            f"The unit must be one of {sorted(UNIT_DELIMITERS)}, not {unit!r}."
        )
    delimiter = re.compile(UNIT_DELIMITERS[unit])

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            units = []
            for row, text in enumerate(batch["text"].fill_null("").to_pylist()):
                unit_ends = {}
                for start, end in _unit_spans(text, delimiter, sentence_chars):
                    # If only one sentence in a line has words, count it and the line once.
                    if normalised := normalise_text(text[start:end]):
                        unit_ends.setdefault((start, normalised), end)
                for (start, normalised), end in unit_ends.items():
                    digest = xxhash.xxh3_128_digest(normalised.encode())
                    units.append((row, start, end, len(normalised) < min_chars, digest))
                if unit_ends:
                    digest = xxhash.xxh3_128_digest(text.encode(), _WHOLE_TEXT_SEED)
                    units.append((row, 0, len(text), False, digest))
            if units:
                rows, starts, ends, short_flags, digests = zip(*units)
                yield (
                    batch.select(DOC_KEY)
                    .take(pa.array(rows))
                    .append_column("start", pa.array(starts, pa.int32()))
                    .append_column("end", pa.array(ends, pa.int32()))
                    .append_column("is_short", pa.array(short_flags, pa.bool_()))
                    .append_column("digest", pa.array(digests, pa.binary()))
                )

    texts = ensure_min_partitions(select_keyed_texts(docs).select(*DOC_KEY, "text"))
    schema = f"{DOC_KEY_SCHEMA}, start int, end int, is_short boolean, digest binary"
    return texts.mapInArrow(hash_units, schema)


def normalise_text(unit: str) -> str:
    """Apply NFKC, case-fold, and collapse runs of ASCII punctuation and whitespace to one space."""
    casefolded = unicodedata.normalize("NFKC", unit).casefold()
    return b" ".join(
        casefolded.encode().translate(_PUNCTUATION_TO_SPACE).split()
    ).decode()


def _unit_spans(
    text: str, delimiter: re.Pattern, sentence_chars: int | None
) -> Iterator[tuple[int, int]]:
    for unit_span in _split_spans_after(delimiter, text, 0, len(text)):
        yield unit_span
        if sentence_chars is not None:
            # Exclude the line break so that it is kept if only the last sentence is removed.
            content_span = unit_span[0], unit_span[0] + len(
                text[slice(*unit_span)].rstrip()
            )
            sentences = _split_spans_after(_SENTENCE_END, text, *content_span)
            ends = [end for start, end in sentences if end - start >= sentence_chars]
            yield from (
                span for span in pairwise([unit_span[0], *ends]) if span != content_span
            )


def _split_spans_after(
    pattern: re.Pattern, text: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    return pairwise(
        [start, *(match.end() for match in pattern.finditer(text, start, end)), end]
    )
