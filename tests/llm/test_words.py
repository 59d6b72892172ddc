"""Tests for vectorized word splitting against standard Python string functions."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from thermoscope.llm.tasks import slice_text_batches
from thermoscope.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("abÉß漢🙂 \n\t\x00,.—«。 ", max_size=40), max_size=6
)


def words_to_lists(words: Words) -> list[list[bytes]]:
    flat_words = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_verbatim_words_match_split_and_map_to_unique_hashes_and_codes(texts):
    words = Words.verbatim(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert words_to_lists(words) == expected
    flat_words = [word for text in expected for word in text]
    for word_ids in (words.hashes().tolist(), words.codes().tolist()):
        assert (
            len(set(zip(flat_words, word_ids, strict=True)))
            == len(set(flat_words))
            == len(set(word_ids))
        )


@settings(deadline=None)
@given(TEXTS)
def test_folded_words_are_lowercased_without_punctuation(texts):
    expected = [re.findall("[abéß漢🙂]+", (text or "").lower()) for text in texts]
    normalized = words_to_lists(Words.folded(pa.array(texts, pa.string())))
    assert [[word.decode() for word in text] for text in normalized] == expected


def test_batch_slices_preserve_rows_and_contain_at_most_one_long_text():
    texts = ["x" * size for size in (0, 10, 5_000, 3, 3, 9_000, 9_000)] + [None]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.string())}) for part in (texts, [])
    ]
    slices = [
        part["text"].to_pylist()
        for part in slice_text_batches(batches, max_bytes=1_000)
    ]
    assert [text for part in slices for text in part] == texts
    assert [len(part) for part in slices] == [3, 3, 1, 1]
