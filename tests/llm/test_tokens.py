"""Tests for tokenization with a word cache, bit packing and token files."""

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_by_doc_rank,
    random_text,
    read_stored_rows,
)
from thermoscope.llm import jobs, tokens
from thermoscope.llm.bit_packing import pack_bits, unpack_bits
from thermoscope.llm.token_files import TokenFiles
from thermoscope.llm.tokens import DEFAULT_VOCABULARY, Encoder

REFERENCE_TOKENIZER = Tokenizer.from_file(
    f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
)
ENCODER = Encoder()

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　.,!'\"$a7é漢🙂",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(
    text: str | None, end_id: int, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 9)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text()
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encode_to_lists(ENCODER, texts) == [
        reference_token_ids(text, 9) for text in texts
    ]


def test_encoder_handles_full_cache_and_alternate_vocabulary(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_BYTES", 0)
    texts = [text for _, text in EDGE_CASE_ROWS]
    for name in (DEFAULT_VOCABULARY, "word_bpe_49k.json"):
        path = f"{os.environ['TOKENIZER_DIR']}/{name}"
        expected = [
            reference_token_ids(text, 9, Tokenizer.from_file(path))
            for text in texts[3:6]
        ]
        assert encode_to_lists(Encoder(path), texts)[3:6] == expected


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_any_slice(bits):
    values = np.append(
        np.random.default_rng(bits).integers(2**bits, size=20), 2**bits - 1
    )
    packed = pack_bits(values, bits)
    expected_int = sum(int(value) << bits * i for i, value in enumerate(values))
    assert packed == expected_int.to_bytes((21 * bits + 7) // 8, "little")
    for start, stop in [(0, 21), (0, 0), (7, 9), (8, 16), (20, 21), (21, 21)]:
        assert (
            unpack_bits(packed, bits, start, stop).tolist()
            == values[start:stop].tolist()
        )


def test_bit_packing_rejects_overflow_and_out_of_bounds_reads():
    with pytest.raises(ValueError, match="do not fit"):
        pack_bits(np.array([8]), 3)
    with pytest.raises(ValueError, match="not all in"):
        unpack_bits(b"ab", 8, 0, 3)


def test_token_files_store_all_rows_in_order_and_support_random_access(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (rng.randrange(10**12), random_text(rng, rng.randrange(40))) for _ in range(150)
    ]
    rows += [(5, random_text(rng, 60_000)), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    files = TokenFiles(spark, str(tmp_path))
    files.write(docs, ENCODER, end_id=70_000, block_tokens=200)

    sorted_rows = [
        row for row in sort_by_doc_rank(docs) for _ in range(rows.count(row))
    ]
    ids = [reference_token_ids(text, 70_000) for _, text in sorted_rows]
    starts = list(accumulate(map(len, ids), initial=0))
    expected = [
        (r[0], s, len(doc_tokens), ids_to_bytes(doc_tokens))
        for r, s, doc_tokens in zip(sorted_rows, starts, ids)
    ]
    assert list(map(tuple, files.documents().orderBy("start").collect())) == expected
    lookup_ids = [9006, rows[3][0], 4]
    lookup_rows = files.documents(lookup_ids).orderBy("start").collect()
    assert list(map(tuple, lookup_rows)) == [
        row for row in expected if row[0] in lookup_ids
    ]

    stream = [token for doc_tokens in ids for token in doc_tokens]
    for start, stop in [(3, 11), (len(stream) - 5_000, len(stream) + 9), (0, 0)]:
        parts = sorted(files.token_range(start, stop).collect())
        assert b"".join(part.ids for part in parts) == ids_to_bytes(stream[start:stop])

    blocks = spark.read.parquet(str(tmp_path / "blocks"))
    assert blocks.filter(
        "bits != 17 OR length(payload) != ceil(n_tokens * 17 / 8)"
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(docs, ENCODER, end_id=2)


def test_token_files_job_matches_reference_on_full_export(spark, export_dir, tmp_path):
    rows = sorted(read_stored_rows(export_dir, "documents", "doc_id", "text"))
    ids = [reference_token_ids(text, 2) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (r[0], s, len(x), zlib.crc32(ids_to_bytes(x)))
        for r, s, x in zip(rows, starts, ids)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = jobs.token_id_files(spark, export_dir, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, actual)) == expected
    blocks = (
        spark.read.parquet(str(tmp_path / "blocks")).select("shard", "bits").distinct()
    )
    assert sorted(map(tuple, blocks.collect())) == [(shard, 16) for shard in range(8)]
    parts = sorted(
        TokenFiles(spark, str(tmp_path)).token_range(300_001, 700_003).collect()
    )
    stream = ids_to_bytes([token for doc_tokens in ids for token in doc_tokens])
    assert b"".join(part.ids for part in parts) == stream[4 * 300_001 : 4 * 700_003]


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), ENCODER, end_id=2)
    assert files.documents().isEmpty() and files.token_range(0, 9).isEmpty()
