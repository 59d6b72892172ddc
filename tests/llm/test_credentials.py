"""Tests for secret scanning and redaction. All credentials and hosts here are fake."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    random_text,
    read_stored_rows,
)
from thermoscope.llm import credentials, jobs
from thermoscope.llm.credentials import find_secrets, redact_secrets

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp/Key+0" * 3 + "Test"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def summarize_strong_matches(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(STRONG_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    serialized_spans = ",".join(span for *_, span in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_strong_matches_agree_with_reference_regexes(spark, export_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"= :\"'\n🙂é.aK",
        "PassWord",
        "api_key",
        "apikey",
        "toKen",
        "token=",
        "secret: ",
    ]
    fragments += [
        "abcde",
        "123456",
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        "AKIA",
        FAKE_HEX_TOKEN[:23],
        FAKE_HEX_TOKEN,
        "\n\n",
    ]
    rows = [
        (-i, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for i in range(1, 600)
    ]
    rows += [
        (-600, f"{random_text(rng, 50_000)} {f'token={FAKE_HEX_TOKEN} ' * 2_000}"),
        *EDGE_CASE_ROWS,
        *rows[:9],
    ]
    rows += read_stored_rows(export_dir, "documents", "doc_id", "text")
    ids, texts = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    actual = jobs.secret_scan(spark, str(tmp_path)).collect()
    expected = Counter(
        (doc_id, *summarize_strong_matches(text)) for doc_id, text in rows
    )
    assert Counter(row[:5] for row in actual) == expected
    for row in actual:
        strong_spans = ",".join(
            re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans)
        )
        assert hashlib.sha256(strong_spans.encode()).hexdigest() == row.base_sha256


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"checksum {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": ["access", "key"],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": ["access", "key"],
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": ["key", "access"],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": ["access"],
        "[live]\nuser = ann\n[test]\npwd = abc": [],
        "user = ann\n---\npwd = abc": [],
        "db_user = ann\ndb_pwd = abc\nhost: db.invalid": ["user", "password", "host"],
        "user = ann, host = db.invalid, https://db.invalid": [],
        "pwd = abc pin = 12": [],
        "see postgres://ann:abc@db.invalid/x": ["url", "url_password"],
        f"login: ann {FAKE_HEX_TOKEN}": ["user", "hex"],
    }
    matches = (
        find_secrets(documents(spark, list(enumerate(cases))))
        .orderBy("start")
        .collect()
    )
    kinds = [
        [row.kind for row in matches if row.doc_id == i] for i in range(len(cases))
    ]
    assert dict(zip(cases, kinds)) == cases
    unlinked_doc_ids = sorted(row.doc_id for row in matches if not row.is_linked)
    assert unlinked_doc_ids == [4, 5]


def test_aws_profile_keys_stay_linked_across_long_session_token(spark):
    profile = "[x]\naws_access_key_id = {}\naws_session_token = {}\naws_secret_access_key = {}"
    rows = [
        (n, profile.format(FAKE_ACCESS_KEY_ID, "MadeUpTest" * n, FAKE_SECRET_KEY))
        for n in (10, 40, 90, 500)
    ]
    distant_key_row = (
        0,
        f"{FAKE_ACCESS_KEY_ID} token={'MadeUpTest' * 40}{' ' * 200}{FAKE_SECRET_KEY}",
    )
    redacted = dict(
        row[:2]
        for row in redact_secrets(documents(spark, [*rows, distant_key_row])).collect()
    )
    assert redacted.pop(0).endswith(FAKE_SECRET_KEY)
    assert redacted == {n: profile.format(*["<REDACTED>"] * 3) for n, _ in rows}


def test_redaction_replaces_each_secret_once_and_preserves_other_text(spark):
    expected_texts = {
        f'🙂 token = "{FAKE_HEX_TOKEN}" stays': '🙂 token = "<REDACTED>" stays',
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": "<REDACTED> <REDACTED>",
        "user=ann pwd=a!c host=db.invalid": "user=<REDACTED> pwd=<REDACTED> host=db.invalid",
        "ftp://ann:abc@db.invalid": "ftp://ann:<REDACTED>@db.invalid",
        "pwd=abc": "pwd=abc",
    }
    rows = [
        *enumerate(expected_texts),
        *enumerate(expected_texts),
        (None, f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    actual = redacted.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (i, expected_texts.get(t, t)) for i, t in rows
    )
    assert all(row.n_chars == len(row.text) for row in actual if row.text is not None)
    assert find_secrets(redacted).isEmpty()


def test_handles_empty_input_and_avoids_python_udfs_and_cross_joins(spark, monkeypatch):
    assert redact_secrets(documents(spark, [])).isEmpty()
    monkeypatch.setattr(credentials, "materialize", lambda df: df)
    plan = get_physical_plan(find_secrets(documents(spark, EDGE_CASE_ROWS)))
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)
