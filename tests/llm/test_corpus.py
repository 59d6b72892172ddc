"""Tests that documents without unique ids stay distinct despite hash collisions. The secret is fake."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents
from thermoscope.llm.credentials import redact_secrets
from thermoscope.llm.line_dedup import remove_repeated_units
from thermoscope.llm.suffix_dedup import remove_repeated_passages


@pytest.fixture(scope="module")
def look_alikes(spark) -> tuple[str, str]:
    """A clean text and a text with a secret whose 32-bit hashes collide, as happens in large corpora."""

    def make_hashed_texts(column_name: str, template: str):
        text = F.format_string(template, "id")
        return spark.range(200_000).select(
            text.alias(column_name), F.hash(text).alias("hash")
        )

    collisions = make_hashed_texts("clean", "a harmless note, %d").join(
        make_hashed_texts("secret", "token=madeup%d"), "hash"
    )
    return tuple(min(collisions.select("clean", "secret").collect()))


@pytest.mark.parametrize("remove", [remove_repeated_units, remove_repeated_passages])
def test_dedup_keeps_both_texts_on_hash_collision(spark, look_alikes, remove):
    deduplicated = remove(
        documents(spark, [(None, text) for text in look_alikes])
    ).collect()
    assert sorted(row.text for row in deduplicated) == sorted(look_alikes)


def test_redaction_leaves_clean_text_unchanged_on_hash_collision(spark, look_alikes):
    redacted = redact_secrets(
        documents(spark, [(7, text) for text in look_alikes])
    ).collect()
    assert sorted(row.text for row in redacted) == [look_alikes[0], "token=<REDACTED>"]
