"""Document keys and helpers for joining per-document decisions back to the corpus.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. IDs may be null or
duplicated, so documents use a composite key of ID and text hash. Rows with the same ID but
different text are distinct documents; rows matching on both are the same document. The hash is
64-bit because an entire source may lack IDs: among 10^8 such texts, the probability of a collision
is 1 in 3,700. Operators that keep the earliest document order by ID ascending, nulls last.

Other columns are never read, so their names cannot collide with an operator's internal columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.operators.skew import SkewAwareLookup
from thermoscope.workspace import materialize

DOC_KEY = ["doc_rank", "text_hash"]
DOC_KEY_SCHEMA = "doc_rank long, text_hash long"

_MAX_RANK = (1 << 63) - 1


def doc_rank() -> Column:
    """Return ``doc_id`` as a non-null sort and join key, with null IDs ranked last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("doc_rank")


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``DOC_KEY`` columns, ``doc_id``, ``text`` and any ``extra_cols``."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return docs.select(
        doc_rank(),
        F.xxhash64(text).alias("text_hash"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        *extra_cols,
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Join ``docs`` to ``decisions`` keyed by ``doc_id, text_hash``.

    The ``keep`` columns are nested in a ``row`` struct. Decisions are materialized first to check
    their size. If small enough, they are broadcast to avoid shuffling the texts; otherwise, both
    sides are shuffled by document key.
    """
    keyed_docs = select_keyed_texts(docs, F.struct(*keep).alias("row")).select(
        *DOC_KEY, "row"
    )
    keyed_decisions = materialize(
        decisions.withColumn("doc_rank", doc_rank()).drop("doc_id")
    )
    return keyed_docs.join(
        (
            F.broadcast(keyed_decisions)
            if SkewAwareLookup(keyed_decisions, DOC_KEY).is_small
            else keyed_decisions
        ),
        DOC_KEY,
        how,
    )
