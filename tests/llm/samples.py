"""Synthetic documents for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc_rank text_hash start end score count seed fingerprint group spans kept match salt "
    "shard length rank a.b"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n "),
    (9004, "one"),
    (9005, "Ünïcode 🙂 wörds and spaces 漢字。 \x00"),
    (9006, "a row that the table holds three times over"),
    (9006, "a row that the table holds three times over"),
    (9006, "a row that the table holds three times over"),
    (9007, "one id with this text"),
    (9007, "and the same id with quite another"),
    (None, "a text that has no id at all"),
    (None, None),
    (-(2**63), "the smallest id there is"),
]


def random_text(rng: random.Random, n_words: int, n_distinct: int = 5_000) -> str:
    """Generate random words separated by single spaces."""
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and any extra string columns.

    Also adds ``CONFLICTING_COLUMNS`` with dummy values to expose column name collisions.
    """
    schema = pa.schema(
        {"doc_id": "int64", "text": "string"} | dict.fromkeys(extra_columns, "string")
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    dummy_columns = {name: F.lit("clutter") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(dummy_columns)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def sort_by_doc_rank(docs: DataFrame) -> list[tuple]:
    """Return the distinct ``(doc_id, text)`` pairs ordered by id (nulls last), then text hash."""
    distinct_df = docs.select("doc_id", "text").distinct()
    sorted_df = distinct_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return list(map(tuple, sorted_df.collect()))


def expected_row_after_removal(
    doc_id: int | None, text: str | None, removed_offsets: set[int]
) -> tuple:
    """Return the expected row after removing the characters at the given offsets."""
    starts = sorted(
        offset for offset in removed_offsets if offset - 1 not in removed_offsets
    )
    ends = sorted(
        offset + 1 for offset in removed_offsets if offset + 1 not in removed_offsets
    )
    remaining_text = text and "".join(
        char for offset, char in enumerate(text) if offset not in removed_offsets
    )
    return doc_id, remaining_text, len(removed_offsets), tuple(zip(starts, ends))


def cut_rows(result: DataFrame) -> list[tuple]:
    """Collect a span removal result in the format of ``expected_row_after_removal``."""
    return [(*row[:3], tuple(map(tuple, row.removed))) for row in result.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
