"""Versioned storage for outputs replaced in full, such as models, reports and compacted tables."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermoscope.sources import files

_VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]+")
_COMMIT_MARKER = "_COMPLETE"


class VersionedFolder:
    """A location with one numbered folder per write. Readers use the latest committed version.

    Overwriting in place would break active readers and lose the old output if the job failed
    partway through. Instead, failed writes are ignored and older versions remain readable.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield the folder for the next version and commit it if the block exits without error."""
        next_version = max((version for version, _ in self._folders()), default=0) + 1
        folder = f"{self.location}/v{next_version:06d}-{uuid.uuid4().hex[:8]}"
        yield folder
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def latest(self) -> str | None:
        """Return the folder of the latest committed version, or None if there is none."""
        newest_first = (folder for _, folder in sorted(self._folders(), reverse=True))
        return next(
            (
                f
                for f in newest_first
                if files.exists(self.spark, f"{f}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and return a DataFrame that reads from it."""
        with self.new() as folder:
            rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest committed version."""
        folder = self.latest()
        if folder is None:
            raise FileNotFoundError(f"Nothing has been saved at {self.location}.")
        return self.spark.read.schema(schema).parquet(folder)

    def _folders(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_NAME.fullmatch, files.list_folder(self.spark, self.location)
        )
        return [
            (int(match[1]), f"{self.location}/{match[0]}") for match in matches if match
        ]
