"""Versioned snapshot tables that are replaced atomically.

Each version is written to its own directory and committed by adding a marker file, so a run that
fails partway leaves the previous version current. Files are never renamed, because object stores
cannot rename atomically, and never deleted: old versions are left to the storage's retention
policy. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.sources.filesystem import Location
from colophon.sources.stores import read_store, write_store

_MARKER = "_PUBLISHED"
_FOLDER_NAME = re.compile(r"v(?P<number>\d{10})-(?P<label>\w*)-[0-9a-f]{32}")


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. The label identifies what produced it."""

    number: int
    label: str
    path: str


class SnapshotTable:
    """A directory of table versions. Readers see the latest published version."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema

    def versions(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for name in sorted(self._root.child_names("v[0-9]*"), reverse=True):
            match = _FOLDER_NAME.fullmatch(name)
            if match and (self._root / f"{name}/{_MARKER}").exists():
                yield Version(
                    int(match["number"]), match["label"], f"{self._root.path}/{name}"
                )

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(self.versions(), None)

    def labelled(self, label: str) -> Version | None:
        """Return the latest version with this label, if any. Jobs use this to detect reruns."""
        return next(
            (version for version in self.versions() if version.label == label), None
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self._root.path}.")
        return read_store(self._spark, version.path, schema=self._schema)

    @contextmanager
    def drafting(self, label: str = "", number: int | None = None) -> Iterator[str]:
        """Yield a new version path to write and validate; publish it unless the block raises."""
        if number is None:
            version = self.current()
            number = version.number + 1 if version else 0
        name = f"v{number:010d}-{label}-{uuid.uuid4().hex}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"A label has only letters, digits and underscores: {label!r}."
            )
        version_dir = self._root / name
        yield version_dir.path
        (version_dir / _MARKER).touch()

    def publish(
        self, df: DataFrame, label: str = "", number: int | None = None
    ) -> DataFrame:
        """Publish ``df`` as a new version and return the stored rows."""
        with self.drafting(label, number) as path:
            stored_df = write_store(df, path, mode="errorifexists")
        self._schema = df.schema
        return stored_df


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path if ``path`` is a snapshot table, otherwise ``path``."""
    version = SnapshotTable(spark, path).current()
    return version.path if version else path


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot table at ``path`` with ``df`` and return the stored rows."""
    return SnapshotTable(df.sparkSession, path).publish(df)
