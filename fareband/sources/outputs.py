"""Versioned storage for a run's outputs.

Each write creates a numbered version of an output and commits it by writing a manifest last. Readers
use the latest committed version, so a failed run leaves the previous version current, and
partial output is never read.

Outputs for downstream consumers, such as CSV files, are *published*: the current version is at
the stable path ``<name>``, and the others are under ``_history/<name>``. Internal tables
stay in their version directories, such as ``offers/v000002``, so that a job can
read the table that it is replacing. Data written by another run is never deleted.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareband.session import scratch_path
from fareband.sources.csv_files import ESTIMATED_ROW_BYTES, read_csv, write_csv
from fareband.sources.files import FileStore

_MANIFEST = "_manifest.json"
_HISTORY = "_history"
_VERSION_NAME = re.compile(r"v[0-9]+")

# Reads are lazy, so a streaming job retains this many recent versions for in-flight readers.
RETAINED_VERSIONS_SETTING = "fareband.keptVersions"
RETAINED_VERSIONS = 10


class MissingOutputError(FileNotFoundError):
    """Raised when a required upstream output has no committed version."""


@dataclass(frozen=True)
class Version:
    """A committed version of an output, with its manifest metadata in ``notes``."""

    name: str
    path: str
    notes: dict[str, Any]


class OutputDir:
    """Manages named outputs under ``path``, which defaults to a new path in the cluster's shared directory.

    Concurrent writes to the same output are not supported.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_path(spark)
        self._files = FileStore(spark, self.path)
        self._written: dict[str, list[Version]] = defaultdict(list)

    def version(self, name: str, version: str) -> Version | None:
        """Return the given version of an output, or None if it was not committed."""
        return self._finished(f"{self.path}/{name}/{version}")

    def latest(self, name: str) -> Version | None:
        """Return the current version of an output, or None if no version was committed."""
        # History is used only if a run failed between archiving one version and publishing the next.
        return (
            self._finished(f"{self.path}/{name}")
            or self._newest(name)
            or self._newest(f"{_HISTORY}/{name}")
        )

    def require(self, name: str) -> Version:
        """Return the current version of an output, or raise ``MissingOutputError`` if there is none."""
        version = self.latest(name)
        if version is None:
            raise MissingOutputError(
                f"{self.path} holds no finished '{name}'. Run the job that writes it first."
            )
        return version

    @contextmanager
    def new_version(self, name: str, **metadata: Any) -> Iterator[str]:
        """Yield the path for a new version, and commit it as the current version if the block succeeds."""
        version = self._next_version(name)
        version_dir = f"{self.path}/{name}/{version}"
        yield version_dir
        self._written[name].append(self._finish(version_dir, version, metadata))

    @contextmanager
    def publishing(self, name: str, **metadata: Any) -> Iterator[str]:
        """Yield a staging path, and move it to the output's stable path if the block succeeds."""
        published_dir = f"{self.path}/{name}"
        history_dir = f"{self.path}/{_HISTORY}/{name}"
        current = self._finished(published_dir)
        if current is None and self._files.exists(published_dir):
            raise FileExistsError(
                f"{published_dir} is not a published output, and is left alone. Choose another directory."
            )
        version = self._next_version(f"{_HISTORY}/{name}", after=current)
        yield f"{history_dir}/{version}"
        self._finish(f"{history_dir}/{version}", version, metadata)
        if current:
            self._files.move(published_dir, f"{history_dir}/{current.name}")
        self._files.move(f"{history_dir}/{version}", published_dir)

    def write(
        self,
        name: str,
        frame: DataFrame,
        *,
        partition_by: str | None = None,
        **metadata: Any,
    ) -> None:
        """Write the DataFrame to Parquet as the new current version of an output."""
        with self.new_version(
            name, format="parquet", schema=frame.schema.jsonValue(), **metadata
        ) as version_dir:
            frame.write.parquet(version_dir, partitionBy=partition_by)

    def write_csv(
        self,
        name: str,
        frame: DataFrame,
        *,
        row_bytes: int = ESTIMATED_ROW_BYTES,
        **metadata: Any,
    ) -> None:
        """Publish the DataFrame as UTF-8 CSV files with a header, sized for rows of ``row_bytes`` on average."""
        with self.publishing(
            name, format="csv", schema=frame.schema.jsonValue(), **metadata
        ) as staging_dir:
            write_csv(frame, staging_dir, row_bytes)

    def publish_parquet(self, name: str, frame: DataFrame) -> None:
        with self.publishing(
            name, format="parquet", schema=frame.schema.jsonValue()
        ) as staging_dir:
            frame.write.parquet(staging_dir)

    def write_text(self, name: str, file_name: str, text: str, **metadata: Any) -> None:
        """Publish one small text file."""
        with self.publishing(name, **metadata) as staging_dir:
            self._files.create_text(f"{staging_dir}/{file_name}", text)

    def read(self, name: str) -> DataFrame:
        """Read the latest version written by ``write`` or ``write_csv``, preserving types and values."""
        return self.read_version(self.require(name))

    def read_version(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        if version.notes["format"] == "csv":
            return read_csv(self.spark, version.path, schema)
        return self.spark.read.schema(schema).parquet(version.path)

    def discard_own_old_versions(self, name: str) -> None:
        """Delete old versions written by this instance, to bound the storage used by long-running streams.

        Recent versions are retained, along with the dependencies in their ``builds_on`` metadata.
        Versions written by other runs are never deleted.
        """
        written = self._written[name]
        recent = written[
            -max(
                int(
                    self.spark.conf.get(
                        RETAINED_VERSIONS_SETTING, str(RETAINED_VERSIONS)
                    )
                ),
                1,
            ) :
        ]
        retained = {
            ref
            for version in recent
            for ref in (version.name, *version.notes.get("builds_on", ()))
        }
        for version in written:
            if version.name not in retained:
                self._files.remove_folder(version.path)
        self._written[name] = [
            version for version in written if version.name in retained
        ]

    def _finish(
        self, version_dir: str, version: str, metadata: dict[str, Any]
    ) -> Version:
        self._files.create_text(
            f"{version_dir}/{_MANIFEST}", json.dumps({**metadata, "version": version})
        )
        return Version(version, version_dir, metadata)

    def _finished(self, version_dir: str) -> Version | None:
        if not self._files.exists(f"{version_dir}/{_MANIFEST}"):
            return None
        metadata = json.loads(self._files.read_text(f"{version_dir}/{_MANIFEST}"))
        return Version(
            metadata.pop("version", version_dir.rpartition("/")[2]),
            version_dir,
            metadata,
        )

    def _newest(self, name: str) -> Version | None:
        newest_first = (
            self.version(name, version)
            for version in reversed(self._version_names(name))
        )
        return next(filter(None, newest_first), None)

    def _next_version(self, name: str, after: Version | None = None) -> str:
        existing_versions = [*self._version_names(name), after.name if after else "v0"]
        return f"v{1 + max(int(version[1:]) for version in existing_versions):06d}"

    def _version_names(self, name: str) -> list[str]:
        version_names = filter(
            _VERSION_NAME.fullmatch, self._files.names_in(f"{self.path}/{name}")
        )
        return sorted(version_names, key=lambda version: int(version[1:]))
