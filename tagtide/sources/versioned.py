"""A versioned table with idempotent commits, for jobs that must apply each batch exactly once."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.sources.folders import Folder
from tagtide.sources.tables import literal_table, write_parquet

logger = logging.getLogger(__name__)

_MANIFEST_DIR = "_batches"
_MANIFEST_GLOB = "*@*.json"


class VersionedTable:
    """A table of immutable Parquet directories, with one manifest per batch listing the active ones.

    A commit writes its rows to a new ``version=...`` directory and then creates its manifest. Until the manifest
    exists, readers see the previous snapshot; afterwards, commits with the same batch ID are ignored. A job can
    therefore be interrupted at any point and safely rerun. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._partition_by = partition_by
        self._data = Folder(spark, path)
        self._notes = Folder(spark, self._data / _MANIFEST_DIR)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table, using the schema and partitioning from its latest manifest."""
        manifest_dir = Folder(spark, f"{path}/{_MANIFEST_DIR}")
        manifest_name = manifest_dir.last_name(_MANIFEST_GLOB)
        if manifest_name is None:
            raise FileNotFoundError(f"no batch has been stored in {path}")
        manifest = json.loads(manifest_dir.read_text(manifest_name))
        return cls(
            spark,
            path,
            StructType.fromJson(manifest["schema"]),
            manifest["partition_by"],
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._latest_note() is not None

    def is_partitioned(self) -> bool:
        """Return whether the current snapshot is non-empty and stored in partition directories."""
        return any("/" in folder for folder in self.current_folders())

    def holds(self, batch_id: str) -> bool:
        """Return whether the given batch has been committed."""
        return self._notes.last_name(f"*@{_digest(batch_id)}.json") is not None

    def sources(self) -> list[dict]:
        """Return the source metadata recorded by each committed batch."""
        return [
            json.loads(self._notes.read_text(name)).get("sources") or {}
            for name in self._notes.names(_MANIFEST_GLOB)
        ]

    def read(self, partitions: Iterable[int | str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given partitions. The result is empty before the first commit."""
        folders = (
            self.current_folders()
            if partitions is None
            else self._folders_of(partitions)
        )
        paths = [self._data / folder for folder in folders]
        if not paths:
            return literal_table(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._data.path
        )
        return reader.parquet(*paths).select(*self._schema.names)

    def current_folders(self) -> list[str]:
        """Return the active data directories, relative to the table root. Retention may delete inactive ones."""
        manifest_name = self._latest_note()
        return (
            json.loads(self._notes.read_text(manifest_name))["folders"]
            if manifest_name
            else []
        )

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` to the table."""
        self._commit(df, batch_id, kept=self.current_folders())

    def replace(
        self, df: DataFrame, batch_id: str, sources: dict | None = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, batch_id, kept=[], sources=sources)

    def replace_partitions(
        self,
        df: DataFrame,
        batch_id: str,
        partitions: Iterable[int | str],
        sources: dict | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``. Any of them without new rows becomes empty."""
        retained_folders = sorted(
            set(self.current_folders()) - set(self._folders_of(partitions))
        )
        self._commit(df, batch_id, retained_folders, sources)

    def merge(
        self,
        changes: DataFrame,
        batch_id: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite only the partitions affected by ``changes`` with ``combine(existing_rows, changes)``."""
        if self.holds(batch_id):
            return
        if not self.exists():
            self.append(combine(self.read(), changes), batch_id)
            return
        changes.persist()
        try:
            partitions = self.partitions_of(changes)
            self.replace_partitions(
                combine(self.read(partitions), changes), batch_id, partitions
            )
        finally:
            changes.unpersist()

    def partitions_of(self, df: DataFrame) -> list[int | str]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self._partition_by).distinct().collect()]

    def compact(self) -> None:
        """Compact the current snapshot into one version with well-sized files. Useful after many appends."""
        self.replace(self.read().hint("rebalance"), f"compact-{uuid.uuid4().hex}")

    def _folders_of(self, partitions: Iterable[int | str]) -> list[str]:
        partition_names = {f"{self._partition_by}={value}" for value in partitions}
        return [
            folder
            for folder in self.current_folders()
            if folder.rpartition("/")[2] in partition_names
        ]

    def _commit(
        self, df: DataFrame, batch_id: str, kept: list[str], sources: dict | None = None
    ) -> None:
        if self.holds(batch_id):
            logger.info(
                "%s holds the batch %s already, so it is not applied again",
                self._data.path,
                batch_id,
            )
            return
        base_manifest_name = self._latest_note()
        version_number = (
            int(base_manifest_name.partition("@")[0]) + 1 if base_manifest_name else 1
        )
        version_dir = f"version={version_number:010d}-{uuid.uuid4().hex}"
        write_parquet(
            df.select(*self._schema.names), self._data / version_dir, self._partition_by
        )
        if self._partition_by is None:
            new_folders = [version_dir]
        else:
            new_folders = [
                f"{version_dir}/{name}"
                for name in self._data.names(f"{version_dir}/{self._partition_by}=*")
            ]
        if self._latest_note() != base_manifest_name:
            raise RuntimeError(
                f"another writer changed {self._data.path} while batch {batch_id} was written"
            )
        manifest = {
            "batch": batch_id,
            "schema": self._schema.jsonValue(),
            "partition_by": self._partition_by,
            "folders": kept + new_folders,
            "sources": sources,
        }
        self._notes.write_text(
            f"{version_number:010d}@{_digest(batch_id)}.json", json.dumps(manifest)
        )

    def _latest_note(self) -> str | None:
        return self._notes.last_name(_MANIFEST_GLOB)


def _digest(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()
