"""Step-level checkpointing of job output, so that an interrupted job can resume."""

import hashlib
import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.folders import Folder, list_file_metadata
from tagtide.sources.tables import read_parquet, write_parquet

_SETTINGS_FILE = "_settings.json"


class RestartableOutput:
    """Commits each step's output atomically to its own subdirectory and skips completed steps.

    The job settings and a hash of the input file metadata are stored with the output, so that a run with different
    settings or input files cannot reuse it. Like a streaming checkpoint, the output directory requires a
    file system with atomic renames.
    """

    def __init__(
        self, spark: SparkSession, path: str, input_path: str, **settings: Any
    ):
        self._folder = Folder(spark, path)
        input_hash = hashlib.sha256(
            json.dumps(list_file_metadata(spark, input_path)).encode()
        ).hexdigest()
        expected_settings = json.dumps(
            {"input_files": input_hash, **settings}, sort_keys=True
        )
        if not self._folder.has(_SETTINGS_FILE):
            self._folder.write_text(_SETTINGS_FILE, expected_settings)
        elif (
            stored_settings := self._folder.read_text(_SETTINGS_FILE)
        ) != expected_settings:
            raise ValueError(
                f"{path} holds a run with other settings or other input files: {stored_settings}"
            )

    def step(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Run ``write_fn`` unless the step is already complete, and return the step's output path."""
        if not self._folder.has(name):
            self._folder.publish(name, write_fn)
        return self._folder / name

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Run a step that writes ``df`` as Parquet, and read the output back for downstream steps."""
        path = self.step(name, lambda staging_path: write_parquet(df, staging_path))
        return read_parquet(df.sparkSession, path, df.schema)
