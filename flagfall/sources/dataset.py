"""Versioned datasets with atomic commits, so that an interrupted job can't corrupt its output.

Spark's ``overwrite`` mode deletes the old output before the new one exists, and a folder's existence doesn't
prove that its write finished. Each write therefore goes to a new ``version=N`` folder and is committed by
writing a manifest that lists the active folders. Versions without a manifest are ignored.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall.functions.names import cols
from flagfall.runtime.folders import Folder, NewFolder
from flagfall.runtime.literal import create_literal_df
from flagfall.sources.formats import (
    FileFormat,
    Parquet,
    format_from_json,
    format_to_json,
)

MANIFEST_FILE = "_manifest.json"
VERSION_PREFIX = "version="
FOLDERS_PER_PARTITION = 100


class Dataset:
    """A versioned table stored under ``path``. Concurrent writers are not supported.

    ``partition_by`` names a string partition column whose values need no escaping, such as a month. If
    ``schema`` is provided, a dataset that was never written reads as empty. Metadata passed to a write as
    ``notes`` is committed atomically with the data.

    Superseded versions written by this instance are deleted, except the latest ``keep_replaced``, which
    readers may still be using. Superseded versions from earlier runs are retained but no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = Parquet(),
        partition_by: str | None = None,
        schema: StructType | None = None,
        keep_replaced: int = 0,
    ):
        self.spark = spark
        self.file_format = file_format
        self.partition_by = partition_by
        self.schema = schema
        self.keep_replaced = keep_replaced
        self._root = Folder(spark, path)
        self._own_versions: dict[str, NewFolder] = {}

    def is_complete(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._manifest())

    def notes(self) -> dict[str, Any]:
        return self._manifest().get("notes", {})

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active data folders for use by other tools, optionally limited to ``partitions``."""
        return self._folders(self._manifest(), partitions)

    def partitions(self) -> set[str]:
        """Return the partition values of all non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self.folders()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot using its stored format and schema, optionally limited to ``partitions``."""
        manifest = self._manifest()
        schema = StructType.fromJson(manifest["schema"]) if manifest else self.schema
        if schema is None:
            raise FileNotFoundError(f"No complete output in {self._root.path}")
        folders = self._folders(manifest, partitions)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("maxColumns", len(schema) + 1)
        if self.partition_by:
            reader = reader.option("basePath", self._root.path)
        df = format_from_json(manifest["format"]).read(reader, folders)
        return df.select(cols(schema.names)) if self.partition_by else df

    def write(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire dataset."""
        self._commit(df, lambda folder: False, notes)

    def write_if_absent(self, rows: Callable[[], DataFrame], **notes: Any) -> bool:
        """Compute and write the rows unless a committed version exists. Return whether a write occurred."""
        if self.is_complete():
            return False
        self.write(rows(), **notes)
        return True

    def append(
        self, df: DataFrame, replacing: Collection[str] = (), **notes: Any
    ) -> None:
        """Append rows, overwriting the partitions listed in ``replacing`` in the same commit."""
        self._commit(
            df, lambda folder: _parse_partition_value(folder) not in replacing, notes
        )

    def compact(self) -> None:
        """Rewrite the partitions that appends have scattered over :data:`FOLDERS_PER_PARTITION` folders."""
        folder_counts = Counter(map(_parse_partition_value, self.folders()))
        if fragmented := [
            partition
            for partition, count in folder_counts.items()
            if count >= FOLDERS_PER_PARTITION
        ]:
            self.append(self.read(fragmented), replacing=fragmented)

    def hide_replaced(self) -> None:
        """Hide superseded versions from tools that don't read the manifest. Nothing is deleted."""
        active_versions = {
            folder.split("/")[0] for folder in self._manifest()["folders"]
        }
        for name in {
            f"{VERSION_PREFIX}{number}" for number in sorted(self._versions())[:-1]
        } - active_versions:
            self._root.hide(name)

    def _commit(
        self, df: DataFrame, should_retain: Callable[[str], bool], notes: dict[str, Any]
    ) -> None:
        previous_manifest = self._manifest()
        version_name = f"{VERSION_PREFIX}{max(self._versions(), default=0) + 1}"
        version_folder = NewFolder(self.spark, f"{self._root.path}/{version_name}")
        self.file_format.write(df, version_folder.path, self.partition_by)

        new_folders = [version_name]
        if self.partition_by:
            new_folders = [
                f"{version_name}/{entry}"
                for entry in version_folder.names()
                if entry.startswith(f"{self.partition_by}=")
            ]
        folders = [
            *filter(should_retain, previous_manifest.get("folders", [])),
            *new_folders,
        ]
        manifest = {
            "format": format_to_json(self.file_format),
            "folders": folders,
            "notes": previous_manifest.get("notes", {}) | notes,
            "schema": df.schema.jsonValue(),
        }
        version_folder.write_text(MANIFEST_FILE, json.dumps(manifest, indent=1))

        active_versions = {folder.split("/")[0] for folder in folders}
        superseded_versions = [
            name for name in reversed(self._own_versions) if name not in active_versions
        ]
        for name in superseded_versions[self.keep_replaced :]:
            self._own_versions.pop(name).remove()
        self._own_versions[version_name] = version_folder

    def _folders(
        self, manifest: dict[str, Any], partitions: Collection[str] | None
    ) -> list[str]:
        selected_folders = (
            f
            for f in manifest.get("folders", [])
            if partitions is None or _parse_partition_value(f) in partitions
        )
        return [f"{self._root.path}/{folder}" for folder in selected_folders]

    def _versions(self) -> list[int]:
        return [
            int(name.removeprefix(VERSION_PREFIX))
            for name in self._root.names()
            if re.fullmatch(rf"{VERSION_PREFIX}\d+", name)
        ]

    def _manifest(self) -> dict[str, Any]:
        for number in sorted(self._versions(), reverse=True):
            if manifest_json := self._root.read_text(
                f"{VERSION_PREFIX}{number}/{MANIFEST_FILE}"
            ):
                return json.loads(manifest_json)
        return {}


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
