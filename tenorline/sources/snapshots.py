"""Versioned datasets that are replaced in full or by partition without overwriting files.

Spark's overwrite mode deletes the old data before writing the new, so concurrent readers may see no
data and a failed job loses it. Instead, each snapshot is written to a hidden staging directory and
renamed to the next snapshot number. Readers use the latest snapshot and never see a partial write.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenorline.sources import files

_PREFIX = "snapshot="
# Marker directory for a snapshot that replaces only the partitions it contains.
_PARTIAL_MARKER = "_partial"
_METADATA_FILE = "_note.json"
PARQUET_OPTIONS = {"compression": "zstd"}

SnapshotMetadata = dict[str, Any]


class Snapshots:
    """Numbered snapshots of one dataset. Supports only one writer at a time.

    Jobs that publish frequently should set ``keep`` to retain only that many of the snapshots
    written by this instance. Snapshots from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        keep: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.options = (PARQUET_OPTIONS if file_format == "parquet" else {}) | dict(
            options or {}
        )
        self._keep = keep
        self._written: list[int] = []

    def numbers(self) -> list[int]:
        return [
            int(name[len(_PREFIX) :])
            for name in files.list_dir(self.spark, self.path, _PREFIX)
        ]

    def newest(self) -> int | None:
        return max(self.numbers(), default=None)

    def folder(self, number: int) -> str:
        return f"{self.path}/{_PREFIX}{number:010d}"

    def has(self, number: int) -> bool:
        return files.exists(self.spark, self.folder(number))

    def publish(
        self,
        df: DataFrame,
        number: int | None = None,
        note: SnapshotMetadata | None = None,
    ) -> int:
        """Commit ``df`` as a snapshot, with optional metadata in ``note``, and return the snapshot number.

        Streaming jobs pass the batch ID as ``number`` to make the write idempotent: a replayed batch
        is skipped because its snapshot already exists.
        """
        if number is not None and self.has(number):
            return number
        return self._commit(self._writer(df).save, number, note)

    def note(self, number: int | None = None) -> SnapshotMetadata:
        """Return the metadata of the given snapshot (latest by default), or an empty dict if there is none."""
        number = self.newest() if number is None else number
        text = (
            None
            if number is None
            else files.read_text(self.spark, f"{self.folder(number)}/{_METADATA_FILE}")
        )
        return json.loads(text or "{}")

    def discard_before(self, number: int) -> None:
        """Delete the snapshots older than ``number`` that this instance published."""
        while self._written and self._written[0] < number:
            files.remove_dir(self.spark, self.folder(self._written.pop(0)))

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given snapshot (latest by default), or return an empty DataFrame if there is none yet."""
        number = self.newest() if number is None else number
        return self._load([] if number is None else [self.folder(number)])

    def read_all(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the union of the given snapshots (all by default), for datasets that each batch appends to."""
        return self._load(
            [
                self.folder(number)
                for number in (self.numbers() if numbers is None else numbers)
            ]
        )

    def _writer(self, df: DataFrame):
        return (
            df.select(self.schema.names)
            .write.format(self.file_format)
            .options(**self.options)
        )

    def _commit(
        self,
        write: Callable[[str], None],
        number: int | None = None,
        note: SnapshotMetadata | None = None,
    ) -> int:
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        write(staging_path)
        if note:
            files.write_text(
                self.spark, f"{staging_path}/{_METADATA_FILE}", json.dumps(note)
            )
        files.rename(self.spark, staging_path, self.folder(number))
        self._written.append(number)
        if self._keep is not None and len(self._written) > self._keep:
            self.discard_before(self._written[-self._keep])
        return number

    def _load(self, folders: list[str]) -> DataFrame:
        return read_folders(
            self.spark, self.path, folders, self.schema, self.file_format, self.options
        )


class PartitionedSnapshots(Snapshots):
    """A table whose partitions, such as days, can be replaced independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, options=options)
        self.partition = partition

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        note: SnapshotMetadata | None = None,
    ) -> int:
        """Replace the whole table, or only ``partitions`` if given, and return the snapshot number.

        All rows of ``df`` must belong to those partitions. A listed partition with no rows becomes empty.
        """

        def write_snapshot(folder: str) -> None:
            self._save(df, folder, note or {})
            if partitions is not None:
                for name in [
                    _PARTIAL_MARKER,
                    *(f"{self.partition}={value}" for value in partitions),
                ]:
                    files.make_dir(self.spark, f"{folder}/{name}")

        return self._commit(write_snapshot, note=note)

    def partition_folders(self, as_of: int | None = None) -> dict[str, str]:
        """Map each partition value to its directory in the latest snapshot containing it, up to ``as_of`` if given."""
        folders: dict[str, str] = {}
        for number in reversed(self.numbers()):
            if as_of is not None and number > as_of:
                continue
            folder = self.folder(number)
            folders = partition_folders(self.spark, folder, self.partition) | folders
            if not self._is_partial(folder):
                break
        return folders

    def retired_folders(self) -> list[str]:
        """Return the snapshot and partition directories superseded by newer snapshots."""
        retired, replaced, all_replaced = [], set(), False
        for age, folder in enumerate(map(self.folder, reversed(self.numbers()))):
            partitions, is_partial = partition_folders(
                self.spark, folder, self.partition
            ), self._is_partial(folder)
            # Retain the latest full snapshot even if it is empty, because it supersedes all earlier ones.
            if all_replaced or (age and is_partial and replaced >= set(partitions)):
                retired.append(folder)
            else:
                retired += [
                    partitions[value] for value in partitions if value in replaced
                ]
            replaced, all_replaced = (
                replaced | set(partitions),
                all_replaced or not is_partial,
            )
        return retired

    def read(self, number: int | None = None) -> DataFrame:
        return self.read_partitions(self.partition_folders(number).values())

    def read_partitions(self, folders: Iterable[str]) -> DataFrame:
        return self._load(list(folders))

    def _save(self, df: DataFrame, folder: str, note: SnapshotMetadata) -> None:
        self._writer(df).partitionBy(self.partition).save(folder)

    def _is_partial(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/{_PARTIAL_MARKER}")


def partition_folders(
    spark: SparkSession, folder: str, partition: str
) -> dict[str, str]:
    """Map each partition value under ``folder`` to its directory."""
    names = files.list_dir(spark, folder, f"{partition}=")
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names}


def read_folders(
    spark: SparkSession,
    base_path: str,
    folders: list[str],
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the given directories under ``base_path`` without listing any others."""
    reader = spark.read.schema(schema).format(file_format).options(**(options or {}))
    if not folders:
        return reader.load([])
    return reader.option("basePath", base_path).load(folders).select(schema.names)
