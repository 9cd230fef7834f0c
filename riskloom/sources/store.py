"""Versioned storage for job outputs: named tables under one directory, on any file system Spark can write to.

Every write goes to a new directory ``<name>/v00001``, ``<name>/v00002``, ... and is committed once Spark
writes its ``_SUCCESS`` marker. Readers use the latest committed version. As a result, a rerun replaces a table
atomically, an interrupted write is never visible, and a table can be rewritten from its own contents. Nothing
is ever deleted.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.runtime import run_concurrently, get_shared_dir, create_small_dataframe

SUCCESS_MARKER = "_SUCCESS"
VERSION_GLOB = "v[0-9]*"
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class Store:
    """A store of versioned tables under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root_dir: str | None) -> Self:
        """Return the store at ``root_dir``, or a new one in the cluster's shared directory if none is given."""
        return cls(
            spark,
            (
                str(root_dir)
                if root_dir
                else f"{get_shared_dir(spark)}/riskloom-{uuid.uuid4().hex}"
            ),
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def child(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return bool(self._matches(f"{name}/{VERSION_GLOB}/{SUCCESS_MARKER}"))

    def location(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        committed_versions = [
            int(segments[-2][1:])
            for segments in self._matches(f"{name}/{VERSION_GLOB}/{SUCCESS_MARKER}")
        ]
        if not committed_versions:
            raise FileNotFoundError(f"nothing complete is stored at {self.path(name)}")
        return self._version(name, max(committed_versions))

    def write(
        self,
        name: str,
        df: DataFrame,
        form: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a new version of table ``name`` and return a DataFrame that reads it back."""
        version_dir = self._next_version(name)
        writer = (
            df.write.format(form)
            .options(**FORMAT_OPTIONS[form])
            .partitionBy(list(partition_by))
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            version_dir
        )
        return self._load([version_dir], df.schema, form)

    def write_all(
        self, form: str = "parquet", /, **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Write new versions of several tables concurrently."""
        writes = {
            name: partial(self.write, name, df, form) for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def read(
        self, name: str, schema: StructType | str | None = None, form: str = "parquet"
    ) -> DataFrame:
        return self._load([self.location(name)], schema, form)

    def write_text(self, name: str, content: str) -> None:
        self.write(
            name,
            create_small_dataframe(self.spark, [(content,)], "value string"),
            "text",
        )

    def write_record(self, name: str, record: dict) -> None:
        """Write a single JSON document. NaN is rejected because it is not valid JSON."""
        self.write_text(name, json.dumps(record, allow_nan=False))

    def read_record(self, name: str) -> dict:
        return json.loads(self.read(name, form="text").first().value)

    @contextmanager
    def new_bundle(self, name: str) -> Iterator[Self]:
        """Yield a store for related tables, which atomically replace ``name`` if the block exits without error."""
        version_dir = self._next_version(name)
        yield type(self)(self.spark, version_dir)
        file_system, marker_path = self._resolve(f"{version_dir}/{SUCCESS_MARKER}")
        file_system.create(marker_path, False).close()

    def bundle(self, name: str) -> Self:
        """Return a store for the latest committed version of bundle ``name``."""
        return type(self)(self.spark, self.location(name))

    def parts(self, name: str) -> list[int]:
        """Return the committed part numbers of a table written by ``append_once``, in ascending order."""
        return sorted(self._part_folders(name))

    def append_once(self, name: str, part: int, df: DataFrame) -> DataFrame:
        """Idempotently append a numbered part, skipping the write if it is already committed, and read it back."""
        if self.has(f"{name}/{part}"):
            return self.read(f"{name}/{part}", df.schema)
        return self.write(f"{name}/{part}", df)

    def read_parts(
        self,
        name: str,
        schema: StructType | str,
        before: float = math.inf,
        since: float = -math.inf,
    ) -> DataFrame:
        """Read the committed parts of an append-only table, optionally limited to ``since <= part < before``."""
        return self._load(
            [
                path
                for part, path in self._part_folders(name).items()
                if since <= part < before
            ],
            schema,
        )

    def complete_folders(self) -> list[str]:
        """Return the relative paths of directories one or two levels below the root that have a success marker."""
        markers = (
            (depth, segments)
            for depth in (1, 2)
            for segments in self._matches("*/" * depth + SUCCESS_MARKER)
        )
        return sorted(
            "/".join(segments[-1 - depth : -1]) for depth, segments in markers
        )

    def read_last_part(
        self, name: str, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        """Read the latest committed part of a snapshot table, below ``before`` if given. Empty if there is none."""
        part_dirs = self._part_folders(name)
        eligible_parts = [part for part in part_dirs if before is None or part < before]
        return self._load(
            [part_dirs[max(eligible_parts)]] if eligible_parts else [], schema
        )

    def _load(
        self, paths: list[str], schema: StructType | str | None, form: str = "parquet"
    ) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        # Without a custom nullValue, Spark's CSV reader also parses quoted empty strings as null.
        return self.spark.read.load(
            paths, form, schema, **FORMAT_OPTIONS[form], nullValue="\0"
        )

    def _part_folders(self, name: str) -> dict[int, str]:
        part_versions = [
            (int(segments[-3]), int(segments[-2][1:]))
            for segments in self._matches(f"{name}/*/{VERSION_GLOB}/{SUCCESS_MARKER}")
        ]
        return {
            part: self._version(f"{name}/{part}", version)
            for part, version in sorted(part_versions)
        }

    def _version(self, name: str, version: int) -> str:
        return self.path(f"{name}/v{version:05d}")

    def _next_version(self, name: str) -> str:
        existing_versions = [
            int(segments[-1][1:])
            for segments in self._matches(f"{name}/{VERSION_GLOB}")
        ]
        return self._version(name, max(existing_versions, default=0) + 1)

    def _matches(self, pattern: str) -> list[list[str]]:
        """Return the paths that match a glob pattern, each split into path segments."""
        file_system, path = self._resolve(self.path(pattern))
        return [
            status.getPath().toString().split("/")
            for status in file_system.globStatus(path) or []
        ]

    def _resolve(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
