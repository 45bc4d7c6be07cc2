"""File operations that Spark does not expose, for any file system it can read."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tripmart.runtime import file_system, hadoop_path

_NON_DATA_FILE_PATTERN = re.compile(r"/[._][^/]*$|\._COPYING_$")
_FILE_COUNT_THRESHOLD = 4
_MAX_CONCURRENT_FOOTER_READS = 32
_FILE_GROUPS_SCHEMA = "layout string, path_list array<string>"


class Folder:
    """A directory that may not exist yet. Its methods never overwrite or delete files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._files = file_system(spark, path)

    def _entry(self, name: str) -> JavaObject:
        return hadoop_path(self._spark, f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str) -> list[str]:
        return sorted(
            s.getPath().getName()
            for s in self._files.listStatus(self._entry(subfolder))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_name = self.unfinished_name()
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.finish(temp_name, name)

    @staticmethod
    def unfinished_name() -> str:
        """Return a unique temporary name that Spark's readers ignore."""
        return f"_unfinished-{uuid.uuid4().hex}"

    def finish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final name, which must not exist yet."""
        if self.holds(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories matching a path or glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def list_data_files(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Recursively list files at the matching paths, excluding those that Spark's readers ignore."""
    files, directories = set(), []
    for status in (
        status for pattern in patterns for status in _glob_statuses(spark, pattern)
    ):
        path = status.getPath().toString()
        if status.isDirectory():
            directories.append(escape_glob(path))
        elif not _NON_DATA_FILE_PATTERN.search(path):
            files.add(path)
    nested_uris = (
        _read_file_listing(spark, directories).inputFiles() if directories else []
    )
    return sorted(
        files | {hadoop_path(spark, unquote(uri)).toString() for uri in nested_uris}
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash file metadata to detect added, removed or modified files without opening them."""
    files_df = _read_file_listing(spark, paths)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group the Parquet files at or under ``paths`` by schema, reading only their footers.

    The executors read the footers and group the files. The driver reads footers only if there are
    too few files to justify a Spark job, or if Hadoop can open their file system but Arrow cannot.
    """

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def resolve_file_system(root: str) -> tuple[FileSystem, str] | None:
            with suppress(pa.ArrowException, OSError):
                return FileSystem.from_uri(re.sub("^s3a:", "s3:", root) + "/")

        def read_schema(path: str) -> str | None:
            root, file_path = re.fullmatch(
                r"(?s)([^:]+:(?://[^/]*)?)(.*)", path
            ).groups()
            with suppress(pa.ArrowException, OSError):
                if fs_and_base := resolve_file_system(root):
                    with fs_and_base[0].open_input_file(
                        fs_and_base[1].rstrip("/") + file_path
                    ) as file:
                        return "".join(map(str, pq.read_metadata(file).schema))

        for batch in batches:
            schemas = pa.array(map(read_schema, batch["path"].to_pylist()), pa.string())
            file_schemas = pa.table({"layout": schemas, "path": batch["path"]})
            yield from file_schemas.group_by("layout").aggregate(
                [("path", "list")]
            ).to_batches()

    pending_files = list_data_files(spark, paths)
    files_by_schema = defaultdict(list)
    if len(pending_files) > _FILE_COUNT_THRESHOLD:
        paths_df = spark.createDataFrame(pa.table({"path": pending_files}))
        for schema, files in paths_df.mapInArrow(
            group_batches, _FILE_GROUPS_SCHEMA
        ).collect():
            files_by_schema[schema] += files
        pending_files = files_by_schema.pop(None, [])
    for file, schema in zip(
        pending_files, _layouts_through_hadoop(spark, pending_files), strict=True
    ):
        files_by_schema[schema].append(file)
    return sorted(sorted(set(files)) for files in files_by_schema.values())


def _layouts_through_hadoop(spark: SparkSession, files: Sequence[str]) -> list[str]:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    read_footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    converter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    metadata_filter = converter.SKIP_ROW_GROUPS

    def read_schema(file: str) -> str:
        footer = read_footer(hadoop_conf, hadoop_path(spark, file), metadata_filter)
        return footer.getFileMetaData().getSchema().toString()

    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(pool.map(read_schema, files))


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    if matches := file_system(spark, pattern).globStatus(hadoop_path(spark, pattern)):
        return matches
    raise FileNotFoundError(f"Nothing found at {pattern}")


def _read_file_listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
