"""Small-file I/O and folder listing via the Hadoop FileSystem API, for any URI Spark can read."""

import hashlib
import json
import os.path
import secrets
import uuid
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

JOB_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"


def join(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def unique_name() -> str:
    return uuid.uuid4().hex[:12]


def utc_timestamp() -> str:
    """Return the current UTC time as a sortable, filename-safe string."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or folder is rewritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return f"{fs.getFileStatus(hadoop_path).getModificationTime()}-{size(spark, path)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as the catalog reports it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_under(spark: SparkSession, path: str, folder: str) -> bool:
    return qualify_path(spark, path).startswith(join(qualify_path(spark, folder), ""))


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the paths of a DataFrame's input files."""
    return [unquote(uri) for uri in rows.inputFiles()]


def fingerprint_input_files(rows: DataFrame) -> str:
    """Return a fingerprint of a DataFrame's input files, or a random value if it has none."""
    paths = sorted(list_input_files(rows))
    if not paths:
        return unique_name()
    root = (
        paths[0] if len(paths) == 1 else os.path.commonprefix(paths).rpartition("/")[0]
    )
    parts = [
        fingerprint_path(rows.sparkSession, root),
        *(path.rpartition("/")[2] for path in paths),
    ]
    return hashlib.sha256("/".join(parts).encode()).hexdigest()


def bytes_scanned(rows: DataFrame) -> int:
    """Return the total size of the files a query scans after partition pruning."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return sum(
        scan.selectedPartitions().totalFileSize()
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    )


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that stages its files under a random job attempt id.

    With the default id it would share a staging folder with any killed write, and commit that
    write's leftover files along with its own.
    """
    return rows.write.mode("append").option(
        JOB_ATTEMPT_ID_SETTING, secrets.randbits(31)
    )


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's non-hidden entry names, sorted, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entry_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in entry_names if not _is_hidden(name))


def has_parquet_files(spark: SparkSession, path: str) -> bool:
    """Return whether a Parquet file exists at or under ``path``, ignoring uncommitted writes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)

    def contains_parquet(status) -> bool:
        if status.isFile():
            return status.getPath().getName().endswith(".parquet")
        entries = fs.listStatus(status.getPath())
        return any(
            contains_parquet(entry)
            for entry in entries
            if not _is_hidden(entry.getPath().getName())
        )

    return fs.exists(hadoop_path) and contains_parquet(fs.getFileStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, ensure_ascii=False, indent=2) + "\n")


def commit_json(spark: SparkSession, folder: str, name: str, content: Any) -> None:
    """Atomically write a JSON file to a folder, failing if the file already exists."""
    temp_path = join(folder, f"_{unique_name()}")
    fs, target = _get_filesystem_and_path(spark, join(folder, name))
    write_json(spark, temp_path, content)
    if fs.exists(target) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{join(folder, name)} was committed by another writer")


class ManagedFolder:
    """A uniquely named folder. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{unique_name()}"
        self.path = join(parent, self.name)
        self._system, self._location = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._location)
