"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

# Matches data files, marker files and partition directories.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*,*=*}"


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def fingerprint(spark: SparkSession, *locations: str) -> str:
    """Return a hash of file metadata that changes when any file is added, removed or rewritten."""
    files_df = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent directory if needed."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of directories that match a glob pattern and have a ``_SUCCESS`` marker."""
    fs, path = _resolve(spark, f"{pattern}/_SUCCESS")
    return [
        marker.getPath().getParent().getName() for marker in fs.globStatus(path) or []
    ]


def check_safe_to_overwrite(spark: SparkSession, location: str) -> None:
    """Raise if a location contains anything but Spark output, as overwriting would destroy it."""

    def count_matches(pattern: str) -> int:
        fs, path = _resolve(spark, f"{location}/{pattern}")
        return len(fs.globStatus(path) or [])

    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return
    if fs.getFileStatus(path).isFile() or count_matches("*") > count_matches(
        _SPARK_OUTPUT_GLOB
    ):
        raise FileExistsError(f"{location} holds files that are not an earlier result")


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory that is deleted on application exit; ``parent`` is kept."""
    fs, path = _resolve(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return path.toString()


def delete_owned_dir(spark: SparkSession, location: str) -> None:
    """Delete a directory the caller created in this run, removing its ``_SUCCESS`` marker first."""
    fs, path = _resolve(spark, location)
    fs.delete(_resolve(spark, f"{location}/_SUCCESS")[1], False)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def read_control_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small control file, or an empty string if it does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_control_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small control file, creating its parent directory if needed."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
