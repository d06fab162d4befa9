"""Hadoop FileSystem helpers for file and directory operations that Spark's writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory. Raise ``FileNotFoundError`` if it is missing."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {path}")
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written directory to its final path, which must not already exist."""
    fs, target_path = _open(spark, target)
    if fs.exists(target_path) or not fs.rename(_open(spark, source)[1], target_path):
        raise OSError(f"Could not publish {target}; is another job writing there?")


def remove_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote earlier in this run."""
    fs, hadoop_path = _open(spark, path)
    fs.delete(hadoop_path, True)
