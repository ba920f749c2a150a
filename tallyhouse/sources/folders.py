"""File and directory helpers that use the Hadoop FileSystem API to support any storage Spark can read."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(content))


def rename_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system. `new_path` must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, path)
    _, target_path = _get_filesystem_and_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be renamed to {new_path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the `column=value` partitions directly under `path`, or [] if it does not exist."""
    return [
        folder.rpartition(f"/{column}=")[2]
        for folder in glob_paths(spark, f"{path}/{column}=*")
    ]


class ScratchFolder:
    """A unique temporary directory under `parent`, created by this run and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str = "tallyhouse"):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)

    @classmethod
    def until_exit(cls, spark: SparkSession, parent: str) -> "ScratchFolder":
        """Create a directory that is deleted on application exit, unless removed earlier."""
        folder = cls(spark, parent)
        folder._file_system.deleteOnExit(folder._location)
        return folder

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
