"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        # Bypass hidden .crc files, which would cause checksum errors after a report is edited manually.
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a UTF-8 file via a temporary file, so readers never see a partial write."""
    temp_path = make_temp_path(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode("utf-8")))
    publish(spark, temp_path, path)


def make_temp_path(path: str) -> str:
    """Return a unique hidden path in the same folder as ``path`` for staging a write."""
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}.{name}.{uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Give a finished file its final name, in place of an earlier edition."""
    file_system, source = _resolve_hadoop_path(spark, draft)
    _, destination = _resolve_hadoop_path(spark, path)
    if file_system.isDirectory(destination):
        raise IsADirectoryError(path)
    if not file_system.rename(source, destination):
        # On HDFS and object stores, renaming onto an existing file requires FileContext with OVERWRITE.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context_class.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(source, destination, rename_options)


def _can_concat(file_system, folder) -> bool:
    # HDFS rejects concat inside an encryption zone, where each file has its own key.
    supports_concat = file_system.hasPathCapability(
        folder, "fs.capability.paths.concat"
    )
    return supports_concat and not file_system.getFileStatus(folder).isEncrypted()


class TempFolder:
    """A randomly named temporary folder under ``parent``. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid4().hex}"

    def join(self, file_names: Sequence[str], path: str) -> None:
        """Concatenate the given files from this folder, in order, into ``path``. The input files may be deleted.

        Uses native concat where supported, which moves no data on HDFS, and falls back to copying otherwise.
        """
        spark = self._spark
        temp_path = f"{self.path}/{uuid4().hex}"
        file_system, merged_path = _resolve_hadoop_path(spark, temp_path)
        parts = [
            _resolve_hadoop_path(spark, part)[1]
            for name in file_names
            if size(spark, part := f"{self.path}/{name}")
        ]
        if parts and _can_concat(file_system, merged_path.getParent()):
            path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            source_paths = spark.sparkContext._gateway.new_array(path_class, len(parts))
            for index, part in enumerate(parts):
                source_paths[index] = part
            file_system.create(merged_path, False).close()
            file_system.concat(merged_path, source_paths)
        else:
            with closing(file_system.create(merged_path, False)) as output_stream:
                for part in parts:
                    with closing(file_system.open(part)) as input_stream:
                        input_stream.transferTo(output_stream)
        publish(spark, temp_path, path)

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
