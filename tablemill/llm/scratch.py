"""Cleanup helpers that keep a multi-step job's disk usage close to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tablemill.workspace import new_shared_path

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each action finishes instead of waiting for garbage collection.

    Use this for steps that write a checkpoint or a table, since recovery then does not need their shuffle files.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique directory for temporary tables under the shared directory, and delete it on exit."""
    path = new_shared_path(spark, "scratch")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
