"""File system helpers for storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready to take checkpoints.

    Only a local session may leave it unset, and is then given a temporary folder that lasts as long
    as the application. On a cluster a machine-local folder would be lost with its machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="txnrisk-")
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder. Its contents are not cleaned up."""
    return f"{shared_folder(spark)}/txnrisk/{purpose}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is deleted on application exit and return an unused path inside it."""
    folder = new_folder(spark, f"scratch-{purpose}")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{folder}/data"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new folder under the shared folder and delete it when the context exits."""
    folder = new_folder(spark, f"scratch-{purpose}")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM, because each Py4J call costs more than listing an entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def literal_path(uri: str) -> str:
    """Decode a URI and escape glob characters so that Spark readers match exactly this file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    file_system.create(path, False).close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location, using the session's config."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
