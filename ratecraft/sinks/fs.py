"""File-system helpers that work for any Hadoop-compatible path (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def modified(spark: SparkSession, path: str) -> int:
    """Time of the last change of a file or of a folder's list of files, in milliseconds."""
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; fail if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_texts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Small text files of a folder by name (empty when the folder does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    out = {}
    for status in fs.listStatus(p):
        if status.isFile() and not status.getPath().getName().startswith((".", "_")):
            stream = fs.open(status.getPath())
            try:
                out[status.getPath().getName()] = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
    return out


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (it leaves a _SUCCESS marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: a folder as is, a single file as a glob matching it."""
    return path if is_dir(spark, path) else f"{path.rstrip('/')}*"


def materialize(df, path: str):
    """Write ``df`` as a Parquet table at the new folder ``path`` and read it back.

    Cuts the lineage like a checkpoint, but the result is an ordinary file table:
    later reads prune columns, push filters down and give adaptive execution
    real sizes to plan with. ``path`` should be on shared storage.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
