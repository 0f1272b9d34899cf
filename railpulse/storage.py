"""Where jobs keep their outputs and checkpoints: the cluster's shared folder.

Jobs that write tables, checkpoints or stream state take explicit paths. When a
caller does not give one, a fresh folder is made below the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing is ever placed in a
machine-local temporary folder.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: executors can be lost at any time, so jobs
    must be able to cut lineage to storage that every node sees.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location that every executor can reach."
        )
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared folder, one per job run."""
    return posixpath.join(shared_folder(spark), "railpulse", purpose, uuid.uuid4().hex)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Make folder ``path`` if it does not exist, so that a table can be read before its first load."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it again.

    What follows neither repeats the work nor loses it with an executor.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_files(folder: str, name: str) -> str:
    """A pattern that a file stream can read a stored table by, whether it is one file or a folder of part files."""
    return posixpath.join(folder, f"{name}.parque[t]")


def table_path(folder: str, name: str) -> str:
    """Location of a stored table ``name`` inside a data folder."""
    return posixpath.join(folder, f"{name}.parquet")


def latest_version(spark: SparkSession, table: str, prefix: str) -> str | None:
    """The completely written folder ``<prefix><number>`` in ``table`` with the highest number; None if there is none."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(table, f"{prefix}*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [mark.getPath().getParent().toString() for mark in found]
    return max(folders, key=lambda folder: int(folder.rsplit(prefix, 1)[1]), default=None)


def append_at_once(rows: DataFrame, table: str) -> None:
    """Add ``rows`` to a table so that readers see all of them or none.

    All tasks write to one hidden folder inside the table, which a single rename
    then publishes. Read such a table with ``read_appended``.
    """
    name = f"load-{uuid.uuid4().hex}"
    hidden = posixpath.join(table, f"_{name}")
    rows.write.parquet(hidden)
    publish(rows.sparkSession, hidden, posixpath.join(table, name))


def publish(spark: SparkSession, hidden: str, target: str) -> None:
    """Give a completely written folder its visible name."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    if not path(hidden).getFileSystem(spark._jsc.hadoopConfiguration()).rename(path(hidden), path(target)):
        raise OSError(f"cannot publish {hidden}")


def read_appended(spark: SparkSession, table: str, schema) -> DataFrame:
    """The rows of a Parquet table and of everything that ``append_at_once`` added to it."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(table)
