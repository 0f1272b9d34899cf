"""Read the stored tables with their declared schemas (no schema inference)."""

from pyspark.sql import DataFrame, SparkSession

from railpulse.schemas import TABLES
from railpulse.storage import read_appended, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as Parquet with its declared schema.

    Column pruning and filters are pushed into the Parquet scan by Catalyst, so
    callers select only what they need after reading. Rows that loads have added
    to the table are part of it.
    """
    return read_appended(spark, table_path(folder, name), TABLES[name])


def read_payload_table(spark: SparkSession, folder: str, name: str, tasks: int | None = None) -> DataFrame:
    """Read a table whose rows carry raw payloads.

    Payloads compress far better than they parse. Where a table is stored in
    fewer row groups than it needs tasks, ``tasks`` deals its rows out anew
    before parsing; by default the scan decides.
    """
    rows = read_table(spark, folder, name)
    return rows.repartition(tasks) if tasks else rows
