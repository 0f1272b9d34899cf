"""Write the hourly dataset as one CSV file for reporting tools, and read it back."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.schemas import HOURLY

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The file's columns: an unnamed 0-based row index, then the hourly columns.
# The header is not checked against these names; columns are read by position.
CSV_SCHEMA = T.StructType([T.StructField("_c0", T.LongType())] + list(HOURLY.fields))


def write_hourly_csv(hourly: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file: header, 0-based index, rows in hour order.

    The hourly table holds at most one row per clock hour, so it is small by
    construction; it is ordered and written by a single task to give one file
    whose index is the row number. Nulls become empty cells.
    """
    ordered = hourly.select(*[f.name for f in HOURLY.fields])
    indexed = ordered.select(
        (F.row_number().over(Window.orderBy("hour_ts")) - 1).cast("long").alias(""),
        *[f.name for f in HOURLY.fields],
    )
    (
        indexed.orderBy(F.col("``"))
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written hourly CSV back with its declared schema, dropping the index."""
    raw = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("timestampNTZFormat", TIME_FORMAT)
        .csv(path)
    )
    return raw.drop("_c0")
