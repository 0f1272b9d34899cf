"""Reader for the sensor export as the weather feed delivers it, a CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.schemas import WEATHER_EXPORT

# Column names of the regional sensor export as it is downloaded, mapped to ours.
EXPORT_COLUMNS = {
    "IdSensore": "sensor_id",
    "Data": "reading_time",
    "Valore": "reading_value",
    "Stato": "validity",
    "idOperatore": "operator_id",
}


def read_weather_export_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a downloaded sensor export CSV, selecting its columns by header name.

    The column order of the download is not relied upon: every column is read
    as text, picked by name and cast to the table's types. Text is kept exactly,
    with quotes doubled and line breaks inside quotes; empty cells are null.
    Line breaks keep a file in one task. For feeds without them, turn
    ``line_breaks`` off, and Spark splits a large file among many.
    """
    raw = spark.read.options(header=True, multiLine=line_breaks, escape='"', emptyValue=None).csv(path)
    named = raw.select(*[F.col(f"`{feed}`").alias(own) for feed, own in EXPORT_COLUMNS.items()])
    return named.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in WEATHER_EXPORT.fields])
