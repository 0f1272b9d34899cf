"""Declared schemas of the stored tables and of the raw payloads they carry."""

from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

REGION_STATIONS = T.StructType([T.StructField("station_id", T.StringType())])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("poll_ts", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("train_no", T.LongType()),
    T.StructField("origin_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("train_no", T.LongType()),
    T.StructField("origin_id", T.StringType()),
    T.StructField("delay_min", T.IntegerType()),
    T.StructField("observed_at", T.TimestampNTZType()),
])

AUTHOR = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
])

STATUSES = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("author", AUTHOR),
    T.StructField("entities", ENTITIES),
    T.StructField("lang", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# A post as the stream delivers it: one nested JSON document.
STATUS_DOCUMENT = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("user", AUTHOR),
    T.StructField("entities", ENTITIES),
])

SENSORS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("province", T.StringType()),
])

READINGS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("measured_at", T.TimestampNTZType()),
    T.StructField("rain_mm", T.DecimalType(18, 6)),
])

WEATHER_EXPORT = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("reading_time", T.StringType()),
    T.StructField("reading_value", T.DoubleType()),
    T.StructField("validity", T.StringType()),
    T.StructField("operator_id", T.IntegerType()),
])

TABLES = {
    "stations": STATIONS,
    "region_stations": REGION_STATIONS,
    "responses": RESPONSES,
    "snapshots": SNAPSHOTS,
    "statuses": STATUSES,
    "sensors": SENSORS,
    "readings": READINGS,
    "weather_export": WEATHER_EXPORT,
}

# One entry of a departures or arrivals board body (a JSON array of these).
BOARD_ENTRY = T.StructType([
    T.StructField("categoria", T.StringType()),
    T.StructField("numeroTreno", T.LongType()),
    T.StructField("codOrigine", T.StringType()),
    T.StructField("origine", T.StringType()),
    T.StructField("destinazione", T.StringType()),
    T.StructField("ritardo", T.IntegerType()),
    T.StructField("codiceCliente", T.IntegerType()),
])
BOARD_BODY = T.ArrayType(BOARD_ENTRY)

# Body of an origin lookup by train number.
ORIGIN_BODY = T.StructType([T.StructField("codLocOrig", T.StringType())])

# Body of a train-detail lookup; the stop list and other fields are not read.
DETAIL_BODY = T.StructType([
    T.StructField("categoria", T.StringType()),
    T.StructField("numeroTreno", T.LongType()),
    T.StructField("origine", T.StringType()),
    T.StructField("destinazione", T.StringType()),
    T.StructField("idOrigine", T.StringType()),
    T.StructField("idDestinazione", T.StringType()),
    T.StructField("ritardo", T.IntegerType()),
    T.StructField("compOrarioPartenza", T.StringType()),
    T.StructField("compOrarioPartenzaZeroEffettivo", T.StringType()),
])

# The stop list of a train-detail body, with the delay on arrival at each stop.
STOPS_BODY = T.StructType([
    T.StructField("idOrigine", T.StringType()),
    T.StructField("fermate", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("ritardoArrivo", T.IntegerType()),
    ]))),
])

# The integrated hourly dataset.
HOURLY = T.StructType([
    T.StructField("hour_ts", T.TimestampNTZType()),
    T.StructField("avg_delay", T.DoubleType()),
    T.StructField("sum_delay", T.LongType()),
    T.StructField("n_trains", T.LongType()),
    T.StructField("n_complaints", T.LongType()),
    T.StructField("complaint_rate", T.DoubleType()),
    T.StructField("n_posts", T.LongType()),
    T.StructField("rain_mm", T.DoubleType()),
])
