"""Parse landed HTTP responses of the board service into typed rows.

Responses are landed as rows (poll time, endpoint, request keys, status and raw
body); every parser here is a column expression over that table, so parsing
runs in parallel on the executors and never on the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.config import BOARD_ENDPOINTS
from railpulse.schemas import BOARD_BODY, DETAIL_BODY, ORIGIN_BODY

OBJECT_ENDPOINTS = ("origin", "detail")


def outcome(status: Column) -> Column:
    """Label an HTTP status: 200 ok, 204 not_found, 403 blocked, anything else error."""
    return (
        F.when(status == 200, "ok")
        .when(status == 204, "not_found")
        .when(status == 403, "blocked")
        .otherwise("error")
    )


def board_array(body: Column) -> Column:
    """The parsed entries of a board body; null unless the body is exactly a JSON array.

    ``from_json`` alone would read a lone object as a one-element array. An
    array of anything but objects has no entries.
    """
    entries = F.coalesce(F.from_json(body, BOARD_BODY), F.from_json(F.lit("[]"), BOARD_BODY))
    return F.when(is_json_array(body), entries)


def is_json_array(body: Column) -> Column:
    """True when the body parses as a JSON array."""
    return F.json_array_length(body).isNotNull() & is_one_value(body)


def is_one_value(body: Column) -> Column:
    """True when nothing but blanks follows the first JSON value of the body."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def is_json_object(body: Column) -> Column:
    """True when the body parses as a JSON object."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False)) & is_one_value(body)


def body_ok(endpoint: Column, status: Column, body: Column) -> Column:
    """True when a 200 response carries JSON of its endpoint's shape."""
    shaped = (
        F.when(endpoint.isin(*BOARD_ENDPOINTS), is_json_array(body))
        .when(endpoint.isin(*OBJECT_ENDPOINTS), is_json_object(body))
        .otherwise(F.lit(False))
    )
    return F.coalesce((status == 200) & shaped, F.lit(False))


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Every landed response with its outcome label and whether its payload is usable."""
    return responses.select(
        "response_id",
        "poll_ts",
        "endpoint",
        "status",
        outcome(F.col("status")).alias("outcome"),
        body_ok(F.col("endpoint"), F.col("status"), F.col("body")).alias("body_ok"),
    )


def station_board_delay(entries: DataFrame) -> DataFrame:
    """Per day and polled station: number of board entries and their mean delay.

    Early trains count with their negative delay; entries without one count in
    ``n_entries`` alone.
    """
    return entries.groupBy(F.to_date("poll_ts").alias("day"), "station_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.avg("delay_min").alias("avg_delay")
    )


def board_rank(endpoint: Column) -> Column:
    """Order of a board within a station: departures before arrivals."""
    return F.when(endpoint == BOARD_ENDPOINTS[0], F.lit(0)).otherwise(F.lit(1))


def board_entries(responses: DataFrame) -> DataFrame:
    """Flatten 200 departures/arrivals bodies into one typed row per array element.

    Rows carry the response id, poll, polled station, endpoint and the 1-based
    position in the array. Invalid or empty bodies give no rows, a train listed
    twice gives two rows, and text is kept exactly as sent.
    """
    boards = responses.filter(F.col("endpoint").isin(*BOARD_ENDPOINTS) & (F.col("status") == 200))
    exploded = boards.select(
        "response_id",
        "poll_ts",
        "station_id",
        "endpoint",
        F.posexplode(board_array(F.col("body"))).alias("idx", "e"),
    )
    return exploded.select(
        "response_id",
        "poll_ts",
        "station_id",
        "endpoint",
        (F.col("idx") + 1).cast("int").alias("pos"),
        F.col("e.categoria").alias("category"),
        F.col("e.numeroTreno").alias("train_no"),
        F.col("e.codOrigine").alias("origin_id"),
        F.col("e.origine").alias("origin"),
        F.col("e.destinazione").alias("destination"),
        F.col("e.ritardo").alias("delay_min"),
        F.col("e.codiceCliente").alias("operator_code"),
    )


def origin_body(body: Column) -> Column:
    """The origin station code of an origin lookup body (null if absent or invalid)."""
    return F.from_json(body, ORIGIN_BODY).getField("codLocOrig")


def detail_body(body: Column) -> Column:
    """The parsed train-detail body; null unless the body is a JSON object."""
    return F.when(is_json_object(body), F.from_json(body, DETAIL_BODY))


def train_detail_records(responses: DataFrame) -> DataFrame:
    """Typed train-detail records from 200 detail responses with an object body.

    Keeps both the requested origin (the request key) and the origin the body
    reports, and both departure times as sent.
    """
    details = responses.filter((F.col("endpoint") == "detail") & (F.col("status") == 200))
    parsed = details.select(
        "response_id",
        "poll_ts",
        "train_no",
        F.col("origin_id").alias("requested_origin"),
        detail_body(F.col("body")).alias("d"),
    ).filter(F.col("d").isNotNull())
    return parsed.select(
        "response_id",
        "poll_ts",
        "train_no",
        "requested_origin",
        *detail_fields(F.col("d")),
    )


def detail_fields(d: Column) -> list:
    """The nine detail-body fields under their table names."""
    return [
        d.getField("categoria").alias("category"),
        d.getField("numeroTreno").alias("reported_train_no"),
        d.getField("origine").alias("origin"),
        d.getField("destinazione").alias("destination"),
        d.getField("idOrigine").alias("origin_id"),
        d.getField("idDestinazione").alias("destination_id"),
        d.getField("ritardo").alias("delay_min"),
        d.getField("compOrarioPartenza").alias("departure"),
        d.getField("compOrarioPartenzaZeroEffettivo").alias("actual_departure"),
    ]
