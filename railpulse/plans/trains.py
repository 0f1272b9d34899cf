"""Jobs over landed board-service responses: poll planning, board parsing, the
snapshot ETL, poll health and train lookups."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.config import OPERATOR_CODE
from railpulse.operators import boards as ops
from railpulse.operators import lookups, mentions, network
from railpulse.operators.posts import post_records
from railpulse.plans.posts import POST_RECORDS_SQL
from railpulse.schemas import SNAPSHOTS
from railpulse.sources import payloads
from railpulse.sources.tables import read_payload_table, read_table
from railpulse.storage import fresh_folder

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS.fields]


def poll_stations(spark: SparkSession, folder: str) -> DataFrame:
    return ops.station_poll_list(read_table(spark, folder, "region_stations"), read_table(spark, folder, "stations"))


def station_poll_list(spark: SparkSession, folder: str) -> DataFrame:
    """Stations a collection run polls: region stations the board service knows."""
    return poll_stations(spark, folder)


def board_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Both board requests, with their service path, for every polled station and poll."""
    polls = read_table(spark, folder, "responses").select("poll_ts")
    return ops.board_request_plan(polls, poll_stations(spark, folder))


def board_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every departures/arrivals board body flattened into typed entry rows."""
    return payloads.board_entries(responses(spark, folder))


def response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed response labelled by outcome and payload validity."""
    return payloads.response_outcomes(responses(spark, folder))


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_payload_table(spark, folder, "responses")


def checked_responses(landed: DataFrame) -> DataFrame:
    """Every response without its body, but with ``body_ok``: whether it is 200 with JSON of the right shape."""
    ok = payloads.body_ok(F.col("endpoint"), F.col("status"), F.col("body"))
    return landed.select("response_id", "poll_ts", "station_id", "endpoint", "status", ok.alias("body_ok"))


def polls_rejected_by(checked: DataFrame, stations: DataFrame) -> DataFrame:
    """Rejected polls from ``checked_responses``; no board is expanded into its entries."""
    boards = ops.polled_boards(checked, stations).withColumn("failed", ~F.col("body_ok"))
    return ops.rejected_polls(ops.board_checks(boards))


def rejected_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Polls the snapshot ETL rejects, with their board counts and failing statuses."""
    return polls_rejected_by(checked_responses(responses(spark, folder)), poll_stations(spark, folder))


def station_board_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reported delay and number of board entries per polled station and day."""
    return payloads.station_board_delay(board_entries(spark, folder))


def station_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints that name a station beside the delays its boards reported that day."""
    posts = post_records(read_payload_table(spark, folder, "statuses"))
    return mentions.station_complaints(posts, poll_stations(spark, folder), station_board_delay(spark, folder))


def operator_filtered_entries(spark: SparkSession, folder: str, operator_code: int = OPERATOR_CODE) -> DataFrame:
    """Board entries of accepted polls after the per-poll operator filter."""
    boards = ops.polled_boards(responses(spark, folder), poll_stations(spark, folder))
    # Parsed once into narrow rows in the shared folder; the verdicts, the
    # operator filter and the entries all read them.
    rows = ops.board_rows(boards).checkpoint(eager=True)
    return ops.operator_filtered_from_rows(rows, operator_code)


_STORED = T.StructType([*SNAPSHOTS.fields, T.StructField("day", T.DateType())])


def _stored_snapshots(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of a snapshot table with their day; None before its first write."""
    try:
        return spark.read.schema(_STORED).option("basePath", table).parquet(table)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return None
        raise


def write_snapshots(snapshots: DataFrame, polls: DataFrame, table: str) -> None:
    """Write the snapshot rows of ``polls`` into ``table``, partitioned by day.

    Rerunning or re-judging a poll replaces what an earlier run stored for it:
    the days the polls fall on are rebuilt from the stored rows of other polls
    plus the new rows, materialised in the shared folder, and only those day
    partitions are overwritten (dynamic partition overwrite). The table holds
    real trains only; a day that loses its last row gets an empty partition.
    """
    spark = snapshots.sparkSession
    polls = polls.select("poll_ts").distinct()
    new = snapshots.select(*SNAPSHOT_COLUMNS).withColumn("day", F.to_date("observed_at"))
    stored = _stored_snapshots(spark, table)
    emptied = []
    if stored is not None:
        days = polls.select(F.to_date("poll_ts").alias("day")).distinct()
        touched = stored.join(days, "day", "left_semi")
        kept = touched.join(polls.withColumnRenamed("poll_ts", "observed_at"), "observed_at", "left_anti")
        new = new.unionByName(kept.select(*SNAPSHOT_COLUMNS, "day")).checkpoint(eager=True)
        emptied = touched.select("day").distinct().join(new.select("day").distinct(), "day", "left_anti").collect()
    (
        new.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )
    for row in emptied:
        new.select(*SNAPSHOT_COLUMNS).limit(0).write.mode("overwrite").parquet(f"{table}/day={row.day}")


def read_snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    """The snapshot rows stored in a snapshot table; none before its first write."""
    stored = _stored_snapshots(spark, table)
    return spark.createDataFrame([], SNAPSHOTS) if stored is None else stored.select(*SNAPSHOT_COLUMNS)


def train_snapshot_etl(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    rejected_report: str | None = None,
    operator_code: int = OPERATOR_CODE,
) -> DataFrame:
    """Turn landed board responses into one snapshot row per operator train and
    accepted poll, append them to the snapshot table and report rejected polls
    (``<rejected_report>/polls``) with their failing boards (``<rejected_report>/boards``).

    Rerunning a poll replaces its rows. Returns the rows stored by this run.
    """
    snapshots, checks = _stored_run(spark, folder, table, operator_code, skip_failed_boards=False)
    rejected_report = rejected_report or fresh_folder(spark, "rejected_polls")
    ops.rejected_polls(checks).write.mode("overwrite").parquet(rejected_report + "/polls")
    ops.failing_boards(checks).write.mode("overwrite").parquet(rejected_report + "/boards")
    return snapshots


def train_snapshot_good_boards(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    skipped_report: str | None = None,
    operator_code: int = OPERATOR_CODE,
) -> DataFrame:
    """As ``train_snapshot_etl``, but a failed board is left out instead of its whole poll.

    Skipped boards are listed in ``skipped_report``: poll, station, endpoint, response id and status.
    """
    snapshots, checks = _stored_run(spark, folder, table, operator_code, skip_failed_boards=True)
    ops.failing_boards(checks).write.mode("overwrite").parquet(skipped_report or fresh_folder(spark, "skipped_boards"))
    return snapshots


def landed_run(spark: SparkSession, folder: str, operator_code: int = OPERATOR_CODE, skip_failed_boards: bool = False):
    """The snapshots of all landed polls and the checks of their boards, both computed once."""
    boards = ops.polled_boards(responses(spark, folder), poll_stations(spark, folder))
    # Bodies are parsed once; the narrow entry rows are cut from their lineage
    # in the shared folder, and everything below reads them.
    rows = ops.board_rows(boards).checkpoint(eager=True)
    snapshots, checks = ops.snapshots_from_rows(rows, operator_code, skip_failed_boards)
    return snapshots.select(*SNAPSHOT_COLUMNS).checkpoint(eager=True), checks.checkpoint(eager=True)


def _stored_run(spark: SparkSession, folder: str, table: str | None, operator_code: int, skip_failed_boards: bool):
    """Compute the snapshots of all landed polls and store them; returns them with the board checks."""
    snapshots, checks = landed_run(spark, folder, operator_code, skip_failed_boards)
    write_snapshots(snapshots, checks.select("poll_ts").distinct(), table or fresh_folder(spark, "snapshots"))
    return snapshots, checks


def daily_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: polls landed, accepted and rejected; failed and unusable responses."""
    # Bodies are judged once; both the counts and the verdicts read the narrow rows.
    checked = checked_responses(responses(spark, folder)).checkpoint(eager=True)
    return ops.daily_poll_health(checked, polls_rejected_by(checked, poll_stations(spark, folder)))


def train_detail_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of usable train-detail responses."""
    return payloads.train_detail_records(responses(spark, folder))


def origin_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One origin answer per poll and train number."""
    return lookups.origin_lookup(lookups.parsed_lookups(responses(spark, folder)))


def train_detail_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Details of each looked-up board train, following the lookup chain."""
    rows = lookups.lookup_rows(responses(spark, folder)).checkpoint(eager=True)
    return lookups.train_detail_lookup(lookups.looked_up_entries(rows), rows)


def enriched_board_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Board entries of looked-up polls with their train details attached."""
    rows = lookups.lookup_rows(responses(spark, folder)).checkpoint(eager=True)
    entries = lookups.looked_up_entries(rows)
    return lookups.enriched_board_trains(entries, lookups.train_detail_lookup(entries, rows))


def delay_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Known trains with their delay refreshed from the latest successful detail lookup."""
    return lookups.delay_refresh(read_table(spark, folder, "snapshots"), responses(spark, folder))


def leg_delay_gain(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of line on which trains lose time."""
    return network.leg_delay_gain(responses(spark, folder))


def delay_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How far each disruption spreads, from late train to late train through shared stations."""
    return network.delay_spread(board_entries(spark, folder))


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

POLLED_STATIONS_SQL = """
SELECT DISTINCT rs.station_id, s.name
FROM region_stations rs JOIN stations s ON s.station_id = rs.station_id
"""

STATION_POLL_LIST_SQL = POLLED_STATIONS_SQL

BOARD_REQUEST_PLAN_SQL = f"""
WITH polled AS ({POLLED_STATIONS_SQL}),
polls AS (SELECT DISTINCT poll_ts FROM responses),
boards AS (SELECT unnest(['departures', 'arrivals']) AS endpoint)
SELECT p.poll_ts, s.station_id, b.endpoint,
       b.endpoint || '/' || s.station_id || '/' || strftime(p.poll_ts, '%a %b %-d %Y %H:%M') AS path
FROM polls p, polled s, boards b
"""

# A board body is usable when it is valid JSON whose top level is an array.
_ARRAY_OK = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)"
_OBJECT_OK = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"

RESPONSE_OUTCOMES_SQL = f"""
SELECT response_id, poll_ts, endpoint, status,
       CASE status WHEN 200 THEN 'ok' WHEN 204 THEN 'not_found' WHEN 403 THEN 'blocked' ELSE 'error' END AS outcome,
       coalesce(status = 200 AND CASE WHEN endpoint IN ('departures', 'arrivals') THEN {_ARRAY_OK}
                                      WHEN endpoint IN ('origin', 'detail') THEN {_OBJECT_OK}
                                      ELSE false END, false) AS body_ok
FROM responses
"""

BOARD_ENTRIES_SQL = f"""
WITH boards AS (
  SELECT response_id, poll_ts, station_id, endpoint, body,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
  FROM responses
  WHERE endpoint IN ('departures', 'arrivals') AND status = 200 AND {_ARRAY_OK}),
elems AS (SELECT *, json_extract(body, '$[' || i || ']') AS e FROM boards)
SELECT response_id, poll_ts, station_id, endpoint, CAST(i + 1 AS INT) AS pos,
       e ->> 'categoria' AS category,
       TRY_CAST(e ->> 'numeroTreno' AS BIGINT) AS train_no,
       e ->> 'codOrigine' AS origin_id,
       e ->> 'origine' AS origin,
       e ->> 'destinazione' AS destination,
       TRY_CAST(e ->> 'ritardo' AS INT) AS delay_min,
       TRY_CAST(e ->> 'codiceCliente' AS INT) AS operator_code
FROM elems
"""

FIRST_BOARDS_SQL = f"""
polled AS ({POLLED_STATIONS_SQL}),
boards AS (
  SELECT response_id, poll_ts, station_id, endpoint, status,
         (status <> 200 OR NOT {_ARRAY_OK}) AS failed
  FROM responses
  WHERE endpoint IN ('departures', 'arrivals') AND station_id IN (SELECT station_id FROM polled)),
firsts AS (
  SELECT * FROM boards
  QUALIFY row_number() OVER (PARTITION BY poll_ts, station_id, endpoint ORDER BY response_id) = 1),
accepted AS (SELECT poll_ts FROM firsts GROUP BY poll_ts HAVING NOT bool_or(failed))"""

REJECTED_POLLS_SQL = f"""
WITH {FIRST_BOARDS_SQL}
SELECT poll_ts, CAST(count(*) AS BIGINT) AS n_boards,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS n_failed,
       list_sort(list_distinct(list(status) FILTER (WHERE failed))) AS statuses
FROM firsts GROUP BY poll_ts HAVING count(*) FILTER (WHERE failed) > 0
"""

TRAIN_SNAPSHOT_ETL_SQL = f"""
WITH {FIRST_BOARDS_SQL},
entries AS ({BOARD_ENTRIES_SQL}),
kept AS (
  SELECT e.* FROM entries e
  WHERE e.response_id IN (SELECT response_id FROM firsts)
    AND e.poll_ts IN (SELECT poll_ts FROM accepted)
    AND e.train_no IS NOT NULL)
SELECT train_no,
       (list(origin_id ORDER BY station_id, endpoint DESC, pos) FILTER (WHERE origin_id IS NOT NULL))[1] AS origin_id,
       (list(delay_min ORDER BY station_id, endpoint DESC, pos) FILTER (WHERE delay_min IS NOT NULL))[1] AS delay_min,
       poll_ts AS observed_at
FROM kept
GROUP BY poll_ts, train_no
HAVING bool_and(coalesce(operator_code = 63, false))
"""

TRAIN_SNAPSHOT_GOOD_BOARDS_SQL = f"""
WITH {FIRST_BOARDS_SQL},
entries AS ({BOARD_ENTRIES_SQL})
SELECT train_no,
       (list(origin_id ORDER BY station_id, endpoint DESC, pos) FILTER (WHERE origin_id IS NOT NULL))[1] AS origin_id,
       (list(delay_min ORDER BY station_id, endpoint DESC, pos) FILTER (WHERE delay_min IS NOT NULL))[1] AS delay_min,
       poll_ts AS observed_at
FROM entries
WHERE response_id IN (SELECT response_id FROM firsts) AND train_no IS NOT NULL
GROUP BY poll_ts, train_no
HAVING bool_and(coalesce(operator_code = 63, false))
"""

STATION_BOARD_DELAY_SQL = f"""
WITH entries AS ({BOARD_ENTRIES_SQL})
SELECT CAST(poll_ts AS DATE) AS day, station_id, count(*) AS n_entries, avg(delay_min) AS avg_delay
FROM entries GROUP BY ALL
"""

# Every place of every name is listed, then those inside a longer name are dropped.
STATION_COMPLAINTS_SQL = f"""
WITH boards AS ({STATION_BOARD_DELAY_SQL}),
register AS (
  SELECT DISTINCT station_id, name, lower(trim(name)) AS word FROM ({POLLED_STATIONS_SQL})
  WHERE trim(name) <> ''),
words AS (SELECT DISTINCT word FROM register),
complaints AS (
  SELECT row_number() OVER () AS id, CAST(created_at AS DATE) AS day, lower(text) AS text
  FROM ({POST_RECORDS_SQL}) WHERE complaint = 1 AND created_at IS NOT NULL),
places AS (
  SELECT id, day, text, word, unnest(range(1, len(text) + 1)) AS i FROM complaints JOIN words ON contains(text, word)),
hits AS (
  SELECT id, day, word, i, i + len(word) AS past FROM places
  WHERE substr(text, i, len(word)) = word
    AND NOT regexp_matches(substr(text, i + len(word), 1), '[\\pL\\pN_]')
    AND (i = 1 OR NOT regexp_matches(substr(text, i - 1, 1), '[\\pL\\pN_]'))),
outer_hits AS (
  SELECT DISTINCT id, day, word FROM hits h
  WHERE NOT EXISTS (SELECT 1 FROM hits o WHERE o.id = h.id AND o.i <= h.i AND o.past >= h.past AND len(o.word) > len(h.word))),
counts AS (SELECT day, word, count(*) AS n_complaints FROM outer_hits GROUP BY ALL)
SELECT day, station_id, name, n_complaints, coalesce(n_entries, 0) AS n_entries, avg_delay
FROM counts JOIN register USING (word) LEFT JOIN boards USING (day, station_id)
"""

OPERATOR_FILTERED_ENTRIES_SQL = f"""
WITH {FIRST_BOARDS_SQL},
entries AS ({BOARD_ENTRIES_SQL}),
kept AS (
  SELECT e.* FROM entries e
  WHERE e.station_id IN (SELECT station_id FROM polled)
    AND e.poll_ts IN (SELECT poll_ts FROM accepted)
    AND e.train_no IS NOT NULL)
SELECT * FROM kept k
WHERE NOT EXISTS (
  SELECT 1 FROM kept b
  WHERE b.poll_ts = k.poll_ts AND b.train_no = k.train_no AND NOT coalesce(b.operator_code = 63, false))
"""

DAILY_POLL_HEALTH_SQL = f"""
WITH rejected AS ({REJECTED_POLLS_SQL}),
outcomes AS ({RESPONSE_OUTCOMES_SQL})
SELECT CAST(poll_ts AS DATE) AS day,
       CAST(count(DISTINCT poll_ts) AS BIGINT) AS n_polls,
       CAST(count(DISTINCT poll_ts) FILTER (WHERE poll_ts IN (SELECT poll_ts FROM rejected)) AS BIGINT) AS n_rejected,
       CAST(count(DISTINCT poll_ts) - count(DISTINCT poll_ts) FILTER (WHERE poll_ts IN (SELECT poll_ts FROM rejected))
            AS BIGINT) AS n_accepted,
       CAST(count(*) AS BIGINT) AS n_responses,
       CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS n_not_ok,
       CAST(count(*) FILTER (WHERE status = 200 AND NOT body_ok) AS BIGINT) AS n_bad_body
FROM outcomes GROUP BY 1
"""

TRAIN_DETAIL_RECORDS_SQL = f"""
SELECT response_id, poll_ts, train_no, origin_id AS requested_origin,
       body ->> 'categoria' AS category,
       TRY_CAST(body ->> 'numeroTreno' AS BIGINT) AS reported_train_no,
       body ->> 'origine' AS origin,
       body ->> 'destinazione' AS destination,
       body ->> 'idOrigine' AS origin_id,
       body ->> 'idDestinazione' AS destination_id,
       TRY_CAST(body ->> 'ritardo' AS INT) AS delay_min,
       body ->> 'compOrarioPartenza' AS departure,
       body ->> 'compOrarioPartenzaZeroEffettivo' AS actual_departure
FROM responses
WHERE endpoint = 'detail' AND status = 200 AND {_OBJECT_OK}
"""

ORIGIN_LOOKUP_SQL = """
SELECT poll_ts, train_no,
       CASE status WHEN 200 THEN 'ok' WHEN 204 THEN 'not_found' WHEN 403 THEN 'blocked' ELSE 'error' END AS outcome,
       CASE WHEN status = 200 AND json_valid(body) THEN body ->> 'codLocOrig' END AS origin_id
FROM responses WHERE endpoint = 'origin'
QUALIFY row_number() OVER (PARTITION BY poll_ts, train_no ORDER BY response_id) = 1
"""

TRAIN_DETAIL_LOOKUP_SQL = f"""
WITH entries AS ({BOARD_ENTRIES_SQL}),
lookup_polls AS (SELECT DISTINCT poll_ts FROM responses WHERE endpoint IN ('origin', 'detail')),
requests AS (
  SELECT DISTINCT poll_ts, train_no, origin_id AS given_origin FROM entries
  WHERE train_no IS NOT NULL AND poll_ts IN (SELECT poll_ts FROM lookup_polls)),
details AS (
  SELECT poll_ts, train_no, origin_id,
         CASE status WHEN 200 THEN 'ok' WHEN 204 THEN 'not_found' WHEN 403 THEN 'blocked' ELSE 'error' END AS outcome,
         response_id
  FROM responses WHERE endpoint = 'detail'
  QUALIFY row_number() OVER (PARTITION BY poll_ts, train_no, origin_id ORDER BY response_id) = 1),
records AS ({TRAIN_DETAIL_RECORDS_SQL}),
origins AS ({ORIGIN_LOOKUP_SQL}),
chain AS (
  SELECT q.poll_ts, q.train_no, q.given_origin,
         coalesce(d1.outcome, 'not_found') AS d1_out, d1.response_id AS d1_id,
         coalesce(o.outcome, 'not_found') AS o_out, o.origin_id AS o_origin,
         coalesce(d2.outcome, 'not_found') AS d2_out, d2.response_id AS d2_id
  FROM requests q
  LEFT JOIN details d1 ON d1.poll_ts = q.poll_ts AND d1.train_no = q.train_no AND d1.origin_id = q.given_origin
  LEFT JOIN origins o ON o.poll_ts = q.poll_ts AND o.train_no = q.train_no
  LEFT JOIN details d2 ON d2.poll_ts = q.poll_ts AND d2.train_no = q.train_no AND d2.origin_id = o.origin_id),
final AS (
  SELECT *,
         CASE WHEN given_origin IS NOT NULL AND d1_out <> 'not_found' THEN 'direct'
              WHEN o_out <> 'ok' THEN 'origin' ELSE 'retry' END AS step
  FROM chain),
resolved AS (
  SELECT poll_ts, train_no, given_origin,
         CASE step WHEN 'direct' THEN d1_out WHEN 'origin' THEN o_out ELSE d2_out END AS outcome,
         CASE step WHEN 'direct' THEN given_origin WHEN 'retry' THEN o_origin END AS resolved_origin,
         CASE step WHEN 'direct' THEN d1_id WHEN 'retry' THEN d2_id END AS final_id
  FROM final)
SELECT r.poll_ts, r.train_no, r.given_origin, r.outcome, r.resolved_origin,
       CASE WHEN r.outcome = 'ok' THEN c.category END AS category,
       CASE WHEN r.outcome = 'ok' THEN c.destination END AS destination,
       CASE WHEN r.outcome = 'ok' THEN c.destination_id END AS destination_id,
       CASE WHEN r.outcome = 'ok' THEN c.delay_min END AS delay_min,
       CASE WHEN r.outcome = 'ok' THEN c.departure END AS departure,
       CASE WHEN r.outcome = 'ok' THEN c.actual_departure END AS actual_departure
FROM resolved r LEFT JOIN records c ON c.response_id = r.final_id
"""

ENRICHED_BOARD_TRAINS_SQL = f"""
WITH entries AS ({BOARD_ENTRIES_SQL}),
lookups AS ({TRAIN_DETAIL_LOOKUP_SQL})
SELECT e.response_id, e.pos, e.poll_ts, e.station_id, e.endpoint, e.train_no,
       l.resolved_origin, l.category, l.destination, l.destination_id, l.delay_min, l.departure, l.actual_departure
FROM entries e JOIN lookups l
  ON l.poll_ts = e.poll_ts AND l.train_no = e.train_no AND l.given_origin IS NOT DISTINCT FROM e.origin_id
WHERE l.outcome = 'ok'
"""

DELAY_REFRESH_SQL = f"""
WITH known AS (
  SELECT train_no, origin_id,
         max(delay_min) FILTER (WHERE observed_at = last_seen) AS old_delay
  FROM (SELECT *, max(observed_at) OVER (PARTITION BY train_no, origin_id) AS last_seen
        FROM snapshots WHERE origin_id IS NOT NULL) s
  GROUP BY 1, 2),
records AS ({TRAIN_DETAIL_RECORDS_SQL}),
fresh AS (
  SELECT train_no, origin_id, delay_min AS fresh_delay FROM records
  QUALIFY row_number() OVER (PARTITION BY train_no, origin_id ORDER BY poll_ts DESC, response_id DESC) = 1)
SELECT k.train_no, k.origin_id,
       CASE WHEN f.train_no IS NOT NULL THEN f.fresh_delay ELSE k.old_delay END AS delay_min,
       f.train_no IS NOT NULL AS refreshed
FROM known k LEFT JOIN fresh f ON f.train_no = k.train_no AND f.origin_id = k.origin_id
"""

LEG_DELAY_GAIN_SQL = f"""
WITH runs AS (
  SELECT train_no, CAST(poll_ts AS DATE) AS day, poll_ts, response_id, body, body ->> 'idOrigine' AS origin
  FROM responses WHERE endpoint = 'detail' AND status = 200 AND {_OBJECT_OK}),
latest AS (
  SELECT * FROM runs
  QUALIFY row_number() OVER (PARTITION BY train_no, origin, day ORDER BY poll_ts DESC, response_id DESC) = 1),
stops AS (
  SELECT response_id, i, json_extract(body, '$.fermate[' || i || ']') AS stop
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.fermate') AS BIGINT))) AS i FROM latest)),
legs AS (
  SELECT a.stop ->> 'id' AS from_station, b.stop ->> 'id' AS to_station,
         TRY_CAST(b.stop ->> 'ritardoArrivo' AS INT) - TRY_CAST(a.stop ->> 'ritardoArrivo' AS INT) AS gain
  FROM stops a JOIN stops b ON b.response_id = a.response_id AND b.i = a.i + 1)
SELECT from_station, to_station, count(*) AS n_legs, avg(gain) AS avg_gain
FROM legs WHERE from_station IS NOT NULL AND to_station IS NOT NULL AND gain IS NOT NULL GROUP BY ALL
"""
