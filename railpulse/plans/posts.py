"""Jobs over the raw post stream table: stored posts, counts, redeliveries."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import nearest
from railpulse.operators import posts as ops
from railpulse.sources.tables import read_payload_table, read_table
from railpulse.storage import fresh_folder


def post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked posts as stored rows: cleaned text, complaint flag, hashtags, UTC time."""
    return ops.post_records(read_payload_table(spark, folder, "statuses"))


def hourly_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: posts, complaints and the complaint share."""
    return ops.hourly_posts(post_records(spark, folder))


def repeated_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids the stream delivered more than once."""
    return ops.repeated_post_ids(read_payload_table(spark, folder, "statuses"))


def hashtag_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and lower-cased hashtag: posts carrying it."""
    return ops.hashtag_daily_counts(post_records(spark, folder))


def post_nearest_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Each complaint beside the delays of the last poll before it."""
    # Both the times to look up and the result read the complaints, so posts are parsed once.
    complaints = post_records(spark, folder).filter("complaint = 1").select("post_id", "created_at", "complaint")
    return nearest.post_nearest_delay(complaints.checkpoint(eager=True), read_table(spark, folder, "snapshots"))


def complaint_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs typical of complaints, to check and extend the stems that flag a complaint."""
    return ops.complaint_phrases(post_records(spark, folder).select("text", "complaint").checkpoint(eager=True))


def upsert_posts(spark: SparkSession, posts_with_arrival: DataFrame, table: str) -> DataFrame:
    """Insert into the posts table (keyed by post id) every post it does not hold yet.

    The batch is first reduced to the earliest-arriving version of each id; ids
    already stored are left untouched, so a redelivery changes nothing and
    rerunning a batch adds nothing. The stream lands statuses in arrival order,
    so the stored version is always the earliest one. Returns the whole table.
    """
    batch = ops.earliest_posts(posts_with_arrival)
    try:
        stored_ids = spark.read.parquet(table).select("post_id")
        new = batch.join(stored_ids, "post_id", "left_anti")
    except AnalysisException as missing:  # the table does not exist before the first load
        if "PATH_NOT_FOUND" not in str(missing) and "UNABLE_TO_INFER_SCHEMA" not in str(missing):
            raise
        new = batch
    new.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def unique_posts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """One stored post per post id, upserted into a posts table."""
    table = table or fresh_folder(spark, "unique_posts")
    statuses = read_payload_table(spark, folder, "statuses")
    return upsert_posts(spark, ops.post_records(statuses, keep=(F.col("received_at"),)), table)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

POST_RECORDS_SQL = r"""
SELECT id_str AS post_id,
       replace(replace(text, chr(9), ' '), chr(10), '') AS text,
       author.name AS user_name,
       author.screen_name AS user_screen_name,
       coalesce(list_transform(entities.hashtags, lambda h: h.text), CAST([] AS VARCHAR[])) AS hashtags,
       CASE WHEN regexp_matches(lower(replace(replace(text, chr(9), ' '), chr(10), '')),
                                'ritard|guast|cancellazion|cancellat|soppress|fermo|fermi')
            THEN 1 ELSE 0 END AS complaint,
       timezone('UTC', strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS created_at
FROM statuses
WHERE regexp_matches(text, '(?i)(^|[^\pL\pN_])railario([^\pL\pN_]|$)')
"""

HOURLY_POSTS_SQL = f"""
WITH post_records AS ({POST_RECORDS_SQL})
SELECT date_trunc('hour', created_at) AS hour_ts,
       CAST(count(*) AS BIGINT) AS n_posts,
       CAST(sum(complaint) AS BIGINT) AS n_complaints,
       CAST(printf('%.2f', sum(complaint) / count(*)) AS DOUBLE) AS complaint_rate
FROM post_records GROUP BY 1
"""

REPEATED_POST_IDS_SQL = """
WITH versions AS (
  SELECT id_str, text, created_at, author, entities, lang,
         count(*) AS n, min(received_at) AS f, max(received_at) AS l
  FROM statuses GROUP BY ALL)
SELECT id_str AS post_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       min(f) AS first_received, max(l) AS last_received
FROM versions GROUP BY id_str HAVING sum(n) > 1
"""

HASHTAG_DAILY_COUNTS_SQL = f"""
WITH post_records AS ({POST_RECORDS_SQL}),
tagged AS (
  SELECT CAST(created_at AS DATE) AS day,
         unnest(list_distinct(list_filter(list_transform(hashtags, lambda t: lower(t)), lambda t: t IS NOT NULL))) AS tag
  FROM post_records)
SELECT day, tag, CAST(count(*) AS BIGINT) AS n_posts FROM tagged GROUP BY 1, 2
"""

POST_NEAREST_DELAY_SQL = f"""
WITH complaints AS (SELECT post_id, created_at FROM ({POST_RECORDS_SQL}) WHERE complaint = 1),
polls AS (
  SELECT observed_at, observed_at + INTERVAL 1 HOUR AS moved, count(DISTINCT train_no) AS n_trains, avg(delay_min) AS avg_delay
  FROM snapshots GROUP BY observed_at)
SELECT post_id, created_at, observed_at, n_trains, avg_delay
FROM complaints ASOF LEFT JOIN polls ON created_at >= moved
"""

COMPLAINT_BURSTS_SQL = f"""
WITH tagged AS (
  SELECT created_at, unnest(CASE WHEN len(tags) = 0 THEN [NULL] ELSE tags END) AS tag
  FROM (SELECT created_at, list_distinct(list_transform(hashtags, lambda t: lower(t))) AS tags
        FROM ({POST_RECORDS_SQL}) WHERE complaint = 1 AND created_at IS NOT NULL)),
gaps AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER (PARTITION BY tag ORDER BY created_at) > INTERVAL 10 MINUTE, true) AS first
  FROM tagged),
numbered AS (
  SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY tag ORDER BY created_at, first DESC ROWS UNBOUNDED PRECEDING) AS burst
  FROM gaps)
SELECT tag, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_complaints FROM numbered GROUP BY tag, burst
"""

COMPLAINT_PHRASES_SQL = f"""
WITH posts AS (
  SELECT row_number() OVER () AS id, complaint, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}]+') AS words FROM ({POST_RECORDS_SQL})),
pairs AS (
  SELECT DISTINCT id, complaint, words[i] || ' ' || words[i + 1] AS phrase
  FROM (SELECT *, unnest(range(1, len(words))) AS i FROM posts)),
counted AS (
  SELECT phrase, sum(complaint) AS n_complaints, count(*) - sum(complaint) AS n_others FROM pairs GROUP BY phrase),
totals AS (SELECT sum(complaint) AS complaints, count(*) - sum(complaint) AS others FROM posts)
SELECT phrase, n_complaints, n_others FROM counted, totals
WHERE n_complaints > 0 AND n_complaints * 1000 >= complaints AND (others = 0 OR n_complaints * others > n_others * complaints)
"""
