"""Posts: from raw statuses to stored post rows, hourly and daily counts, redeliveries.

The same transforms run on a static table and on a streaming DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.config import COMPLAINT_PHRASE_SHARE, COMPLAINT_STEMS, TRACKED_KEYWORD
from railpulse.functions import (
    clean_text,
    complaint_flag,
    hashtag_texts,
    hour_floor,
    mentions_keyword,
    parse_post_time,
    round_binary_half_even,
)

POST_COLUMNS = (
    "post_id",
    "text",
    "user_name",
    "user_screen_name",
    "hashtags",
    "complaint",
    "created_at",
)


def post_records(
    statuses: DataFrame,
    keyword: str = TRACKED_KEYWORD,
    stems=COMPLAINT_STEMS,
    keep=(),
) -> DataFrame:
    """Stored post rows from raw statuses: tracked posts only, repeats kept.

    A status is tracked when its raw text names ``keyword`` as a whole word. The
    text is cleaned (tab to space, line feed deleted), flagged as a complaint by
    substring stems, and its creation time parsed to UTC clock time. ``keep``
    names extra input columns to carry along (such as ``received_at``).
    """
    tracked = statuses.filter(mentions_keyword(F.col("text"), keyword))
    cleaned = clean_text(F.col("text"))
    return tracked.select(
        F.col("id_str").alias("post_id"),
        cleaned.alias("text"),
        F.col("author.name").alias("user_name"),
        F.col("author.screen_name").alias("user_screen_name"),
        hashtag_texts(F.col("entities")).alias("hashtags"),
        complaint_flag(cleaned, stems).alias("complaint"),
        parse_post_time(F.col("created_at")).alias("created_at"),
        *keep,
    )


def complaint_rate(n_complaints, n_posts):
    """Share of complaints, rounded to 2 places as the binary double dictates."""
    return round_binary_half_even(F.try_divide(n_complaints.cast("double"), n_posts.cast("double")), 2)


def hourly_post_counts(posts: DataFrame) -> DataFrame:
    """Per UTC hour: number of posts and of complaints (every row counts)."""
    return (
        posts.filter(F.col("created_at").isNotNull())
        .groupBy(hour_floor(F.col("created_at")).alias("hour_ts"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("complaint").alias("n_complaints"))
    )


def with_complaint_rate(counts: DataFrame) -> DataFrame:
    """Typed hourly post columns with the rounded complaint share."""
    return counts.select(
        "hour_ts",
        F.col("n_posts").cast("long").alias("n_posts"),
        F.col("n_complaints").cast("long").alias("n_complaints"),
        complaint_rate(F.col("n_complaints"), F.col("n_posts")).alias("complaint_rate"),
    )


def hourly_posts(posts: DataFrame) -> DataFrame:
    """Per UTC hour: number of posts, complaints and the complaint share (2 places)."""
    return with_complaint_rate(hourly_post_counts(posts))


def repeated_post_ids(statuses: DataFrame) -> DataFrame:
    """Post ids delivered more than once, with how often, how many distinct versions
    (every column but the arrival time compared) and the first and last arrival.

    Ids are counted first, so that only the few repeated ones carry their texts
    through a shuffle. Posts without an id count as one id. Both later aggregates combine a hot id on the map side.
    """
    repeated = statuses.groupBy("id_str").count().where(F.col("count") > 1).select(F.col("id_str").alias("repeated"))
    statuses = statuses.join(repeated, F.col("id_str").eqNullSafe(F.col("repeated")), "left_semi")
    version_cols = [c for c in statuses.columns if c not in ("id_str", "received_at")]
    versions = statuses.groupBy("id_str", *version_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    per_id = versions.groupBy("id_str").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    return per_id.filter(F.col("n_rows") > 1).select(
        F.col("id_str").alias("post_id"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        "first_received",
        "last_received",
    )


def earliest_posts(posts_with_arrival: DataFrame) -> DataFrame:
    """One post per id: the version that arrived first (any of several simultaneous ones).

    ``min`` over a struct led by ``received_at`` is a partial aggregate, so
    redelivery storms on one id are collapsed before the shuffle.
    """
    fields = [c for c in POST_COLUMNS if c != "post_id"]
    first = posts_with_arrival.groupBy("post_id").agg(
        F.min(F.struct("received_at", *fields)).alias("p")
    )
    return first.select("post_id", *[F.col("p." + c).alias(c) for c in fields], F.col("p.received_at").alias("received_at"))


def hashtag_daily_counts(posts: DataFrame) -> DataFrame:
    """Per UTC day and lower-cased hashtag: the number of posts carrying it.

    A tag repeated within one post counts once; repeated deliveries count again.
    """
    tags = F.array_distinct(
        F.filter(F.transform(F.col("hashtags"), lambda t: F.lower(t)), lambda t: t.isNotNull())
    )
    exploded = posts.select(F.to_date("created_at").alias("day"), F.explode(tags).alias("tag"))
    counted = exploded.filter(F.col("day").isNotNull()).groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    return counted.select("day", "tag", F.col("n_posts").cast("long").alias("n_posts"))


def daily_post_counts(posts: DataFrame) -> DataFrame:
    """Per UTC day: number of posts and of complaints."""
    return (
        posts.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("complaint").alias("n_complaints"))
    )


def complaint_phrases(posts: DataFrame, least_share: float = COMPLAINT_PHRASE_SHARE) -> DataFrame:
    """Word pairs that ``least_share`` of all complaints contain, and a larger share of complaints than of other posts.

    Words are runs of letters and decimal digits in any script. A post counts once
    for each of its pairs. Complaints are counted first: the few pairs that reach
    the share are then all that is looked for in the other posts.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    n = F.size("words")
    pairs = F.transform(F.arrays_zip(F.slice("words", 1, n - 1).alias("a"), F.slice("words", 2, n - 1).alias("b")), lambda p: F.concat_ws(" ", p["a"], p["b"]))
    rows = posts.select("complaint", words.alias("words"))
    found = rows.filter(n > 1).select("complaint", F.explode(F.array_distinct(pairs)).alias("phrase"))
    totals = posts.agg(F.count_if(F.col("complaint") == 1).alias("complaints"), F.count_if(F.col("complaint") == 0).alias("others"))
    complaints, others = totals.first()
    often = found.filter("complaint = 1").groupBy("phrase").agg(F.count(F.lit(1)).alias("n_complaints"))
    often = often.filter(F.col("n_complaints") >= least_share * complaints)
    rest = found.filter("complaint = 0").join(often.select("phrase"), "phrase", "left_semi")
    rest = rest.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_others"))
    both = often.join(rest, "phrase", "left").fillna(0, ["n_others"])
    # Shares are compared in whole numbers.
    larger = F.col("n_complaints").cast("decimal(19,0)") * others > F.col("n_others").cast("decimal(19,0)") * complaints
    return both.filter(larger if others else F.lit(True)).select("phrase", "n_complaints", "n_others")
