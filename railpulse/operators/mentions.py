"""Posts that name a station, and what they say beside the delays reported there."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"


def _trimmed(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def named(text: Column, names: list[str]) -> Column:
    """The distinct ``names`` (lower case) that ``text`` contains as whole words in any case.

    A name that lies inside a longer one doesn't count; names that overlap in part
    both do. One pass over the text stops at each place where a name begins,
    takes the longest there and notes how far it was from the last place. ``\\G``
    ends the search after the last name, instead of trying the rest from each character.
    """
    if not names:
        return F.array().cast("array<string>")
    longest_first = sorted(set(names), key=lambda name: (-len(name), name))
    any_name = "|".join("".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in name) for name in longest_first)
    pattern = F.lit(rf"(?s)\G(.*?)(?<!{WORD})(?=({any_name})(?!{WORD})).")
    lowered = F.lower(text)
    found = F.arrays_zip(
        F.regexp_extract_all(lowered, pattern, F.lit(1)).alias("gap"), F.regexp_extract_all(lowered, pattern, F.lit(2)).alias("name")
    )
    # place: where the next gap begins; reach: the furthest end of a name so far.
    start = F.struct(F.lit(0).alias("place"), F.lit(0).alias("reach"), F.array().cast("array<string>").alias("names"))

    def add(seen: Column, hit: Column) -> Column:
        begin = seen["place"] + F.length(hit["gap"])
        end = begin + F.length(hit["name"])
        names = F.when(end > seen["reach"], F.array_append(seen["names"], hit["name"])).otherwise(seen["names"])
        return F.struct((begin + 1).alias("place"), F.greatest(end, seen["reach"]).alias("reach"), names.alias("names"))

    return F.array_distinct(F.aggregate(found, start, add, lambda seen: seen["names"]))


def station_complaints(posts: DataFrame, stations: DataFrame, board_delays: DataFrame) -> DataFrame:
    """Per day and station named by a complaint: complaints that name it, board entries and their mean delay.

    ``stations`` is the register of polled stations. It doesn't grow with the
    data, and its names make up one pattern. Stations of one name are all named.
    Stations without boards that day have 0 entries and no delay.
    """
    stations = stations.withColumn("word", _trimmed(F.col("name"))).filter("word <> ''")
    names = [row.word for row in stations.select("word").distinct().collect()]
    complaints = posts.filter((F.col("complaint") == 1) & F.col("created_at").isNotNull())
    hits = complaints.select(F.to_date("created_at").alias("day"), F.explode(named(F.col("text"), names)).alias("word"))
    counts = hits.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n_complaints")).join(stations, "word")
    both = counts.join(board_delays, ["day", "station_id"], "left").fillna(0, ["n_entries"])
    return both.select("day", "station_id", "name", "n_complaints", "n_entries", "avg_delay")
