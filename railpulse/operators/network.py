"""Where on the network delay arises and how it spreads from train to train."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import DISRUPTED_MINUTES, DISRUPTION_GAP_MINUTES
from railpulse.operators.components import components
from railpulse.schemas import STOPS_BODY
from railpulse.sources.payloads import is_json_object


def leg_delay_gain(responses: DataFrame) -> DataFrame:
    """Per pair of successive stops: how many trains passed it and the mean delay they gained there.

    Of a train's responses on one day only the latest counts. Bodies are cut down
    to stops and delays before they are shuffled. Stops without a code or delay
    end a leg; none is skipped to form a longer one.
    """
    details = responses.filter((F.col("endpoint") == "detail") & (F.col("status") == 200) & is_json_object(F.col("body")))
    runs = details.select(
        "train_no", F.to_date("poll_ts").alias("day"), "poll_ts", "response_id", F.from_json("body", STOPS_BODY).alias("d")
    )
    last = runs.groupBy("train_no", "d.idOrigine", "day").agg(
        F.max_by("d.fermate", F.struct("poll_ts", "response_id")).alias("stops")
    )
    stops = F.col("stops")
    legs = F.arrays_zip(F.slice(stops, 1, F.size(stops) - 1).alias("a"), F.slice(stops, 2, F.size(stops) - 1).alias("b"))
    legs = last.filter(F.size(stops) > 1).select(F.explode(legs).alias("leg")).select("leg.*").toDF("a", "b")
    gain = F.col("b.ritardoArrivo") - F.col("a.ritardoArrivo")
    legs = legs.select(F.col("a.id").alias("from_station"), F.col("b.id").alias("to_station"), gain.alias("gain"))
    return legs.dropna().groupBy("from_station", "to_station").agg(
        F.count(F.lit(1)).alias("n_legs"), F.avg("gain").alias("avg_gain")
    )


def delay_spread(entries: DataFrame, late: int = DISRUPTED_MINUTES, gap: int = DISRUPTION_GAP_MINUTES) -> DataFrame:
    """Disruptions: late board entries connected through shared stations and trains.

    Late entries of one poll and station belong together, and so do those of one
    train up to ``gap`` minutes apart. The stations at their polls are the points
    of a graph, and each train links those that it passes late, one to the next.
    Components grow step by step, so no disruption has to fit into one task.
    """
    rows = entries.filter((F.col("delay_min") >= late) & F.col("train_no").isNotNull() & F.col("station_id").isNotNull())
    rows = rows.select("response_id", "poll_ts", "station_id", "train_no", "delay_min").checkpoint(eager=True)
    places = rows.groupBy("poll_ts", "station_id").agg(F.min("response_id").alias("place"))
    seen = rows.groupBy("poll_ts", "station_id", "train_no").agg(F.max("delay_min").alias("delay_min")).join(places, ["poll_ts", "station_id"])
    order = Window.partitionBy("train_no").orderBy("poll_ts", "place")
    earlier = seen.select("place", "poll_ts", F.lag("place").over(order).alias("a"), F.lag("poll_ts").over(order).alias("before"))
    near = F.col("poll_ts") - F.col("before") <= F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap), F.lit(0))
    links = earlier.filter(near).select("a", F.col("place").alias("b"))
    found = components(links).withColumnRenamed("id", "place")
    spread = seen.join(found, "place", "left").withColumn("disruption_id", F.coalesce("component", "place"))
    return spread.groupBy("disruption_id").agg(
        F.min("poll_ts").alias("started_at"),
        F.max("poll_ts").alias("ended_at"),
        F.countDistinct("station_id").alias("n_stations"),
        F.countDistinct("train_no").alias("n_trains"),
        F.max("delay_min").alias("max_delay"),
    )
