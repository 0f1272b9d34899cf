"""Train lookups: resolve origins, find train details with the one-retry fallback,
attach details to board entries and refresh stored delays.

Every lookup is answered by landed responses joined on their request keys, so a
whole poll's worth of lookups is one set of equi-joins instead of one HTTP call
per train. Per request key only the first landed response (smallest id) counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.config import BOARD_ENDPOINTS
from railpulse.sources.payloads import board_array, detail_body, origin_body, outcome

LOOKUP_ENDPOINTS = ("origin", "detail")
LOOKUP_KEYS = ("response_id", "poll_ts", "endpoint", "status", "train_no", "origin_id")


def parsed_lookups(responses: DataFrame) -> DataFrame:
    """Origin and detail responses with their parsed answers, ``looked_up`` and ``d``, in place of the body."""
    ok, body = F.col("status") == 200, F.col("body")
    return responses.filter(F.col("endpoint").isin(*LOOKUP_ENDPOINTS)).select(
        *LOOKUP_KEYS,
        F.when((F.col("endpoint") == "origin") & ok, origin_body(body)).alias("looked_up"),
        F.when((F.col("endpoint") == "detail") & ok, detail_body(body)).alias("d"),
    )


def lookup_rows(responses: DataFrame) -> DataFrame:
    """Everything that lookups read, as narrow rows from one pass over the bodies.

    These are the origin and detail responses (see ``parsed_lookups``) and the
    board entries of their polls, a row each with ``pos`` and the entry's
    ``train_no`` and ``origin_id``. Other polls' boards are not parsed; which
    polls those are is read from the keys alone.
    """
    looked_up = responses.filter(F.col("endpoint").isin(*LOOKUP_ENDPOINTS)).select("poll_ts").distinct()
    ok, endpoint, body = F.col("status") == 200, F.col("endpoint"), F.col("body")
    entry = F.when(endpoint.isin(*BOARD_ENDPOINTS) & ok, board_array(body))
    rows = responses.join(looked_up, "poll_ts", "left_semi").select(
        *LOOKUP_KEYS,
        "station_id",
        F.when((endpoint == "origin") & ok, origin_body(body)).alias("looked_up"),
        F.when((endpoint == "detail") & ok, detail_body(body)).alias("d"),
        F.posexplode_outer(F.transform(entry, lambda e: F.struct(e["numeroTreno"].alias("train"), e["codOrigine"].alias("origin")))).alias("pos", "e"),
    )
    is_entry = F.col("pos").isNotNull()
    return rows.filter(is_entry | endpoint.isin(*LOOKUP_ENDPOINTS)).select(
        "response_id",
        "poll_ts",
        "station_id",
        "endpoint",
        "status",
        F.when(is_entry, F.col("e.train")).otherwise(F.col("train_no")).alias("train_no"),
        F.when(is_entry, F.col("e.origin")).otherwise(F.col("origin_id")).alias("origin_id"),
        (F.col("pos") + 1).cast("int").alias("pos"),
        "looked_up",
        "d",
    )


def origin_lookup(lookups: DataFrame) -> DataFrame:
    """One answer per (poll, train number) from parsed origin lookups: outcome and origin id."""
    origins = lookups.filter(F.col("endpoint") == "origin")
    first = origins.groupBy("poll_ts", "train_no").agg(
        F.min(F.struct("response_id", "status", "looked_up")).alias("r")
    )
    return first.select(
        "poll_ts", "train_no", outcome(F.col("r.status")).alias("outcome"), F.col("r.looked_up").alias("origin_id")
    )


def first_details(lookups: DataFrame) -> DataFrame:
    """The first detail response per (poll, train, origin), with the parsed body where it is usable."""
    first = lookups.filter(F.col("endpoint") == "detail").groupBy("poll_ts", "train_no", "origin_id").agg(
        F.min(F.struct("response_id", "status", "d")).alias("r")
    )
    return first.select(
        "poll_ts", "train_no", "origin_id", outcome(F.col("r.status")).alias("outcome"), F.col("r.d").alias("d")
    )


def looked_up_entries(rows: DataFrame) -> DataFrame:
    """Board entries with a train number among ``lookup_rows``."""
    entries = rows.filter(F.col("pos").isNotNull() & F.col("train_no").isNotNull())
    return entries.select("response_id", "pos", "poll_ts", "station_id", "endpoint", "train_no", "origin_id")


def train_detail_lookup(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Details of each train in ``entries`` (see ``looked_up_entries``), following the lookup chain.

    With no given origin, the origin lookup answers first and a non-ok answer is
    final; otherwise the detail for the looked-up origin is final. With a given
    origin, its detail is final unless it is not found (204 or never landed):
    then the origin lookup runs (non-ok is final) and the detail for the
    looked-up origin is final. ``resolved_origin`` is the origin of the final
    detail request, null when the chain ended at the origin lookup.
    """
    requests = entries.select("poll_ts", "train_no", F.col("origin_id").alias("given_origin")).distinct()
    details = first_details(lookups)
    origins = origin_lookup(lookups)

    d1 = details.select(
        "poll_ts",
        "train_no",
        F.col("origin_id").alias("given_origin"),
        F.col("outcome").alias("d1_outcome"),
        F.col("d").alias("d1"),
    )
    o = origins.select(
        "poll_ts", "train_no", F.col("outcome").alias("o_outcome"), F.col("origin_id").alias("o_origin")
    )
    d2 = details.select(
        "poll_ts",
        "train_no",
        F.col("origin_id").alias("o_origin"),
        F.col("outcome").alias("d2_outcome"),
        F.col("d").alias("d2"),
    )
    chain = (
        requests.join(d1, ["poll_ts", "train_no", "given_origin"], "left")
        .join(o, ["poll_ts", "train_no"], "left")
        .join(d2, ["poll_ts", "train_no", "o_origin"], "left")
    )
    d1_out = F.coalesce(F.col("d1_outcome"), F.lit("not_found"))
    o_out = F.coalesce(F.col("o_outcome"), F.lit("not_found"))
    d2_out = F.coalesce(F.col("d2_outcome"), F.lit("not_found"))
    direct = F.col("given_origin").isNotNull() & (d1_out != "not_found")
    origin_final = ~direct & (o_out != "ok")

    final_outcome = F.when(direct, d1_out).when(origin_final, o_out).otherwise(d2_out)
    final_detail = F.when(direct, F.col("d1")).when(~origin_final, F.col("d2"))
    resolved = F.when(direct, F.col("given_origin")).when(~origin_final, F.col("o_origin"))
    resolved_chain = chain.select(
        "poll_ts",
        "train_no",
        "given_origin",
        final_outcome.alias("outcome"),
        resolved.alias("resolved_origin"),
        F.when(final_outcome == "ok", final_detail).alias("d"),
    )
    d = F.col("d")
    return resolved_chain.select(
        "poll_ts",
        "train_no",
        "given_origin",
        "outcome",
        "resolved_origin",
        d.getField("categoria").alias("category"),
        d.getField("destinazione").alias("destination"),
        d.getField("idDestinazione").alias("destination_id"),
        d.getField("ritardo").alias("delay_min"),
        d.getField("compOrarioPartenza").alias("departure"),
        d.getField("compOrarioPartenzaZeroEffettivo").alias("actual_departure"),
    )


def enriched_board_trains(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each of ``entries`` (see ``looked_up_entries``) with its train's details attached.

    Entries whose lookup did not end ok are skipped; repeated entries repeat.
    The lookup key includes the entry's origin, which may be null, so the join
    compares it null-safely.
    """
    ok = lookups.filter(F.col("outcome") == "ok").select(
        F.col("poll_ts").alias("l_poll_ts"),
        F.col("train_no").alias("l_train_no"),
        "given_origin",
        "resolved_origin",
        "category",
        "destination",
        "destination_id",
        F.col("delay_min").alias("l_delay_min"),
        "departure",
        "actual_departure",
    )
    cond = (
        (entries["poll_ts"] == ok["l_poll_ts"])
        & (entries["train_no"] == ok["l_train_no"])
        & entries["origin_id"].eqNullSafe(ok["given_origin"])
    )
    return entries.join(ok, cond, "inner").select(
        "response_id",
        "pos",
        "poll_ts",
        "station_id",
        "endpoint",
        "train_no",
        "resolved_origin",
        "category",
        "destination",
        "destination_id",
        F.col("l_delay_min").alias("delay_min"),
        "departure",
        "actual_departure",
    )


def delay_refresh(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Refresh each known train's delay with its latest successful detail lookup.

    Known trains are the (train, origin) pairs of the snapshot history. The old
    delay is the one stored at the pair's latest observation (the largest value
    when that time has several rows). Fresh values come from usable 200 detail
    responses keyed by train number and the origin the body reports; the latest
    poll wins, then the largest response id. Only the delay changes.
    """
    known = (
        snapshots.filter(F.col("origin_id").isNotNull())
        .groupBy("train_no", "origin_id")
        .agg(F.max(F.struct("observed_at", "delay_min")).alias("last"))
        .select("train_no", "origin_id", F.col("last.delay_min").alias("old_delay"))
    )
    details = responses.filter((F.col("endpoint") == "detail") & (F.col("status") == 200)).select(
        "train_no", "poll_ts", "response_id", detail_body(F.col("body")).alias("d")
    )
    fresh = (
        details.filter(F.col("d").isNotNull())
        .select(
            "train_no",
            F.col("d.idOrigine").alias("origin_id"),
            F.struct("poll_ts", "response_id", F.col("d.ritardo").alias("delay")).alias("v"),
        )
        .groupBy("train_no", "origin_id")
        .agg(F.max("v").alias("v"))
        .select("train_no", "origin_id", F.col("v.delay").alias("fresh_delay"), F.lit(True).alias("hit"))
    )
    joined = known.join(fresh, ["train_no", "origin_id"], "left")
    refreshed = F.coalesce(F.col("hit"), F.lit(False))
    return joined.select(
        "train_no",
        "origin_id",
        F.when(refreshed, F.col("fresh_delay")).otherwise(F.col("old_delay")).cast("int").alias("delay_min"),
        refreshed.alias("refreshed"),
    )
