"""Graph reports: users merged by shared session ids, and page importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions import base_url, param_int, param_str
from ecomlens.operators.graph import connected_components, pagerank

# Width of the time buckets that split a session when pairing each page with its predecessor.
TRANSITION_BUCKET_MICROS = 3_600_000_000


def shared_session_id_components(ev: DataFrame) -> DataFrame:
    """Users linked when they have rows with the same bare session id on the same event
    day, grouped into connected components (smallest user id labels a component).

    Sizes how many users a count of bare session ids merges together.
    """
    memberships = (ev.select("user_pseudo_id", param_int("ga_session_id").alias("sid"), "event_date")
                     .filter(F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull())
                     .select("user_pseudo_id", F.struct("sid", "event_date").alias("grp")))
    comps = connected_components(memberships, "user_pseudo_id", "grp")
    sizes = comps.groupBy("component").agg(F.count("*").alias("component_size"))
    return (comps.join(sizes, "component")
                 .select("user_pseudo_id", F.col("component").alias("component_id"), "component_size"))


def page_transitions(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (base URLs of page views in sessions) and weighted edges between
    consecutive distinct pages of a session, ordered by time then URL."""
    rows = (ev.filter(F.col("event_name") == "page_view")
              .select("user_pseudo_id", param_int("ga_session_id").alias("sid"), "event_timestamp",
                      base_url(param_str("page_location")).alias("base"))
              .filter(F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull() & F.col("base").isNotNull()))
    session = ["user_pseudo_id", "sid"]
    # A session is split into hourly buckets: the predecessor of a page row is found
    # inside its bucket, and for a bucket's first row it is the previous bucket's last row,
    # so no window partition holds more than one hour of one session.
    rows = rows.withColumn("_bucket", F.floor(F.col("event_timestamp") / F.lit(TRANSITION_BUCKET_MICROS)))
    within = Window.partitionBy(*session, "_bucket").orderBy("event_timestamp", "base")
    rows = rows.withColumn("_prev_in", F.lag("base").over(within))
    buckets = (rows.groupBy(*session, "_bucket")
                   .agg(F.max(F.struct("event_timestamp", "base")).alias("_last")))
    earlier = Window.partitionBy(*session).orderBy("_bucket")
    buckets = buckets.select(*session, "_bucket", F.lag(F.col("_last.base")).over(earlier).alias("_prev_bucket_last"))
    moves = (rows.join(buckets, [*session, "_bucket"])
                 .withColumn("src", F.coalesce("_prev_in", "_prev_bucket_last"))
                 .filter(F.col("src").isNotNull() & (F.col("src") != F.col("base"))))
    edges = moves.groupBy("src", F.col("base").alias("dst")).agg(F.count("*").alias("weight"))
    nodes = rows.select(F.col("base").alias("node")).distinct()
    return nodes, edges


def page_transition_rank(ev: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of base page URLs over within-session page-to-page moves."""
    nodes, edges = page_transitions(ev)
    ranks = pagerank(nodes, edges, damping)
    return ranks.select(F.col("node").alias("base_url"), F.col("rank").alias("page_rank"), "out_weight")
