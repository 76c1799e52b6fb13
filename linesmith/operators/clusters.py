"""Member value segments by iterative clustering (k-means) on flight activity, tier and tenure.

Features come from the current member table (one row per member): flights in
the two years, their change, the tier, and tenure in years from the join date
to the snapshot date.  They are standardised and clustered with Spark ML's
distributed k-means; segments are then numbered by mean flights, so segment 0
is the least active whatever the random start.  A member without all features
cannot be placed and has no segment.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions import calendar_date, int32
from linesmith.operators.members import member_fields
from linesmith.session import checkpoint

FEATURES = ("flights", "flight_change", "tier_level", "tenure_years")


def member_features(member_lines: DataFrame) -> DataFrame:
    """One row per member (latest line) with numeric features, NULL where its line does not give one."""
    members = member_fields(member_lines).filter(F.col("n") == 50)
    version = F.struct("file_name", "line_no")
    latest = members.groupBy("member_id").agg(
        F.max_by(F.struct("tier", "join_date", "snapshot_date", "prev_text", "last_text"), version).alias("r")
    )
    prev = int32(F.col("r.prev_text"))
    last = int32(F.col("r.last_text"))
    join = F.coalesce(calendar_date(F.col("r.join_date")), F.try_to_date(F.col("r.join_date"), "yyyy-MM-dd"))
    snap = F.coalesce(calendar_date(F.col("r.snapshot_date")), F.try_to_date(F.col("r.snapshot_date"), "yyyy-MM-dd"))
    return latest.select(
        "member_id",
        F.col("r.tier").alias("tier"),
        (prev + last).cast("double").alias("flights"),
        (last - prev).cast("double").alias("flight_change"),
        F.trim(F.col("r.tier")).try_cast("int").cast("double").alias("tier_level"),
        (F.datediff(snap, join) / 365.25).alias("tenure_years"),
    )


def value_clusters(member_lines: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """``(member_id, segment, flights, flight_change, tier, tenure_years)`` of every member.

    ``segment`` is 0..k-1 by activity, NULL for a member that misses a feature.
    """
    # Scaling, k-means initialisation and every iteration scan the features;
    # staging them once keeps the GBK decoding and the latest-line aggregate
    # out of those passes.
    features = checkpoint(member_features(member_lines), "member-features")
    complete = features.dropna(subset=list(FEATURES))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features").transform(complete)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).select("member_id", "cluster", "flights", "flight_change", "tier", "tenure_years")
    order = clustered.groupBy("cluster").agg(F.avg("flights").alias("_activity"))
    ranks = order.select(
        "cluster", (F.row_number().over(Window.orderBy("_activity", "cluster")) - 1).cast("int").alias("segment")
    )
    columns = ["member_id", "segment", "flights", "flight_change", "tier", "tenure_years"]
    placed = clustered.join(F.broadcast(ranks), "cluster").select(*columns)
    missing = features.where(F.greatest(*(F.col(c).isNull() for c in FEATURES)))
    return placed.unionByName(missing.withColumn("segment", F.lit(None).cast("int")).select(*columns))
