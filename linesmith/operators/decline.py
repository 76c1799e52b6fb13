"""How likely members are to fly less in the second year than in the first.

A logistic regression learns from members whose second year is known and scores
any member from what an export says at the end of the first year.  Fitting,
saving, loading and scoring run as Spark ML pipelines, so a model fitted once
scores later exports.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions import int32
from linesmith.operators.members import RECORD_FIELDS, member_fields
from linesmith.session import ensure_checkpoint_dir

_LABELS = ("gender", "tier")
_NUMBERS = ("flights", "age", "no_age")


def flight_outcomes(member_lines: DataFrame) -> DataFrame:
    """One row per member: features of the first year, ``declined`` and ``held_out``.

    It comes from the member's latest line that has 50 fields and both flight
    counts.  ``held_out`` marks ids that end in 8 or 9; a model must not see them.
    """
    members = member_fields(member_lines).where(F.col("n") == RECORD_FIELDS)
    typed = members.withColumns({"prev": int32("prev_text"), "last": int32("last_text"), "age": int32("age_text")})
    row = F.struct("gender", "tier", "age", "prev", "last")
    latest = typed.where("prev is not null and last is not null").groupBy("member_id").agg(
        F.max_by(row, F.struct("file_name", "line_no")).alias("r")
    )
    labels = [F.concat(F.lit("="), f"r.{c}").alias(c) for c in _LABELS]  # an empty label cannot be encoded
    return latest.select(
        "member_id", *labels,
        (F.signum("r.prev") * F.log1p(F.abs(F.col("r.prev").cast("double")))).alias("flights"),
        F.coalesce(F.col("r.age").cast("double"), F.lit(0.0)).alias("age"),
        F.col("r.age").isNull().cast("double").alias("no_age"),
        (F.col("r.last") < F.col("r.prev")).alias("declined"),
        F.col("member_id").rlike("[89]\\z").alias("held_out"),
    )


def fit_decline(outcomes: DataFrame) -> PipelineModel:
    """A model of ``declined`` from the rows of ``flight_outcomes`` that are not held out; there must be some.

    It is stored below the checkpoint folder and read back. A model fresh from fitting holds its training
    summary and with it the session, which cannot be sent to tasks once the session has observed a DataFrame.
    """
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_code", handleInvalid="keep") for c in _LABELS]
    stages.append(OneHotEncoder(inputCols=[f"{c}_code" for c in _LABELS], outputCols=[f"{c}_flags" for c in _LABELS]))
    stages.append(VectorAssembler(inputCols=[*(f"{c}_flags" for c in _LABELS), *_NUMBERS], outputCol="features"))
    stages.append(LogisticRegression(labelCol="label", regParam=0.001, family="binomial", maxIter=50))
    seen = outcomes.where("not held_out").withColumn("label", F.col("declined").cast("double"))
    folder = os.path.join(ensure_checkpoint_dir(outcomes.sparkSession), f"linesmith-decline-{uuid.uuid4().hex}")
    Pipeline(stages=stages).fit(seen).save(folder)
    return PipelineModel.load(folder)


def score_decline(model: PipelineModel, outcomes: DataFrame) -> DataFrame:
    """``member_id``, ``declined``, ``held_out`` and ``p_decline``, the chance of fewer flights."""
    scored = model.transform(outcomes)
    return scored.select("member_id", "declined", "held_out", F.get(vector_to_array("probability"), 1).alias("p_decline"))


def held_out_loss(scores: DataFrame) -> DataFrame:
    """Mean log loss of the held-out members, and ``base``, that of giving each the others' share of declines."""
    share = scores.where("not held_out").agg(F.avg(F.col("declined").cast("double")).alias("share"))
    least = F.lit(1e-15)

    def loss(p: str) -> Column:
        right = F.when(F.col("declined"), F.col(p)).otherwise(1 - F.col(p))
        return F.avg(-F.log(F.greatest(right, least)))

    held_out = scores.where("held_out").crossJoin(F.broadcast(share))
    return held_out.agg(F.count(F.lit(1)).alias("members"), loss("p_decline").alias("loss"), loss("share").alias("base"))
