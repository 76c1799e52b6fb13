"""Member value segments: every member is listed once; those with complete features have a segment."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linesmith.operators.clusters import FEATURES, member_features
from linesmith.plans import members
from linesmith.sources import read_member_lines


def test_segments_cover_members_and_order_by_activity(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    result = members.member_value_clusters(spark, tables)
    features = member_features(read_member_lines(spark, tables))
    assert result.count() == features.count() == result.select("member_id").distinct().count()
    assert result.where("segment is null").count() == features.count() - features.dropna(subset=list(FEATURES)).count() > 0
    segments = result.where("segment is not null").groupBy("segment").agg(F.avg("flights").alias("a")).orderBy("segment").collect()
    assert [row.segment for row in segments] == list(range(len(segments)))
    assert 2 <= len(segments) <= 4
    activity = [row.a for row in segments]
    assert activity == sorted(activity)
