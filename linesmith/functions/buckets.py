"""Bucket numbers that route rows to one of five outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone prefixes and the bucket each one is written to; any other phone goes to bucket 4.
PHONE_PREFIX_BUCKETS = {"133": 0, "144": 1, "166": 2, "188": 3}
OTHER_PHONE_BUCKET = 4

# (gender, tier) segments and their buckets; any other segment goes to bucket 4.
MALE = "男"
FEMALE = "女"
SEGMENT_BUCKETS = {(MALE, "6"): 0, (FEMALE, "6"): 1, (MALE, "5"): 2, (FEMALE, "5"): 3}
OTHER_SEGMENT_BUCKET = 4


def phone_bucket(phone: Column) -> Column:
    """Bucket of a phone by its first three characters (4 also for short phones)."""
    prefix = F.substring(phone, 1, 3)
    expr = None
    for p, b in PHONE_PREFIX_BUCKETS.items():
        expr = (F.when(prefix == p, F.lit(b)) if expr is None else expr.when(prefix == p, F.lit(b)))
    return expr.otherwise(F.lit(OTHER_PHONE_BUCKET)).cast("int")


def segment_bucket(gender: Column, tier: Column) -> Column:
    """Bucket of a member segment; values compare exactly as written."""
    expr = None
    for (g, t), b in SEGMENT_BUCKETS.items():
        cond = (gender == g) & (tier == t)
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    return expr.otherwise(F.lit(OTHER_SEGMENT_BUCKET)).cast("int")
