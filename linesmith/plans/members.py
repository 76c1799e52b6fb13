"""Jobs over the airline member exports (``member_lines``, GBK bytes)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import decline
from linesmith.operators import members as m
from linesmith.session import checkpoint
from linesmith.sinks import delimited, write_lines, write_ordered_lines, write_routed, write_table
from linesmith.sources import read_binary_lines, read_member_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_member_lines(spark, tables_dir)


def member_segment_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of all members per gender and tier, with the segment bucket."""
    return m.segment_share(_lines(spark, tables_dir))


def run_member_segment_share_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write ``<gender><tier> n total<TAB>share`` lines, each bucket in ``bucket=<b>/``."""
    result = member_segment_share_report(spark, tables_dir)
    write_routed(result, "bucket", _share_line(), out)
    return result


def _share_line():
    """``<gender><tier> n total<TAB>share`` with the share as a float."""
    return F.concat(
        F.col("gender"), F.col("tier"), F.lit(" "), F.col("n").cast("string"), F.lit(" "),
        F.col("total").cast("string"), F.lit("\t"), F.col("share").cast("float").cast("string"),
    )


def run_member_segment_share_files(spark: SparkSession, input_path: str, out: str) -> DataFrame:
    """Read GBK exports (line 0 of each a header) below ``input_path`` and write the bucketed share report."""
    result = m.segment_share(read_binary_lines(spark, input_path))
    write_routed(result, "bucket", _share_line(), out)
    return result


def run_member_file_transcode_files(spark: SparkSession, input_path: str, out: str) -> DataFrame:
    """Read GBK exports as raw bytes and write them as sorted UTF-8 lines, headers included, replacing ``out``."""
    result = m.transcoded_lines(read_binary_lines(spark, input_path))
    write_ordered_lines(result, F.col("line"), ["position"], out, "overwrite")
    return result


def member_known_gender_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per gender and tier as a share of members of known gender."""
    return m.known_gender_share(_lines(spark, tables_dir))


def run_member_known_gender_share_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write gender, tier, n, share and total tab-separated, each bucket in ``bucket=<b>/``."""
    result = member_known_gender_share_report(spark, tables_dir)
    write_routed(result, "bucket", delimited("gender", "tier", "n", "share", "total"), out)
    return result


def member_segment_running_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count inside each segment bucket over the known-gender total."""
    return m.segment_running_share(_lines(spark, tables_dir))


def run_member_segment_running_share(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write each bucket to ``bucket=<b>/`` in (gender, tier) order."""
    result = member_segment_running_share(spark, tables_dir)
    write_routed(result, "bucket", delimited("gender", "tier", "running_n", "share"), out, order=["gender", "tier"])
    return result


def member_trend_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share per flight trend."""
    return m.trend_share(_lines(spark, tables_dir))


def run_member_trend_share_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write ``trend<TAB>人数：n占比:share`` lines (headcount, share)."""
    result = member_trend_share_report(spark, tables_dir)
    text = F.concat(
        F.col("trend"), F.lit("\t人数："), F.col("n").cast("string"), F.lit("占比:"), F.col("share").cast("string")
    )
    write_lines(result, text, out, "overwrite")
    return result


def member_trend_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted member line with its flight trend."""
    return m.member_trends(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "member_id", "prev_flights", "last_flights", "trend"
    )


def member_file_transcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line as UTF-8 text, ranked by bytes."""
    return m.transcoded_lines(_lines(spark, tables_dir))


def run_member_file_transcode(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the decoded lines as UTF-8 text in order, replacing ``out``."""
    result = member_file_transcode(spark, tables_dir)
    write_ordered_lines(result, F.col("line"), ["position"], out, "overwrite")
    return result


def member_records_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed members of the valid export lines."""
    return m.member_records(_lines(spark, tables_dir))


def run_member_records_clean(spark: SparkSession, tables_dir: str, records_out: str, quarantine_out: str) -> DataFrame:
    """Write valid members and quarantined lines with their reason."""
    lines = _lines(spark, tables_dir)
    result = m.member_records(lines)
    write_table(result, records_out)
    write_table(m.member_quarantine(lines), quarantine_out)
    return result


def member_trend_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend counts per segment with each trend's share in its segment."""
    return m.trend_by_segment(_lines(spark, tables_dir))


def member_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids on several lines: lines, versions and files."""
    return m.duplicate_members(_lines(spark, tables_dir))


def member_value_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members grouped into four value segments by k-means on activity, tier and tenure."""
    from linesmith.operators.clusters import value_clusters

    return value_clusters(_lines(spark, tables_dir))


def member_tier_flight_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tier: current members, mean flights in each year and the share whose flights grew."""
    return m.tier_flight_summary(_lines(spark, tables_dir))


def member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each member across the exports: what held, from which file, to which."""
    return m.member_versions(m.export_states(m.member_candidates(_lines(spark, tables_dir))))


def member_decline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each member is to fly less in the second year, learned from four fifths of the members."""
    outcomes = checkpoint(decline.flight_outcomes(_lines(spark, tables_dir)), "flight-outcomes")
    return decline.score_decline(decline.fit_decline(outcomes), outcomes)


def run_member_decline_scores(spark: SparkSession, tables_dir: str, model_out: str, scores_out: str) -> DataFrame:
    """Fit the model, save it to ``model_out`` (which must not exist) and write the scores; returns the held-out loss."""
    outcomes = checkpoint(decline.flight_outcomes(_lines(spark, tables_dir)), "flight-outcomes")
    model = decline.fit_decline(outcomes)
    model.save(model_out)
    write_table(decline.score_decline(model, outcomes), scores_out)
    return decline.held_out_loss(spark.read.parquet(scores_out))


def run_member_scores_of_new_exports(spark: SparkSession, tables_dir: str, model_path: str, out: str) -> DataFrame:
    """Score the members of other exports with a saved model and write the scores, replacing ``out``."""
    result = decline.score_decline(PipelineModel.load(model_path), decline.flight_outcomes(_lines(spark, tables_dir)))
    write_table(result, out)
    return result
