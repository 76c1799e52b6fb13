"""Member versions across exports, the word index, the ticket backlog and the decline model, on small made-up tables."""

from __future__ import annotations

import datetime
import os
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from linesmith.operators import decline, words
from linesmith.operators.members import member_versions
from linesmith.operators.repairs import open_tickets_per_day
from linesmith.plans import members
from linesmith.streaming import merge_member_history
from conftest import lines_df


def member_line(member, gender, tier, prev, last, age="30"):
    """An export line with 50 fields, made up for the tests."""
    fields = [member, "2019/1/1", "", gender, tier, "", "", "", age, *["1"] * 39, str(prev), str(last)]
    assert len(fields) == 50
    return ",".join(fields)


EXPORTS = {
    "m1.csv": [member_line("7", "男", "4", 1, 2), member_line("7", "男", "5", 1, 2), member_line("8", "女", "4", "NA", 2)],
    "m2.csv": [member_line("8", "女", "4", "x", 2)],
    "m3.csv": [member_line("7", "男", "6", 1, 2), "short,line"],
    "m4.csv": [member_line("7", "男", "5", 1, 2)],
}
VERSIONS = {
    ("7", 1, "男", "5", 1, 2, "m1.csv", "m3.csv"),
    ("7", 2, "男", "6", 1, 2, "m3.csv", "m4.csv"),
    ("7", 3, "男", "5", 1, 2, "m4.csv", None),
    ("8", 1, "女", "4", None, 2, "m1.csv", None),
}


def write_export(folder, name):
    with open(os.path.join(folder, name), "wb") as out:
        out.write("\n".join(["MEMBER_ID", *EXPORTS[name], ""]).encode("gbk"))


@pytest.mark.parametrize("order", [["m1.csv", "m2.csv", "m3.csv", "m4.csv"], ["m4.csv", "m1.csv", "m3.csv", "m2.csv"]])
def test_exports_merged_in_any_order_give_the_same_history(spark, tmp_path, order):
    folder = tmp_path / "in"
    folder.mkdir()
    for name in order:
        write_export(folder, name)
        got = merge_member_history(spark, str(folder), str(tmp_path / "ckpt"), str(tmp_path / "table"), compact_every=2)
    assert {tuple(r) for r in got.collect()} == VERSIONS
    again = merge_member_history(spark, str(folder), str(tmp_path / "other-ckpt"), str(tmp_path / "table"), files_per_batch=4)
    assert {tuple(r) for r in again.collect()} == VERSIONS


def test_equal_states_are_one_version(spark):
    states = spark.createDataFrame(
        [("1", None, "4", 1, None, f, 3) for f in ("a", "b", "c")],
        "member_id string, gender string, tier string, prev_flights int, last_flights int, file_name string, line_no bigint",
    )
    assert [tuple(r) for r in member_versions(states).collect()] == [("1", 1, None, "4", 1, None, "a", None)]


def test_a_word_is_found_without_reading_the_other_words(spark, tmp_path):
    lines = lines_df(spark, ["a b,a", "", "b  c", "a"], "f").union(lines_df(spark, ["a"] + [f"w{i}" for i in range(500)], "g"))
    index = words.search_index(lines)
    rows = {(r.word, r.file_name): (r.n, r.line_nos) for r in index.collect()}
    assert rows["a", "f"] == (3, [0, 3]) and rows["b", "f"] == (2, [0, 2]) and rows["a", "g"] == (1, [0])
    path = str(tmp_path / "index")
    words.write_search_index(index, path, buckets=16)
    found = words.find_word(spark, path, "a", buckets=16)
    assert {(r.file_name, r.n) for r in found.collect()} == {("f", 3), ("g", 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,a)" in plan
    assert words.find_word(spark, path, "absent", buckets=16).count() == 0


def test_backlog_has_every_day_and_counts_replays_once(spark):
    def ticket(number, created, closed):
        """A ticket line of 25 fields, made up for the test."""
        return ",".join([number if i == 1 else created if i == 19 else closed if i == 20 else "x" for i in range(25)])

    rows = [
        "header", ticket("1", "2024/1/30", "2024/2/2 10:00"), ticket("1", "2024/1/30", "2024/2/2 10:00"), ticket("2", "2024/2/2", ""),
        ticket("3", "2024/2/1", "NULL"), ticket("4", "2024/2/30", ""), ticket("5", "2024/2/2", "2024/2/1"), ticket("6", "2024/2/2", "soon"), "x,y",
    ]
    got = [(r.day.isoformat(), r.opened, r.closed, r.still_open) for r in open_tickets_per_day(lines_df(spark, rows)).orderBy("day").collect()]
    assert got == [("2024-01-30", 1, 0, 1), ("2024-01-31", 0, 0, 1), ("2024-02-01", 1, 0, 2), ("2024-02-02", 1, 1, 2)]
    assert open_tickets_per_day(lines_df(spark, ["header"])).count() == 0


def test_a_reloaded_model_gives_equal_scores(spark, medium, tmp_path):
    loss = members.run_member_decline_scores(spark, medium, str(tmp_path / "model"), str(tmp_path / "scores")).first()
    assert loss.members > 50 and loss.loss <= 1.05 * loss.base
    members.run_member_scores_of_new_exports(spark, medium, str(tmp_path / "model"), str(tmp_path / "again"))
    first, again = ({r.member_id: r.p_decline for r in spark.read.parquet(str(tmp_path / p)).collect()} for p in ("scores", "again"))
    assert first == pytest.approx(again) and all(0 <= p <= 1 for p in first.values())


def test_the_model_learns_what_tells_declines_apart(spark):
    rng = random.Random(1)
    rows = [(str(i), "男", rng.choice("45"), 10) for i in range(2000)]
    lines = [member_line(i, gender, tier, prev, 5 if (tier == "4") == (rng.random() < 0.9) else 20) for i, gender, tier, prev in rows]
    raw = spark.createDataFrame([("f", n + 1, line.encode("gbk")) for n, line in enumerate(lines)], "file_name string, line_no bigint, raw binary")
    outcomes = decline.flight_outcomes(raw)
    scores = decline.score_decline(decline.fit_decline(outcomes), outcomes)
    loss = decline.held_out_loss(scores).first()
    assert loss.members == 400 and loss.loss < 0.6 * loss.base


def test_members_are_scored_in_a_session_that_counted_rows(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("n")).collect()
    assert counted.get == {"n": 3}
    lines = [member_line(str(i), "男", "4", 10, 5 + 10 * (i % 2)) for i in range(20)]
    raw = spark.createDataFrame([("f", n + 1, line.encode("gbk")) for n, line in enumerate(lines)], "file_name string, line_no bigint, raw binary")
    outcomes = decline.flight_outcomes(raw)
    assert len(decline.score_decline(decline.fit_decline(outcomes), outcomes).collect()) == 20
