"""Score-line jobs: golden rows built here, and agreement with the expected-result SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.keys import team_of
from cohortkit.operators import parsing
from cohortkit.operators.parsing import valid_score_lines, with_score_fields
from cohortkit.plans import scores as S
from tests.conftest import assert_matches_sql

T0 = dt.datetime(2026, 9, 1, 8, 0, 0)


def score_frame(spark, lines, file="scores/2026-09-01/part-0.txt", arrived=T0):
    rows = [(file, i, line, arrived) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string, arrived timestamp")


def test_reasons_follow_check_order(spark):
    lines = ["1 80", "", "   ", "12", "12\t80", " 1 80", "1  80", "s12 80", "99999999999999999999 1",
             "12 NaN", "12 Infinity", "12 1e999", "12 80e0", "007 80 late", "+7 1.25", "１２ 80"]
    got = {r.line: (r.reason, r.id, r.score) for r in with_score_fields(score_frame(spark, lines)).collect()}
    assert got["1 80"] == (None, 1, 80.0)
    assert got[""][0] == "empty" and got["   "][0] == "empty"
    assert got["12"][0] == "fields" and got["12\t80"][0] == "fields"
    assert got[" 1 80"][0] == "id" and got["s12 80"][0] == "id" and got["１２ 80"][0] == "id"
    assert got["1  80"][0] == "score"
    assert got["99999999999999999999 1"][0] == "id_range"
    assert got["12 NaN"][0] == "score" and got["12 Infinity"][0] == "score"
    assert got["12 1e999"][0] == "score_range"
    assert got["12 80e0"] == (None, 12, 80.0)
    assert got["007 80 late"] == (None, 7, 80.0)
    assert got["+7 1.25"] == (None, 7, 1.25)


def test_team_boundaries(spark):
    ids = [-9, -8, -4, -3, 0, 1, 5, 6, 10, 11, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").select("id", team_of("id").alias("t"))
    got = dict(df.collect())
    assert [got[i] for i in [-9, -8, -4, -3, 0, 1, 5, 6, 10, 11]] == [-2, -1, -1, 0, 0, 0, 0, 1, 1, 2]
    assert got[-(2**63)] == -1844674407370955161
    assert got[2**63 - 1] == 1844674407370955161


def test_team_means_golden(spark):
    lines = ["1 80", "2 90", "3 70", "4 60", "5 100", "6 55", "7 60 ignored", "16 88.5", "16 90.5"]
    valid = valid_score_lines(score_frame(spark, lines))
    got = dict(S.team_means(valid).collect())
    assert got == {0: 80.0, 1: 57.5, 3: 89.5}


def test_copies_count_once(spark):
    first = score_frame(spark, ["1 10", "2 20"], arrived=T0)
    again = score_frame(spark, ["1 10", "2 20"], arrived=T0 + dt.timedelta(days=2))
    valid = valid_score_lines(first.union(again).union(first))
    rows = valid.collect()
    assert len(rows) == 2
    assert all(r.first_arrived == T0 for r in rows)
    assert {r.batch_day for r in rows} == {dt.date(2026, 9, 1)}


def test_tasks_merge_the_copies_of_few_lines(spark, monkeypatch):
    monkeypatch.setattr(parsing, "LINES_PER_TASK", 10)
    valid = valid_score_lines(score_frame(spark, ["1 80"] * 1000))
    assert valid.rdd.getNumPartitions() == 100
    assert valid.count() == 1000


def test_strict_parse_fails_on_bad_line(spark):
    ok = S.parse_scores(score_frame(spark, ["1 80", "2 70"]), on_error="fail").collect()
    assert sorted(r.id for r in ok) == [1, 2]
    with pytest.raises(Exception, match="malformed score line"):
        S.parse_scores(score_frame(spark, ["1 80", "x 70"]), on_error="fail").collect()
    assert S.parse_scores(score_frame(spark, ["1 80", "x 70"]), on_error="drop").count() == 1


def test_team_mean_report_publishes_text(spark, sf_small, out_dir):
    result = S.team_mean_report(spark, sf_small, out_dir)
    text = spark.read.text(f"{out_dir}/means")
    parsed = text.select(F.regexp_extract("value", r"^\((-?[0-9]+),(.*)\)$", 1).cast("bigint").alias("team"),
                         F.regexp_extract("value", r"^\((-?[0-9]+),(.*)\)$", 2).cast("double").alias("m"))
    assert sorted(parsed.collect()) == sorted((r.team, r.mean_score) for r in result.collect())
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantine.count() == S.score_line_quarantine(spark, sf_small).count() > 0
    with pytest.raises(Exception):
        S.team_mean_report(spark, sf_small, out_dir)


def test_score_table_load_is_idempotent(spark, sf_small, out_dir):
    first = S.score_table_load(spark, sf_small, out_dir).count()
    second = S.score_table_load(spark, sf_small, out_dir).count()
    assert first == second > 0


def test_sorted_ids_never_decrease(spark, sf_small, out_dir):
    ids = [r.id for r in S.sort_scores_by_id(spark, sf_small, out_dir).collect()]
    assert ids == sorted(ids)


def test_approx_quantiles_within_rank_error(spark, sf_small, data_root):
    from tests.conftest import duck
    from cohortkit.plans.common import SCORE_LINES_CTES_SQL

    scores = sorted(r[0] for r in duck(sf_small).execute(
        f"WITH {SCORE_LINES_CTES_SQL} SELECT score FROM valid_score_lines").fetchall())
    n = len(scores)
    got = S.approx_score_quantiles(spark, sf_small).orderBy("q").collect()
    assert [r.q for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    import math
    for r in got:
        target = math.ceil(r.q * n)
        lo = scores.index(r.value) + 1
        hi = len(scores) - scores[::-1].index(r.value)
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_approx_median_and_distinct(spark, sf_small):
    from tests.conftest import duck
    from cohortkit.plans.common import SCORE_LINES_CTES_SQL
    import math

    con = duck(sf_small)
    by_team = {}
    for team, score in con.execute(f"WITH {SCORE_LINES_CTES_SQL} SELECT team, score FROM valid_score_lines").fetchall():
        by_team.setdefault(team, []).append(score)
    for r in S.approx_team_median(spark, sf_small).collect():
        s = sorted(by_team[r.team])
        assert r.n == len(s)
        lo = s.index(r.approx_median) + 1
        hi = len(s) - s[::-1].index(r.approx_median)
        target, slack = math.ceil(r.n / 2), math.ceil(0.01 * r.n)
        assert lo - slack <= target <= hi + slack
    truth = dict(con.execute(
        f"WITH {SCORE_LINES_CTES_SQL} SELECT batch_day, count(DISTINCT id) FROM valid_score_lines GROUP BY 1").fetchall())
    for r in S.approx_distinct_ids_per_day(spark, sf_small).collect():
        assert abs(r.approx_ids - truth[r.batch_day]) <= math.ceil(0.05 * truth[r.batch_day])


@pytest.mark.parametrize("name", [
    "team_mean_report", "score_line_quarantine", "score_table_load", "sort_scores_by_id",
    "team_score_stats", "score_bands", "top_active_ids", "team_day_mean", "team_rank",
    "student_summary", "file_load_stats", "late_batches", "approx_heavy_ids",
])
def test_matches_expected_sql(spark, sf_small, name):
    assert_matches_sql(getattr(S, name)(spark, sf_small), getattr(S, name.upper() + "_SQL"), sf_small)


@pytest.mark.parametrize("name", [n for n in dir(S) if n.endswith("_SQL") and "_CTES_" not in n])
def test_odd_tables_match_expected_sql(spark, odd_dir, name):
    job = getattr(S, name[: -len("_SQL")].lower())
    assert_matches_sql(job(spark, odd_dir), getattr(S, name), odd_dir)
