"""Roster scoring: ranges, reproducible keyed draws, the chained team means, and SQL checks."""

from __future__ import annotations

import pytest

from cohortkit.operators.parsing import valid_roster_lines
from cohortkit.operators.scoring import random_score
from cohortkit.plans import roster as R
from tests.conftest import assert_matches_sql, duck


def roster(spark, texts):
    return spark.createDataFrame([("r", i, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string")


def test_valid_roster_lines(spark):
    got = [r.id for r in valid_roster_lines(roster(spark, ["7", "007", "+7 ", " 7", "n/a", "12,13", "", "-3",
                                                           "99999999999999999999"])).orderBy("line_no").collect()]
    assert got == [7, 7, 7, -3]


def test_independent_scores_cover_the_range(spark):
    df = random_score(spark.range(100_000).withColumnRenamed("id", "sid"))
    scores = {r.score for r in df.select("score").distinct().collect()}
    assert scores == set(range(101))


def test_keyed_scores_agree_for_equal_ids(spark):
    df = random_score(roster(spark, ["7", "007", "+7", "8"]).transform(valid_roster_lines), key="id", seed=5)
    by_id = {}
    for r in df.collect():
        by_id.setdefault(r.id, set()).add(r.score)
    assert all(len(s) == 1 for s in by_id.values())
    again = random_score(roster(spark, ["8", "7"]).transform(valid_roster_lines).repartition(3), key="id", seed=5)
    assert {r.id: r.score for r in again.collect()} == {i: next(iter(s)) for i, s in by_id.items()}


def test_score_roster_publishes_what_it_returns(spark, sf_small, out_dir):
    scored = R.score_roster(spark, sf_small, out_dir)
    rows = sorted((r.id, r.score) for r in scored.collect())
    assert all(0 <= s <= 100 for _, s in rows)
    text = sorted(tuple(int(x) for x in r.value.split(" ")) for r in spark.read.text(f"{out_dir}/scores").collect())
    assert text == rows
    want = sorted(r[0] for r in duck(sf_small).execute(
        "SELECT TRY_CAST(rtrim(line, ' ') AS BIGINT) FROM roster_lines "
        "WHERE regexp_full_match(rtrim(line, ' '), '[+-]?[0-9]+') AND TRY_CAST(rtrim(line, ' ') AS BIGINT) IS NOT NULL"
    ).fetchall())
    assert [i for i, _ in rows] == want


def test_roster_team_means_chain(spark, sf_small, tmp_path):
    first = sorted(map(tuple, R.roster_team_means(spark, sf_small, str(tmp_path / "a")).collect()))
    second = sorted(map(tuple, R.roster_team_means(spark, sf_small, str(tmp_path / "b")).collect()))
    assert first == second
    assert all(0 <= m <= 100 for _, _, m in first)
    want = dict(duck(sf_small).execute(
        "WITH v AS (SELECT TRY_CAST(rtrim(line, ' ') AS BIGINT) AS id FROM roster_lines "
        "WHERE regexp_full_match(rtrim(line, ' '), '[+-]?[0-9]+') AND TRY_CAST(rtrim(line, ' ') AS BIGINT) IS NOT NULL) "
        "SELECT CAST((CAST(id AS HUGEINT) - 1) // 5 AS BIGINT), count(*) FROM v GROUP BY 1").fetchall())
    assert {t: n for t, n, _ in first} == want


@pytest.mark.parametrize("name", ["roster_unscored", "roster_duplicate_ids"])
def test_matches_expected_sql(spark, sf_small, name):
    assert_matches_sql(getattr(R, name)(spark, sf_small), getattr(R, name.upper() + "_SQL"), sf_small)


@pytest.mark.parametrize("name", [n for n in dir(R) if n.endswith("_SQL") and "_CTES_" not in n])
def test_odd_tables_match_expected_sql(spark, odd_dir, name):
    job = getattr(R, name[: -len("_SQL")].lower())
    assert_matches_sql(job(spark, odd_dir), getattr(R, name), odd_dir)
