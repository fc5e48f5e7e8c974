"""Students with names, places and scores: hand-made lines, and agreement with the expected-result SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.plans import students as S
from tests.conftest import assert_matches_sql


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up lines. Student 7 is written in three ways and listed at two places by several lines."""
    lines = {
        "roster_lines": ["7", "007", "8 ", "9", "x"],
        "person_lines": ["007 Ann 100", "7 Ann 100", "7 Anna 200", "+7 ann 200", "8 Bo 999", "x Cy 100", "40 Di 100", "9 Ed 100 more"],
        "address_lines": ["100 Oslo", "100 Oslo", "100 Bergen", "200 Oslo", "300 Lima"],
        "score_lines": ["7 10", "007 20 late", "10 60", "40 90", "8 ?"],
    }
    tables = {
        name: spark.createDataFrame([("f", i, line) for i, line in enumerate(found)], "file string, line_no bigint, line string")
        for name, found in lines.items()
    }
    scores = spark.createDataFrame([("f", i, line, dt.datetime(2026, 9, 1)) for i, line in enumerate(lines["score_lines"])],
                                   "file string, line_no bigint, line string, arrived timestamp")
    return tables | {"score_lines": scores}


def test_directory(spark, tables):
    found = {r.id: tuple(r)[1:] for r in S.student_directory(spark, tables).collect()}
    assert found == {
        7: (1, ["Ann", "Anna", "ann"], ["Bergen", "Oslo"], 2, 15.0, 30.0),
        8: (1, ["Bo"], [], 0, None, 30.0),
        9: (1, [], [], 0, None, 30.0),
    }


def test_place_means_count_students_once(spark, tables):
    found = {r.address: tuple(r)[1:] for r in S.place_mean_score(spark, tables).collect()}
    assert found == {"Oslo": (2, 2, 3, 40.0), "Bergen": (2, 2, 3, 40.0)}
    twice = tables | {name: tables[name].union(tables[name]) for name in ("person_lines", "address_lines")}
    assert {r.address: tuple(r)[1:] for r in S.place_mean_score(spark, twice).collect()} == found


@pytest.mark.parametrize("job, sql", [
    (S.student_directory, S.STUDENT_DIRECTORY_SQL),
    (S.place_mean_score, S.PLACE_MEAN_SCORE_SQL),
])
def test_matches_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sql, sf_small)
