"""Adjusted team means against a least-squares fit over single lines, on made-up scores."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cohortkit.plans.adjusted import team_mean_adjusted

FIELDS = "file string, line_no bigint, line string, arrived timestamp"


def score_table(spark, rows):
    lines = [(f"scores/2026-09-{day:02}/p" if day else "elsewhere", i, f"{id} {score}", dt.datetime(2026, 9, 1))
             for i, (day, id, score) in enumerate(rows)]
    return {"score_lines": spark.createDataFrame(lines, FIELDS)}


def fitted(rows):
    """team: (n, mean, adjusted mean) by one equation a line; all teams must be linked."""
    teams, days = sorted({(id - 1) // 5 for _, id, _ in rows}), sorted({day for day, _, _ in rows})
    known = np.zeros((len(rows) + 1, len(teams) + len(days)))
    for at, (day, id, _) in enumerate(rows):
        known[at, teams.index((id - 1) // 5)] = known[at, len(teams) + days.index(day)] = 1
        known[-1, len(teams) + days.index(day)] += 1
    scores = np.array([score for *_, score in rows] + [0.0])
    found = np.linalg.lstsq(known, scores, rcond=None)[0]
    own = {team: [score for _, id, score in rows if (id - 1) // 5 == team] for team in teams}
    return {team: (len(own[team]), np.mean(own[team]), found[i]) for i, team in enumerate(teams)}


def test_matches_least_squares(spark):
    rng = np.random.default_rng(6)
    linked = [(int(rng.integers(0, 6)), int(rng.integers(1, 60)), float(rng.integers(0, 100))) for _ in range(300)]
    apart = [(9, 501, 10.0), (9, 502, 20.0), (9, 506, 50.0)]  # a block with a single day
    found = {r.team: r for r in team_mean_adjusted(spark, score_table(spark, linked + apart)).collect()}
    expected = fitted(linked)
    assert set(found) == set(expected) | {100, 101}
    for team, (n, mean, adjusted) in expected.items():
        row = found[team]
        assert (row.n, row.block) == (n, 0)
        assert row.mean_score == pytest.approx(mean) and row.adjusted_mean == pytest.approx(adjusted, abs=1e-8)
    assert found[100].adjusted_mean == pytest.approx(15.0) and found[101].adjusted_mean == pytest.approx(50.0)
    assert found[100].block == found[101].block == 100


def test_no_scores(spark):
    assert team_mean_adjusted(spark, score_table(spark, [(1, 1, "x")])).count() == 0
