"""Small made-up line tables with results worked out by hand, for the reports over scores, rosters, persons and points."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cohortkit.plans import clustering, people, roster, scores
from cohortkit.streaming import scores as score_streams

SCORE_FIELDS = "file string, line_no bigint, line string, arrived timestamp"
FILE_FIELDS = "file string, line_no bigint, line string"
POINT_FIELDS = "dataset string, line_no bigint, line string"

ONE, TWO = "scores/2026-09-01/part-0.txt", "scores/2026-09-02/part-0.txt"
FIRST, AGAIN, LATE = datetime(2026, 9, 1, 10, 5), datetime(2026, 9, 1, 12, 30), datetime(2026, 9, 4, 0, 15)
LINES_ONE = ["1 80", "5 100", "6 90.5", "0006 -0.25", "s12 50", "", "-4 90"]
LINES_TWO = ["1 100", "11 90", "12", "7 90 late"]


def score_rows():
    """File one arrives twice, its first line doubled at first; file two arrives two days late."""
    first = [(ONE, i, line, FIRST) for i, line in enumerate(LINES_ONE)]
    again = [(ONE, i, line, AGAIN) for i, line in enumerate(LINES_ONE)]
    return [*first, first[0], *again], [(TWO, i, line, LATE) for i, line in enumerate(LINES_TWO)]


def file_table(spark, files, fields=FILE_FIELDS):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, fields)


@pytest.fixture(scope="module")
def tables(spark):
    one, two = score_rows()
    persons = ["1 Ann a", "1 Ann a", "2 Bo a", "2 Bob b", "3 Cy 0a", "4 Di", "5 Ed a x", "6  a", "", "7 Flo b  "]
    places = ["a Oslo", "a OSLO", "a Oslo", "b Rome", "c", "b 12 Road", "d ", " x"]
    return {
        "score_lines": spark.createDataFrame(one + two, SCORE_FIELDS).repartition(3),
        "roster_lines": file_table(spark, {"roster/a": ["007", "7", "1", "20", "n/a"], "roster/b": ["+7", "20 ", "-9"]}),
        "person_lines": file_table(spark, {"person/p": persons}),
        "address_lines": file_table(spark, {"address/a": places}),
        "point_lines": file_table(spark, {"d": ["1,2", "0,0", "3,4", "x,1"], "none": ["1,1", "5,5"]}, POINT_FIELDS),
        "center_lines": file_table(spark, {"d": ["0,0", "3,0.5", ""]}, POINT_FIELDS),
    }


def check(df, columns, expected):
    """``df`` has these columns and rows, in any order."""
    assert df.columns == columns.split()
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, expected))


# Valid lines by id: 1: 80, 100; 5: 100; 6: 90.5, -0.25; -4: 90; 11: 90; 7: 90. Teams: -4 is in -1, 1 and 5 in 0, 6 and 7 in 1, 11 in 2.


def test_team_reports(spark, tables):
    check(
        scores.team_score_stats(spark, tables),
        "team n_lines n_ids min_score max_score mean_score",
        [(-1, 1, 1, 90.0, 90.0, 90.0), (0, 3, 2, 80.0, 100.0, 280 / 3), (1, 3, 2, -0.25, 90.5, 180.25 / 3), (2, 1, 1, 90.0, 90.0, 90.0)],
    )
    check(scores.team_rank(spark, tables), "team mean_score rank", [(0, 280 / 3, 1), (-1, 90.0, 2), (2, 90.0, 2), (1, 180.25 / 3, 3)])
    one, two = date(2026, 9, 1), date(2026, 9, 2)
    check(
        scores.team_day_mean(spark, tables),
        "batch_day team n_lines mean_score",
        [(one, -1, 1, 90.0), (one, 0, 2, 90.0), (one, 1, 2, 45.125), (two, 0, 1, 100.0), (two, 1, 1, 90.0), (two, 2, 1, 90.0)],
    )


def test_score_reports(spark, tables):
    check(
        scores.score_bands(spark, tables), "band n share", [(-10, 1, 0.125), (80, 1, 0.125), (90, 4, 0.5), (100, 2, 0.25)]
    )
    students = [(1, 0, 2, 100.0, 90.0), (5, 0, 1, 100.0, 100.0), (6, 1, 2, 90.5, 45.125), (-4, -1, 1, 90.0, 90.0),
                (11, 2, 1, 90.0, 90.0), (7, 1, 1, 90.0, 90.0)]
    check(scores.student_summary(spark, tables), "id team n_lines best_score mean_score", students)
    check(
        scores.top_active_ids(spark, tables),
        "rank id n_lines mean_score",
        [(1, 1, 2, 90.0), (2, 6, 2, 45.125), (3, -4, 1, 90.0), (4, 5, 1, 100.0), (5, 7, 1, 90.0), (6, 11, 1, 90.0)],
    )
    check(scores.approx_heavy_ids(spark, tables), "id est_lines", [(s[0], s[2]) for s in students])


def test_file_reports(spark, tables):
    check(
        scores.file_load_stats(spark, tables),
        "file batch_day deliveries first_arrived last_arrived n_lines n_valid n_invalid n_rows",
        [(ONE, date(2026, 9, 1), 2, FIRST, AGAIN, 7, 5, 2, 15), (TWO, date(2026, 9, 2), 1, LATE, LATE, 4, 3, 1, 4)],
    )
    check(
        scores.late_batches(spark, tables), "file batch_day first_arrived days_late n_lines", [(TWO, date(2026, 9, 2), LATE, 2, 4)]
    )


def test_roster_reports(spark, tables):
    check(roster.roster_unscored(spark, tables), "id team n_roster_lines", [(20, 3, 2), (-9, -2, 1)])
    check(roster.roster_duplicate_ids(spark, tables), "id n_lines n_files", [(7, 3, 2), (20, 2, 2)])


def test_join_checks(spark, tables):
    check(
        people.join_input_check(spark, tables),
        "source file line_no line n_fields reason",
        [
            ("person", "person/p", 5, "4 Di", 2, "short"),
            ("person", "person/p", 6, "5 Ed a x", 4, "long"),
            ("person", "person/p", 7, "6  a", 3, "blank_field"),
            ("person", "person/p", 8, "", 0, "empty"),
            ("address", "address/a", 4, "c", 1, "short"),
            ("address", "address/a", 5, "b 12 Road", 3, "long"),
            ("address", "address/a", 6, "d ", 1, "short"),
            ("address", "address/a", 7, " x", 2, "blank_field"),
        ],
    )
    check(
        people.persons_per_address(spark, tables),
        "address_id n_persons n_addresses join_rows",
        [("a", 4, 3, 12), ("b", 2, 2, 4), ("0a", 1, 0, 0)],
    )
    check(people.unmatched_persons(spark, tables), "file line_no person_id name address_id", [("person/p", 4, "3", "Cy", "0a")])
    check(
        people.ambiguous_address_keys(spark, tables),
        "address_id n_lines n_places places",
        [("a", 3, 2, ["OSLO", "Oslo"]), ("b", 2, 2, ["12", "Rome"])],
    )
    check(
        people.duplicate_person_ids(spark, tables), "person_id n_lines n_records conflicting", [("1", 2, 1, False), ("2", 2, 2, True)]
    )


def test_places(spark, tables):
    # Key a: persons 1 (twice), 2 and 6; key b: 2 and 7.
    check(
        people.place_population(spark, tables),
        "address n_persons n_keys n_rows",
        [("Oslo", 3, 1, 8), ("OSLO", 3, 1, 4), ("Rome", 2, 1, 2), ("12", 2, 1, 2)],
    )


def test_differences_between_the_joins(spark, tables):
    """The mixed input takes ``b 12 Road`` and ``5 Ed a x`` as persons, and ``4 Di`` as an address."""
    check(
        people.join_variant_diff(spark, tables),
        "person_id name address_id address n_two_input n_mixed",
        [
            ("2", "Bob", "b", "12", 1, 0),
            ("7", "Flo", "b", "12", 1, 0),
            ("5", "Ed", "a", "Oslo", 0, 2),
            ("5", "Ed", "a", "OSLO", 0, 1),
        ],
    )


def test_center_distances(spark, tables):
    check(
        clustering.center_distances(spark, tables),
        "dataset line_no cluster_id sq_dist",
        [("d", 1, 0, 0.0), ("d", 1, 1, 9.25), ("d", 2, 0, 25.0), ("d", 2, 1, 12.25)],
    )


def test_streams_go_on_with_files_that_arrive_later(spark, tmp_path):
    """File one is counted in a first run. A second run finds its copy and file two beside it."""
    one, two = score_rows()
    copy = [row for row in one if row[3] == AGAIN]
    folder, hour = f"{tmp_path}/score_lines.parquet", datetime(2026, 9, 1, 10)
    spark.createDataFrame([row for row in one if row[3] == FIRST], SCORE_FIELDS).write.parquet(folder)
    counts = "window_start n_rows n_new n_new_valid"
    check(score_streams.arrival_hour_counts(spark, str(tmp_path), f"{tmp_path}/hours"), counts, [(hour, 8, 7, 5)])
    assert score_streams.score_line_dedup(spark, str(tmp_path), f"{tmp_path}/lines").count() == 7

    spark.createDataFrame(copy + two, SCORE_FIELDS).write.mode("append").parquet(folder)
    check(
        score_streams.arrival_hour_counts(spark, str(tmp_path), f"{tmp_path}/hours"),
        counts,
        [(hour, 8, 7, 5), (datetime(2026, 9, 1, 12), 7, 0, 0), (datetime(2026, 9, 4), 4, 4, 3)],
    )
    check(
        score_streams.score_line_dedup(spark, str(tmp_path), f"{tmp_path}/lines"),
        "file line_no line first_arrived copies",
        [(ONE, i, line, FIRST, 3 if i == 0 else 2) for i, line in enumerate(LINES_ONE)]
        + [(TWO, i, line, LATE, 1) for i, line in enumerate(LINES_TWO)],
    )
