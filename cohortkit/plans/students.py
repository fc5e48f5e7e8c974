"""Jobs that bring rosters, persons, addresses and scores together, one row per student at a time.

A person line belongs to the student whose id its first field reads as, so ``007`` is student 7. Every
source is reduced to one row per student before it meets the others, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.keys import team_of
from cohortkit.functions.text import parse_long
from cohortkit.operators.parsing import addresses, persons, valid_roster_lines, valid_score_lines
from cohortkit.plans.common import ROSTER_LINES_CTES_SQL, SCORE_LINES_CTES_SQL
from cohortkit.plans.people import PEOPLE_CTES_SQL
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import LineTables, address_lines, person_lines, roster_lines, score_lines


def _named_students(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    """Well-formed person lines that name a student: ``id, name, address_id``."""
    read = persons(person_lines(spark, data_dir)).withColumn("id", parse_long("person_id"))
    return read.where("id is not null").select("id", "name", "address_id")


def student_places(students: DataFrame, places: DataFrame) -> DataFrame:
    """Each place of each student once: ``id, address``.

    Both sides lose their repeats before they are joined, and so do the pairs afterwards.
    """
    keys = students.select("id", "address_id").distinct()
    return keys.join(places.select("address_id", "address").distinct(), "address_id").select("id", "address").distinct()


def _score_sums(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    """Valid score lines per student: ``id, n, total``."""
    valid = valid_score_lines(score_lines(spark, data_dir))
    return valid.groupBy("id").agg(F.count("*").alias("n"), F.sum("score").alias("total"))


def student_directory(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    """One record for every student on a roster, with names, places and scores.

    Returns ``id, team, names, places, n_lines, mean_score, team_mean``. Names and places are sorted
    arrays of the distinct exact texts; ``team_mean`` counts all scored members of the team, listed or not.
    Students without persons, places or scores have empty arrays, 0 lines and null means.
    """
    students = valid_roster_lines(roster_lines(spark, data_dir)).select("id").distinct()
    named = _named_students(spark, data_dir)
    names = named.groupBy("id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    pairs = student_places(named, addresses(address_lines(spark, data_dir)))
    places = pairs.groupBy("id").agg(F.array_sort(F.collect_list("address")).alias("places"))
    scores = materialize(_score_sums(spark, data_dir), "student-scores")
    teams = scores.groupBy(team_of("id").alias("team")).agg((F.sum("total") / F.sum("n")).alias("team_mean"))
    nothing = F.array().cast("array<string>")
    return (
        students.withColumn("team", team_of("id"))
        .join(names, "id", "left")
        .join(places, "id", "left")
        .join(scores, "id", "left")
        .join(teams, "team", "left")
        .select(
            "id",
            "team",
            F.coalesce("names", nothing).alias("names"),
            F.coalesce("places", nothing).alias("places"),
            F.coalesce("n", F.lit(0)).alias("n_lines"),
            (F.col("total") / F.col("n")).alias("mean_score"),
            "team_mean",
        )
    )


def place_mean_score(spark: SparkSession, data_dir: LineTables) -> DataFrame:
    """Mean score of the students at every place.

    Returns ``address, n_students, n_scored, n_lines, mean_score``. A student counts in full at each of
    their places, once, however many person or address lines lead there.
    """
    pairs = student_places(_named_students(spark, data_dir), addresses(address_lines(spark, data_dir)))
    return (
        pairs.join(_score_sums(spark, data_dir), "id", "left")
        .groupBy("address")
        .agg(
            F.count("*").alias("n_students"),
            F.count("n").alias("n_scored"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines"),
            (F.sum("total") / F.sum("n")).alias("mean_score"),
        )
    )


# DuckDB: the students that person lines name, and the places of each.
STUDENTS_CTES_SQL = r"""
named AS (
    SELECT TRY_CAST(person_id AS BIGINT) AS id, name, address_id FROM persons
    WHERE regexp_full_match(person_id, '[+-]?[0-9]+') AND TRY_CAST(person_id AS BIGINT) IS NOT NULL
),
student_places AS (SELECT DISTINCT n.id, a.address FROM named n JOIN addresses a USING (address_id)),
student_scores AS (SELECT id, count(*) AS n, sum(score) AS total FROM valid_score_lines GROUP BY id)"""

STUDENT_DIRECTORY_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}, {ROSTER_LINES_CTES_SQL}, {PEOPLE_CTES_SQL}, {STUDENTS_CTES_SQL},
students AS (SELECT DISTINCT id, CAST((CAST(id AS HUGEINT) - 1) // 5 AS BIGINT) AS team FROM roster_valid),
names AS (SELECT id, list_sort(list(DISTINCT name)) AS names FROM named GROUP BY id),
places AS (SELECT id, list_sort(list(address)) AS places FROM student_places GROUP BY id),
teams AS (SELECT team, avg(score) AS team_mean FROM valid_score_lines GROUP BY team)
SELECT s.id, s.team, coalesce(names, []) AS names, coalesce(places, []) AS places, coalesce(n, 0) AS n_lines,
       total / n AS mean_score, team_mean
FROM students s LEFT JOIN names USING (id) LEFT JOIN places USING (id) LEFT JOIN student_scores USING (id)
LEFT JOIN teams USING (team)
"""

PLACE_MEAN_SCORE_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}, {PEOPLE_CTES_SQL}, {STUDENTS_CTES_SQL}
SELECT address, count(*) AS n_students, count(n) AS n_scored, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines,
       sum(total) / sum(n) AS mean_score
FROM student_places LEFT JOIN student_scores USING (id) GROUP BY address
"""
