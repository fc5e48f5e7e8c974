"""Jobs over class rosters: one student id per line.

A roster line is valid when, after dropping trailing spaces, it is an optional sign and ASCII
digits that fit a signed 64-bit integer (``007`` is id 7). Everything else is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.keys import team_of
from cohortkit.operators.parsing import (
    invalid_roster_lines,
    score_parts,
    valid_roster_lines,
    valid_score_lines,
)
from cohortkit.operators.scoring import bucket_mean, random_score
from cohortkit.plans.common import ROSTER_LINES_CTES_SQL, SCORE_LINES_CTES_SQL, job_dir
from cohortkit.sources.storage import materialize
from cohortkit.sources.tables import roster_lines, score_lines
from cohortkit.sources.text import scan_lines, write_delimited, write_template

# Default seed of the reproducible (keyed) score draw.
KEYED_SEED = 42


def score_roster(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every valid roster line an independent random score 0..100 and publish it.

    Writes ``id score`` lines to ``<out>/scores`` and invalid lines to ``<out>/quarantine``.
    The draw is stored once, so the returned rows are the published ones.
    """
    out = job_dir(spark, out_dir, "score_roster")
    lines = roster_lines(spark, data_dir)
    scored = materialize(random_score(valid_roster_lines(lines).select("id")), "roster-scores")
    write_delimited(scored, f"{out}/scores", ["id", "score"])
    invalid_roster_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return scored


def random_score_keyed(spark: SparkSession, data_dir: str, seed: int = KEYED_SEED) -> DataFrame:
    """Score each valid roster line 0..100 by a hash of its id, so repeats and reruns agree."""
    valid = valid_roster_lines(roster_lines(spark, data_dir))
    return random_score(valid.select("file", "line_no", "id"), key="id", seed=seed)


def roster_team_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = KEYED_SEED
) -> DataFrame:
    """Chain the scoring and team-mean jobs through their published text.

    Writes keyed ``id score`` lines to ``<out>/scores``, reads that folder back as score input,
    and writes ``(team,mean_score)`` lines to ``<out>/means``. Returns ``team, n, mean_score``.
    """
    out = job_dir(spark, out_dir, "roster_team_means")
    keyed = random_score_keyed(spark, data_dir, seed)
    write_delimited(keyed, f"{out}/scores", ["id", "score"])
    id_value, score_value, valid = score_parts("value")
    scored = scan_lines(spark, f"{out}/scores").filter(valid).select(
        id_value.alias("id"), score_value.alias("score")
    )
    means = materialize(bucket_mean(scored, "id", "score"), "roster-team-means")
    write_template(means, f"{out}/means", "(%s,%s)", ["team", "mean_score"])
    return means.select("team", "n", "mean_score")


def roster_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct roster ids with no valid score line, with their team and roster line count."""
    roster = valid_roster_lines(roster_lines(spark, data_dir))
    per_id = roster.groupBy("id").agg(F.count("*").alias("n_roster_lines"))
    scored_ids = valid_score_lines(score_lines(spark, data_dir)).select("id").distinct()
    missing = per_id.join(scored_ids, "id", "left_anti")
    return missing.select("id", team_of("id").alias("team"), "n_roster_lines")


ROSTER_UNSCORED_SQL = f"""
WITH {SCORE_LINES_CTES_SQL}, {ROSTER_LINES_CTES_SQL}
SELECT id, CAST((CAST(id AS HUGEINT) - 1) // 5 AS BIGINT) AS team, count(*) AS n_roster_lines
FROM roster_valid
WHERE id NOT IN (SELECT id FROM valid_score_lines)
GROUP BY id
"""


def roster_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named on two or more valid roster lines, with the number of files naming them."""
    roster = valid_roster_lines(roster_lines(spark, data_dir))
    per_id = roster.groupBy("id").agg(
        F.count("*").alias("n_lines"), F.countDistinct("file").alias("n_files")
    )
    return per_id.filter(F.col("n_lines") >= 2)


ROSTER_DUPLICATE_IDS_SQL = f"""
WITH {ROSTER_LINES_CTES_SQL}
SELECT id, count(*) AS n_lines, count(DISTINCT file) AS n_files
FROM roster_valid GROUP BY id HAVING count(*) >= 2
"""
