"""Scoring, team means, the join and clustering, run from folders of delivered text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.clustering import kmeans_first_seeds
from cohortkit.plans.common import job_dir
from cohortkit.plans.people import person_address_join
from cohortkit.plans.roster import score_roster
from cohortkit.plans.scores import team_mean_report
from cohortkit.sources.storage import new_folder
from cohortkit.sources.tables import ADDRESS_LINES, PERSON_LINES, POINT_LINES, ROSTER_LINES, SCORE_LINES
from cohortkit.sources.text import scan_counted_lines

#: The jobs of a run, and the folders of text files that each reads.
JOBS = {
    "score_roster": (score_roster, [ROSTER_LINES]),
    "team_mean_report": (team_mean_report, [SCORE_LINES]),
    "person_address_join": (person_address_join, [PERSON_LINES, ADDRESS_LINES]),
    "kmeans_first_seeds": (kmeans_first_seeds, [POINT_LINES]),
}


def file_column(table: str) -> str:
    """The column of a line table that names the text file."""
    return "dataset" if table == POINT_LINES else "file"


def run_from_text(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the four jobs over the text files under ``text_dir`` and summarise the run.

    ``text_dir`` has a folder of text files for each of ``roster_lines``, ``score_lines``, ``person_lines``,
    ``address_lines`` and ``point_lines``. Each job publishes its result as text in a folder of its own under
    ``out_dir``, which must not exist. Returns ``job, n_files, n_lines, n_rows``: the text files and lines that
    a job read, and its result rows.
    """
    out = new_folder(spark, job_dir(spark, out_dir, "text_folder_run"))
    names = {name for _, inputs in JOBS.values() for name in inputs}
    scans = {name: scan_counted_lines(spark, f"{text_dir}/{name}", file_column(name)) for name in names}
    tables = {name: lines for name, (lines, _) in scans.items()}
    sizes = {
        name: counts.agg(F.countDistinct(file_column(name)), F.coalesce(F.sum("n_lines"), F.lit(0))).first()
        for name, (_, counts) in scans.items()
    }
    rows = []
    for job, (run, inputs) in JOBS.items():
        n_rows = run(spark, tables, f"{out}/{job}").count()
        rows.append((job, sum(sizes[name][0] for name in inputs), sum(sizes[name][1] for name in inputs), n_rows))
    return spark.createDataFrame(rows, "job string, n_files bigint, n_lines bigint, n_rows bigint")
