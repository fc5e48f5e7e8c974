"""Jobs run from text files: line positions, splits, and the same results as from the tables."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from cohortkit.plans.textfiles import JOBS, file_column, run_from_text
from cohortkit.sources.text import scan_line_table, write_text_files


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_keep_their_places(spark, tmp_path, small_splits):
    """Made-up files with gaps, empty lines and a name of digits."""
    rows = [("scores/2026-09-01/a b.txt", i, f"line {i}" if i % 5 else "") for i in range(20_000) if i % 7]
    rows += [("007", 3, "only"), ("007", 0, "0")]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string").repartition(5)
    path = str(tmp_path / "text")
    write_text_files(lines, path)
    assert len(glob.glob(f"{path}/*/part-*")) == 2
    found = {(r.file, r.line_no): r.line for r in scan_line_table(spark, path).collect()}
    expected = {(name, i): "" for name, n in ((rows[0][0], 19_999), ("007", 4)) for i in range(n)}
    assert found == expected | {(name, i): line for name, i, line in rows}
    with pytest.raises(Exception, match="exists"):
        write_text_files(lines, path)


def test_jobs_agree_with_tables(spark, tmp_path, small_splits):
    """Made-up lines; the point file is split for reading and lacks one line."""
    files = {
        "roster_lines": {"r": ["1", "2", "x", "", "007"]},
        "score_lines": {"scores/2026-09-01/s": ["1 80", "2 90", "", "7 60 late", "x"]},
        "person_lines": {"p": ["1 Ann 100", "2 Bo 100", "3 Cy"], "q": ["4 Di 200"]},
        "address_lines": {"a": ["100 Oslo", "100 Bergen", "300"]},
        "point_lines": {"d": ["2,9", *(f"{i % 2 * 50 + i % 9},{i % 7}" for i in range(3000))]},
    }
    tables = {}
    for name, found in files.items():
        rows = [(file, i, line, dt.datetime(2026, 9, 1)) for file, lines in found.items() for i, line in enumerate(lines) if i != 4]
        key = file_column(name)
        tables[name] = spark.createDataFrame(rows, f"{key} string, line_no bigint, line string, arrived timestamp")
        write_text_files(tables[name], f"{tmp_path}/text/{name}", key)
    out = str(tmp_path / "out")
    summary = {r.job: tuple(r)[1:] for r in run_from_text(spark, f"{tmp_path}/text", out).collect()}
    assert summary == {
        "score_roster": (1, 4, 2), "team_mean_report": (1, 4, 2),
        "person_address_join": (3, 7, 4), "kmeans_first_seeds": (1, 3001, 2),
    }
    for job, folder in (("team_mean_report", "means"), ("person_address_join", "joined"), ("kmeans_first_seeds", "centers")):
        JOBS[job][0](spark, tables, f"{tmp_path}/{job}")
        texts = [sorted(r.value for r in spark.read.text(f"{base}/{folder}").collect()) for base in (f"{out}/{job}", f"{tmp_path}/{job}")]
        assert texts[0] == texts[1]
    with pytest.raises(FileExistsError):
        run_from_text(spark, f"{tmp_path}/text", out)
