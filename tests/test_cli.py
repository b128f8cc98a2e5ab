"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from reviewstar import __main__ as cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_categories_by_month" in out and "stg_reviews" in out
    assert "review_lines" in out


def test_runs_one_job(spark, data_root, capsys):
    assert cli.main(["stg_reviews", f"{data_root}/sf0.001"]) == 0
    count = int(capsys.readouterr().out.strip().splitlines()[-1])
    assert count == spark.read.parquet(f"{data_root}/sf0.001/review_lines.parquet").select(
        "reviewerID", "asin", "overall", "unixReviewTime").distinct().count()
