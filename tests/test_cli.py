import os

from revlife.__main__ import main


def test_score_and_report_commands(spark, data_dir, workdir):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(workdir, "scores")
    assert main(["score", "--tables", tables, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["contributor", "score_sum", "score_avg", "score_count", "is_registered"]
    report = os.path.join(workdir, "suspects")
    assert main(["report", "--tables", tables, "--job", "suspect_contributors", "--out", report]) == 0
    assert 0 < spark.read.parquet(report).count() <= 20
    assert main(["report", "--tables", tables, "--job", "no_such_job", "--out", report + "x"]) == 2
