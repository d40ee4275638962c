"""The command line runs a job over a folder and signals failing checks by its exit code."""

from __future__ import annotations

from sitepulse.__main__ import main


def test_cli_shows_a_query_and_writes_it(spark, data_dir, scratch, capsys):
    assert main(["flagged_days", f"{data_dir}/sf0.001", "--show", "3"]) == 0
    assert "any_flag" in capsys.readouterr().out
    assert main(["weekly_scorecard", f"{data_dir}/sf0.001", "--out", f"{scratch}/weekly"]) == 0
    assert spark.read.parquet(f"{scratch}/weekly").count() > 0


def test_cli_quality_gate_fails_on_dirty_tables(spark, data_dir, scratch):
    assert main(["quality_report", f"{data_dir}/odd", "--out", scratch]) == 1
