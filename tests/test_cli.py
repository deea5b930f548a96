"""The command line lists the reports and writes one as Parquet."""

from __future__ import annotations

from pitchtrace.__main__ import main, reports


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(reports())
    assert {"most_intense_5_minutes", "highest_spread_2_minutes", "ingest_matches"} <= set(listed)


def test_writes_a_report(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/spread"
    assert main(["highest_spread_2_minutes", f"{data_root}/sf0.001", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["match_id", "window_id"]
    assert written.count() >= 1
