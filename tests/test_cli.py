"""The command-line runner."""

from __future__ import annotations

from veritab.__main__ import main


def test_runs_a_job_and_stores_it(spark, tiny, tmp_path, capsys):
    main(["list"])
    assert "region_totals" in capsys.readouterr().out
    out = str(tmp_path / "out")
    main(["yearly_totals", tiny, "--out", out])
    assert spark.read.parquet(out).count() > 0
