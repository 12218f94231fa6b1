"""The job catalogue behind the command line."""

from __future__ import annotations

from tickflow.__main__ import main
from tickflow.jobs import catalogue


def test_catalogue_lists_jobs_with_a_purpose(capsys):
    jobs = catalogue()
    assert {"candles_10s", "parse_frames", "upsert_candles", "counter_rate", "store_candle_log"} <= set(jobs)
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs)
    assert all(": " in line and line.split(": ", 1)[1] for line in lines)


def test_unknown_job_prints_usage(capsys):
    assert main(["no_such_job", "root", "out"]) == 2
