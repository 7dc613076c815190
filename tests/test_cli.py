"""The command line lists the jobs, passes their folders on and asks for what they need."""

import tempfile

import pytest
from helpers import data_dir

from ratecraft import jobs
from ratecraft.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs.__all__)
    assert {"dynamic_prices", "pricing_run", "booking_kpis"} <= listed


@pytest.mark.parametrize("options", [
    ["dynamic_prices"],
    ["history_append", "--as-of", "2024-07-01"],
    ["hotel_capacity", "--as-of", "2024-07-01"],
])
def test_missing_or_needless_options_are_refused(options):
    with pytest.raises(SystemExit):
        main(["run", *options, "--tables", "unused"])


def test_history_appends_accumulate(spark):
    work = tempfile.mkdtemp()
    for day in ("2024-07-01", "2024-07-02"):
        main(["run", "history_append", "--tables", data_dir("sf0.001"), "--as-of", day,
              "--work-dir", f"{work}/history", "--output", f"{work}/{day}"])
    first, second = (spark.read.parquet(f"{work}/{day}") for day in ("2024-07-01", "2024-07-02"))
    versions = lambda df: {row.version for row in df.select("version").distinct().collect()}
    assert len(versions(second) - versions(first)) == 1
    assert versions(first) <= versions(second)
