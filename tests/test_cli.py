import pytest

from shelflink import cli
from tests.support import made_up
from tests.support.results import column, read_published


def test_runs_job_with_options(spark, tmp_path):
    record = made_up.record(
        1, made_up.field("245", "aTrees", "bof the north"), made_up.field("650", "aOak")
    )
    data_dir = made_up.write_tables(tmp_path / "data", bib_records=[record])
    path_args = [
        "--data-dir",
        data_dir,
        "--out-dir",
        f"{tmp_path}/out",
        "--report",
        f"{tmp_path}/report",
    ]
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")

    cli.main(["flatten_subfields", *path_args, "--tags", "245", "650", "--codes", "a"])

    spark.conf.set("spark.sql.session.timeZone", original_time_zone)
    assert column(tmp_path / "report", "sub_value") == ["Oak", "Trees"]
    assert column(
        read_published(spark, tmp_path / "out") / "subfields", "sub_value"
    ) == ["Oak", "Trees"]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "monthly_refresh" in cli.discover_jobs()
    assert all(name in help_text for name in cli.discover_jobs())
