import pytest

from coppice import __main__ as command_line
from coppice.sources.tables import load_table
from tests.support import data_folder


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert len(command_line.find_jobs()) > 80 and all(
        name in help_text for name in command_line.find_jobs()
    )


def test_job_parameters_are_exposed_as_cli_flags(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    flags = [
        "--data",
        data_folder("sf0.001"),
        "--feature",
        "area",
        "--num-bins",
        "3",
        "--save",
        str(tmp_path),
    ]
    command_line.main(["equal_frequency_bins", *flags])
    assert {row.area_bin for row in load_table(spark, str(tmp_path)).collect()} == {
        0,
        1,
        2,
    }
