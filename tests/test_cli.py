import pytest

from gaugeworks.catalog import JOBS
from gaugeworks.cli import main
from gaugeworks.marts import local_today
from tests.building import water_poll, water_record


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f" {name} " in stdout for name in JOBS)


def test_last_7_days_window_ends_today_by_default(spark, folder, capsys):
    records = water_record(f"{local_today():%Y%m%d}01"), water_record(2024022901)
    folder.add("water_responses", [water_poll("2024-02-29 01:00", *records)])
    main(["run", "water_last_7_days", "--data", folder.path])
    stdout = capsys.readouterr().out
    assert stdout.count("KR-41") == 1
    assert "2024-02-29" not in stdout


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="takes no every"):
        main(["run", "air_gap_fill", "--data", "anywhere", "--every", "1 minute"])
