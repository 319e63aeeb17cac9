import pytest

from batchworks.__main__ import main


def test_runs_a_job(spark, sf_small, capsys):
    main(["best_tip_day_per_hour", sf_small, "--show", "3"])
    assert "weekday" in capsys.readouterr().out


def test_parameters_are_passed_on(spark, sf_small, capsys):
    main(["top_linked_pages", sf_small, "--set", "n=2"])
    assert len([line for line in capsys.readouterr().out.splitlines() if line.startswith("|")]) == 3
    for wrong in ("rows=2", "n=two"):
        with pytest.raises(SystemExit):
            main(["top_linked_pages", sf_small, "--set", wrong])
