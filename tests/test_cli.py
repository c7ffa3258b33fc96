"""Test the command-line interface."""

import shutil

import pytest

from tests.odd_tables import HEADER
from visitplan.cli import main
from visitplan.jobs.scheduling import read_schedule
from visitplan.sources.tables import table_path


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    """Return a CLI runner that replaces the CSV, DATA, FEED and OUT placeholders with test paths."""
    paths = {
        "CSV": tmp_path / "in.csv",
        "FEED": tmp_path / "feed",
        "OUT": tmp_path / "out",
    }
    paths["CSV"].write_text(
        f"{HEADER}\n1,a,0,1,0,0,0,0\n1,b,0,1,0,0,0,0\nx,c,1,0,0,0,0,0\n"
    )
    paths["FEED"].mkdir()
    shutil.copy(table_path(odd_dir, "offer_log"), paths["FEED"])

    def run_command(line):
        exit_code = main(
            [str({**paths, "DATA": odd_dir}.get(arg, arg)) for arg in line.split()]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_schedule_writes_output(spark, run, tmp_path):
    assert run("schedule CSV OUT --plain-seed 1 --roulette-seed 2")[0] == 0
    stored_rows = read_schedule(spark, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, stored_rows)) == [
        (1, "a", "Tuesday", 2),
        (1, "b", "Tuesday", 2),
    ]


def test_scores_and_grades_stored_schedule_by_path(run):
    exit_code, output = run("score-stored OUT")
    assert exit_code == 1 and "no schedule at" in output
    run("schedule CSV OUT")
    for line, expected_metrics in [
        ("score-stored OUT", "|2|1|2.0|2.0|0|"),
        ("grade OUT --baseline 1.5", "|2|1|2.0|2.0|0|1.5|0.5|95|"),
        ("grade OUT --baseline OUT", "|2|1|2.0|2.0|0|2.0|0.0|100|"),
    ]:
        exit_code, output = run(line)
        assert exit_code == 0 and expected_metrics in output.replace(" ", "")


def test_reports_missing_column(run, tmp_path):
    (tmp_path / "in.csv").write_text(HEADER.replace("product,", ""))
    exit_code, output = run("score CSV")
    assert exit_code == 1 and "lacks: product" in output


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("score CSV", "2.0"),
        ("validate CSV OUT", "bad_customer"),
        ("read-files CSV --output OUT", "in.csv"),
        ("lookup DATA -9223372036854775808", "-9223372036854775808"),
        ("consolidate DATA OUT", "agreed_days"),
        ("merge DATA OUT --batches 1", "last_change_id"),
        ("history DATA OUT --batches 1", "valid_from"),
        ("catch-up DATA --today 2024-04-25", "remaining_peak"),
        ("reschedule DATA OUT --cut 2024-04-22", "rescheduled"),
        ("publish DATA OUT --show 100", "North"),
        ("stream weekly-fitness FEED DATA OUT --max-delay-hours 1.5", "2024-04-08"),
        ("query overall_performance DATA", "ignored_rows"),
    ],
)
def test_commands_print_their_result(run, line, shown):
    exit_code, output = run(line)
    assert exit_code == 0 and shown in output
