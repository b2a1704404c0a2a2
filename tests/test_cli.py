from farelens import cli
from farelens.plans.inputs import has_stored_facts
from tests.builders import EXAMPLE_SETTINGS


def test_jobs_command_lists_job_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["top_destinations"]
        == "The ten largest destinations of every origin metro."
    )


def test_run_command_writes_job_output(spark, small, tmp_path):
    output_path = str(tmp_path / "days")
    assert cli.main(["run", "analysis_days", small, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).first().analysis_days > 0


def test_invalid_argument_prints_one_line_error(spark, capsys):
    assert (
        cli.main(
            ["report", "report.txt", "input.csv", "--settings", str(EXAMPLE_SETTINGS)]
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == "farelens: The report path must end in .csv: report.txt\n"
    )


def test_set_option_passes_paths_and_limits_to_job(spark, small, tmp_path, capsys):
    facts_path = str(tmp_path / "facts")
    pruned_path = str(tmp_path / "kept")
    assert cli.main(["run", "build_facts", small, "--set", f"output={facts_path}"]) == 0
    assert has_stored_facts(spark, facts_path)
    assert (
        cli.main(
            [
                "run",
                "prune_thin_traffic",
                facts_path,
                "--set",
                "limits.carrier_floor=5",
                "--output",
                pruned_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(pruned_path).selectExpr("min(pax_day)").first()[0] >= 5
    assert cli.main(["run", "build_facts", small, "--set", "limits=5"]) == 1
    assert "build_facts takes output" in capsys.readouterr().err
