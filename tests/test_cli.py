import pytest

from corpuslab import cli
from corpuslab.jobs import discover_jobs


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*arguments):
        return cli.main(list(map(str, arguments))), "".join(capsys.readouterr())

    return run_command


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


@pytest.mark.parametrize(
    "arguments",
    [
        ["publish_datasets", "--data-dir", "in"],
        ["publish_datasets", "--data-dir", "in", "--output", ""],
        ["train_from_dataset_files", "--output", "out"],
    ],
)
def test_input_and_output_paths_are_required(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


def test_job_parameters_are_exposed_as_cli_options(run, small_dir):
    exit_code, output = run(
        "category_extract", "--data-dir", small_dir, "--name", "Business"
    )
    assert exit_code == 0 and "Business" in output and "Sports" not in output


def test_train_from_csv_and_manage_model_version(run, tmp_path):
    dataset = tmp_path / "news.csv"
    store = tmp_path / "store"
    records = '"the goal,\nscored",1,\r\nshares fell,2,\r\n' * 10
    dataset.write_text("text,category,a.b\r\n" + records)
    assert (
        run("train_from_csv", "--dataset", dataset, "--output", store)[1].count(" 1.0|")
        == 1
    )

    model_args = ("--store", store, "--model-name", "text-classifier")
    assert run("locate_model", *model_args)[0] == 1
    assert (
        "Production"
        in run("move_version", *model_args, "--version", 1, "--stage", "production")[1]
    )
    assert next((store / "runs").iterdir()).name in run("locate_model", *model_args)[1]
    assert "accuracy 1.0000" in run("show_models", "--store", store)[1]
    assert "READY" not in run("delete_version", *model_args, "--version", 1)[1]
