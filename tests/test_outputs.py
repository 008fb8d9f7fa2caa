"""Tests for the output directory, the shared directory and the CLI."""

import csv
from pathlib import Path
from unittest.mock import Mock

import pytest

from fareband.cli import all_jobs, main
from fareband.models.catalog import load_model
from fareband.plans.csv_exchange import export_offers_csv
from fareband.session import shared_dir
from fareband.sources.outputs import OutputDir
from tests.awkward_tables import HEADER, csv_line
from tests.support import offer, write_tables


def session_stub(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_failed_write_preserves_previous_version(spark, tmp_path):
    out = OutputDir(spark, tmp_path)
    out.write("numbers", spark.range(3))
    with pytest.raises(ConnectionError), out.new_version("numbers") as version_dir:
        spark.range(50).write.parquet(version_dir)
        raise ConnectionError
    assert out.read("numbers").count() == 3
    out.write("numbers", out.read("numbers").union(spark.range(1)))
    assert out.read("numbers").count() == 4


def test_rerun_replaces_export_at_fixed_path(spark, tmp_path):
    for ids in (range(5), range(3), range(7, 9)):
        export_offers_csv(
            spark,
            write_tables(tmp_path / "in", ticket_offers=map(offer, ids)),
            tmp_path,
        )
        files = (tmp_path / "offers_csv").rglob("*.csv")
        records = (
            record
            for path in files
            for record in csv.DictReader(path.read_text().splitlines())
        )
        assert sorted(int(record["id"]) for record in records) == list(ids)
    assert sorted(
        path.name for path in (tmp_path / "_history" / "offers_csv").iterdir()
    ) == ["v000001", "v000002"]


def test_committed_version_survives_interrupted_publish(spark, tmp_path):
    out = OutputDir(spark, tmp_path)
    for n_rows in (1, 2):
        out.write_csv("numbers", spark.range(n_rows))
    (tmp_path / "numbers").rename(tmp_path / "_history" / "numbers" / "v000002")
    assert out.read("numbers").count() == 2
    out.write_csv("numbers", spark.range(3))
    assert (out.require("numbers").name, out.require("numbers").path) == (
        "v000003",
        f"{tmp_path}/numbers",
    )


def test_unmanaged_directory_is_never_overwritten(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    with pytest.raises(FileExistsError, match="left alone"):
        OutputDir(spark, tmp_path).write_csv("numbers", spark.range(1))


def test_cleanup_only_deletes_versions_from_same_run(spark, tmp_path):
    (tmp_path / "totals").mkdir()
    (tmp_path / "totals" / "notes.txt").write_text("not ours")
    for out in (OutputDir(spark, tmp_path), OutputDir(spark, tmp_path)):
        for _ in range(15):
            with out.new_version("totals"):
                pass
    out.discard_own_old_versions("totals")
    retained_versions = [f"v{number:06d}" for number in (*range(1, 16), *range(21, 31))]
    assert sorted(path.name for path in (tmp_path / "totals").iterdir()) == [
        "notes.txt",
        *retained_versions,
    ]


def test_output_dir_defaults_to_unique_path_in_shared_dir(spark):
    first, second = OutputDir(spark), OutputDir(spark)
    assert first.path != second.path
    assert second.path.startswith(shared_dir(spark))


def test_cluster_requires_configured_shared_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session_stub("yarn", None))
    configured_session = session_stub("yarn", "hdfs:///scratch")
    assert shared_dir(configured_session) == "hdfs:///scratch"
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch"
    )
    assert Path(shared_dir(session_stub("local[2]", None))).is_dir()


@pytest.mark.parametrize("name", all_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--output" in capsys.readouterr().out


@pytest.fixture
def command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fareband.cli.build_session", lambda app_name: spark)
    return lambda *args: main([*args, "--output", str(tmp_path)])


def test_stages_run_individually_from_csv_input(spark, command_line, tmp_path, caplog):
    csv_path = tmp_path / "raw.csv"
    lines = (
        csv_line(id=str(id), origin=f"Stop {id % 5}", price=str(10 + id % 5))
        for id in range(200)
    )
    csv_path.write_text("\n".join([HEADER, *lines]))
    command_line(
        "clean_and_sample_offers",
        "--data",
        str(csv_path),
        "--source",
        "csv",
        "--share",
        "1",
    )
    for job in (
        "profile_column_counts",
        "encode_training_table",
        "feature_correlation_matrix",
    ):
        command_line(job)
    command_line("decision_tree_job", "--save-model")

    out = OutputDir(spark, tmp_path)
    score = out.read("accuracy/decision_tree").first()
    assert (score.n_train + score.n_test, score.accuracy) == (200, 1.0)
    assert f"{score.n_train} training rows, {score.n_test} test rows" in caplog.text
    assert out.latest("models/decision_tree") and not out.latest(
        "predictions/decision_tree"
    )


def test_cli_options_set_random_forest_hyperparameters(
    spark, command_line, awkward_dir, tmp_path
):
    command_line(
        "random_forest_job",
        "--data",
        awkward_dir,
        "--trees",
        "3",
        "--max-depth",
        "1",
        "--save-model",
    )
    forest = load_model(
        spark, OutputDir(spark, tmp_path).require("models/random_forest").path
    ).forest
    assert len(forest.trees) == 3
    assert max(tree.numNodes for tree in forest.trees) == 3


def test_report_is_saved_under_job_name(
    spark, command_line, awkward_dir, tmp_path, capsys
):
    command_line("cheapest_offers_preview", "--data", awkward_dir, "--rows", "3")
    assert OutputDir(spark, tmp_path).read("cheapest_offers_preview").count() == 3
    assert "vehicle_class" in capsys.readouterr().out
