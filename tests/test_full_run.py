"""The restartable run from CSV files to a model, and the command line."""

from functools import partial, wraps

import pyarrow.parquet as pq
import pytest

from creditloom import cli
from creditloom.jobs.full_run import PipelineRun
from creditloom.models.estimators import random_forest
from creditloom.plans.catalog import QUERIES
from tests.awkward_book import HEADER, csv_line

STAGES = ["ingest", "validate", "build_features", "train", "evaluate"]


class Stopped(Exception):
    """Stands for the process being killed."""


@pytest.fixture
def exports(small_book, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    lines = (
        pq.read_table(f"{small_book}/loan_csv_lines.parquet")
        .to_pandas()
        .sort_values("line_id")
    )
    for number, (_, texts) in enumerate(lines.groupby("file_name")["line_text"]):
        (folder / f"export-{number}.csv").write_text(
            "\n".join(texts) + "\n", encoding="utf-8"
        )
    return folder


def watched_run(spark, source, output, stop_after=None, trees=5):
    """Run with a small forest. Returns the stages that ran, and the summary if it got that far."""
    run = PipelineRun(
        spark, str(source), str(output), estimator=random_forest(trees, max_depth=3)
    )
    ran = []

    def watch(stage):
        @wraps(stage)
        def watched():
            ran.append(stage.__name__)
            figures = stage()
            if stage.__name__ == stop_after:
                raise Stopped
            return figures

        return watched

    for name in STAGES:
        setattr(run, name, watch(getattr(run, name)))
    try:
        return ran, run.run().first()
    except Stopped:
        return ran, None


def test_a_stopped_run_resumes_and_changed_input_starts_it_over(
    spark, exports, tmp_path
):
    attempt = partial(watched_run, spark, exports, tmp_path / "output")
    assert attempt(stop_after="build_features") == (STAGES[:3], None)
    next((tmp_path / "output" / "feature_file" / "features").glob("*.csv")).write_text(
        "loan_id,em"
    )

    ran, summary = attempt()
    assert ran == STAGES[2:]
    assert attempt() == ([], summary)

    (exports / "later.csv").write_text("a line made up to be rejected\n")
    ran, rerun = attempt()
    assert ran == STAGES
    changes = {"lines": summary.lines + 1, "rejected": summary.rejected + 1}
    assert rerun.asDict() == summary.asDict() | changes

    assert attempt(trees=6)[0] == ["train", "evaluate"]


def test_a_mixed_column_and_a_cut_short_header_lose_no_loan(spark, tmp_path):
    statuses = ["Fully Paid", "Charged Off"] * 10
    postcodes = [*range(1000, 1019), "SW1A"]
    loans = [
        f"{csv_line(loan_status=status)},{code}"
        for status, code in zip(statuses, postcodes)
    ]
    # The second header is cut short for the test.
    lines = [f"{HEADER},postcode", *loans[:10], HEADER[:-30], *loans[10:]]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    _, summary = watched_run(spark, tmp_path / "export.csv", tmp_path / "output")
    assert (summary.skipped, summary.rejected, summary.accepted) == (1, 1, 20)
    assert summary.train_rows + summary.test_rows == 20


def test_the_commands_chain_from_exports_to_scores(
    spark, exports, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def command(text):
        return cli.main(text.format(exports=exports, out=tmp_path).split())

    assert command("ingest --input {exports} --output {out}") == 0
    assert (
        command("features --input {out}/loans --format parquet --output {out}/built")
        == 0
    )
    train = (
        "train --features {out}/built --model-dir {out}/model --trees 5 --max-depth 3"
    )
    assert command(f"{train} --strict") == 1
    assert "holds nulls in" in capsys.readouterr().err
    assert command(train) == 0
    assert command("evaluate --model-dir {out}/model --output {out}") == 0
    assert "roc_auc" in capsys.readouterr().out
    assert (
        command("score --model-dir {out}/model --input {exports} --output {out}/scored")
        == 0
    )
    scores = spark.read.parquet(f"{tmp_path}/scored/scores")
    assert scores.count() == spark.read.parquet(f"{tmp_path}/loans").count()

    (tmp_path / "new.csv").write_text(
        f"application_id,{HEADER}\n{2**60 + 1},{csv_line()}\n"
    )
    score = "score --model-dir {out}/model --key application_id --output {out}/new --input {out}"
    assert command(f"{score}/new.csv") == 0
    assert spark.read.parquet(f"{tmp_path}/new/scores").first()[:2] == (2**60 + 1, True)
    assert command(f"{score}/absent.csv") == 1
    assert "absent.csv" in capsys.readouterr().err


def test_a_named_query_can_be_listed_and_stored(
    spark, small_book, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    folders = ["--data", small_book, "--output", str(tmp_path)]
    assert cli.main(["query", "cohort_signals", *folders]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4
    assert cli.main(["query", "cohort_signals", *folders, "--every", "1 hour"]) == 1
    assert "takes no --every" in capsys.readouterr().err
