"""End-to-end CLI tests that invoke commands as a scheduler would."""

import json
import shlex
from pathlib import Path

import pytest

from aspectflow.cli import build_parser, main
from aspectflow.plans import streams_sql
from aspectflow.plans.defaults import SERVED_MODEL
from aspectflow.sources.database import JDBC_URL_CONF_KEY
from aspectflow.sources.snapshots import SnapshotTable
from tests.odd_tables import GOOD_MODEL, TABLES, VOCAB, make_cue_network
from tests.support import (
    add_file,
    assert_matches_sql,
    result_row,
    rows,
    session_settings,
)

TRAIN_CSV, TEST_CSV = (TABLES["review_files"][index]["content"] for index in (0, 5))


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands ``@`` to the temp directory and ``DATA`` to the edge-case data directory."""
    (tmp_path / "train.csv").write_bytes(TRAIN_CSV.encode())
    (tmp_path / "test.csv").write_bytes(TEST_CSV.encode())

    def run_command(line, status=0):
        argv = [
            arg.replace("@", f"{tmp_path}/").replace("DATA", odd_dir)
            for arg in shlex.split(line)
        ]
        assert main(argv, spark) == status

    return run_command


def test_every_command_supports_help(capsys):
    commands_help = (
        build_parser().format_help().split("command\n", 1)[1].split("options:")[0]
    )
    for command in [
        line.split()[0] for line in commands_help.splitlines() if line[4:5].isalpha()
    ]:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
    assert "default: 10 seconds" in " ".join(capsys.readouterr().out.split())


def test_pipeline_runs_from_csv_to_model_serving_and_dashboard(
    spark, run, tmp_path, capsys
):
    run("check-datasets --train-csv @train.csv --test-csv @test.csv")
    run("init-registry --registry @registry")
    run(
        "retrain --train-csv @train.csv --test-csv @test.csv --registry @registry --output @models --epochs 1"
    )
    scoring_args = "--topic @topic --registry @registry --results @results --rejects @rejects --checkpoint @state --drain"
    run(f"publish-and-score --test-csv @test.csv --refused @refused {scoring_args}")
    run("publish --train-csv @train.csv --topic @topic --refused @refused")
    run(f"score-stream {scoring_args}")
    run("refresh-dashboard --results @results --output @panels --lookback '1 hour'")

    panels_df = SnapshotTable(spark, f"{tmp_path}/panels").read()
    assert rows(panels_df.filter("measure = 'total_reviews'").select("value")) == [
        (170,)
    ]
    run("show @registry")
    assert "Training metrics: " in capsys.readouterr().out


def test_deploys_imported_network_through_jdbc_registry(spark, run, tmp_path):
    (tmp_path / "network.onnx").write_bytes(make_cue_network(750))
    (tmp_path / "tokens.json").write_text(json.dumps(VOCAB))
    run(
        "import-network --network @network.onnx --vocabulary @tokens.json --output @imported"
    )
    with session_settings(
        spark, {JDBC_URL_CONF_KEY: f"jdbc:derby:memory:{tmp_path.name};create=true"}
    ):
        run("init-registry --registry jdbc:versions")
        run(
            "register --model @imported --reviews @test.csv --registry jdbc:versions --as-of 2024-02-01"
        )
        run(
            "deploy --candidate @imported --reviews @test.csv --registry jdbc:versions --auto-deploy"
        )
        run(
            "train --reviews @train.csv --registry jdbc:versions --output @models --epochs 1"
        )
        run(
            "score-table --reviews DATA/scored_reviews.parquet --registry jdbc:versions --output @scored"
        )
    version_counts_df = (
        spark.read.parquet(f"{tmp_path}/scored").groupBy("model_version").count()
    )
    assert rows(version_counts_df) == [
        ("v_20240201_000000", len(TABLES["scored_reviews"]))
    ]


def test_results_are_stored_summarised_rescored_and_exported(spark, run, tmp_path):
    run("store-results --delivery DATA/scored_reviews.parquet --results @results")
    run("merge-daily-summary --results @results --output @summary")
    run(
        f"rescore --results @results --models DATA --model {GOOD_MODEL} --output @rescored --as-of 2024-01-31"
    )
    run(
        "distribution --results @results --aspect price --hours 1 24 --as-of 2024-01-31"
    )
    run("export --results @results --output @export")
    assert SnapshotTable(spark, f"{tmp_path}/rescored").read().count() == len(
        TABLES["scored_reviews"]
    )
    expected_header = (
        "id Review Price Shipping Outlook Quality Size Service General Others Time"
    )
    assert spark.read.parquet(f"{tmp_path}/export").columns == expected_header.split()


def test_backfill_and_compaction_preserve_all_results(spark, run, tmp_path):
    run("store-results --delivery DATA/scored_reviews.parquet --results @results")
    backfill_args = (
        f"--topic DATA/review_messages.parquet --models DATA --model {GOOD_MODEL}"
    )
    run(
        f"backfill {backfill_args} --results @results --journal @journal --summary @summary"
    )
    add_file(tmp_path, "scored_reviews", [result_row(-7, None)])
    run("store-results --delivery @scored_reviews.parquet --results @results")
    stored_count = spark.read.parquet(f"{tmp_path}/results").count()

    run("compact-results --results @results --grace-hours 0 --expired @expired")
    for (path,) in rows(spark.read.parquet(f"{tmp_path}/expired")):
        Path(path).unlink()
    run("export --results @results --output @export")
    assert (
        spark.read.parquet(f"{tmp_path}/export").count()
        == stored_count
        > len(TABLES["scored_reviews"]) + 1
    )
    run(
        "live-counts --results @results --output @report --checkpoint @state --drain",
        status=1,
    )


def test_live_dashboard_refreshes_from_jdbc_table(spark, run, tmp_path):
    with session_settings(
        spark, {JDBC_URL_CONF_KEY: f"jdbc:derby:memory:{tmp_path.name};create=true"}
    ):
        run(
            "store-results --delivery DATA/scored_reviews.parquet --results jdbc:results"
        )
        run(
            "live-dashboard --results jdbc:results --output @page --seconds 0 --refreshes 2"
        )
    dashboard_table = SnapshotTable(spark, f"{tmp_path}/page")
    assert (
        dashboard_table.current().number,
        dashboard_table.read().filter("measure = 'Review'").count(),
    ) == (2, 20)


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        (
            "live-counts --results DATA/scored_reviews.parquet",
            "STREAM_DASHBOARD_COUNTS",
        ),
        ("live-trend --results DATA/scored_reviews.parquet", "STREAM_SENTIMENT_TREND"),
        (
            "live-complaints --results DATA/scored_reviews.parquet",
            "STREAM_LATEST_COMPLAINTS",
        ),
        (
            "live-topic-health --topic DATA/review_messages.parquet",
            "STREAM_TOPIC_HEALTH",
        ),
        (
            f"live-hourly-sentiment --topic DATA/review_messages.parquet --models DATA --model {SERVED_MODEL}",
            "STREAM_EVENT_TIME_SENTIMENT",
        ),
        (
            "live-accuracy --outputs DATA/model_outputs.parquet --reviews DATA/test_reviews.parquet",
            "STREAM_LIVE_ACCURACY",
        ),
    ],
)
def test_streaming_report_matches_reference_sql(
    spark, run, odd_dir, tmp_path, line, statement
):
    run(f"{line} --output @report --checkpoint @state --drain")
    assert_matches_sql(
        SnapshotTable(spark, f"{tmp_path}/report").read(),
        odd_dir,
        getattr(streams_sql, statement),
    )


@pytest.mark.parametrize(
    "line",
    [
        "live-alerts --results DATA/scored_reviews.parquet",
        "drop-resends --topic DATA/review_messages.parquet",
    ],
)
def test_append_only_stream_writes_plain_parquet(spark, run, tmp_path, line):
    run(f"{line} --output @log --checkpoint @state --drain")
    assert spark.read.parquet(f"{tmp_path}/log").count() > 0


def test_builtin_query_uses_as_of_time(spark, run, tmp_path):
    run("query overall_stats --data DATA --as-of 2030-01-01 --output @stats")
    assert set(
        rows(spark.read.parquet(f"{tmp_path}/stats").select("total_reviews"))
    ) == {(0,)}


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("check-datasets --train-csv @train.csv", "no usable records in: test"),
        ("check-datasets", "give either --files"),
        ("evaluate --reviews @test.csv --model @nothing", "no model is saved"),
        (
            f"evaluate --reviews DATA/scored_reviews.parquet --models DATA --model {GOOD_MODEL}",
            "label_price",
        ),
        ("promote --registry @nothing --model any", "no table has been written"),
        ("query holdout_split --data DATA --as-of 2024-01-01", "has no report time"),
    ],
)
def test_invalid_input_exits_nonzero_and_logs_reason(run, caplog, line, reason):
    run(line, status=1)
    assert reason in caplog.text
