"""End-to-end CLI tests, from polling to reports. The responses and API key are fake."""

import json

import pytest

from chartstate.catalog import QUERIES
from chartstate.cli import main
from tests.support import (
    timestamp_at,
    make_message,
    make_page,
    collect_rows,
    video,
    write_dataset,
    write_rows,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the parsed report."""

    def run_command(line):
        main(line.replace("~", str(tmp_path)).split())
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def inputs(tmp_path):
    write_dataset(
        tmp_path / "in",
        video_log=[
            make_message(0, video("a", 1)),
            make_message(1, b"{", 30),
            make_message(2, video("a", 2), 60),
        ],
        video_records=[{"record_id": 1, "observed_at": timestamp_at(-5), "id": "b"}],
        video_store=[{"id": "c"}],
    )


def test_polled_charts_are_loaded_into_database(run, spark, tmp_path, monkeypatch):
    monkeypatch.setenv("CHART_KEY", "made-up")
    (tmp_path / "charts.csv").write_text("chart_id,region\n1,FR\n2,DE\n3,JP\n")
    (tmp_path / "FR-2-made-up").write_text(json.dumps({"items": [*map(video, "abc")]}))
    (tmp_path / "DE-2-made-up").write_text("<html>")

    url = "file://~/{region}-{limit}-$CHART_KEY"
    poll_report = run(
        f"poll --charts ~/charts.csv --url {url} --pages ~/pages --limit 2"
    )
    workflow_report = run(
        "workflow --pages ~/pages --log ~/log --table sqlite:~/videos.db --quarantine ~/refused"
        " --checkpoint ~/progress --limit 2 --regions"
    )

    assert poll_report == {"polls": 3, "answered": 2}
    pages = spark.read.parquet(f"{tmp_path}/pages")
    assert collect_rows(pages, "region", "status") == [
        ("DE", 200),
        ("FR", 200),
        ("JP", None),
    ]
    assert workflow_report == {
        "ingest": {"pages": 3, "failed_pages": 2, "messages": 2},
        "refresh": {"messages": 2, "refused": 0, "upserted": 2},
    }
    assert run("ingest --pages ~/pages --log ~/other-log")["messages"] == 3


def test_all_refresh_modes_produce_same_table(run, inputs):
    common_args = "--log ~/in/video_log.parquet --quarantine ~/refused"
    assert run(f"refresh {common_args} --table ~/whole") == {
        "messages": 3,
        "refused": 1,
        "upserted": 1,
    }
    run(f"refresh {common_args} --table sqlite:~/resumed.db --offsets ~/offsets")
    run(f"refresh-stream {common_args} --table ~/streamed --checkpoint ~/progress")
    range_args = "--start 2025-03-30T01:00Z --until 2025-04-01"
    range_report = run(f"refresh-range {common_args} --table ~/ranged {range_args}")
    run("republish --table ~/whole --log ~/seeded")
    run("refresh-strict --log ~/seeded --table ~/strict")

    assert range_report["messages"] == 1
    for i, target in enumerate(
        ["sqlite:~/resumed.db", "~/streamed", "~/ranged", "~/strict"]
    ):
        reconcile_report = run(
            f"reconcile --table {target} --against ~/whole --output ~/diff{i}"
        )
        assert reconcile_report == {"differences": 0}


@pytest.mark.parametrize(
    ("line", "report"),
    [
        ("import-table --source ~/in/video_store.parquet --table ~/t", {"rows": 1}),
        (
            "load-records --records ~/in/video_records.parquet --table ~/t",
            {"records": 1},
        ),
        ("rebuild --records ~/in/video_records.parquet LOG --output ~/t", {"rows": 2}),
        (
            "refresh-stream LOG --table sqlite:~/t --quarantine ~/q --checkpoint ~/c",
            {"batches": 1},
        ),
        (
            "widen LOG --table ~/t --quarantine ~/q",
            {"added": ["favoriteCount", "categoryId", "tags"]},
        ),
        ("archive LOG --output ~/t", {"added": 3}),
        ("compact LOG --output ~/t", {"kept": 2, "dropped": 1}),
        ("live sessions LOG --output ~/t --checkpoint ~/c", {"rows": 2}),
        ("query merge_change_feed --data ~/in --output ~/t", {"rows": 1}),
    ],
)
def test_command_prints_expected_report(run, inputs, line, report):
    assert run(line.replace("LOG", "--log ~/in/video_log.parquet")) == report


def test_live_tables_with_a_second_input(run, inputs, tmp_path):
    write_rows(
        tmp_path / "pages" / "1.parquet",
        "chart_pages",
        [make_page(1, [*map(video, "ax")])],
    )
    run("import-table --source ~/in/video_store.parquet --table sqlite:~/videos.db")
    log_arg = "--log ~/in/video_log.parquet"

    new_videos_report = run(
        f"live-new-videos {log_arg} --table sqlite:~/videos.db --output ~/a --checkpoint ~/b"
    )
    lag_report = run(
        f"live-delivery-lag {log_arg} --pages ~/pages --output ~/c --checkpoint ~/d"
    )

    assert new_videos_report == lag_report == {"rows": 1}


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert "refresh_video_table" in descriptions
