"""End-to-end CLI tests, from CSV ingestion to lookup queries. The malformed records are synthetic."""

import json

import pytest

from fleetgauge import cli
from fleetgauge.storage.table import Table
from tests.build import (
    HEADER,
    ack,
    write_landing_file,
    lease,
    queued_message,
    record,
    values,
    write_export,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command, status=0):
        assert cli.main(command.split()) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_export_is_sent_loaded_and_queried(run, tmp_path):
    write_export(
        tmp_path / "in/a.csv",
        HEADER,
        record(value="71.5"),
        record(gpu_id="1", value="hot"),
        "broken",
    )
    store_arg = f"--store {tmp_path}/store"
    noon = "2026-03-08T12:00:00Z"

    assert run(f"check-exports {tmp_path}/in --strict") == []
    assert run(
        f"send-exports {tmp_path}/in --output {tmp_path}/sent --read-at {noon}"
    ) == [{"sent": 2, "bad": 1}]
    load_counts = run(
        f"load-json-lines {tmp_path}/sent/run-*/messages {store_arg} --output {tmp_path}/out"
    )
    assert load_counts == [{"consumed": 2, "invalid": 1, "added": 1, "taken": 0}]
    assert (
        run(f"load-sent {tmp_path}/sent {store_arg} --output {tmp_path}/again")[0][
            "taken"
        ]
        == 1
    )
    assert run(f"gpus {store_arg}") == [
        {"id": "GPU-a", "hostname": "node-1", "gpu_id": "0", "model_name": "M1"}
    ]
    assert [
        entry["value"] for entry in run(f"telemetry GPU-a {store_arg} --now {noon}")
    ] == [71.5]
    assert run(f"telemetry GPU-b {store_arg}", status=3) == []
    assert run(f"telemetry GPU-a {store_arg} --start yesterday", status=2) == []


def test_store_is_built_from_logs_maintained_and_served(run, awkward_archive, tmp_path):
    def log_path(name):
        return f"{awkward_archive}/{name}.parquet"

    store_arg = f"--store {tmp_path}/store"
    load_counts = run(f"load-readings {log_path('gpu_metrics')} {store_arg}")
    load_counts += run(
        f"load-polls {log_path('consume_responses')} {store_arg} --output {tmp_path}/polls --writers 2"
    )
    load_counts += run(f"load-messages {log_path('queue_messages')} {store_arg}")
    total_added = sum(counts["added"] for counts in load_counts)

    assert (
        sum(day["readings"] for day in run(f"compact {store_arg} --before 2026-03-10"))
        == total_added
    )
    run(f"rollup {store_arg} --table {tmp_path}/hourly")
    assert (
        sum(group["readings"] for group in run(f"show {tmp_path}/hourly"))
        == total_added
    )
    run(
        f"train temperature {store_arg} --cut 2026-03-09T00:00:00Z --model {tmp_path}/model"
    )
    for command in (
        f"acknowledge-polls {log_path('consume_responses')} {store_arg}",
        f"accept-requests {log_path('publish_requests')}",
        f"serve {log_path('api_requests')} {store_arg} --cap 3",
        f"recent {store_arg} --now 2026-03-09T00:00:00Z",
        f"history {store_arg}",
        f"predict temperature {store_arg} --model {tmp_path}/model",
    ):
        output_dir = tmp_path / command.split()[0]
        run(f"{command} --output {output_dir}")
        assert any(
            part_file.stat().st_size for part_file in output_dir.rglob("part-*")
        ), command
    run(f"load-database {log_path('queue_messages')} --database {tmp_path}/readings.db")
    assert (tmp_path / "readings.db").exists()

    run(f"refresh-gpus {store_arg} --gpu-list {tmp_path}/list")
    assert run(f"gpus {store_arg} --gpu-list {tmp_path}/list") == run(
        f"gpus {store_arg}"
    )


def test_watch_exports_accepts_load_options(run, tmp_path):
    write_export(
        tmp_path / "in/a.csv", HEADER, record(-5, hostname=""), "broken", record()
    )
    path_args = f"--store {tmp_path}/store --output {tmp_path}/out --progress {tmp_path}/progress"
    run(
        f"watch exports {tmp_path}/in {path_args} --time source --bad-limit 1 --reader-host reader-1"
    )
    stored_rows = [
        (row["ts"], row["hostname"]) for row in run(f"show {tmp_path}/store")
    ]
    assert stored_rows == [("2026-03-07T23:59:55.000000Z", "reader-1")]


def test_ledger_accepts_queue_options(run, sample_archive, tmp_path):
    command = f"ledger {sample_archive} --table {tmp_path} --now 2026-03-09T00:00:00Z --reaper-interval 2.5"
    assert "dropped" in [row["state"] for row in run(command)]
    assert "dropped" not in [
        row["state"] for row in run(f"{command} --max-attempts 99")
    ]


def test_live_table_is_updated_from_landing_directory(spark, run, tmp_path):
    write_landing_file(tmp_path, "queue_messages", [queued_message("m1", 0)])
    write_landing_file(tmp_path, "deliveries", [lease("d1", "m1", 1)])
    write_landing_file(tmp_path, "ack_requests", [ack(1, 2, "d1")])
    run(
        f"keep ledger {tmp_path} --table {tmp_path}/table --progress {tmp_path}/progress"
    )
    assert values(Table(spark, tmp_path / "table").read(), "message_id", "state") == [
        ("m1", "acked")
    ]
    assert run(f"live-states {tmp_path}/table --tidy") == [
        {"state": "acked", "count": 1}
    ]


def test_reports_are_run_by_name(run, sample_archive):
    (snapshot,) = run(f"report queue_snapshot {sample_archive}")
    assert snapshot["total_published"] > 0
    assert run(f"report top_energy_gpus {sample_archive} --metrics dcgm") == []
    run(f"report nonsense {sample_archive}", status=2)


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in cli.COMMANDS]
)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"fleetgauge {name}" in capsys.readouterr().out
