"""Tests for event delivery and the sync log, using synthetic events and local-only receivers."""

import json
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from ledgerloom.delivery.payloads import get_pending_events
from ledgerloom.delivery.receivers import StubReceiver, FolderReceiver
from ledgerloom.delivery.sync import (
    SYNC_LOG,
    Delivery,
    read_log,
    require_accepted,
    retry_failed,
    run_hourly_sync,
    send_backlog,
)
from ledgerloom.errors import CheckFailed, InvalidRequest
from ledgerloom.operators.frames import derive, from_rows
from ledgerloom.plans.cycles import run_evening_cycle
from ledgerloom.plans.warehouse import Build
from ledgerloom.sources.files import Folder
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import ParquetFolder
from tests.support import parse_utc, collect_sorted_rows

START = parse_utc("2026-03-01")


@pytest.fixture
def exported(spark):
    """Build events i0 to i6 at half-second intervals from START, plus one event before START."""
    event_times = [(f"i{i}", START + timedelta(seconds=i / 2)) for i in range(-1, 7)]
    return derive(
        from_rows(
            spark, reversed(event_times), "insert_id string, event_time timestamp"
        ),
        event_name="'PIN Set'",
        distinct_id="'C00001'",
        source_event_id="insert_id",
        event_source="'test'",
        event_properties="""'{"platform":"web","email":"nobody@mail.example"}'""",
    )


def read_outbox_requests(outbox: Path) -> list[list[str]]:
    return sorted(
        [
            json.loads(line)["properties"]["$insert_id"]
            for line in file.read_text().splitlines()
        ]
        for file in outbox.glob("*.jsonl")
    )


def send_pending_events(events_df, store, config):
    return send_backlog(
        get_pending_events(events_df, read_log(store), START), store, config
    )


def test_backlog_is_sent_oldest_first_and_only_once(exported, store, tmp_path):
    sent_df = send_pending_events(
        exported,
        store,
        Delivery(FolderReceiver((tmp_path / "first").as_uri()), START, request_size=3),
    )
    assert read_outbox_requests(tmp_path / "first") == [
        ["i0", "i1", "i2"],
        ["i3", "i4", "i5"],
        ["i6"],
    ]
    assert collect_sorted_rows(
        sent_df.filter("insert_id = 'i4'"), "request_number", "position", "was_retry"
    ) == [(2, 2, False)]
    assert collect_sorted_rows(
        read_log(store).filter("insert_id = 'i1'"), "event_time", "sync_status"
    ) == [(START, "success")]

    assert send_pending_events(
        exported, store, Delivery(FolderReceiver((tmp_path / "second").as_uri()), START)
    ).isEmpty()
    assert read_outbox_requests(tmp_path / "second") == []


def test_restart_sends_only_failed_or_unlogged_events(exported, store):
    def flaky_receiver(payloads):
        if '"i2"' in payloads[0]:
            raise TimeoutError("no answer")
        return 200, "y" * 2001

    allowed_commits = [Folder.publish_text]
    with patch.object(
        Folder, "publish_text", lambda *args: allowed_commits.pop()(*args)
    ), pytest.raises(IndexError):
        send_pending_events(
            exported,
            store,
            Delivery(flaky_receiver, START, request_size=2, requests_per_commit=2),
        )
    assert collect_sorted_rows(
        read_log(store), "insert_id", "response_code", "response_body"
    )[1:] == [
        ("i1", 200, "y" * 2000 + "...(truncated)"),
        ("i2", None, "no answer"),
        ("i3", None, "no answer"),
    ]
    resent_df = send_pending_events(exported, store, Delivery(StubReceiver(), START))
    assert collect_sorted_rows(resent_df, "insert_id", "was_retry") == [
        (f"i{i}", i < 4) for i in range(2, 7)
    ]
    assert collect_sorted_rows(read_log(store), "sync_status") == [("success",)] * 7


def test_receiver_error_fails_only_affected_request(exported, store, tmp_path):
    def flaky_receiver(request):
        with open(tmp_path / f"request {request.number}", "a") as call_log:
            call_log.write("x")
        if request.number == 2:
            raise ValueError("unreadable answer")
        return ("no code", None) if request.number == 3 else (200, None)

    sent_df = send_pending_events(
        exported.filter("insert_id <> 'i6'"),
        store,
        Delivery(flaky_receiver, START, request_size=2, senders=1),
    )
    assert [call_log.read_text() for call_log in tmp_path.glob("request *")] == [
        "x"
    ] * 3
    assert (
        collect_sorted_rows(read_log(store), "sync_status")
        == [("failed",)] * 4 + [("success",)] * 2
    )
    assert ("i2", None, "unreadable answer") in collect_sorted_rows(
        read_log(store), "insert_id", "response_code", "response_body"
    )
    with pytest.raises(CheckFailed, match="4 events"):
        require_accepted(sent_df)

    states_df = retry_failed(
        exported.filter("insert_id <> 'i5'"), store, Delivery(StubReceiver(), START)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(states_df, "insert_id", "state", "resent")
    ] == [
        ("untried", False),
        *[("delivered", False)] * 2,
        *[("delivered", True)] * 3,
        ("orphaned", False),
        ("untried", False),
    ]


def test_events_can_be_delivered_during_evening_cycle(
    exported, store, empty_bank, tmp_path
):
    exported.createOrReplaceTempView("own_export")
    sources = ParquetFolder(store.spark, empty_bank)
    delivery_store = TableStore(store.spark, str(tmp_path / "delivery"))
    config = Delivery(StubReceiver(), START, "own_export")
    build_and_test = Build.build_and_test

    def deliver_then_build(*args):
        run_hourly_sync(sources, delivery_store, config)
        send_pending_events(exported, store, config)
        return build_and_test(*args)

    with patch.object(Build, "build_and_test", deliver_then_build):
        run_evening_cycle(sources, store)
    assert store.current().exists("daily_finance_kpis")
    assert read_log(store).count() == read_log(delivery_store).count() == 7


def test_hourly_sync_previews_on_dry_run_and_creates_log_on_real_run(
    exported, store, empty_bank, tmp_path
):
    exported.createOrReplaceTempView("own_export")
    sources = ParquetFolder(store.spark, empty_bank)
    config = Delivery(
        FolderReceiver((tmp_path / "outbox").as_uri()),
        START,
        "own_export",
        request_size=2,
    )

    preview = collect_sorted_rows(
        run_hourly_sync(sources, store, config, dry_run=True), "insert_id", "payload"
    )
    assert [insert_id for insert_id, _ in preview] == ["i0", "i1"]
    assert "platform" in preview[0][1]
    assert "email" not in preview[0][1]
    assert (
        read_outbox_requests(tmp_path / "outbox"),
        store.current().exists(SYNC_LOG),
    ) == ([], False)

    run_hourly_sync(sources, store, config, parse_utc("2026-04-01"))
    assert read_outbox_requests(tmp_path / "outbox") == [["i0", "i1"]]
    assert (
        collect_sorted_rows(read_log(store), "export_table", "synced_at")
        == [("own_export", parse_utc("2026-04-01"))] * 2
    )


@pytest.mark.parametrize(
    "name",
    ["", "a.b.c", "1st", "events; DROP TABLE x", "events\n", "`events`", "événements"],
)
def test_rejects_invalid_export_table_name(name):
    with pytest.raises(InvalidRequest):
        Delivery(StubReceiver(), START, name)
