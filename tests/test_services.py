"""Tests for HTTP service calls (with the network mocked) and rate limiting."""

import io
import random
import time
import urllib.request
from datetime import UTC, datetime
from itertools import pairwise
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from canvass.operators.calls import ServiceResponse, try_call
from canvass.operators.delivery import Notification, deliver
from canvass.operators.pacing import Clock, RateLimiter
from canvass.plans.candidates import call_recommender
from canvass.plans.outreach import live_paced_outreach
from canvass.reports.delivery import pacing_violations
from canvass.settings import RunSettings
from canvass.sources.endpoints import Endpoint
from canvass.sources.history import History
from canvass.sources.rehearsal import recorded_recommender
from canvass.sources.store import StoredTable
from canvass.sources.tables import Tables
from tests.cluster import CallLog, FakeClock
from tests.compare import to_sorted_tuples
from tests.samples import listing

# The URL and token are dummy values.
ENDPOINT = Endpoint(
    "https://hook.example/secret", {"Authorization": "token"}, timeout_seconds=5
)


def listed(n_jobs):
    return {
        "jobs": [(i, f"J{i}", "") for i in range(n_jobs)],
        "worklist_rows": [(i, f"J{i}", "", "", "") for i in range(n_jobs)],
    }


def test_posts_notification_as_json_with_stable_idempotency_key(monkeypatch):
    requests = []

    def urlopen(request, timeout):
        requests.append(request)
        assert timeout == 5
        return addinfourl(io.BytesIO("reçu".encode()), {}, request.full_url, 202)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    for pos in (1, 1, 2):
        notification = Notification("run", "J\n用", pos, "U", '{"name":"Zoë"}')
        assert ENDPOINT.notify(notification) == ServiceResponse(202, "reçu")

    assert (requests[0].method, requests[0].data.decode()) == ("POST", '{"name":"Zoë"}')
    assert requests[0].get_header("Content-type") == "application/json"
    assert requests[0].get_header("Authorization") == "token"
    first_key, retry_key, other_key = (
        request.get_header("Idempotency-key") for request in requests
    )
    assert first_key == retry_key != other_key
    assert "secret" not in repr(ENDPOINT) and "token" not in repr(ENDPOINT)


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            HTTPError("", 503, "busy", {}, io.BytesIO(b"later")),
            ServiceResponse(503, "later"),
        ),
        (URLError("refused"), ServiceResponse(None, error="<urlopen error refused>")),
        (TimeoutError(), ServiceResponse(None, error="TimeoutError")),
    ],
)
def test_distinguishes_http_errors_from_transport_errors(
    monkeypatch, failure, expected
):
    def urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert try_call(ENDPOINT.post, "{}") == expected


def test_post_follows_redirects_without_leaking_credentials(monkeypatch):
    redirects = {
        ENDPOINT.url: (307, "/new"),
        "https://hook.example/new": (308, "https://b.example/"),
    }
    requests = []

    def urlopen(request, timeout):
        requests.append(
            (request.method, request.data, request.get_header("Authorization"))
        )
        if request.full_url not in redirects:
            return addinfourl(io.BytesIO(b"got it"), {}, request.full_url, 200)
        status, target = redirects[request.full_url]
        raise HTTPError(
            request.full_url, status, "moved", {"Location": target}, io.BytesIO()
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert try_call(ENDPOINT.post, "{}") == ServiceResponse(200, "got it")
    assert requests == [("POST", b"{}", token) for token in ("token", "token", None)]

    for target, expected_error in (
        (ENDPOINT.url, "30 times"),
        ("file:///secrets", "web address"),
    ):
        redirects["https://b.example/"] = (307, target)
        response = try_call(ENDPOINT.post, "{}")
        assert response.status is None and expected_error in response.error


def test_calls_recommender_once_per_job_and_isolates_failures(
    spark, make_tables, output, tmp_path
):
    input_dir = make_tables(**listed(3))
    call_log = CallLog(tmp_path / "calls")

    def client(request):
        call_log.note(request)
        if '"J1"' in request:
            raise ConnectionError("reset")
        return ServiceResponse(200, "{}")

    for _ in range(2):
        assert to_sorted_tuples(
            call_recommender(spark, input_dir, client, output, callers=1)
        ) == [
            ("J0", 200, "{}", None),
            ("J1", None, None, "reset"),
            ("J2", 200, "{}", None),
        ]
    assert len(call_log.calls()) == 3


class OversleepingClock(Clock):
    def __init__(self, draw):
        self.draw, self.time = draw, draw.uniform(0, 100)

    def now(self):
        return self.time

    def sleep_until(self, wake_time):
        self.time = wake_time + self.draw.choice([0, 0.01, 0.099, 0.2, 45])


def test_rate_limit_holds_across_lanes_despite_stalls_and_oversleeping():
    rng, start_times = random.Random(6), []
    for lane in range(4):
        limiter = RateLimiter(clock=OversleepingClock(rng))
        for _ in range(200):
            start_times.append(limiter.wait_for_turn(lane, 4, not_before=500))
            limiter.clock.time += rng.choice([0, 0.3, 9.99, 300])
    assert min(start_times) >= 500
    assert (
        min(later - earlier for earlier, later in pairwise(sorted(start_times))) >= 10
    )


def test_live_run_enforces_rate_limit_across_workers_and_batches(
    spark, make_tables, output
):
    responses = [(f"J{i}", 200, listing("a", "b"), None) for i in range(6)]
    tables = Tables.in_folder(spark, make_tables(**listed(6), responses=responses))
    settings = RunSettings(
        "live", start=datetime.now(UTC), gap_seconds=0.05, wave_size=8, lanes=3
    )

    def sender(notification):
        time.sleep(0.2 if notification.job_global_id == "J1" else 0)
        return ServiceResponse(200)

    recommender = recorded_recommender(tables.read("responses"))
    receipts_df = live_paced_outreach(
        spark, tables, output, settings, recommender, sender
    )
    assert receipts_df.count() == 12
    assert (
        pacing_violations(spark, Tables(spark, receipts=receipts_df), 0.05).collect()
        == []
    )


def make_live_run_inputs(spark, make_tables, lengths):
    """Build input tables and a stub recommender that returns `lengths[i]` candidates for job i."""
    bodies = (listing(*(f"U{i}" for i in range(length))) for length in lengths)
    responses = [(f"J{i}", 200, body, None) for i, body in enumerate(bodies)]
    tables = Tables.in_folder(
        spark, make_tables(**listed(len(lengths)), responses=responses)
    )
    return tables, recorded_recommender(tables.read("responses"))


def test_crash_on_last_send_retries_only_that_request(
    spark, make_tables, output, tmp_path
):
    (tables, recommender), call_log = make_live_run_inputs(
        spark, make_tables, [300]
    ), CallLog(tmp_path / "posts")
    history = History.copy_of(tables, str(tmp_path / "real history"))

    def sender(notification):
        call_log.note(notification.pos)
        if notification.pos == 300 and len(call_log.calls()) == 300:
            raise SystemExit("the worker is gone")
        return ServiceResponse(200)

    def start_run():
        args = (
            spark,
            tables,
            output,
            RunSettings("live"),
            recommender,
            sender,
            history,
        )
        return live_paced_outreach(*args, clock=FakeClock())

    with pytest.raises(Exception, match="the worker is gone"):
        start_run()
    assert history.read().count() == 200
    assert start_run().count() == history.read().count() == 300
    assert call_log.calls() == [(pos,) for pos in [*range(1, 301), 300]]


def test_batches_skip_aborted_jobs_and_read_only_their_own_receipts(
    spark, make_tables, output, monkeypatch
):
    (tables, recommender), original_load, folder_counts = (
        make_live_run_inputs(spark, make_tables, [7, 2]),
        StoredTable.load,
        [],
    )

    def spy_load(table, folders):
        folder_counts.extend([len(folders)] * table.path.endswith("receipts"))
        return original_load(table, folders)

    def sender(notification):
        return ServiceResponse(
            None if (notification.job_global_id, notification.pos) == ("J0", 2) else 200
        )

    monkeypatch.setattr(StoredTable, "load", spy_load)
    args = (
        spark,
        tables,
        output,
        RunSettings("live", wave_size=3),
        recommender,
        sender,
    )
    receipts_df = live_paced_outreach(*args, clock=FakeClock())
    attempts = to_sorted_tuples(receipts_df.select("job_global_id", "pos"))
    assert attempts == [("J0", 1), ("J0", 2), ("J1", 1), ("J1", 2)]
    assert folder_counts[:3] == [1, 1, 1]


@pytest.mark.parametrize(
    ("n_jobs", "after_reply", "mean_gap"),
    [(1, False, 10.1), (3, False, 10.1), (3, True, 19)],
)
def test_idle_lanes_do_not_consume_time_slots(spark, n_jobs, after_reply, mean_gap):
    outbox_df = spark.range(60).selectExpr(
        "'run' AS run_id",
        f"string(id % {n_jobs}) AS job_global_id",
        f"id % {n_jobs} * 3 AS lane",
        "0 AS job_pos",
        "int(id) AS pos",
        "'U' AS candidate_id",
        "'{}' AS body",
    )
    limiter = RateLimiter(clock=FakeClock(), after_reply=after_reply)

    def slow_sender(notification):
        limiter.clock.time += 9
        return ServiceResponse(200)

    send_times = sorted(
        row.sent_at for row in deliver(outbox_df, slow_sender, 8, limiter).collect()
    )
    gaps = [
        (later - earlier).total_seconds() for earlier, later in pairwise(send_times)
    ]
    assert gaps == [pytest.approx(mean_gap)] * 59
