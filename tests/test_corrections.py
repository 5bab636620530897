"""Landing again, going on after stops, and correcting published layers, on made-up answers."""

import pytest
from pyspark.sql import functions as F

from kegline.plans import ingest, sync
from kegline.plans.layers import read_gold, refresh_layers
from kegline.sources import snapshots, versioned
from kegline.tables import CURATED_SCHEMA

REQUESTS = "request_id bigint, run_stamp string, page int, per_page int, url string"
LOG = "response_id bigint, request_id bigint, attempt int, received_at timestamp, status int, content_type string, body string"
DAYS = ["20250101000000", "20250102000000", "20250103000000"]


def page(*rows):
    return "[" + ",".join(f'{{"name":"n","type":"{t}","city":"{c}","state":"S"}}' for t, c in rows) + "]"


def counts(df):
    return {(r["type"], r["city"]): r["count"] for r in df.collect()}


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame([(1, DAYS[1], 1, 50, "u1"), (2, DAYS[1], 2, 50, "u2"), (3, DAYS[2], 1, 50, "u3")], REQUESTS)


def log(spark, *rows):
    return spark.createDataFrame([(i, q, a, None, s, None, b) for i, (q, a, s, b) in enumerate(rows)], LOG)


def test_a_failed_run_can_be_resumed_on_the_same_bronze(spark, scratch, requests):
    bronze, silver, gold = (f"{scratch}/{n}" for n in ("bronze", "silver", "gold"))
    run = requests.where(F.col("run_stamp") == DAYS[1])
    failing = log(spark, (1, 1, 200, page(("micro", "X"))), (2, 1, 500, None))
    alerts = []
    for _ in range(2):  # started again, it fails again instead of stumbling over its own snapshot
        assert ingest.scheduled_run(run, failing, bronze, silver, gold, alert=alerts.append).refreshed is None
    assert len(alerts) == 2 and not snapshots.landed_snapshots(spark, bronze)[DAYS[1]].complete
    sent = []

    def send(pending, attempt):
        sent.extend(r.request_id for r in pending.collect())
        return log(spark, (2, 1, 200, page(("nano", "Y")))).drop("response_id", "attempt")

    resume = (run, failing, send, f"{scratch}/log", bronze, silver, gold, DAYS[1])
    assert ingest.resume_run(*resume, retry_delay_s=0).refreshed is not None
    assert counts(read_gold(spark, gold)) == {("micro", "X"): 1, ("nano", "Y"): 1} and sent == [2]
    assert ingest.resume_run(*resume, retry_delay_s=0).fetch is None and sent == [2]  # nothing is left to fetch


@pytest.mark.parametrize("stop_at", ["write_lines", "change_manifest", "after"])
def test_landing_can_stop_anywhere_and_start_again(spark, scratch, requests, monkeypatch, stop_at):
    answers = log(spark, (1, 1, 200, page(("micro", "X"))), (2, 1, 200, "[]"), (3, 1, 200, page(("nano", "Y"))))
    job = (requests, ingest.recorded_answers(answers), f"{scratch}/log", f"{scratch}/bronze")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    if stop_at == "after":
        ingest.fetch_and_land(*job, retry_delay_s=0)
    else:
        with monkeypatch.context() as m:
            m.setattr(ingest if stop_at == "write_lines" else snapshots, stop_at, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                ingest.fetch_and_land(*job, retry_delay_s=0)
        assert snapshots.landed_snapshots(spark, f"{scratch}/bronze") == {}
    result = ingest.fetch_and_land(*job, retry_delay_s=0)
    assert sorted((r.run_stamp, r.type) for r in ingest.read_landed(spark, f"{scratch}/bronze", result.stamps).collect()) == [
        (DAYS[1], "micro"), (DAYS[2], "nano")]


def test_unknown_fields_reach_bronze_as_sent(spark, scratch, requests):
    body = ('[{"name": "x", "rating": 4.50, "id": 123456789012345678901, "open": {"mon" : [1, "a  b", null]}, "gone": null, "name": "\\u00e9 \\"q\\""},\n'
            ' 5, "text", {}, {"_fetch": 1, "type": "t"}]')
    answers = log(spark, (3, 1, 200, body))
    result = ingest.fetch_to_bronze(requests.where("request_id = 3"), answers, f"{scratch}/bronze")
    got = ingest.read_sent_fields(spark, f"{scratch}/bronze", result.stamps).orderBy("position", "field").collect()
    assert [tuple(r)[2:] for r in got] == [
        (0, "gone", "null", None), (0, "id", "number", "123456789012345678901"), (0, "name", "string", 'é "q"'),
        (0, "open", "object", '{"mon":[1,"a  b",null]}'), (0, "rating", "number", "4.50"),
        (1, None, "number", "5"), (2, None, "string", "text"), (4, "type", "string", "t")]
    known = ingest.read_landed(spark, f"{scratch}/bronze", result.stamps).collect()
    assert sorted((r.name or "", r.type or "", r.request_id) for r in known) == [("", "", 3)] * 3 + [("", "t", 3), ('é "q"', "", 3)]
    twice = log(spark, (1, 1, 200, '[{"Name": "x", "name": "y"}]'), (2, 1, 200, "[]"))  # names that can't both be columns
    ingest.fetch_to_bronze(requests.where("request_id < 3"), twice, f"{scratch}/other")
    assert ingest.read_sent_fields(spark, f"{scratch}/other", [DAYS[1]]).count() == 2
    assert {"rating", "open"} <= set(snapshots.scan_snapshots(spark, f"{scratch}/bronze/snapshot=*").columns)


def test_only_foreign_folders_are_scanned_for_their_schema(spark, scratch, monkeypatch):
    root = f"{scratch}/bronze"
    snapshots.land_snapshot(spark.createDataFrame([("a", 1)], "name string, n long"), root, DAYS[0])
    spark.createDataFrame([("b", 1.5)], "name string, n double").write.json(f"{root}/snapshot={DAYS[1]}")
    inferred, read = [], snapshots._read
    monkeypatch.setattr(snapshots, "_read", lambda s, paths, schema, mode: (schema is None and inferred.extend(paths), read(s, paths, schema, mode))[1])
    rows = snapshots.scan_snapshots(spark, f"{root}/snapshot=*").orderBy("snapshot").collect()
    assert [tuple(r) for r in rows] == [(DAYS[0], 1.0, "a"), (DAYS[1], 1.5, "b")]
    assert inferred == [f"{root}/snapshot={DAYS[1]}"]


def test_corrupt_records_are_kept_with_any_schema(spark, scratch):
    spark.createDataFrame([('{"name":"a"}',), ('{"name":',)], "value string").write.text(f"{scratch}/snapshot={DAYS[0]}")
    for schema in (None, CURATED_SCHEMA):
        kept = snapshots.scan_snapshots(spark, f"{scratch}/snapshot=*", schema=schema, mode="PERMISSIVE").collect()
        assert sorted((r.name or "", r._corrupt_record or "") for r in kept) == [("", '{"name":'), ("a", "")]


def test_layers_appear_together(spark, scratch, monkeypatch):
    bronze, silver, gold = (f"{scratch}/{n}" for n in ("bronze", "silver", "gold"))
    for day in DAYS[:2]:
        snapshots.land_snapshot(spark.createDataFrame([("A", "micro", "X", "S")], CURATED_SCHEMA), bronze, day)
        if day == DAYS[1]:
            with monkeypatch.context() as m:
                m.setattr(versioned.fs, "touch", lambda *a: 1 / 0)  # stops between the two markers
                with pytest.raises(ZeroDivisionError):
                    refresh_layers(spark, f"{bronze}/snapshot=*", silver, gold, schema=CURATED_SCHEMA)
            assert counts(read_gold(spark, gold)) == {("micro", "X"): 1}
        refresh_layers(spark, f"{bronze}/snapshot=*", silver, gold, schema=CURATED_SCHEMA)
    assert counts(read_gold(spark, gold)) == {("micro", "X"): 2}


def test_corrections_equal_a_full_rebuild(spark, scratch, requests, monkeypatch):
    bronze, layers = f"{scratch}/bronze", f"{scratch}/layers"
    for day in DAYS:
        rows = [("A", "micro", "X", "S"), ("B", None, "", "S"), ("C", "nano", None, "S"), ("D", day, "Z", "S")]
        snapshots.land_snapshot(spark.createDataFrame(rows, CURATED_SCHEMA), bronze, day)
    assert sync.sync_layers(spark, bronze, layers).added == DAYS
    # The first run is complete now, the second still misses its page.
    answers = log(spark, (1, 1, 200, page(("micro", "X"), ("micro", "Y"))), (2, 1, 200, "[]"), (3, 1, 200, "<html>"))
    job = (requests, ingest.recorded_answers(answers), f"{scratch}/log", bronze, layers)
    with monkeypatch.context() as m:
        m.setattr(sync, "change_manifest", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sync.correct_snapshots(*job, retry_delay_s=0)
    fetched, synced = sync.correct_snapshots(*job, retry_delay_s=0)
    assert (fetched.failed_runs, synced.replaced, synced.added) == ([DAYS[2]], [DAYS[1]], [])
    want = {("micro", "X"): 3, ("micro", "Y"): 1, (None, ""): 2, (DAYS[0], "Z"): 1, (DAYS[2], "Z"): 1}
    assert counts(sync.read_synced_gold(spark, layers)) == want
    assert sync.correct_snapshots(*job, retry_delay_s=0)[1] == sync.SyncResult([], [], [])
    for _ in range(2):
        assert counts(sync.read_synced_silver(spark, layers).groupBy("type", "city").count()) == want
        sync.sync_layers(spark, bronze, layers, rebuild=True)
        assert counts(sync.read_synced_gold(spark, layers)) == want
