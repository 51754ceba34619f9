"""Staged attacks, incidents and trained models against plain versions; runs and scores are made up for the tests."""

import collections
import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens import config
from flowlens.operators import attack_runs, incidents, windows
from flowlens.operators import features as FT
from flowlens.plans import detection as D
from flowlens.plans import trained
from flowlens.sources import feature_csv as CSV
from flowlens.sources import tables as T

START = dt.datetime(2026, 3, 8, 1, 0)
STEP = dt.timedelta(seconds=30)


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def staged(spark):
    rng = random.Random(2)
    grid = [(c, START + i * STEP) for c in ("007", "b") for i in range(0, 500) if rng.random() < 0.9]
    runs = []
    for i in range(60):
        begin = START + dt.timedelta(seconds=rng.choice([rng.uniform(-600, 15_500), 30 * rng.randint(0, 480)]))
        end = rng.choice([None, begin, begin - STEP, begin + rng.randint(1, 9) * STEP, begin + dt.timedelta(seconds=rng.uniform(1, 200))])
        runs.append((i, rng.choice(["007", "b", "gone"]), rng.choice(["Hydra", "Hydra ", "smb_relay"]), begin, end if i % 20 else None))
    # Some are entered twice; of those without an end one is left.
    runs = [r for r in runs if r[4] or r[0] == 20]
    runs += [(100 + r[0], *r[1:]) for r in runs[:9]]
    frame = spark.createDataFrame(runs, "run_id long, capture_id string, label string, started timestamp_ntz, ended timestamp_ntz")
    return grid, runs, frame


def touches(run, capture, window):
    _, own, _, begin, end = run
    valid = end is None or end > begin
    return valid and own == capture and begin < window + STEP and (end is None or end > window)


def test_windows_take_the_class_of_the_attack_that_fills_them(spark, staged):
    grid, runs, frame = staged
    expected = {}
    for capture, window in grid:
        own = [r for r in runs if touches(r, capture, window)]
        whole = any(r[3] <= window and (r[4] is None or r[4] >= window + STEP) for r in own)
        labels = {r[2].strip() for r in own}
        if not own or (len(labels) == 1 and whole):
            expected[capture, window] = labels.pop() if own else config.NORMAL_CLASS
    table = spark.createDataFrame(grid, "capture_id string, window_start timestamp_ntz")
    found = attack_runs.label_windows(table, frame).collect()
    assert {(r.capture_id, r.window_start): r["class"] for r in found} == expected and len(found) == len(expected)
    assert len(set(expected.values())) == 3


def test_report_of_runs_equals_plain_search(spark, staged):
    grid, runs, frame = staged
    rng = random.Random(4)
    scored = [(c, w, rng.choice(["attack", "normal"]), rng.choice(["Hydra", "Docker"])) for c, w in grid]
    found = attack_runs.report_runs(frame, spark.createDataFrame(scored, "capture_id string, window_start timestamp_ntz, verdict string, predicted_class_1 string"))
    expected = []
    for run in runs:
        own = [s for s in scored if touches(run, s[0], s[1])]
        flagged = [s[1] for s in own if s[2] == "attack"]
        first = min(flagged, default=None)
        delay = (first + STEP - run[3]).total_seconds() if flagged else None
        expected.append((run[0], run[1], run[2].strip(), len(own), len(flagged), sum(s[3] == run[2].strip() for s in own), first, delay))
    found = {r.run_id: tuple(r) for r in found.collect()}
    assert {i: r[:-1] for i, r in found.items()} == {r[0]: r[:-1] for r in expected}
    assert [found[r[0]][-1] for r in expected] == [r[-1] and pytest.approx(r[-1], abs=1e-6) for r in expected]


def test_labelled_rows_are_read_back_from_csv(spark, sf0001):
    rows = FT.window_features(T.packet_log(spark, sf0001)).withColumn("class", F.lit("Hydra, later"))
    path = new_folder() + "/csv"
    attack_runs.write_labelled_csv(rows, path)
    valid, rejected = CSV.scan_feature_lines(CSV.read_csv_lines(spark, path))
    assert rejected.count() == 0 and valid.count() == rows.count() > 0
    columns = ["All_packets_count", "Pairs_ratio", "Internal_packets_mean", "class"]
    assert sorted(map(str, valid.select(F.col("Date"), *columns).collect())) == sorted(
        str(r) for r in rows.select(F.col("window_start").alias("Date"), F.col(columns[0]).cast("double"), *columns[1:]).collect()
    )


def test_incidents_equal_plain_series(spark):
    rng = random.Random(6)
    scored, packets = [], []
    for capture in ("007", "B", "b"):
        for i in range(120):
            scored.append((capture, START + i * STEP, rng.random(), rng.choice(["attack"] * 3 + ["normal"]), rng.choice(["Docker", "Hydra"])))
        for n in range(150):
            packets += [(capture, n, START + dt.timedelta(seconds=rng.uniform(0, 3700)), rng.choice("AaZ"))] * rng.choice([1, 1, 2])
    expected = []
    for capture in ("007", "B", "b"):
        own = [s for s in scored if s[0] == capture]
        while own:
            series = []
            while own and own[0][3] == "attack":
                series.append(own.pop(0))
            if not series:
                own.pop(0)
                continue
            begin, end = series[0][1], series[-1][1] + STEP
            classes = collections.Counter(s[4] for s in series)
            sources = collections.Counter(p[3] for p in set(packets) if p[0] == capture and begin <= p[2] < end)
            top = min(sources.items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
            leading = min(classes, key=lambda c: (-classes[c], config.CLASS_LABELS.index(c)))
            expected.append((capture, begin, end, len(series), max(s[2] for s in series), leading, sum(sources.values()), *top))
    scored = spark.createDataFrame(scored, "capture_id string, window_start timestamp_ntz, binary_score double, verdict string, predicted_class_1 string")
    packets = spark.createDataFrame(packets, "capture_id string, frame_no long, ts timestamp_ntz, src_address string")
    assert sorted(map(tuple, incidents.threat_incidents(scored, packets).collect()), key=str) == sorted(expected, key=str)


def test_stored_models_are_used_again(spark, sf0001, monkeypatch):
    store, rows = new_folder(), CSV.feature_rows(T.feature_csv(spark, sf0001))
    found = FT.window_features(T.packet_log(spark, sf0001))
    tables = found, rows, T.model_manifests(spark, sf0001), T.threat_classes(spark, sf0001), store
    assert trained.load(spark, store) is None
    first = trained.score_with_trained(*tables, "run-1").collect()
    assert all(abs(sum(r.scores) - 1) < 1e-6 and 0 <= r.binary_score <= 1 for r in first)
    # A version that was cut off before its inputs were written doesn't count.
    spark.range(1).write.parquet(f"{store}/run-2/multiclass")

    def refuse(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(trained, "train", refuse)
    again = trained.score_with_trained(*tables, "run-3").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


@pytest.mark.parametrize("seconds", [7, 700, 30, 2 * 86_400])
def test_window_series_of_any_size(spark, seconds):
    rng = random.Random(seconds)
    packets = [(c, START + dt.timedelta(seconds=rng.uniform(0, 5 * max(86_400, seconds)))) for c in "ab" for _ in range(4)]
    epoch, step = dt.datetime(1970, 1, 1), dt.timedelta(seconds=seconds)
    expected = []
    for c in "ab":
        own = [epoch + (ts - epoch) // step * step for name, ts in packets if name == c]
        expected += [(c, min(own) + i * step) for i in range((max(own) - min(own)) // step + 1)]
    table = windows.with_window(spark.createDataFrame(packets, "capture_id string, ts timestamp_ntz"), seconds)
    assert sorted(map(tuple, windows.window_grid(table, seconds).collect())) == expected


def test_capture_ids_stay_text(spark, sf0001):
    frames = T.frames(spark, sf0001)
    largest = frames.groupBy("capture_id").count().orderBy(F.desc("count")).first()[0]
    frames = frames.filter(F.col("capture_id") == largest).withColumn("capture_id", F.lit("007"))
    others = T.feature_csv(spark, sf0001), T.model_manifests(spark, sf0001), T.threat_classes(spark, sf0001)
    alerts = D.detect_threats(frames, *others, new_folder() + "/run", window_seconds=5)
    assert alerts.schema["capture_id"].dataType.simpleString() == "string"
    assert {r.capture_id for r in alerts.select("capture_id").collect()} == {"007"}


def test_times_of_lines_are_plain(spark, sf0001):
    """02:30 of 8 March 2026 doesn't exist in New York."""
    line = T.feature_csv(spark, sf0001).filter("line like '%,2026-%' or line like '%,20%-%'").first().line.split(",", 2)
    lines = spark.createDataFrame([("f", 1, f"{line[0]},2026-03-08 02:30:00,{line[2]}"), ("f", 2, f"{line[0]},2026-02-30 02:30:00,{line[2]}")], "source_file string, line_no long, line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.Date for r in CSV.feature_rows(lines).collect()] == [dt.datetime(2026, 3, 8, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
