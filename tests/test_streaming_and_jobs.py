"""Streaming volumes, approximate counts, training and the end-to-end detection run."""

import datetime as dt
import glob
import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from compare import spark_rows
from flowlens import config, jobs
from flowlens.operators import features as FT
from flowlens.plans import detection as D
from flowlens.sinks import gelf
from flowlens.schema import PACKET_SCHEMA
from flowlens.sources import tables as T


def _split_feed(folder, parts):
    """The packet log cut into files in arrival order, as a feed delivers it."""
    table = pq.read_table(os.path.join(folder, "packet_log.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def _late_windows(folder):
    """Windows holding a row more than 10 minutes older than the newest row read before it."""
    rows = pq.read_table(os.path.join(folder, "packet_log.parquet"), columns=["capture_id", "ts"]).to_pylist()
    newest, late = None, set()
    for r in rows:
        if newest is not None and r["ts"] < newest - dt.timedelta(minutes=10):
            t = r["ts"]
            late.add((r["capture_id"], t.replace(second=t.second - t.second % 30, microsecond=0)))
        newest = r["ts"] if newest is None else max(newest, r["ts"])
    return late


def _batches(out: str) -> int:
    return len(glob.glob(os.path.join(out, "checkpoint", "commits", "[0-9]*")))


def test_streams_read_a_table_of_part_files(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("feature_csv", "model_manifests", "threat_classes"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    os.symlink(_split_feed(sf001, 3), os.path.join(folder, "packet_log.parquet"))
    late = _late_windows(sf001)
    one, parts = ({r[:2]: r for r in spark_rows(jobs.streaming_window_features(spark, f))} for f in (sf001, folder))
    assert {k: v for k, v in one.items() if k not in late} == {k: v for k, v in parts.items() if k not in late}
    assert jobs.streaming_detect_threats(spark, folder).count() > 0


def test_capture_of_two_busy_windows_has_no_feature_row(spark):
    start = dt.datetime(2024, 1, 1)

    def windows(*seconds):
        rows = [("c", i, start + dt.timedelta(seconds=s), "TCP", "10.0.0.1", "10.0.0.2", 1, 2, 60, "", "") for i, s in enumerate(seconds)]
        return FT.window_features(spark.createDataFrame(rows, PACKET_SCHEMA)).count()

    assert windows(0, 120) == 0
    assert windows(0, 60, 120) == 3


def test_approx_counts_within_bounds(spark, sf001):
    ports = {(r.capture_id, r.window_start): r for r in jobs.approx_distinct_ports(spark, sf001).collect()}
    hosts = {(r.capture_id, r.window_start): r for r in jobs.approx_distinct_hosts(spark, sf001).collect()}
    exact_ports = {(r.capture_id, r.window_start): r for r in jobs.distinct_ports(spark, sf001).collect()}
    exact_pairs = {(r.capture_id, r.window_start): r for r in jobs.distinct_pairs(spark, sf001).collect()}
    exact_hosts = {(r.capture_id, r.window_start): r for r in jobs.distinct_addresses(spark, sf001).collect()}
    assert ports.keys() == exact_ports.keys() == hosts.keys()
    errors = []
    for k in ports:
        for got, want in [
            (ports[k].All_src_ports_count, exact_ports[k].All_src_ports_count),
            (ports[k].All_dst_ports_count, exact_ports[k].All_dst_ports_count),
            (hosts[k].All_pairs_count, exact_pairs[k].All_pairs_count),
            (hosts[k].All_src_add_count, exact_hosts[k].All_src_add_count),
            (hosts[k].All_dst_add_count, exact_hosts[k].All_dst_add_count),
        ]:
            errors.append(abs(got - want) / want)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_training_meets_accuracy(spark, sf001):
    multi = jobs.train_multiclass_model(spark, sf001).collect()
    assert multi and sum(r.predicted_class == r["class"] for r in multi) >= 0.7 * len(multi)
    for r in multi:
        assert abs(sum(r.scores) - 1) < 1e-6 and len(r.scores) == 7
    binary = jobs.train_binary_model(spark, sf001).collect()
    labelled = [r for r in binary if r["class"] in set(config.CLASS_LABELS)]
    assert sum((r.binary_score > 0.5) == r.is_attack for r in labelled) >= 0.8 * len(labelled)
    assert all(0 <= r.binary_score <= 1 for r in binary)


def test_detection_run_repeats_and_never_writes_over(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs = (
        T.frames(spark, sf0001),
        T.feature_csv(spark, sf0001),
        T.model_manifests(spark, sf0001),
        T.threat_classes(spark, sf0001),
    )
    args = (*inputs, out)
    delivered = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def transport(messages):
        # a file per partition stands in for a log server connection
        import uuid

        with open(os.path.join(delivered, uuid.uuid4().hex), "w") as f:
            for m in messages:
                f.write(m + "\n")

    first = D.detect_threats(*args, sink=lambda recs: gelf.deliver(recs, transport)).collect()
    second = D.detect_threats(*inputs, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert sorted(first) == sorted(second) and len(first) > 0
    # a run into a folder already written refuses instead of replacing the tables there
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        D.detect_threats(*args)
    assert spark.read.parquet(os.path.join(out, "alerts")).count() == len(first)
    lines = spark.read.text(os.path.join(out, "alert_log")).collect()
    assert len(lines) == 2 * len(first)
    record = json.loads(lines[0].value)
    assert record["version"] == "1.1" and record["level"] == 7 and record["_capture_id"]
    assert record["short_message"].startswith(("Threat detection module: ", "Unknown threat detection module: "))
    sent = [line for name in os.listdir(delivered) for line in open(os.path.join(delivered, name))]
    assert len(sent) == 2 * len(first)
    assert {json.loads(x)["_capture_id"] for x in sent} == {r.capture_id for r in first}


def test_alert_sink_records(spark, sf0001):
    recs = jobs.alert_sink(spark, sf0001).collect()
    keys = {(r.capture_id, r.window_start, r.module) for r in recs}
    assert len(keys) == len(recs) > 0
    for r in recs:
        assert r.timestamp == (r.window_start - dt.datetime(1970, 1, 1)).total_seconds()
        assert (r.version, r.level) == ("1.1", 7)


def test_trained_models_score_windows(spark, sf001):
    from flowlens.plans import training as TR

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, classes = T.feature_csv(spark, sf001), T.threat_classes(spark, sf001)
    TR.train_multiclass(lines, classes, f"{root}/multiclass")
    TR.train_binary(lines, classes, f"{root}/binary")
    m_names, m_model = TR.load_trained(spark, f"{root}/multiclass")
    b_names, b_model = TR.load_trained(spark, f"{root}/binary", binary=True)
    names = D.Manifests(m_names, b_names)
    windows = FT.window_features(T.packet_log(spark, sf001))
    inputs = D.model_inputs(windows, jobs.CSV.feature_rows(lines), names)
    scored = D.score_inputs(inputs, names, D.Models(m_model, b_model)).collect()
    assert len(scored) == windows.count() > 0
    for r in scored:
        assert len(r.scores) == 7 and abs(sum(r.scores) - 1) < 1e-6
        assert r.predicted_class_1 in config.CLASS_LABELS and 0 <= r.binary_score <= 1
