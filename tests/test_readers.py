"""Readers over folders of files, and the log record writer."""

import json
import os
import tempfile

from flowlens.operators import windows as W
from flowlens.sinks import gelf
from flowlens.sources import feature_csv as CSV
from flowlens.sources import manifests as M
from flowlens.sources import tables as T


def test_csv_folder_lines_and_scan(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "," + ",".join(["Date"] + [f"f{i}" for i in range(33)] + ["Top_5_protocols", "Top_5_internal_protocols", "class"])
    good = "0,2026-03-03 01:35:30," + ",".join(["1"] * 33) + ",\"['TCP', 'ARP']\",['UDP'],Nmap_sV "
    cut = "1,2026-03-03 01:36:00,5,6"
    # made-up feature rows: a header, a valid line with CRLF end, a cut line, a repeated header
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write(header + "\n" + good + "\r\n" + cut + "\n" + header + "\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write(header + "\n" + good)
    lines = CSV.read_csv_lines(spark, folder)
    got = sorted((r.source_file, r.line_no) for r in lines.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 1), ("b.csv", 2)]
    rows, quarantine = CSV.scan_feature_lines(lines)
    assert sorted((r.source_file, r.line_no, r["class"]) for r in rows.collect()) == [
        ("a.csv", 2, "Nmap_sV"), ("b.csv", 2, "Nmap_sV")]
    assert [(r.source_file, r.line_no) for r in quarantine.collect()] == [("a.csv", 3)]


def test_manifest_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "binary.txt")
    with open(path, "w", newline="") as f:
        f.write("Pairs_ratio\r\nprotocol_1_'TCP'\r\n")
    table = M.read_manifest_files(spark, {"binary": path})
    assert M.manifest_inputs(table, "binary") == ["Pairs_ratio", "protocol_1_TCP"]


def test_trim_matches_interior_grid(spark, sf001):
    packets = T.packet_log(spark, sf001)
    dense = W.gap_filled_counts(packets)
    trimmed = sorted(W.trim_edge_windows(dense).collect())
    interior = sorted(W.gap_filled_counts(packets, interior=True).collect())
    assert trimmed == interior and trimmed


def test_json_lines_per_capture(spark):
    import datetime as dt

    alerts = spark.createDataFrame(
        [("c1", dt.datetime(2026, 3, 2, 10, 0, 30), "m", "b")],
        "capture_id string, window_start timestamp_ntz, class_message string, binary_message string",
    )
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "alert_log")
    gelf.write_json_lines(gelf.records(alerts), out)
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert sorted(x["_module"] for x in lines) == ["threat_detection", "unknown_threat_detection"]
    assert all(x["timestamp"] == 1772445630.0 and x["_window_start"] == "2026-03-02T10:00:30" for x in lines)


def test_odd_feature_lines_are_quarantined(spark):
    """The lines are made up for the test: one field, none, and very many quotes."""
    from flowlens.sources.feature_csv import scan_feature_lines

    texts = ["7", "", '"' * 40_000, ",Date,x"]
    lines = spark.createDataFrame([("a.csv", i, t) for i, t in enumerate(texts)], "source_file string, line_no long, line string")
    valid, quarantine = scan_feature_lines(lines)
    assert valid.count() == 0
    assert sorted(r.line_no for r in quarantine.collect()) == [0, 1, 2]
