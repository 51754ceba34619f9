"""Labelled CSV lines, list parsing, encoding and scaling against plain Python."""

import csv
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from compare import stand_in

from flowlens import config, jobs
from flowlens.operators import encoding as E
from flowlens.operators import scaling as SC
from flowlens.schema import FEATURES, SLOTS
from flowlens.sources import feature_csv as CSV
from flowlens.sources import tables

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def python_scan(folder):
    """The labelled-row rules written out with the csv module."""
    lines = pq.read_table(f"{folder}/feature_csv.parquet").to_pylist()
    valid, rejected = {}, set()
    for r in lines:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        fields = next(csv.reader([text]))
        if len(fields) > 1 and fields[1] == "Date":
            continue
        key = (r["source_file"], r["line_no"])
        ok = (
            len(fields) == 38
            and re.fullmatch(r"[+-]?[0-9]+", fields[0])
            and TIME.fullmatch(fields[1])
            and all(v == "" or DECIMAL.fullmatch(v) for v in fields[2:35])
        )
        if not ok:
            rejected.add(key)
            continue
        valid[key] = fields
    return valid, rejected


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_scan_matches_csv_module(spark, folder):
    want_valid, want_rejected = python_scan(folder)
    rows, quarantine = CSV.scan_feature_lines(tables.feature_csv(spark, folder))
    got = {(r.source_file, r.line_no): r for r in rows.collect()}
    assert set(got) == set(want_valid)
    assert {(r.source_file, r.line_no) for r in quarantine.collect()} == want_rejected
    for key, fields in want_valid.items():
        r = got[key]
        assert r.row_index == int(fields[0])
        for i, name in enumerate(FEATURES):
            v = fields[2 + i]
            assert (r[name] is None) if v == "" else r[name] == float(v), (key, name)
        assert r["class"] == fields[37].strip()
        assert r.Top_5_protocols == (fields[35] or None)


def test_list_forms_and_padding(spark):
    df = spark.createDataFrame(
        [("['TCP' 'ARP' 'DB-LSP-DISC']",), ("['TCP', 'ARP']",), (None,), ("['A' 'B' 'C' 'D' 'E' 'F']",)], "t string"
    )
    out = df.select(E.parse_protocol_list(df.t).alias("l")).select("l", E.pad_protocol_list("l").alias("p")).collect()
    assert out[0].l == ["TCP", "ARP", "DB-LSP-DISC"]
    assert out[1].l == ["TCP", "ARP"] and out[1].p == ["TCP", "ARP", "", "", ""]
    assert out[2].l == [] and out[2].p == [""] * 5
    assert out[3].p == ["A", "B", "C", "D", "E", "F"]


def _python_matrix(valid):
    """Long-form training matrix built by brute force."""
    def items(text):
        return re.findall(r"'([^']*)'", text) if text else []

    slots = {}
    for key, f in valid.items():
        a = (items(f[35]) + [""] * 5)[:max(5, len(items(f[35])))]
        b = (items(f[36]) + [""] * 5)[:max(5, len(items(f[36])))]
        slots[key] = dict(zip(SLOTS, a[:5] + b[:5]))
    vocab = {(s, v) for d in slots.values() for s, v in d.items()}
    out = {}
    for key, f in valid.items():
        for i, name in enumerate(FEATURES):
            out[(*key, name)] = float(f[2 + i]) if f[2 + i] != "" else None
        for s, v in vocab:
            out[(*key, f"{s}_{v}")] = 1.0 if slots[key][s] == v else 0.0
    return out


def test_training_matrix_and_scaling(spark, folder):
    valid, _ = python_scan(folder)
    want = _python_matrix(valid)
    rows = CSV.feature_rows(tables.feature_csv(spark, folder))
    matrix = E.training_matrix(rows)
    got = {(r.source_file, r.line_no, r.feature): r.value for r in matrix.collect()}
    assert got == want
    filled = {k: (0.0 if v is None or math.isnan(v) else v) for k, v in want.items()}
    lo, hi = {}, {}
    for (_, _, f), v in filled.items():
        lo[f] = min(lo.get(f, v), v)
        hi[f] = max(hi.get(f, v), v)
    scaled = SC.min_max_scale(E.fill_missing(matrix)).collect()
    for r in scaled:
        f = r.feature
        x = filled[(r.source_file, r.line_no, f)]
        expect = 0.0 if hi[f] == lo[f] else (x - lo[f]) / (hi[f] - lo[f])
        assert r.value == pytest.approx(expect, abs=1e-12)
        assert 0.0 <= r.value <= 1.0


def test_scaling_example(spark):
    # training values 0 and 10; new values 5, 20 and missing
    rows = [(True, "t", 1, None, None, "x", 0.0), (True, "t", 2, None, None, "x", 10.0)]
    for i, v in enumerate([5.0, 20.0, None]):
        rows.append((False, None, None, f"c{i}", None, "x", v))
    rows.append((False, None, None, "c0", None, "constant", 3.0))
    rows.append((True, "t", 1, None, None, "constant", 3.0))
    union = spark.createDataFrame(
        rows,
        "is_training boolean, source_file string, line_no bigint, capture_id string, "
        "window_start timestamp_ntz, feature string, value double",
    )
    got = {(r.capture_id, r.feature): r.value for r in SC.scale_with_training(union).collect()}
    assert got == {("c0", "x"): 0.25, ("c1", "x"): 1.0, ("c2", "x"): 0.0, ("c0", "constant"): 0.0}


def test_manifest_lines(spark):
    # made-up manifest text: CRLF ends, a blank line, trailing spaces, no final line end
    text = "All_packets_count \r\nprotocol_2_'TLS'\r\n\r\n i_protocol_4_\r\nclass2"
    df = spark.createDataFrame([("m", text)], "name string, content string")
    from flowlens.sources import manifests as M

    rows = M.parse_manifests(df).orderBy("position").collect()
    assert [(r.position, r.raw, r.feature, r.is_label) for r in rows] == [
        (0, "All_packets_count", "All_packets_count", False),
        (1, "protocol_2_'TLS'", "protocol_2_TLS", False),
        (2, "i_protocol_4_", "i_protocol_4_", False),
        (3, "class2", "class2", True),
    ]
    exact = M.parse_manifests(df, exact_names=True).orderBy("position").collect()
    assert exact[1].feature == "protocol_2_'TLS'"
    assert M.manifest_inputs(df, "m") == ["All_packets_count", "protocol_2_TLS", "i_protocol_4_"]


def test_one_hot_vocabulary_counts(spark, sf001):
    usage = jobs.one_hot_vocabulary(spark, sf001).collect()
    windows = jobs.protocol_slots(spark, sf001).collect()
    for r in usage[:40]:
        n = sum(1 for w in windows if w[r.slot] == r.value)
        assert r.windows == n and r.in_windows == (n > 0)
        assert r.feature == f"{r.slot}_{r.value}"


def test_exact_names_feed_zeros(spark, sf001):
    from flowlens.operators import alignment as AL
    from flowlens.plans import detection as D

    manifests = tables.model_manifests(spark, sf001)
    rows = D.wide_labelled(CSV.feature_rows(tables.feature_csv(spark, sf001)))
    normal = D.Manifests.load(manifests)
    exact = D.Manifests.load(manifests, exact_names=True)
    quoted = [i for i, n in enumerate(exact.multiclass) if "'" in n]
    assert quoted and len(exact.multiclass) == len(normal.multiclass)
    got = rows.select(AL.aligned_values(exact.multiclass).alias("v"), AL.aligned_values(normal.multiclass).alias("w")).collect()
    assert all(r.v[i] == 0.0 for r in got for i in quoted)
    assert any(r.w[i] == 1.0 for r in got for i in quoted)


def test_one_hot_over_manifest_vocabulary(spark, sf001):
    from flowlens.schema import WINDOW_KEY
    from flowlens.sources import manifests as M

    parsed = M.parse_manifests(tables.model_manifests(spark, sf001))
    vocab = E.manifest_vocabulary(parsed)
    names = {r.feature for r in parsed.collect() if re.match(E.ONE_HOT_NAME, r.feature)}
    assert {f"{r.slot}_{r.value}" for r in vocab.collect()} == names
    slots = jobs.protocol_slots(spark, sf001)
    hot = E.one_hot_long(slots, WINDOW_KEY, vocab).collect()
    assert {r.feature for r in hot} == names
    by_window = {(r.capture_id, r.window_start): r for r in slots.collect()}
    for r in hot[:500]:
        slot, value = E.split_one_hot_name(r.feature)
        assert r.value == int(by_window[(r.capture_id, r.window_start)][slot] == value)


def test_labels_get_their_class_index(spark, folder):
    valid, _ = python_scan(folder)
    index = {r["label"]: r["class_index"] for r in pq.read_table(f"{folder}/threat_classes.parquet").to_pylist()}
    got = {(r.source_file, r.line_no): (r.label, r.class_index) for r in jobs.feature_label_split(spark, folder).collect()}
    assert got == {key: (f[37].strip(), index.get(f[37].strip())) for key, f in valid.items()}


def _python_vectors(folder):
    """Each labelled row's model inputs, scaled over all labelled rows, in the order of each manifest."""
    valid, _ = python_scan(folder)
    matrix = {k: v if v is not None and not math.isnan(v) else 0.0 for k, v in _python_matrix(valid).items()}
    out = {}
    for manifest in pq.read_table(f"{folder}/model_manifests.parquet").to_pylist():
        names = [line.strip().replace("'", "") for line in manifest["content"].split("\n") if line.strip()]
        for key in valid:
            out[(*key, manifest["name"])] = []
        for name in (n for n in names if n != config.LABEL_NAME):
            column = {key: matrix.get((*key, name), 0.0) for key in valid}
            lo, hi = min(column.values()), max(column.values())
            for key, x in column.items():
                out[(*key, manifest["name"])].append(0.0 if hi == lo else (x - lo) / (hi - lo))
    return out


def test_vectors_and_scores_of_labelled_rows(spark, folder):
    want = _python_vectors(folder)
    got = {(r.source_file, r.line_no, r.name): r.vector for r in jobs.feature_vector(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, vector in want.items():
        assert got[key] == pytest.approx(vector, abs=1e-6)

    scored = jobs.score_labelled(spark, folder).collect()
    assert {(r.source_file, r.line_no) for r in scored} == {key[:2] for key in want}
    for r in scored:
        multiclass, binary = (got[r.source_file, r.line_no, name] for name in ("multiclass", "binary"))
        rounded = [float(np.rint(p * 100) / 100) for p in stand_in(multiclass, 7)]
        first, second = sorted(range(7), key=lambda i: (-rounded[i], i))[:2]
        assert (r.predicted_class_1, r.predicted_class_2) == (config.CLASS_LABELS[first], config.CLASS_LABELS[second])
        assert (r.max_pred_val, r.second_pred_val) == (rounded[first], rounded[second])
        assert r.binary_score == pytest.approx(stand_in(binary, 1)[0], rel=1e-9)


def test_union_appends_windows_by_column_name(spark, folder):
    valid, _ = python_scan(folder)
    training = _python_matrix(valid)
    windows = {}
    for w in jobs.window_features(spark, folder).collect():
        lists = [((w[c] or []) + [""] * 5)[:5] for c in ("Top_5_protocols", "Top_5_internal_protocols")]
        windows[w.capture_id, w.window_start] = w, dict(zip(SLOTS, lists[0] + lists[1]))
    seen = {f"{s}_{v}" for _, slots in windows.values() for s, v in slots.items()}
    known = {name for _, _, name in training if name not in FEATURES}
    want = {(True, *key): value for key, value in training.items()}
    want |= {(True, *key, name): None for key in valid for name in seen - known}
    for key, (w, slots) in windows.items():
        want |= {(False, *key, name): None if w[name] is None else float(w[name]) for name in FEATURES}
        want |= {(False, *key, name): None for name in known - seen}
        held = {f"{s}_{v}" for s, v in slots.items()}
        want |= {(False, *key, name): float(name in held) for name in seen}
    rows = jobs.union_by_name(spark, folder).collect()
    got = {(r.is_training, *((r.source_file, r.line_no) if r.is_training else (r.capture_id, r.window_start)), r.feature): r.value for r in rows}
    assert len(got) == len(rows)
    assert got.keys() == want.keys()
    assert {k for k, v in got.items() if v is None} == {k for k, v in want.items() if v is None}
    assert all(math.isclose(v, want[k], rel_tol=1e-12) for k, v in got.items() if v is not None)
