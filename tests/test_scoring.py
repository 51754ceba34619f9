"""Models, rounding, ranking, verdicts and alert texts against NumPy and Python."""

import math

import numpy as np
import pytest
from compare import stand_in
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens import config, jobs
from flowlens.functions.columns import percent_text
from flowlens.operators import scoring as S


def test_scores_match_numpy(spark, sf001):
    inputs = {(r.capture_id, r.window_start): r for r in jobs.model_inputs(spark, sf001).collect()}
    scored = jobs.score_windows(spark, sf001).collect()
    multi = {(r.capture_id, r.window_start): r.scores for r in jobs.score_multiclass(spark, sf001).collect()}
    binary = {(r.capture_id, r.window_start): r.binary_score for r in jobs.score_binary(spark, sf001).collect()}
    assert len(scored) == len(inputs) > 0
    for key, r in inputs.items():
        assert multi[key] == pytest.approx(stand_in(r.multiclass_input, 7), rel=1e-12)
        assert binary[key] == pytest.approx(stand_in(r.binary_input, 1)[0], rel=1e-12)
        assert len(r.multiclass_input) == 71 and len(r.binary_input) == 40
    for r in scored:
        s = multi[(r.capture_id, r.window_start)]
        rounded = [float(np.rint(p * 100) / 100) for p in s]
        order = sorted(range(7), key=lambda i: (-rounded[i], i))
        assert r.predicted_class_1 == config.CLASS_LABELS[order[0]]
        assert r.predicted_class_2 == config.CLASS_LABELS[order[1]]
        assert r.max_pred_val == rounded[order[0]] and r.second_pred_val == rounded[order[1]]


def test_batch_model_equals_expressions(spark, sf001):
    inputs = jobs.model_inputs(spark, sf001)
    m = S.LinearStandIn(71)
    a = {r.capture_id + str(r.window_start): r.s for r in m.scores(inputs, "multiclass_input", "s").collect()}
    batch = S.BatchModel(m.predict_fn(), 71, 7)
    b = {r.capture_id + str(r.window_start): r.s for r in batch.scores(inputs, "multiclass_input", "s").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9)


def test_rounding_and_ties(spark):
    df = spark.createDataFrame(
        [([0.396, 0.404, 0.2, 0.0, 0.0, 0.0, 0.0],), ([0.575, 0.545, 0.996, 0.0, 0.0, 0.0, 0.0],)], "s array<double>"
    )
    out = df.select(S.rounded_scores(F.col("s")).alias("r")).select("r", *S.top_two(F.col("r"))).collect()
    assert out[0].predicted_class_1 == "ARP_spoofing" and out[0].predicted_class_2 == "Docker"
    assert out[0].max_pred_val == 0.4 and out[0].second_pred_val == 0.4
    assert out[1].r[:3] == [0.57, 0.55, 1.0]


def test_verdict_bounds(spark):
    df = spark.createDataFrame([(0.47,), (0.48,), (0.5,), (0.52,), (0.53,), (float("nan"),), (None,)], "s double")
    got = [r.v for r in df.select(S.verdict(F.col("s")).alias("v")).collect()]
    assert got == ["normal", "equivocal", "equivocal", "equivocal", "attack", "equivocal", "equivocal"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1, allow_nan=False), min_size=1, max_size=30))
def test_percent_text_matches_python(spark, values):
    values = values + [0.4, 0.996, 0.0725, 0.02675, 0.000125, 1.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(percent_text(F.col("v")).alias("t")).collect()]
    assert got == [str(round(v * 100, 2)) for v in values]


def test_two_alerts_per_window(spark, sf001):
    rows = jobs.alert_messages(spark, sf001).collect()
    windows = {(r.capture_id, r.window_start) for r in rows}
    assert len(rows) == 2 * len(windows)
    assert {r.module for r in rows} == {config.MODULE_CLASS, config.MODULE_BINARY}


def test_width_is_checked():
    with pytest.raises(ValueError):
        S.check_width(S.LinearStandIn(10), 71)
    assert math.isfinite(stand_in([1.0] * 3, 1)[0])
