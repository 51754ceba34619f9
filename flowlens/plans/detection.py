"""Composite jobs: window features to model inputs, scores and alerts.

The detection job runs captures end to end. Decoded packets are landed as a
date-partitioned packet table first, which cuts the lineage of the ingest and
lets the feature job prune by date; alerts are written partitioned by capture.
Every run writes below a folder that must not exist yet, so a run never
replaces or deletes earlier output and a repeated run cannot add a second
copy to the first one's tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import config
from flowlens.config import FeatureOptions
from flowlens.operators import alerts as A
from flowlens.operators import alignment as AL
from flowlens.operators import encoding as E
from flowlens.operators import features as FT
from flowlens.operators import packets as P
from flowlens.operators import scoring as S
from flowlens.schema import FEATURES, LINE_KEY, WINDOW_KEY
from flowlens.session import materialize
from flowlens.sources import capture as CAP
from flowlens.sources import feature_csv as CSV
from flowlens.sources import manifests as M


@dataclass(frozen=True)
class Models:
    """The two models of a run; defaults are the stand-ins sized by the manifests."""

    multiclass: object | None = None
    binary: object | None = None

    def resolve(self, multiclass_width: int, binary_width: int) -> tuple:
        m = self.multiclass or S.LinearStandIn(multiclass_width)
        b = self.binary or S.LinearStandIn(binary_width, classes=1)
        S.check_width(m, multiclass_width)
        S.check_width(b, binary_width)
        return m, b


def wide_windows(windows: DataFrame) -> DataFrame:
    """Window feature rows with their ten protocol slots."""
    slots = E.slot_columns(E.pad_protocol_list(F.col("Top_5_protocols")), E.pad_protocol_list(F.col("Top_5_internal_protocols")))
    return windows.select(*WINDOW_KEY, *FEATURES, *slots)


def wide_labelled(rows: DataFrame) -> DataFrame:
    """Typed labelled rows with their ten protocol slots."""
    slots = E.slot_columns(
        E.pad_protocol_list(E.parse_protocol_list(F.col("Top_5_protocols"))),
        E.pad_protocol_list(E.parse_protocol_list(F.col("Top_5_internal_protocols"))),
    )
    return rows.select(*LINE_KEY, "class", *FEATURES, *slots)


@dataclass(frozen=True)
class Manifests:
    multiclass: list
    binary: list

    @staticmethod
    def load(manifests: DataFrame, exact_names: bool = False) -> "Manifests":
        inputs = M.all_manifest_inputs(manifests, exact_names)
        missing = [n for n in ("multiclass", "binary") if not inputs.get(n)]
        if missing:
            raise ValueError(f"manifests missing or empty: {missing}")
        return Manifests(inputs["multiclass"], inputs["binary"])


def model_inputs(
    windows: DataFrame, training_rows: DataFrame, manifests: Manifests, bounds: AL.Bounds | None = None
) -> DataFrame:
    """Each window's inputs for both models, scaled together with the training rows.

    ``bounds`` fixed in advance replace the fit over this batch (for
    streaming, where the batch is unbounded).
    """
    w = wide_windows(windows)
    if bounds is None:
        bounds = AL.fit_bounds([w, wide_labelled(training_rows)], manifests.multiclass + manifests.binary)
    return w.select(
        *WINDOW_KEY,
        AL.to_float_vector(bounds.vector(manifests.multiclass)).alias("multiclass_input"),
        AL.to_float_vector(bounds.vector(manifests.binary)).alias("binary_input"),
    )


def score_inputs(inputs: DataFrame, manifests: Manifests, models: Models = Models(), keys=WINDOW_KEY) -> DataFrame:
    """Class scores, rounded scores, top two classes, attack score and verdict."""
    multiclass, binary = models.resolve(len(manifests.multiclass), len(manifests.binary))
    scored = multiclass.scores(inputs, "multiclass_input", "scores")
    scored = binary.scores(scored, "binary_input", "_binary")
    scored = scored.withColumn("binary_score", F.get(F.col("_binary"), 0).cast("double")).drop("_binary")
    scored = scored.withColumn("rounded", S.rounded_scores(F.col("scores")))
    return scored.select(
        *keys, "scores", "rounded", *S.top_two(F.col("rounded")), "binary_score", S.verdict(F.col("binary_score")).alias("verdict")
    )


def score_windows(
    packets: DataFrame,
    lines: DataFrame,
    manifests: DataFrame,
    models: Models = Models(),
    opts: FeatureOptions = config.DEFAULT_OPTIONS,
) -> DataFrame:
    """Scores of every window of a packet table, without alerts."""
    names = Manifests.load(manifests)
    windows = materialize(FT.window_features(packets, opts))
    inputs = model_inputs(windows, CSV.feature_rows(lines), names)
    return score_inputs(inputs, names, models)


def alerts(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Detection rows: classes, scores, verdict and both messages."""
    described = A.with_description(scored, classes)
    return described.select(
        *WINDOW_KEY,
        "predicted_class_1",
        "max_pred_val",
        "predicted_class_2",
        "second_pred_val",
        "binary_score",
        "verdict",
        A.class_message(
            F.col("description"), F.col("max_pred_val"), F.col("predicted_class_2"), F.col("second_pred_val")
        ).alias("class_message"),
        A.binary_message(F.col("verdict"), F.col("binary_score")).alias("binary_message"),
    )


def labelled_inputs(rows: DataFrame, manifests: Manifests) -> DataFrame:
    """Labelled rows scaled over themselves and aligned to both manifests."""
    w = wide_labelled(rows)
    bounds = AL.fit_bounds([w], manifests.multiclass + manifests.binary)
    return w.select(
        *LINE_KEY,
        "class",
        AL.to_float_vector(bounds.vector(manifests.multiclass)).alias("multiclass_input"),
        AL.to_float_vector(bounds.vector(manifests.binary)).alias("binary_input"),
    )


def score_labelled(lines: DataFrame, manifests: DataFrame, models: Models = Models()) -> DataFrame:
    """Both models' predictions for stored labelled rows, beside the true label."""
    names = Manifests.load(manifests)
    inputs = labelled_inputs(CSV.feature_rows(lines), names)
    scored = score_inputs(inputs, names, models, keys=(*LINE_KEY, "class"))
    return scored.select(
        *LINE_KEY, "class", "predicted_class_1", "max_pred_val", "predicted_class_2", "second_pred_val", "binary_score"
    )


def unmatched_names(manifests: DataFrame, vocabulary_features: DataFrame) -> DataFrame:
    """Manifest inputs that neither a numeric feature nor a seen one-hot column provides."""
    parsed = M.parse_manifests(manifests).filter(~F.col("is_label"))
    numeric = parsed.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    known = numeric.unionByName(vocabulary_features.select("feature")).distinct()
    return parsed.join(known, "feature", "left_anti").select("name", "position", "feature")


@dataclass(frozen=True)
class DetectionOutputs:
    """Folders a detection run writes."""

    root: str

    @property
    def packets(self) -> str:
        return f"{self.root}/packets"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def log_records(self) -> str:
        return f"{self.root}/alert_log"

    @property
    def unmatched(self) -> str:
        return f"{self.root}/unmatched_manifest_names"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/feature_csv_quarantine"

    @property
    def captures(self) -> str:
        return f"{self.root}/captures"


DETECTION_COLUMNS = (
    "capture_id",
    "window_start",
    "predicted_class_1",
    "max_pred_val",
    "predicted_class_2",
    "second_pred_val",
    "binary_score",
    "verdict",
    "class_message",
    "binary_message",
)


def detect_threats(
    frames: DataFrame,
    lines: DataFrame,
    manifests: DataFrame,
    classes: DataFrame,
    out_root: str,
    captures: list[str] | None = None,
    models: Models = Models(),
    window_seconds: int = config.WINDOW_SECONDS,
    sink=None,
) -> DataFrame:
    """Dissected frames to per-window threat classes, attack scores and alert messages.

    Lands the frames as a date-partitioned packet table (``captures``
    limits the run to some captures), then runs :func:`detect_in_packets`.
    ``out_root`` must be a new folder for this run. Returns the alerts as
    written.
    """
    out = DetectionOutputs(out_root)
    if captures is not None:
        frames = frames.filter(F.col("capture_id").isin(*captures))
    P.write_packet_table(P.packet_table(frames), out.packets)
    packets = P.read_packet_table(frames.sparkSession, out.packets)
    return detect_in_packets(packets, lines, manifests, classes, out, models, window_seconds, sink)


def detect_threats_in_captures(
    files: DataFrame,
    lines: DataFrame,
    manifests: DataFrame,
    classes: DataFrame,
    out_root: str,
    models: Models = Models(),
    window_seconds: int = config.WINDOW_SECONDS,
    sink=None,
) -> DataFrame:
    """Raw capture files to alerts, as the original detection script ran on its capture.

    The files (a binary file table, one row per file) are decoded and landed
    as a packet table with frame numbers running across each capture's
    rotated files, then run through :func:`detect_in_packets`. ``out_root``
    must be a new folder for this run. Returns the alerts as written.
    """
    out = DetectionOutputs(out_root)
    CAP.land_captures(files, out.captures)
    packets = CAP.as_packet_table(CAP.landed_packets(files.sparkSession, out.captures))
    return detect_in_packets(packets, lines, manifests, classes, out, models, window_seconds, sink)


def detect_in_packets(
    packets: DataFrame,
    lines: DataFrame,
    manifests: DataFrame,
    classes: DataFrame,
    out: DetectionOutputs,
    models: Models = Models(),
    window_seconds: int = config.WINDOW_SECONDS,
    sink=None,
) -> DataFrame:
    """A landed packet table (one row per packet) to alerts.

    Steps: build window features; scale each window together with all valid
    training rows (so a window's inputs depend on its batch, as the models
    were trained that way); keep rejected feature lines; report manifest
    names no column provides; score; write the alerts table partitioned by
    capture; write the GELF log records and hand them to ``sink`` if given.
    """
    spark = packets.sparkSession
    opts = FeatureOptions(window_seconds=window_seconds, packets_unique=True)
    # read by the vocabulary report, the scaler fit and the scoring write
    windows = materialize(FT.window_features(packets, opts))
    rows, quarantine = CSV.scan_feature_lines(lines)
    CSV.write_quarantine(quarantine, out.quarantine)
    names = Manifests.load(manifests)

    seen = E.vocabulary_usage(E.window_slots(windows, WINDOW_KEY), E.labelled_slots(rows))
    unmatched_names(manifests, seen).write.parquet(out.unmatched)

    inputs = model_inputs(windows, rows, names)
    detected = alerts(score_inputs(inputs, names, models), classes).select(*DETECTION_COLUMNS)
    detected.hint("rebalance", "capture_id").write.partitionBy("capture_id").parquet(out.alerts)
    # With its own schema, a run without windows reads as an empty table, and capture ids stay text.
    written = spark.read.schema(detected.schema).parquet(out.alerts).select(*DETECTION_COLUMNS)

    records = A.gelf_records(written)
    records.select("capture_id", A.gelf_json(records).alias("value")).hint("rebalance", "capture_id").write.partitionBy(
        "capture_id"
    ).text(out.log_records)
    if sink is not None:
        sink(records)
    return written
