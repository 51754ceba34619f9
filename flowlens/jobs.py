"""Ready-to-run jobs over a folder of tables, one function per job.

Each job takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame. Jobs
that land tables, models or streaming progress write below the shared folder
named by ``spark.checkpoint.dir`` (see :mod:`flowlens.session`), in a
subfolder tied to the input folder: batch runs each in a new one, while streams
resume and trained models are used again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import config
from flowlens.operators import alerts as A
from flowlens.operators import alignment as AL
from flowlens.operators import approx as AP
from flowlens.operators import attack_runs as AR
from flowlens.operators import conversations as HC
from flowlens.operators import encoding as E
from flowlens.operators import features as FT
from flowlens.operators import incidents as IN
from flowlens.operators import packets as P
from flowlens.operators import scaling as SC
from flowlens.operators import windows as W
from flowlens.plans import detection as D
from flowlens.plans import ledger as LG
from flowlens.plans import trained as TM
from flowlens.plans import training as TR
from flowlens.schema import LINE_KEY, WINDOW_KEY
from flowlens.session import job_dir, materialize, run_dir
from flowlens.sinks import gelf
from flowlens.sources import capture as CAP
from flowlens.sources import capture_pieces as PC
from flowlens.sources import feature_csv as CSV
from flowlens.sources import manifests as M
from flowlens.sources import pcapng as NG
from flowlens.sources import tables as T
from flowlens.streaming import detection as SD
from flowlens.streaming import features as SF


# --- dissected frames ----------------------------------------------------------


def highest_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol label of each dissected frame."""
    return P.highest_layers(T.frames(spark, folder))


def transport_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Transport ports of each frame, TCP before UDP."""
    return P.transport_ports(T.frames(spark, folder))


def http_fields(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP method and response code of each frame."""
    return P.http_fields(T.frames(spark, folder))


def packet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Flat packet table from dissected frames, landed partitioned by date."""
    out = run_dir(spark, "packet_table", folder)
    P.write_packet_table(P.packet_table(T.frames(spark, folder)), out)
    return P.read_packet_table(spark, out)


def frame_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Window features computed from dissected frames."""
    frames = T.frames(spark, folder)
    return FT.window_features(P.packet_table(frames), config.FeatureOptions(packets_unique=True), rows=frames.count())


# --- packet table --------------------------------------------------------------


def pair_key(spark: SparkSession, folder: str) -> DataFrame:
    """Directed address pair text of each packet."""
    return P.pair_keys(T.packet_log(spark, folder))


def pair_split(spark: SparkSession, folder: str) -> DataFrame:
    """Pair texts split back into source and destination."""
    return P.split_pairs(P.pair_keys(T.packet_log(spark, folder)))


def internal_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Internal packets: both addresses carry the internal prefix, or ARP."""
    return P.internal_traffic(T.packet_log(spark, folder))


def protocol_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Packets labelled exactly TCP."""
    return P.protocol_filter(T.packet_log(spark, folder), "TCP")


def small_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Packets shorter than 100 bytes."""
    return P.small_packets(T.packet_log(spark, folder))


def http_error_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Packets with an HTTP 4xx or 5xx response, with its class."""
    return P.http_errors(T.packet_log(spark, folder))


def unusual_http_method(spark: SparkSession, folder: str) -> DataFrame:
    """Packets whose HTTP method is neither GET, POST nor empty."""
    return P.unusual_http_methods(T.packet_log(spark, folder))


def skip_first_packet(spark: SparkSession, folder: str) -> DataFrame:
    """Packets without each capture's first frame, as the original ingest read them."""
    return P.skip_first_packet(T.packet_log(spark, folder))


def packet_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten packets by capture and frame number."""
    return P.packet_preview(T.packet_log(spark, folder))


# --- windows -------------------------------------------------------------------


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per capture and 30-second window, with window ends."""
    return W.tumbling_window_counts(T.packet_log(spark, folder))


def window_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Packet counts over every window from each capture's first to its last, empty ones included."""
    return W.gap_filled_counts(T.packet_log(spark, folder))


def trim_edge_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-filled windows without each capture's first and last, which may be partial."""
    return W.gap_filled_counts(T.packet_log(spark, folder), interior=True)


def pair_protocol_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Packets per window, directed pair and protocol."""
    return FT.pair_protocol_counts(T.packet_log(spark, folder))


def _window_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return FT.select_window_columns(T.packet_log(spark, folder), list(columns))


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed pairs per window, over all and internal packets."""
    return _window_columns(spark, folder, "All_pairs_count", "Internal_pairs_count")


def traffic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Packet count, total bytes and mean length per window."""
    return _window_columns(spark, folder, "All_packets_count", "All_packets_sum", "All_packets_mean")


def internal_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total bytes and mean length of internal packets per window."""
    return _window_columns(spark, folder, "Internal_packets_count", "Internal_packets_sum", "Internal_packets_mean")


def distinct_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source and destination ports per window, a missing port counting once."""
    return _window_columns(spark, folder, "All_src_ports_count", "All_dst_ports_count")


def distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source and destination addresses per window."""
    return _window_columns(spark, folder, "All_src_add_count", "All_dst_add_count")


def protocol_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Internal TCP, ARP and SSH packets per window."""
    return _window_columns(spark, folder, "Internal_TCP_count", "ARP_count", "SSH_count")


def small_packet_count(spark: SparkSession, folder: str) -> DataFrame:
    """Packets under 100 bytes per window."""
    return _window_columns(spark, folder, "All_small_packet_count")


def http_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP 5xx and 4xx responses and unusual methods per window."""
    return _window_columns(spark, folder, "HTTP_5xx_count", "HTTP_4xx_count", "Other_HTTP_count")


def packets_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mean internal packets per address, port and pair, per window."""
    return _window_columns(
        spark,
        folder,
        "Avg_packet_count_per_src_add",
        "Avg_packet_count_per_dst_add",
        "Avg_packet_count_per_src_port",
        "Avg_packet_count_per_dst_port",
        "Avg_packet_count_per_pair",
    )


def traffic_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """The nine traffic ratios per window, null when a divisor is 0."""
    return _window_columns(
        spark,
        folder,
        "Pairs_ratio",
        "Ports_ratio",
        "Dst_src_address_ratio",
        "Packet_count_ratio",
        "Packet_sum_ratio",
        "Small_packet_ratio",
        "ARP_packet_ratio",
        "TCP_packet_ratio",
        "SSH_packet_ratio",
    )


def top_protocols(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five most frequent protocols per window."""
    return FT.top_protocols(T.packet_log(spark, folder))


def top_internal_protocols(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five most frequent protocols of internal packets per window."""
    return FT.top_internal_protocols(T.packet_log(spark, folder))


def internal_share_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Internal share of packets and bytes and destination ports per feature window."""
    return FT.internal_share(T.packet_log(spark, folder))


def window_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes of every window beside the internal protocol list of windows with internal traffic.

    Two per-window tables computed apart, merged by full outer join on the
    window key.
    """
    packets = T.packet_log(spark, folder)
    volumes = FT.select_window_columns(packets, ["All_packets_count", "All_packets_sum", "Internal_packets_count"])
    return W.merge_window_tables(volumes, FT.top_internal_protocols(packets))


def window_features(spark: SparkSession, folder: str) -> DataFrame:
    """The full feature row of every capture window, edges trimmed, gaps filled."""
    return FT.window_features(T.packet_log(spark, folder))


def legacy_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Window features with the original ingest's first-packet drop and matching rules."""
    return FT.window_features(T.packet_log(spark, folder), config.LEGACY_OPTIONS)


def approx_distinct_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct ports per window."""
    return AP.approx_distinct_ports(T.packet_log(spark, folder))


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct pairs and addresses per window."""
    return AP.approx_distinct_hosts(T.packet_log(spark, folder))


# --- capture files ---------------------------------------------------------------


def capture_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded packets of every supported capture file, landed as a packet table."""
    return CAP.capture_scan(T.capture_files(spark, folder), run_dir(spark, "capture_scan", folder))


def capture_scan_protocols(spark: SparkSession, folder: str) -> DataFrame:
    """The protocol of every packet in the capture files."""
    return capture_scan(spark, folder).select("capture_id", "frame_no", "protocol")


def pcapng_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded packets of every pcapng file, landed as a packet table."""
    return NG.pcapng_scan(T.read_table(spark, folder, "pcapng_files"), run_dir(spark, "pcapng_scan", folder))


def capture_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Window feature rows computed straight from raw capture files."""
    out = run_dir(spark, "capture_scan", folder)
    CAP.land_captures(T.capture_files(spark, folder), out)
    packets = CAP.as_packet_table(CAP.landed_packets(spark, out))
    return FT.window_features(packets, config.FeatureOptions(packets_unique=True))


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where in each capture file the packets of each second lie."""
    return PC.capture_index(T.capture_files(spark, folder))


def capture_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Format, header fields, record counts and status of every capture file."""
    return CAP.audit_captures(T.capture_files(spark, folder))


def capture_traffic_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window volumes, internal share and destination ports of decoded capture packets."""
    return AP.capture_traffic_windows(capture_scan(spark, folder))


# --- labelled rows and manifests ------------------------------------------------


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.feature_rows(T.feature_csv(spark, folder))


def feature_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed labelled rows; rejected lines are kept in a quarantine table."""
    rows, quarantine = CSV.scan_feature_lines(T.feature_csv(spark, folder))
    CSV.write_quarantine(quarantine, run_dir(spark, "feature_csv_quarantine", folder))
    return rows


def parse_protocol_list(spark: SparkSession, folder: str) -> DataFrame:
    """Stored top-protocol list texts of labelled rows as ordered lists."""
    return _rows(spark, folder).select(
        *LINE_KEY,
        E.parse_protocol_list(F.col("Top_5_protocols")).alias("top_protocols"),
        E.parse_protocol_list(F.col("Top_5_internal_protocols")).alias("top_internal_protocols"),
    )


def _windows(spark: SparkSession, folder: str, reused: bool = False) -> DataFrame:
    """Window features; ``reused`` checkpoints them for jobs that read them in several actions."""
    windows = FT.window_features(T.packet_log(spark, folder))
    return materialize(windows) if reused else windows


def pad_protocol_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's top-protocol lists padded to five entries."""
    return _windows(spark, folder).select(
        *WINDOW_KEY,
        E.pad_protocol_list(F.col("Top_5_protocols")).alias("protocols"),
        E.pad_protocol_list(F.col("Top_5_internal_protocols")).alias("internal_protocols"),
    )


def protocol_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's ten protocol rank slots."""
    return E.window_slots(_windows(spark, folder), WINDOW_KEY)


def one_hot_protocols(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot protocol slot columns of every window, long form."""
    return E.one_hot_long(E.window_slots(_windows(spark, folder, reused=True), WINDOW_KEY), WINDOW_KEY)


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol slot values seen in windows and training rows, with counts."""
    return E.vocabulary_usage(E.window_slots(_windows(spark, folder), WINDOW_KEY), E.labelled_slots(_rows(spark, folder)))


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows as the encoded numeric table, long form."""
    return E.training_matrix(_rows(spark, folder))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The training matrix with missing values as 0."""
    return E.fill_missing(E.training_matrix(_rows(spark, folder)))


def feature_label_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled row's label and class index."""
    return E.label_split(_rows(spark, folder), T.threat_classes(spark, folder))


def manifest_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's ordered input names."""
    return M.parse_manifests(T.model_manifests(spark, folder)).select("name", "position", "feature", "is_label")


def normalize_feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest names with quotes removed, beside the raw lines."""
    return M.parse_manifests(T.model_manifests(spark, folder)).select("name", "position", "raw", "feature")


def _per_manifest(rows: DataFrame, keys: tuple, names: D.Manifests, vector) -> DataFrame:
    entries = F.array(
        F.struct(F.lit("multiclass").alias("name"), vector(names.multiclass).alias("v")),
        F.struct(F.lit("binary").alias("name"), vector(names.binary).alias("v")),
    )
    return rows.select(*keys, F.explode(entries).alias("e")).select(*keys, "e.name", "e.v")


def manifest_align(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled labelled rows aligned to each manifest's input order."""
    names = D.Manifests.load(T.model_manifests(spark, folder))
    rows = D.wide_labelled(_rows(spark, folder))
    return _per_manifest(rows, LINE_KEY, names, AL.aligned_values).withColumnRenamed("v", "values")


def unmatched_manifest_names(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest inputs that no encoded column provides."""
    seen = E.vocabulary_usage(E.window_slots(_windows(spark, folder), WINDOW_KEY), E.labelled_slots(_rows(spark, folder)))
    return D.unmatched_names(T.model_manifests(spark, folder), seen)


# --- scaling -------------------------------------------------------------------


def min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Training matrix scaled to [0, 1] per column over the labelled rows."""
    return SC.min_max_scale(E.fill_missing(E.training_matrix(_rows(spark, folder))))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows and new windows appended by column name, long form."""
    return SC.union_by_name(_rows(spark, folder), _windows(spark, folder, reused=True))


def training_scale_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column bounds over training rows and windows together."""
    return SC.min_max_bounds(union_by_name(spark, folder))


def scale_with_training(spark: SparkSession, folder: str) -> DataFrame:
    """New windows scaled with bounds that include the training rows."""
    return SC.scale_with_training(union_by_name(spark, folder))


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows scaled over themselves, aligned, as 32-bit float vectors."""
    names = D.Manifests.load(T.model_manifests(spark, folder))
    rows = D.labelled_inputs(_rows(spark, folder), names)
    entries = F.array(
        F.struct(F.lit("multiclass").alias("name"), F.col("multiclass_input").alias("vector")),
        F.struct(F.lit("binary").alias("name"), F.col("binary_input").alias("vector")),
    )
    return rows.select(*LINE_KEY, F.explode(entries).alias("e")).select(*LINE_KEY, "e.name", "e.vector")


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's scaled, aligned input vectors for both models."""
    names = D.Manifests.load(T.model_manifests(spark, folder))
    return D.model_inputs(_windows(spark, folder, reused=True), _rows(spark, folder), names)


# --- scoring and alerts ----------------------------------------------------------


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    names = D.Manifests.load(T.model_manifests(spark, folder))
    return D.score_inputs(D.model_inputs(_windows(spark, folder, reused=True), _rows(spark, folder), names), names)


def score_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Seven class scores per window."""
    return _scored(spark, folder).select(*WINDOW_KEY, "scores")


def score_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Attack score per window."""
    return _scored(spark, folder).select(*WINDOW_KEY, "binary_score")


def round_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class scores rounded to two places, halves to even."""
    return _scored(spark, folder).select(*WINDOW_KEY, "rounded")


def top2_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Best and second-best class per window with their rounded scores."""
    return _scored(spark, folder).select(
        *WINDOW_KEY, "predicted_class_1", "max_pred_val", "predicted_class_2", "second_pred_val"
    )


def binary_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Normal, attack or equivocal per window from its attack score."""
    return _scored(spark, folder).select(*WINDOW_KEY, "binary_score", "verdict")


def score_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Classes, scores and verdict of every window, without alerts."""
    return _scored(spark, folder).select(
        *WINDOW_KEY, "predicted_class_1", "max_pred_val", "predicted_class_2", "second_pred_val", "binary_score", "verdict"
    )


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return D.alerts(_scored(spark, folder), T.threat_classes(spark, folder))


def class_description(spark: SparkSession, folder: str) -> DataFrame:
    """Description of each window's predicted class."""
    described = A.with_description(_scored(spark, folder), T.threat_classes(spark, folder))
    return described.select(*WINDOW_KEY, "predicted_class_1", "description")


def class_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's multiclass alert text."""
    return _alerts(spark, folder).select(*WINDOW_KEY, F.col("class_message").alias("message"))


def binary_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's unknown-threat alert text."""
    return _alerts(spark, folder).select(*WINDOW_KEY, "verdict", F.col("binary_message").alias("message"))


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Two alert rows per window, one per detection module."""
    return A.alert_rows(_alerts(spark, folder))


def score_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' predictions for stored labelled rows beside their labels."""
    return D.score_labelled(T.feature_csv(spark, folder), T.model_manifests(spark, folder))


def detect_threats(spark: SparkSession, folder: str) -> DataFrame:
    """Dissected captures to alerts, landing packets, alerts and log records."""
    return D.detect_threats(
        T.frames(spark, folder),
        T.feature_csv(spark, folder),
        T.model_manifests(spark, folder),
        T.threat_classes(spark, folder),
        run_dir(spark, "detect_threats", folder),
    )


def detect_threats_from_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw capture files to alerts, landing decoded packets, alerts and log records."""
    return D.detect_threats_in_captures(
        T.capture_files(spark, folder),
        T.feature_csv(spark, folder),
        T.model_manifests(spark, folder),
        T.threat_classes(spark, folder),
        run_dir(spark, "detect_threats_from_captures", folder),
    )


def alert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The GELF records of a detection run, as written to the alert log folder."""
    alerts = detect_threats(spark, folder)
    return gelf.records(alerts)


def alert_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of all captures not yet processed, each capture committed once; the ledger after the run."""
    return LG.detect_once(
        T.frames(spark, folder),
        T.feature_csv(spark, folder),
        T.model_manifests(spark, folder),
        T.threat_classes(spark, folder),
        job_dir(spark, "alert_ledger", folder),
    )


# --- streaming -------------------------------------------------------------------


def streaming_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window volumes from the packet feed read as a stream."""
    return SF.run_window_volumes(spark, f"{folder}/packet_log.parquet", job_dir(spark, "streaming_window_features", folder))


def streaming_detect_threats(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of windows scored as the packet feed arrives, with scaling bounds fitted beforehand."""
    return SD.run_detection_stream(
        spark,
        f"{folder}/packet_log.parquet",
        T.feature_csv(spark, folder),
        T.model_manifests(spark, folder),
        T.threat_classes(spark, folder),
        job_dir(spark, "streaming_detect_threats", folder),
    )


# --- training --------------------------------------------------------------------


def train_multiclass_model(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-class model trained on labelled rows; predictions on held-out rows."""
    return TR.train_multiclass(
        T.feature_csv(spark, folder), T.threat_classes(spark, folder), run_dir(spark, "multiclass_model", folder)
    )


def train_binary_model(spark: SparkSession, folder: str) -> DataFrame:
    """Attack-versus-normal model; scores and verdicts on held-out rows."""
    return TR.train_binary(
        T.feature_csv(spark, folder), T.threat_classes(spark, folder), run_dir(spark, "binary_model", folder)
    )


def score_with_trained_models(spark: SparkSession, folder: str) -> DataFrame:
    """New windows and held-out labelled rows scored with models trained on the labelled rows, once."""
    store = job_dir(spark, "trained_models", folder)
    run = run_dir(spark, "trained_models", folder).removeprefix(f"{store}/")
    manifests, classes = T.model_manifests(spark, folder), T.threat_classes(spark, folder)
    return TM.score_with_trained(_windows(spark, folder, reused=True), _rows(spark, folder), manifests, classes, store, run)


def host_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Who talked with whom, when and how much, to follow up an alert."""
    return HC.host_conversations(T.packet_log(spark, folder))


# --- staged attacks and incidents ------------------------------------------------


def label_attack_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows labelled by the lab's log of staged attacks, also written as labelled CSV files."""
    windows = _windows(spark, folder, reused=True)
    labelled = AR.label_windows(windows, T.read_table(spark, folder, "attack_runs"))
    AR.write_labelled_csv(labelled, run_dir(spark, "labelled_csv", folder))
    return labelled


def staged_attack_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every staged attack, whether and how soon the detector flagged it and named its class."""
    return AR.report_runs(T.read_table(spark, folder, "attack_runs"), materialize(score_windows(spark, folder)))


def threat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken series of attack windows with their leading class and busiest source."""
    return IN.threat_incidents(materialize(score_windows(spark, folder)), T.packet_log(spark, folder))
