"""Window features against a brute-force Python version on generated packets, and plan checks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.operators import features as FT
from flowlens.operators import packets as P
from flowlens.schema import COUNT_FEATURES, FEATURES, PACKET_SCHEMA
from flowlens.sources import tables as T

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)
ADDRESSES = ["172.20.1.2", "172.20.1.3", "172.20.10.5", "192.0.2.9", "02:00:00:00:00:01", "Broadcast"]
PROTOCOLS = ["TCP", "UDP", "HTTP", "ARP", "SSH", "DNS", "TLS", "ARP-X"]


def brute_force(rows, seconds=30):
    """The feature definitions written out over plain Python lists."""
    unique = {}
    for r in rows:
        unique[(r[0], r[1])] = r
    windows = {}
    for r in unique.values():
        start = BASE + dt.timedelta(seconds=((r[2] - BASE).total_seconds() // seconds) * seconds)
        windows.setdefault((r[0], start), []).append(r)
    out = {}
    for cap in {k[0] for k in windows}:
        starts = sorted(k[1] for k in windows if k[0] == cap)
        if len(starts) < 3:
            continue
        t = starts[0] + dt.timedelta(seconds=seconds)
        while t < starts[-1]:
            out[(cap, t)] = _features(windows.get((cap, t), []))
            t += dt.timedelta(seconds=seconds)
    return out


def _div(a, b):
    return None if b == 0 else a / b


def _features(ps):
    def internal(p):
        return (p[4].startswith("172.20.1.") and p[5].startswith("172.20.1.")) or p[3].startswith("ARP")

    ip = [p for p in ps if internal(p)]
    f = {
        "All_pairs_count": len({(p[4], p[5]) for p in ps}),
        "Internal_pairs_count": len({(p[4], p[5]) for p in ip}),
        "All_src_add_count": len({p[4] for p in ps}),
        "All_dst_add_count": len({p[5] for p in ps}),
        "All_src_ports_count": len({p[6] for p in ps}),
        "All_dst_ports_count": len({p[7] for p in ps}),
        "All_packets_sum": sum(p[8] for p in ps),
        "Internal_packets_sum": sum(p[8] for p in ip),
        "All_packets_count": len(ps),
        "All_small_packet_count": sum(p[8] < 100 for p in ps),
        "Internal_packets_count": len(ip),
        "ARP_count": sum(p[3] == "ARP" for p in ps),
        "Internal_TCP_count": sum(p[3] == "TCP" for p in ip),
        "SSH_count": sum(p[3] == "SSH" for p in ps),
        "HTTP_5xx_count": sum(p[10] in ("500", "503", "503.0") for p in ps),
        "HTTP_4xx_count": sum(p[10] in ("404", "404.0") for p in ps),
        "Other_HTTP_count": sum(p[9] not in ("GET", "POST", "") for p in ps),
    }
    f.update(
        Pairs_ratio=_div(f["Internal_pairs_count"], f["All_pairs_count"]),
        Ports_ratio=_div(f["All_dst_ports_count"], f["All_src_ports_count"]),
        Dst_src_address_ratio=_div(f["All_dst_add_count"], f["All_src_add_count"]),
        Packet_count_ratio=_div(f["Internal_packets_count"], f["All_packets_count"]),
        Packet_sum_ratio=_div(f["Internal_packets_sum"], f["All_packets_sum"]),
        Small_packet_ratio=_div(f["All_small_packet_count"], f["All_packets_count"]),
        ARP_packet_ratio=_div(f["ARP_count"], f["All_packets_count"]),
        TCP_packet_ratio=_div(f["Internal_TCP_count"], f["Internal_packets_count"]),
        SSH_packet_ratio=_div(f["SSH_count"], f["All_packets_count"]),
        All_packets_mean=_div(f["All_packets_sum"], f["All_packets_count"]),
        Internal_packets_mean=_div(f["Internal_packets_sum"], f["Internal_packets_count"]),
        Avg_packet_count_per_src_add=_div(len(ip), len({p[4] for p in ip})),
        Avg_packet_count_per_dst_add=_div(len(ip), len({p[5] for p in ip})),
        Avg_packet_count_per_src_port=_div(sum(p[6] is not None for p in ip), len({p[6] for p in ip} - {None})),
        Avg_packet_count_per_dst_port=_div(sum(p[7] is not None for p in ip), len({p[7] for p in ip} - {None})),
        Avg_packet_count_per_pair=_div(len(ip), f["Internal_pairs_count"]),
    )

    def top(group):
        counts = {}
        for p in group:
            counts[p[3]] = counts.get(p[3], 0) + 1
        return [k for k, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))][:5] or None

    f["Top_5_protocols"] = top(ps)
    f["Top_5_internal_protocols"] = top(ip)
    return f


packet = st.tuples(
    st.sampled_from(["a", "b"]),
    st.integers(1, 40),
    st.integers(0, 200),
    st.sampled_from(PROTOCOLS),
    st.sampled_from(ADDRESSES),
    st.sampled_from(ADDRESSES),
    st.one_of(st.none(), st.sampled_from([22, 53, 80, 443])),
    st.one_of(st.none(), st.sampled_from([22, 53, 80, 8080])),
    st.integers(40, 1500),
    st.sampled_from(["", "GET", "POST", "PUT", "get"]),
    st.sampled_from(["", "200", "404", "404.0", "500", "503.0", "4040"]),
)


def _rows(drawn):
    # made-up packets; a frame number maps to one packet, so copies repeat the whole row
    by_key = {}
    for d in drawn:
        by_key.setdefault((d[0], d[1]), d)
    rows = []
    for d in drawn:
        k = by_key[(d[0], d[1])]
        rows.append((k[0], k[1], BASE + dt.timedelta(seconds=k[2], microseconds=k[1]), *k[3:]))
    return rows


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(packet, min_size=1, max_size=60))
def test_features_match_brute_force(spark, drawn):
    rows = _rows(drawn)
    df = spark.createDataFrame(rows, PACKET_SCHEMA).repartition(3)
    got = {(r.capture_id, r.window_start): r.asDict() for r in FT.window_features(df).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for name in FEATURES:
            if w[name] is None:
                assert g[name] is None, (key, name)
            else:
                assert abs(g[name] - w[name]) < 1e-9, (key, name, g[name], w[name])
        assert g["Top_5_protocols"] == w["Top_5_protocols"]
        assert g["Top_5_internal_protocols"] == w["Top_5_internal_protocols"]
        assert g["Internal_packets_count"] <= g["All_packets_count"]
        for name in COUNT_FEATURES:
            assert g[name] >= 0


def test_captures_do_not_affect_each_other(spark, sf001):
    packets = T.packet_log(spark, sf001)
    whole = {(r.capture_id, r.window_start): r for r in FT.window_features(packets).collect()}
    one = packets.select("capture_id").distinct().orderBy("capture_id").first().capture_id
    alone = FT.window_features(packets.filter(F.col("capture_id") == one)).collect()
    assert alone and all(whole[(r.capture_id, r.window_start)] == r for r in alone)


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    packets = T.packet_log(spark, sf001).filter(F.col("capture_id") == "x")
    plan = FT.select_window_columns(packets, ["All_packets_count", "All_packets_sum"])._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "EqualTo(capture_id,x)" in scan.split("PushedFilters")[1]
    assert "ReadSchema: struct<capture_id:string,frame_no:bigint,ts:timestamp_ntz,length:bigint>" in scan


READ_ONLY_JOBS = [
    "highest_layer", "transport_ports", "http_fields", "frame_window_features", "pair_key", "pair_split",
    "internal_traffic", "protocol_filter", "small_packets", "http_error_filter", "unusual_http_method",
    "skip_first_packet", "packet_preview", "tumbling_window", "window_gap_fill", "trim_edge_windows",
    "pair_protocol_counts", "distinct_pairs", "traffic_volume", "top_protocols", "window_features",
    "window_outer_join", "legacy_window_features", "approx_distinct_ports", "approx_distinct_hosts",
    "capture_file_audit", "parse_protocol_list", "protocol_slots", "one_hot_protocols", "one_hot_vocabulary",
    "training_matrix", "feature_label_split", "manifest_align", "min_max_scale", "union_by_name",
    "scale_with_training", "model_inputs", "score_windows", "alert_messages", "score_labelled",
]


def test_no_row_at_a_time_python(spark, sf0001):
    from flowlens import jobs

    for name in READ_ONLY_JOBS:
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan, name


def test_tasks_hold_a_bounded_number_of_frames(spark, sf0001, monkeypatch):
    monkeypatch.setattr(P, "TASK_PACKETS", 50)
    frames = T.frames(spark, sf0001)
    assert P.packet_table(frames).rdd.getNumPartitions() >= frames.count() / 50


def test_tasks_hold_a_bounded_number_of_packets(spark, sf0001, monkeypatch):
    monkeypatch.setattr(P, "TASK_PACKETS", 50)
    packets = T.packet_log(spark, sf0001)
    assert FT.window_flows(packets).rdd.getNumPartitions() >= packets.count() / 50
