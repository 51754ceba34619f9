"""Eleven packets of one capture with every feature worked out by hand."""

import datetime as dt

import pytest

from flowlens import config
from flowlens.operators import features as FT
from flowlens.schema import PACKET_SCHEMA

# Made-up packets: addresses and times are invented for the test.
ROWS = [
    (1, "00:00:05", "TCP", "172.20.1.2", "172.20.1.3", 40000, 80, 60, "", ""),
    (2, "00:00:30", "TCP", "172.20.1.2", "172.20.1.3", 40000, 80, 60, "", ""),
    (3, "00:00:31", "TCP", "172.20.1.2", "172.20.1.3", 40000, 23, 99, "", ""),
    (4, "00:00:32", "HTTP", "172.20.1.2", "172.20.1.3", 40000, 80, 100, "PUT", ""),
    (5, "00:00:33", "HTTP", "172.20.1.3", "172.20.1.2", 80, 40000, 300, "", "404"),
    (6, "00:00:34", "ARP", "02:00:00:00:00:01", "Broadcast", None, None, 42, "", ""),
    (7, "00:00:35", "SSH", "192.0.2.9", "172.20.1.3", 50000, 22, 200, "", ""),
    (8, "00:00:36", "DNS", "172.20.1.2", "172.20.10.5", 40001, 53, 80, "", ""),
    (9, "00:00:59.999999", "TLS", "198.51.100.7", "172.20.1.2", 443, 40002, 1119, "", ""),
    (10, "00:01:40", "UDP", "192.0.2.9", "172.20.1.2", 53, 40003, 500, "", ""),
    (11, "00:02:05", "TCP", "172.20.1.2", "172.20.1.3", 40000, 80, 60, "", ""),
]


def _ts(text):
    fmt = "%H:%M:%S.%f" if "." in text else "%H:%M:%S"
    t = dt.datetime.strptime(text, fmt)
    return dt.datetime(2024, 1, 1, t.hour, t.minute, t.second, t.microsecond)


@pytest.fixture(scope="module")
def packets(spark):
    rows = [("c", n, _ts(t), p, s, d, sp, dp, ln, m, r) for n, t, p, s, d, sp, dp, ln, m, r in ROWS]
    # a copy of packet 4 must count once
    rows.append(rows[3])
    return spark.createDataFrame(rows, PACKET_SCHEMA)


def _by_window(df):
    return {r["window_start"].strftime("%H:%M:%S"): r.asDict() for r in df.collect()}


EXPECTED = {
    "00:00:30": dict(
        All_pairs_count=6, Internal_pairs_count=3, Pairs_ratio=1 / 2, All_src_add_count=5, All_dst_add_count=4,
        All_src_ports_count=6, All_dst_ports_count=7, Ports_ratio=7 / 6, All_packets_sum=2000,
        Internal_packets_sum=601, All_packets_count=8, All_small_packet_count=4, Internal_packets_count=5,
        ARP_count=1, Internal_TCP_count=2, SSH_count=1, HTTP_5xx_count=0, HTTP_4xx_count=1, Other_HTTP_count=1,
        Dst_src_address_ratio=4 / 5, Packet_count_ratio=5 / 8, Packet_sum_ratio=601 / 2000, Small_packet_ratio=1 / 2,
        ARP_packet_ratio=1 / 8, TCP_packet_ratio=2 / 5, SSH_packet_ratio=1 / 8, All_packets_mean=250.0,
        Internal_packets_mean=601 / 5, Avg_packet_count_per_src_add=5 / 3, Avg_packet_count_per_dst_add=5 / 3,
        Avg_packet_count_per_src_port=2.0, Avg_packet_count_per_dst_port=4 / 3, Avg_packet_count_per_pair=5 / 3,
        Top_5_protocols=["HTTP", "TCP", "ARP", "DNS", "SSH"], Top_5_internal_protocols=["HTTP", "TCP", "ARP"],
    ),
    "00:01:00": dict(
        All_pairs_count=0, Internal_pairs_count=0, Pairs_ratio=None, All_packets_count=0, All_packets_sum=0,
        All_src_ports_count=0, All_dst_ports_count=0, Ports_ratio=None, All_packets_mean=None,
        Internal_packets_mean=None, TCP_packet_ratio=None, Avg_packet_count_per_pair=None,
        Top_5_protocols=None, Top_5_internal_protocols=None,
    ),
    "00:01:30": dict(
        All_pairs_count=1, Internal_pairs_count=0, Pairs_ratio=0.0, All_src_add_count=1, All_dst_add_count=1,
        All_src_ports_count=1, All_dst_ports_count=1, Ports_ratio=1.0, All_packets_sum=500, Internal_packets_sum=0,
        All_packets_count=1, Internal_packets_count=0, Packet_count_ratio=0.0, Packet_sum_ratio=0.0,
        TCP_packet_ratio=None, All_packets_mean=500.0, Internal_packets_mean=None,
        Avg_packet_count_per_src_add=None, Avg_packet_count_per_src_port=None, Avg_packet_count_per_pair=None,
        Top_5_protocols=["UDP"], Top_5_internal_protocols=None,
    ),
}


def test_every_feature(packets):
    got = _by_window(FT.window_features(packets))
    assert sorted(got) == sorted(EXPECTED)
    for window, want in EXPECTED.items():
        for name, value in want.items():
            if isinstance(value, float):
                assert got[window][name] == pytest.approx(value), (window, name)
            else:
                assert got[window][name] == value, (window, name)


def test_loose_destination_makes_frame_8_internal(packets):
    got = _by_window(FT.window_features(packets, config.FeatureOptions(loose_dst=True)))
    assert got["00:00:30"]["Internal_packets_count"] == 6


def test_float_codes_only_ignores_plain_404(packets):
    got = _by_window(FT.window_features(packets, config.FeatureOptions(float_codes_only=True)))
    assert got["00:00:30"]["HTTP_4xx_count"] == 0


def test_skip_first_drops_frame_1(packets):
    got = _by_window(FT.window_features(packets, config.FeatureOptions(skip_first=True)))
    # without frame 1 the first window is 00:00:30, which is then trimmed
    assert sorted(got) == ["00:01:00", "00:01:30"]


def test_plan_has_no_python_and_one_numeric_aggregate(packets):
    plan = FT.window_numbers(packets)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan
