"""Spark jobs against their reference SQL, on the sample tables and the odd tables."""

import pytest

from compare import assert_same
from flowlens import jobs
from flowlens.operators import features_sql as FS
from flowlens.operators import packets_sql as PS
from flowlens.sources import manifests_sql as MS

CASES = [
    (jobs.window_features, FS.WINDOW_FEATURES_SQL),
    (jobs.window_outer_join, FS.WINDOW_OUTER_JOIN_SQL),
    (jobs.legacy_window_features, FS.LEGACY_WINDOW_FEATURES_SQL),
    (jobs.internal_share_by_window, FS.INTERNAL_SHARE_BY_WINDOW_SQL),
    (jobs.traffic_volume, FS.TRAFFIC_VOLUME_SQL),
    (jobs.internal_volume, FS.INTERNAL_VOLUME_SQL),
    (jobs.distinct_pairs, FS.DISTINCT_PAIRS_SQL),
    (jobs.distinct_ports, FS.DISTINCT_PORTS_SQL),
    (jobs.distinct_addresses, FS.DISTINCT_ADDRESSES_SQL),
    (jobs.protocol_counts, FS.PROTOCOL_COUNTS_SQL),
    (jobs.small_packet_count, FS.SMALL_PACKET_COUNT_SQL),
    (jobs.http_counts, FS.HTTP_COUNTS_SQL),
    (jobs.packets_per_key, FS.PACKETS_PER_KEY_SQL),
    (jobs.traffic_ratios, FS.TRAFFIC_RATIOS_SQL),
    (jobs.top_protocols, FS.TOP_PROTOCOLS_SQL),
    (jobs.top_internal_protocols, FS.TOP_INTERNAL_PROTOCOLS_SQL),
    (jobs.tumbling_window, FS.TUMBLING_WINDOW_SQL),
    (jobs.window_gap_fill, FS.WINDOW_GAP_FILL_SQL),
    (jobs.trim_edge_windows, FS.TRIM_EDGE_WINDOWS_SQL),
    (jobs.pair_protocol_counts, FS.PAIR_PROTOCOL_COUNTS_SQL),
    (jobs.frame_window_features, PS.FRAME_WINDOW_FEATURES_SQL),
    (jobs.highest_layer, PS.HIGHEST_LAYER_SQL),
    (jobs.transport_ports, PS.TRANSPORT_PORTS_SQL),
    (jobs.http_fields, PS.HTTP_FIELDS_SQL),
    (jobs.packet_table, PS.PACKET_TABLE_SQL),
    (jobs.pair_key, PS.PAIR_KEY_SQL),
    (jobs.pair_split, PS.PAIR_SPLIT_SQL),
    (jobs.internal_traffic, PS.INTERNAL_TRAFFIC_SQL),
    (jobs.protocol_filter, PS.PROTOCOL_FILTER_SQL),
    (jobs.small_packets, PS.SMALL_PACKETS_SQL),
    (jobs.http_error_filter, PS.HTTP_ERROR_FILTER_SQL),
    (jobs.unusual_http_method, PS.UNUSUAL_HTTP_METHOD_SQL),
    (jobs.skip_first_packet, PS.SKIP_FIRST_PACKET_SQL),
    (jobs.packet_preview, PS.PACKET_PREVIEW_SQL),
    (jobs.host_conversations, PS.HOST_CONVERSATIONS_SQL),
    (jobs.manifest_parse, MS.MANIFEST_PARSE_SQL),
    (jobs.normalize_feature_names, MS.NORMALIZE_FEATURE_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sample_tables(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
