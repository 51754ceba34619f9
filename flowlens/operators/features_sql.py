"""Reference SQL (DuckDB dialect) for the packet and window queries.

Each constant states the result of one query over the ``packet_log`` table in
plain SQL; the tests run it next to the Spark job and compare the rows.
"""

from __future__ import annotations

_FEATURE_ORDER = """
  All_pairs_count, Internal_pairs_count, Pairs_ratio, All_src_add_count, All_dst_add_count,
  All_src_ports_count, All_dst_ports_count, Ports_ratio, All_packets_sum, Internal_packets_sum,
  All_packets_count, All_small_packet_count, Internal_packets_count, ARP_count, Internal_TCP_count,
  SSH_count, HTTP_5xx_count, HTTP_4xx_count, Other_HTTP_count, Dst_src_address_ratio,
  Packet_count_ratio, Packet_sum_ratio, Small_packet_ratio, ARP_packet_ratio, TCP_packet_ratio,
  SSH_packet_ratio, All_packets_mean, Internal_packets_mean, Avg_packet_count_per_src_add,
  Avg_packet_count_per_dst_add, Avg_packet_count_per_src_port, Avg_packet_count_per_dst_port,
  Avg_packet_count_per_pair"""


def _packets(legacy: bool = False, seconds: int = 30) -> str:
    """Distinct packets with window start and internal flag."""
    us = seconds * 1_000_000
    dst_test = "regexp_matches(dst_address, '^172.20.1.')" if legacy else "starts_with(dst_address, '172.20.1.')"
    source = "SELECT DISTINCT * FROM packet_log"
    if legacy:
        source = f"""SELECT * FROM ({source}) d
    WHERE EXISTS (SELECT 1 FROM packet_log f WHERE f.capture_id = d.capture_id AND f.frame_no < d.frame_no)"""
    return f"""p AS (
  SELECT *,
    make_timestamp((epoch_us(ts) // {us}) * {us}) AS window_start,
    ((starts_with(src_address, '172.20.1.') AND {dst_test}) OR starts_with(protocol, 'ARP')) AS internal
  FROM ({source}) s
)"""


def _counts(legacy: bool = False) -> str:
    suffix = "[.]0" if legacy else "([.]0)?"
    return f"""c AS (
  SELECT capture_id, window_start,
    count(DISTINCT [src_address, dst_address]) AS All_pairs_count,
    count(DISTINCT CASE WHEN internal THEN [src_address, dst_address] END) AS Internal_pairs_count,
    count(DISTINCT src_address) AS All_src_add_count,
    count(DISTINCT dst_address) AS All_dst_add_count,
    count(DISTINCT src_port) + max(CASE WHEN src_port IS NULL THEN 1 ELSE 0 END) AS All_src_ports_count,
    count(DISTINCT dst_port) + max(CASE WHEN dst_port IS NULL THEN 1 ELSE 0 END) AS All_dst_ports_count,
    CAST(sum(length) AS BIGINT) AS All_packets_sum,
    CAST(coalesce(sum(CASE WHEN internal THEN length END), 0) AS BIGINT) AS Internal_packets_sum,
    count(*) AS All_packets_count,
    count(*) FILTER (WHERE length < 100) AS All_small_packet_count,
    count(*) FILTER (WHERE internal) AS Internal_packets_count,
    count(*) FILTER (WHERE protocol = 'ARP') AS ARP_count,
    count(*) FILTER (WHERE internal AND protocol = 'TCP') AS Internal_TCP_count,
    count(*) FILTER (WHERE protocol = 'SSH') AS SSH_count,
    count(*) FILTER (WHERE regexp_full_match(http_response, '5[0-9]{{2}}{suffix}')) AS HTTP_5xx_count,
    count(*) FILTER (WHERE regexp_full_match(http_response, '4[0-9]{{2}}{suffix}')) AS HTTP_4xx_count,
    count(*) FILTER (WHERE http_method NOT IN ('GET', 'POST', '')) AS Other_HTTP_count,
    count(DISTINCT CASE WHEN internal THEN src_address END) AS i_src,
    count(DISTINCT CASE WHEN internal THEN dst_address END) AS i_dst,
    count(DISTINCT CASE WHEN internal THEN src_port END) AS i_src_ports,
    count(DISTINCT CASE WHEN internal THEN dst_port END) AS i_dst_ports,
    count(*) FILTER (WHERE internal AND src_port IS NOT NULL) AS i_with_src_port,
    count(*) FILTER (WHERE internal AND dst_port IS NOT NULL) AS i_with_dst_port
  FROM p GROUP BY capture_id, window_start
)"""


def _ratio(a: str, b: str) -> str:
    return f"CAST({a} AS DOUBLE) / NULLIF({b}, 0)"


_DERIVED = f"""
    {_ratio('Internal_pairs_count', 'All_pairs_count')} AS Pairs_ratio,
    {_ratio('All_dst_ports_count', 'All_src_ports_count')} AS Ports_ratio,
    {_ratio('All_dst_add_count', 'All_src_add_count')} AS Dst_src_address_ratio,
    {_ratio('Internal_packets_count', 'All_packets_count')} AS Packet_count_ratio,
    {_ratio('Internal_packets_sum', 'All_packets_sum')} AS Packet_sum_ratio,
    {_ratio('All_small_packet_count', 'All_packets_count')} AS Small_packet_ratio,
    {_ratio('ARP_count', 'All_packets_count')} AS ARP_packet_ratio,
    {_ratio('Internal_TCP_count', 'Internal_packets_count')} AS TCP_packet_ratio,
    {_ratio('SSH_count', 'All_packets_count')} AS SSH_packet_ratio,
    {_ratio('All_packets_sum', 'All_packets_count')} AS All_packets_mean,
    {_ratio('Internal_packets_sum', 'Internal_packets_count')} AS Internal_packets_mean,
    {_ratio('Internal_packets_count', 'i_src')} AS Avg_packet_count_per_src_add,
    {_ratio('Internal_packets_count', 'i_dst')} AS Avg_packet_count_per_dst_add,
    {_ratio('i_with_src_port', 'i_src_ports')} AS Avg_packet_count_per_src_port,
    {_ratio('i_with_dst_port', 'i_dst_ports')} AS Avg_packet_count_per_dst_port,
    {_ratio('Internal_packets_count', 'Internal_pairs_count')} AS Avg_packet_count_per_pair"""

_COUNT_NAMES = (
    "All_pairs_count Internal_pairs_count All_src_add_count All_dst_add_count All_src_ports_count "
    "All_dst_ports_count All_packets_sum Internal_packets_sum All_packets_count All_small_packet_count "
    "Internal_packets_count ARP_count Internal_TCP_count SSH_count HTTP_5xx_count HTTP_4xx_count "
    "Other_HTTP_count i_src i_dst i_src_ports i_dst_ports i_with_src_port i_with_dst_port"
).split()

_TOPS = """pc AS (
  SELECT capture_id, window_start, protocol, count(*) AS n, count(*) FILTER (WHERE internal) AS ni
  FROM p GROUP BY capture_id, window_start, protocol
), t AS (
  SELECT capture_id, window_start,
    list_slice(list(protocol ORDER BY n DESC, protocol), 1, 5) AS Top_5_protocols,
    CASE WHEN max(ni) > 0
      THEN list_slice(list(protocol ORDER BY ni DESC, protocol) FILTER (WHERE ni > 0), 1, 5) END
      AS Top_5_internal_protocols
  FROM pc GROUP BY capture_id, window_start
)"""


def _grid(seconds: int = 30, interior: bool = True, least_windows: int = 1) -> str:
    lo, hi = ("min(window_start) + INTERVAL {s} SECOND", "max(window_start) - INTERVAL {s} SECOND") if interior else (
        "min(window_start)", "max(window_start)")
    lo, hi = lo.format(s=seconds), hi.format(s=seconds)
    return f"""b AS (
  SELECT capture_id, {lo} AS lo, {hi} AS hi FROM c GROUP BY capture_id
  HAVING count(DISTINCT window_start) >= {least_windows}
), g AS (
  SELECT capture_id, unnest(generate_series(lo, hi, INTERVAL {seconds} SECOND)) AS window_start
  FROM b WHERE lo <= hi
)"""


def window_features_sql(legacy: bool = False, seconds: int = 30) -> str:
    filled = ",\n    ".join(f"coalesce(c.{n}, 0) AS {n}" for n in _COUNT_NAMES)
    return f"""WITH {_packets(legacy, seconds)}, {_counts(legacy)}, {_TOPS}, {_grid(seconds, least_windows=3)},
f AS (
  SELECT g.capture_id, g.window_start,
    {filled},
    t.Top_5_protocols, t.Top_5_internal_protocols
  FROM g LEFT JOIN c USING (capture_id, window_start) LEFT JOIN t USING (capture_id, window_start)
), d AS (SELECT *, {_DERIVED} FROM f)
SELECT capture_id, window_start, {_FEATURE_ORDER}, Top_5_protocols, Top_5_internal_protocols FROM d"""


def window_numbers_sql(columns: str) -> str:
    """Chosen features of every non-empty window."""
    return f"""WITH {_packets()}, {_counts()}, d AS (SELECT *, {_DERIVED} FROM c)
SELECT capture_id, window_start, {columns} FROM d"""


WINDOW_FEATURES_SQL = window_features_sql()
LEGACY_WINDOW_FEATURES_SQL = window_features_sql(legacy=True)

INTERNAL_SHARE_BY_WINDOW_SQL = f"""WITH w AS ({WINDOW_FEATURES_SQL})
SELECT capture_id, window_start, All_packets_count, Internal_packets_count, Packet_count_ratio,
  All_packets_sum, Internal_packets_sum, Packet_sum_ratio, All_dst_ports_count FROM w"""

TRAFFIC_VOLUME_SQL = window_numbers_sql("All_packets_count, All_packets_sum, All_packets_mean")
INTERNAL_VOLUME_SQL = window_numbers_sql("Internal_packets_count, Internal_packets_sum, Internal_packets_mean")
DISTINCT_PAIRS_SQL = window_numbers_sql("All_pairs_count, Internal_pairs_count")
DISTINCT_PORTS_SQL = window_numbers_sql("All_src_ports_count, All_dst_ports_count")
DISTINCT_ADDRESSES_SQL = window_numbers_sql("All_src_add_count, All_dst_add_count")
PROTOCOL_COUNTS_SQL = window_numbers_sql("Internal_TCP_count, ARP_count, SSH_count")
SMALL_PACKET_COUNT_SQL = window_numbers_sql("All_small_packet_count")
HTTP_COUNTS_SQL = window_numbers_sql("HTTP_5xx_count, HTTP_4xx_count, Other_HTTP_count")
PACKETS_PER_KEY_SQL = window_numbers_sql(
    "Avg_packet_count_per_src_add, Avg_packet_count_per_dst_add, Avg_packet_count_per_src_port, "
    "Avg_packet_count_per_dst_port, Avg_packet_count_per_pair"
)
TRAFFIC_RATIOS_SQL = window_numbers_sql(
    "Pairs_ratio, Ports_ratio, Dst_src_address_ratio, Packet_count_ratio, Packet_sum_ratio, "
    "Small_packet_ratio, ARP_packet_ratio, TCP_packet_ratio, SSH_packet_ratio"
)

TOP_PROTOCOLS_SQL = f"""WITH {_packets()}, {_TOPS}
SELECT capture_id, window_start, Top_5_protocols FROM t"""

TOP_INTERNAL_PROTOCOLS_SQL = f"""WITH {_packets()}, {_TOPS}
SELECT capture_id, window_start, Top_5_internal_protocols FROM t WHERE Top_5_internal_protocols IS NOT NULL"""

TUMBLING_WINDOW_SQL = f"""WITH {_packets()}
SELECT capture_id, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS packets
FROM p GROUP BY capture_id, window_start"""


def _gap_fill_sql(interior: bool) -> str:
    return f"""WITH {_packets()}, c AS (SELECT capture_id, window_start, count(*) AS packets FROM p GROUP BY ALL),
{_grid(30, interior)}
SELECT g.capture_id, g.window_start, coalesce(c.packets, 0) AS packets
FROM g LEFT JOIN c USING (capture_id, window_start)"""


WINDOW_GAP_FILL_SQL = _gap_fill_sql(False)
TRIM_EDGE_WINDOWS_SQL = _gap_fill_sql(True)

PAIR_PROTOCOL_COUNTS_SQL = f"""WITH {_packets()}
SELECT capture_id, window_start, src_address || ' -> ' || dst_address AS pair, protocol, count(*) AS packets
FROM p GROUP BY ALL"""

WINDOW_OUTER_JOIN_SQL = f"""WITH v AS ({window_numbers_sql("All_packets_count, All_packets_sum, Internal_packets_count")}),
t AS ({TOP_INTERNAL_PROTOCOLS_SQL})
SELECT coalesce(v.capture_id, t.capture_id) AS capture_id, coalesce(v.window_start, t.window_start) AS window_start,
  v.All_packets_count, v.All_packets_sum, v.Internal_packets_count, t.Top_5_internal_protocols
FROM v FULL OUTER JOIN t ON v.capture_id = t.capture_id AND v.window_start = t.window_start"""
