"""Reference SQL (DuckDB dialect) for the packet-level queries.

Each constant states the result of one query over the ``frames`` or
``packet_log`` table; the tests run it next to the Spark job and compare.
"""

from __future__ import annotations

from flowlens.operators.features_sql import WINDOW_FEATURES_SQL

_PROTOCOL = """CASE WHEN starts_with(upper(layers[-1]), 'DATA') AND len(layers) > 1
    THEN upper(layers[-2]) ELSE upper(layers[-1]) END"""

HIGHEST_LAYER_SQL = f"SELECT DISTINCT capture_id, frame_no, {_PROTOCOL} AS protocol FROM frames"

TRANSPORT_PORTS_SQL = """SELECT DISTINCT capture_id, frame_no,
  CASE WHEN tcp IS NOT NULL THEN tcp.srcport WHEN udp IS NOT NULL THEN udp.srcport END AS src_port,
  CASE WHEN tcp IS NOT NULL THEN tcp.dstport WHEN udp IS NOT NULL THEN udp.dstport END AS dst_port
FROM frames"""

HTTP_FIELDS_SQL = """SELECT DISTINCT capture_id, frame_no,
  coalesce(http.request_method, '') AS http_method, coalesce(http.response_code, '') AS http_response
FROM frames"""

PACKET_TABLE_SQL = rf"""SELECT DISTINCT capture_id, frame_no, ts, {_PROTOCOL} AS protocol,
  source AS src_address, destination AS dst_address,
  CASE WHEN tcp IS NOT NULL THEN tcp.srcport WHEN udp IS NOT NULL THEN udp.srcport END AS src_port,
  CASE WHEN tcp IS NOT NULL THEN tcp.dstport WHEN udp IS NOT NULL THEN udp.dstport END AS dst_port,
  TRY_CAST(regexp_replace(length, '^\s+|\s+$', '', 'g') AS BIGINT) AS length,
  coalesce(http.request_method, '') AS http_method, coalesce(http.response_code, '') AS http_response
FROM frames"""

FRAME_WINDOW_FEATURES_SQL = WINDOW_FEATURES_SQL.replace("WITH ", f"WITH packet_log AS ({PACKET_TABLE_SQL}), ", 1)

_DISTINCT = "SELECT DISTINCT * FROM packet_log"

PAIR_KEY_SQL = "SELECT DISTINCT capture_id, frame_no, src_address || ' -> ' || dst_address AS pair FROM packet_log"

PAIR_SPLIT_SQL = f"""WITH k AS ({PAIR_KEY_SQL})
SELECT capture_id, frame_no, split_part(pair, ' -> ', 1) AS src,
  substr(pair, length(split_part(pair, ' -> ', 1)) + 5) AS dst FROM k"""

INTERNAL_TRAFFIC_SQL = f"""SELECT * FROM ({_DISTINCT}) d
WHERE (starts_with(src_address, '172.20.1.') AND starts_with(dst_address, '172.20.1.')) OR starts_with(protocol, 'ARP')"""

PROTOCOL_FILTER_SQL = f"SELECT * FROM ({_DISTINCT}) d WHERE protocol = 'TCP'"

SMALL_PACKETS_SQL = f"SELECT * FROM ({_DISTINCT}) d WHERE length < 100"

HTTP_ERROR_FILTER_SQL = f"""SELECT * FROM (
  SELECT *, CASE WHEN regexp_full_match(http_response, '5[0-9]{{2}}([.]0)?') THEN '5xx'
                 WHEN regexp_full_match(http_response, '4[0-9]{{2}}([.]0)?') THEN '4xx' END AS error_class
  FROM ({_DISTINCT}) d) e
WHERE error_class IS NOT NULL"""

UNUSUAL_HTTP_METHOD_SQL = f"SELECT * FROM ({_DISTINCT}) d WHERE http_method NOT IN ('GET', 'POST', '')"

SKIP_FIRST_PACKET_SQL = f"""SELECT * FROM ({_DISTINCT}) d
WHERE frame_no > (SELECT min(frame_no) FROM packet_log f WHERE f.capture_id = d.capture_id)"""

PACKET_PREVIEW_SQL = f"SELECT * FROM ({_DISTINCT}) d ORDER BY capture_id, frame_no LIMIT 10"

HOST_CONVERSATIONS_SQL = f"""WITH sent AS (
  SELECT *, least(src_address, dst_address) AS low, greatest(src_address, dst_address) AS high FROM ({_DISTINCT}) d),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER t <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS begins
  FROM sent WINDOW t AS (PARTITION BY capture_id, low, high ORDER BY ts, frame_no)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY capture_id, low, high ORDER BY ts, frame_no) AS no FROM marked),
opened AS (
  SELECT *, first_value(src_address) OVER c AS opener, first_value(dst_address) OVER c AS peer
  FROM numbered WINDOW c AS (PARTITION BY capture_id, low, high, no ORDER BY ts, frame_no))
SELECT capture_id, opener, peer, min(ts) AS started, max(ts) AS ended, count(*) AS packets, sum(length)::BIGINT AS bytes,
  count(*) FILTER (src_address = opener) AS opener_packets, (sum(length) FILTER (src_address = opener))::BIGINT AS opener_bytes,
  count(DISTINCT dst_port) FILTER (src_address = opener) AS peer_ports, list_sort(list(DISTINCT protocol)) AS protocols
FROM opened GROUP BY capture_id, low, high, no, opener, peer"""
