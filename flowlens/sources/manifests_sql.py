"""Reference SQL (DuckDB dialect) for the manifest queries."""

from __future__ import annotations

_LINES = """WITH l AS (
  SELECT name, unnest(string_split(content, chr(10))) AS line,
         unnest(range(len(string_split(content, chr(10))))) AS i
  FROM model_manifests
), t AS (
  SELECT name, i, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS raw FROM l
), k AS (
  SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY i) - 1 AS INTEGER) AS position, raw
  FROM t WHERE raw <> ''
)"""

MANIFEST_PARSE_SQL = f"""{_LINES}
SELECT name, position, replace(raw, '''', '') AS feature, replace(raw, '''', '') = 'class2' AS is_label FROM k"""

NORMALIZE_FEATURE_NAMES_SQL = f"""{_LINES}
SELECT name, position, raw, replace(raw, '''', '') AS feature FROM k"""
