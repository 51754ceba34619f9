"""Labelled window-feature CSV lines to typed rows, with a quarantine.

The input is one row per text line (``source_file``, ``line_no``, ``line``),
as ``spark.read.text`` with the file name and line number attached gives it.
Parsing is column expressions only: a split at commas outside double quotes,
quote removal and pattern checks, so lines are checked where they are read and
nothing passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import strip_space
from flowlens.schema import FEATURES, LINE_KEY, TOP_LISTS

FIELD_COUNT = 38
_FIELD_END = "\x01"
_INTEGER = r"^[+-]?[0-9]+$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _fields(line) -> F.Column:
    text = F.regexp_replace(line, "\r$", "")
    # Commas end a field where an even number of quotes follows; that is every second stretch between quotes.
    from_end = F.reverse(F.split(text, '"', -1))
    marked = F.transform(from_end, lambda s, i: F.when(i % 2 == 0, F.translate(s, ",", _FIELD_END)).otherwise(s))
    parts = F.split(F.array_join(F.reverse(marked), '"'), _FIELD_END, -1)
    return F.transform(parts, lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def _classified(lines: DataFrame) -> DataFrame:
    fields = F.col("fields")
    number_ok = F.forall(
        F.slice(fields, 3, len(FEATURES)), lambda v: (v == "") | v.rlike(_DECIMAL)
    )
    # A plain time, whatever the session's time zone.
    ts = F.get(fields, 1).try_cast("timestamp_ntz")
    valid = (
        (F.size(fields) == FIELD_COUNT)
        & F.get(fields, 0).rlike(_INTEGER)
        & F.get(fields, 1).rlike(_TIME)
        & ts.isNotNull()
        & number_ok
    )
    # The split is produced by a generator so that it runs once per line:
    # filters cannot be pushed below a generator, so the validity tests read
    # the split fields instead of each repeating the split.
    split = lines.select(*LINE_KEY, "line", F.explode(F.array(_fields(F.col("line")))).alias("fields"))
    return split.select(
        *LINE_KEY,
        "line",
        "fields",
        F.coalesce(F.get(F.col("fields"), 1) == "Date", F.lit(False)).alias("is_header"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
        ts.alias("parsed_ts"),
    )


def _typed(classified: DataFrame) -> DataFrame:
    fields = F.col("fields")

    def field(i: int) -> F.Column:
        return F.get(fields, i)

    numbers = [F.when(field(2 + i) != "", field(2 + i).cast("double")).alias(name) for i, name in enumerate(FEATURES)]
    lists = [F.when(field(35 + i) != "", field(35 + i)).alias(name) for i, name in enumerate(TOP_LISTS)]
    return classified.select(
        *LINE_KEY,
        field(0).try_cast("bigint").alias("row_index"),
        F.col("parsed_ts").alias("Date"),
        *numbers,
        *lists,
        strip_space(field(37)).alias("class"),
    )


def scan_feature_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split labelled CSV lines into typed rows and quarantined lines.

    Header lines (second field ``Date``) are skipped wherever they appear. A
    data line is valid with 38 fields, an integer index, a
    ``yyyy-MM-dd HH:mm:ss`` time and empty-or-decimal features; any other
    line goes to the quarantine with its file name and line number.
    """
    classified = _classified(lines).filter(~F.col("is_header"))
    valid = _typed(classified.filter(F.col("is_valid")))
    quarantine = classified.filter(~F.col("is_valid")).select(*LINE_KEY, "line")
    return valid, quarantine


def feature_rows(lines: DataFrame) -> DataFrame:
    """Valid typed rows only."""
    return scan_feature_lines(lines)[0]


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Keep rejected lines, with file name and line number, as Parquet at a new ``path``."""
    quarantine.write.parquet(path)


def read_csv_lines(spark, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` with file name and line number.

    Each file is one row (``wholetext``), so line numbers are exact and
    files spread over tasks; a final line end does not start an empty line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("source_file"), F.col("value")
    )
    lines = F.split(F.regexp_replace(F.col("value"), "\n$", ""), "\n", -1)
    exploded = files.select("source_file", F.posexplode(lines).alias("pos", "line"))
    return exploded.select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
