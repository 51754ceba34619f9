"""Model feature manifests: ordered lists of model input names.

A manifest is one name per line in model input order. Lines end in LF or
CRLF, the last may lack an end, surrounding white space is dropped and blank
lines are skipped. One-hot names are stored quoted (``protocol_2_'TLS'``)
while encoded columns are not, so the normalised name removes every single
quote. The label name ``class2`` may end a manifest; it is no model input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import config
from flowlens.functions.columns import strip_space


def parse_manifests(manifests: DataFrame, exact_names: bool = False) -> DataFrame:
    """One row per non-blank manifest line: ``name, position, raw, feature, is_label``."""
    lines = F.filter(F.transform(F.split(F.col("content"), "\n", -1), strip_space), lambda x: x != "")
    exploded = manifests.select("name", F.posexplode(lines).alias("position", "raw"))
    feature = F.col("raw") if exact_names else F.regexp_replace(F.col("raw"), "'", "")
    return exploded.select(
        "name",
        F.col("position").cast("int").alias("position"),
        "raw",
        feature.alias("feature"),
        (F.regexp_replace(F.col("raw"), "'", "") == F.lit(config.LABEL_NAME)).alias("is_label"),
    )


def manifest_inputs(manifests: DataFrame, name: str, exact_names: bool = False) -> list[str]:
    """Input names of one manifest in model order, label excluded.

    Manifests are model input lists, so their length is the model's width;
    only this short list reaches the driver, where it shapes the ``select``
    that aligns rows to the model.
    """
    parsed = parse_manifests(manifests.filter(F.col("name") == name), exact_names)
    rows = parsed.filter(~F.col("is_label")).select("position", "feature").collect()
    if not rows:
        raise ValueError(f"manifest {name!r} is missing or empty")
    return [r.feature for r in sorted(rows, key=lambda r: r.position)]


def all_manifest_inputs(manifests: DataFrame, exact_names: bool = False) -> dict[str, list[str]]:
    """Input names of every manifest in model order, label excluded, in one pass."""
    rows = parse_manifests(manifests, exact_names).filter(~F.col("is_label")).select("name", "position", "feature").collect()
    out: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.name, r.position)):
        out.setdefault(r.name, []).append(r.feature)
    return out


def read_manifest_files(spark, paths: dict[str, str]) -> DataFrame:
    """Manifest table from text files, one file per model name."""
    frames = [
        spark.read.text(path, wholetext=True).select(F.lit(name).alias("name"), F.col("value").alias("content"))
        for name, path in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
