"""Both threat models trained on labelled rows, kept with their inputs and scaling, and used to score new windows.

A store is a folder of versions. A version holds the two fitted models and one table of
their inputs (position, name, and the bounds that scale it); it counts only once that
table, written last, is complete. So a run that stops half way leaves nothing that a
later run would take for a model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import config
from flowlens.operators import alignment as AL
from flowlens.operators import encoding as E
from flowlens.operators import scoring as S
from flowlens.operators.joins import broadcast_if_small
from flowlens.plans import detection as D
from flowlens.plans.training import HOLDOUT_EVERY, fit_classifier
from flowlens.schema import LINE_KEY, WINDOW_KEY
from flowlens.session import finished_writes

NAMES = ("multiclass", "binary")


@dataclass(frozen=True)
class TrainedModels:
    """Fitted models with the names and scaling of their inputs."""

    models: D.Models
    manifests: D.Manifests
    bounds: AL.Bounds

    def inputs(self, wide: DataFrame, *keys: str) -> DataFrame:
        """The scaled inputs of wide rows for both models."""
        vectors = {name: AL.to_float_vector(self.bounds.vector(getattr(self.manifests, name))) for name in NAMES}
        return wide.select(*keys, *[v.alias(f"{name}_input") for name, v in vectors.items()])


def known_rows(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Wide labelled rows of the model's classes, with class_index and whether they are held out."""
    indexes = broadcast_if_small(classes.select(F.col("label").alias("class"), "class_index"))
    return D.wide_labelled(rows).join(indexes, "class").withColumn("held_out", F.col("line_no") % HOLDOUT_EVERY == 0)


def train(known: DataFrame, manifests: D.Manifests, path: str) -> None:
    """Fit both models on the rows that aren't held out, and write a version of the store at the new `path`."""
    spark, rows = known.sparkSession, known.filter("not held_out")
    bounds = AL.fit_bounds([rows], manifests.multiclass + manifests.binary)
    is_attack = F.col("class") != config.NORMAL_CLASS
    for name, label, family in (("multiclass", F.col("class_index"), "multinomial"), ("binary", is_attack, "binomial")):
        # As single-precision numbers, as the models get them when they score.
        vector = AL.to_float_vector(bounds.vector(getattr(manifests, name))).cast("array<double>")
        data = rows.select(array_to_vector(vector).alias("features"), label.cast("double").alias("target"))
        fit_classifier(data, "target", family).write().save(f"{path}/{name}")
    scaling = dict(zip(bounds.names, zip(bounds.lo, bounds.hi)))
    inputs = [(name, i, feature, *scaling[feature]) for name in NAMES for i, feature in enumerate(getattr(manifests, name))]
    spark.createDataFrame(inputs, "name string, position int, feature string, lo double, hi double").coalesce(1).write.parquet(f"{path}/inputs")


def load(spark: SparkSession, store: str) -> TrainedModels | None:
    """The latest complete version of a store, if there is one."""
    versions = [path.removesuffix("/inputs") for path in finished_writes(spark, f"{store}/*/inputs")]
    if not versions:
        return None
    path = versions[-1]
    inputs = spark.read.parquet(f"{path}/inputs").orderBy("position").collect()
    names = {name: [r.feature for r in inputs if r.name == name] for name in NAMES}
    scaling = {r.feature: (r.lo, r.hi) for r in inputs}
    bounds = AL.Bounds(tuple(scaling), *zip(*scaling.values()))
    models = D.Models(S.SparkMLModel(f"{path}/multiclass"), S.SparkMLModel(f"{path}/binary", positive_only=True, outputs=1))
    return TrainedModels(models, D.Manifests(**names), bounds)


def score_with_trained(windows: DataFrame, rows: DataFrame, manifests: DataFrame, classes: DataFrame, store: str, run: str) -> DataFrame:
    """Score windows, and the held-out labelled rows beside them, with the models of `store`.

    Models are trained only if the store, a folder of versions, has none yet; `run` names
    a new version, and the folder in it that lists manifest names which the data lacks.
    """
    spark, known = windows.sparkSession, known_rows(rows, classes)
    trained = load(spark, store)
    if trained is None:
        train(known, D.Manifests.load(manifests), f"{store}/{run}")
        trained = load(spark, store)
    seen = E.vocabulary_usage(E.window_slots(windows, WINDOW_KEY), E.labelled_slots(rows))
    D.unmatched_names(manifests, seen).write.parquet(f"{store}/{run}/unmatched_manifest_names")

    keys = (*WINDOW_KEY, *LINE_KEY, "class")
    held_out = known.filter("held_out").drop("class_index", "held_out")
    both = D.wide_windows(windows).unionByName(held_out, allowMissingColumns=True)
    scored = D.score_inputs(trained.inputs(both, *keys), trained.manifests, trained.models, keys)
    return scored.drop("rounded")
