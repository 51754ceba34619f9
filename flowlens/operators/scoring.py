"""Scoring windows with the multiclass and binary models.

A model here is anything with ``scores(df, input_col, output_col)`` that adds
an ``array<double>`` score column. Three kinds are provided:

* :class:`LinearStandIn` — fixed weights ``w(i, c) = ((7i + 3c) mod 11 - 5) / 10``,
  softmax over seven classes or a sigmoid for the binary score. It detects
  nothing; it makes the scoring path testable and is computed with column
  expressions, so it never leaves the JVM.
* :class:`BatchModel` — any Python predict function (Keras, ONNX, NumPy),
  run with ``predict_batch_udf`` on Arrow batches; the model is loaded once
  per Python worker.
* :class:`SparkMLModel` — a model saved by the training jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens import config


def stand_in_weight(i: Column | int, c: int):
    """Weight of input ``i`` for class ``c`` in the stand-in model."""
    if isinstance(i, int):
        return (((7 * i + 3 * c) % 11) - 5) / 10
    return (F.pmod(i * 7 + F.lit(3 * c), F.lit(11)) - 5) / F.lit(10.0)


def _linear(x: Column, c: int) -> Column:
    terms = F.transform(x, lambda v, i: v * stand_in_weight(i, c))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


@dataclass(frozen=True)
class LinearStandIn:
    """Stand-in model with fixed weights; ``classes`` 1 gives a sigmoid score."""

    width: int
    classes: int = len(config.CLASS_LABELS)

    def scores(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        x = F.col(input_col).cast("array<double>")
        if self.classes == 1:
            z = _linear(x, 0)
            return df.withColumn(output_col, F.array(F.lit(1.0) / (F.lit(1.0) + F.exp(-z))))
        staged = df.withColumn("_z", F.array(*[_linear(x, c) for c in range(self.classes)]))
        exps = F.transform(F.col("_z"), lambda z: F.exp(z))
        staged = staged.withColumn("_e", exps)
        total = F.aggregate(F.col("_e"), F.lit(0.0), lambda acc, e: acc + e)
        return staged.withColumn(output_col, F.transform(F.col("_e"), lambda e: e / total)).drop("_z", "_e")

    def predict_fn(self):
        """The same model as a NumPy predict function, for :class:`BatchModel`."""
        w = np.array([[stand_in_weight(i, c) for c in range(self.classes)] for i in range(self.width)])
        classes = self.classes

        def make():
            def predict(x: np.ndarray) -> np.ndarray:
                z = np.zeros((x.shape[0], classes))
                xd = x.astype(np.float64)
                for i in range(xd.shape[1]):
                    z += xd[:, i : i + 1] * w[i]
                if classes == 1:
                    return 1.0 / (1.0 + np.exp(-z))
                e = np.exp(z)
                return e / e.sum(axis=1, keepdims=True)

            return predict

        return make


@dataclass(frozen=True)
class BatchModel:
    """A Python model scored on Arrow batches with ``predict_batch_udf``.

    ``make_predict_fn`` is called once per worker and returns a function from
    a ``(batch, width)`` float array to a ``(batch, outputs)`` array.
    """

    make_predict_fn: Callable
    width: int
    outputs: int
    batch_size: int = 4096

    def scores(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        from pyspark.ml.functions import predict_batch_udf

        udf = predict_batch_udf(
            self.make_predict_fn,
            return_type=T.ArrayType(T.DoubleType()),
            batch_size=self.batch_size,
            input_tensor_shapes=[[self.width]],
        )
        return df.withColumn(output_col, udf(F.col(input_col)))


def onnx_model(path: str, width: int, outputs: int) -> BatchModel:
    """A model stored in ONNX format, run with onnxruntime on the workers."""

    def make():
        import onnxruntime as ort

        session = ort.InferenceSession(path)
        name = session.get_inputs()[0].name

        def predict(x: np.ndarray) -> np.ndarray:
            return np.asarray(session.run(None, {name: x.astype(np.float32)})[0], dtype=np.float64)

        return predict

    return BatchModel(make, width, outputs)


@dataclass(frozen=True)
class SparkMLModel:
    """A classifier saved by the training jobs; scores are its class probabilities."""

    path: str
    positive_only: bool = False
    outputs: int = len(config.CLASS_LABELS)

    def scores(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Class probabilities; classes the training rows never held get 0."""
        from pyspark.ml import PipelineModel
        from pyspark.ml.functions import array_to_vector, vector_to_array

        model = PipelineModel.load(self.path)
        staged = df.withColumn("features", array_to_vector(F.col(input_col).cast("array<double>")))
        probs = vector_to_array(F.col("probability"))
        if self.positive_only:
            result = F.array(F.get(probs, 1))
        else:
            padding = F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(self.outputs) - F.size(probs)))
            result = F.slice(F.concat(probs, padding), 1, self.outputs)
        out = model.transform(staged).withColumn(output_col, result)
        return out.drop("features", "rawPrediction", "probability", "prediction")


def check_width(model, width: int) -> None:
    """A model's input width must equal its manifest's input count."""
    model_width = getattr(model, "width", None)
    if model_width is not None and model_width != width:
        raise ValueError(f"model takes {model_width} inputs but the manifest lists {width}")


def rounded_scores(scores: Column) -> Column:
    """Each score rounded to two places: the 64-bit ``p * 100`` to the nearest integer, halves to even."""
    return F.transform(scores, lambda p: F.rint(p * F.lit(100.0)) / F.lit(100.0))


def top_two(rounded: Column, labels: tuple[str, ...] = config.CLASS_LABELS) -> list[Column]:
    """Best and second-best class and their rounded scores; ties go to the earlier class."""
    ranked = F.array_sort(F.transform(rounded, lambda p, i: F.struct((-p).alias("neg"), i.alias("idx"))))
    names = F.array(*[F.lit(x) for x in labels])
    first, second = F.get(ranked, 0), F.get(ranked, 1)
    return [
        F.get(names, first.getField("idx")).alias("predicted_class_1"),
        (-first.getField("neg")).alias("max_pred_val"),
        F.get(names, second.getField("idx")).alias("predicted_class_2"),
        (-second.getField("neg")).alias("second_pred_val"),
    ]


def verdict(score: Column) -> Column:
    """``normal`` below 0.48, ``attack`` above 0.52, else ``equivocal`` (NaN and null too)."""
    s = score.cast("double")
    return (
        F.when(s.isNull() | F.isnan(s), F.lit("equivocal"))
        .when(s < F.lit(config.NORMAL_BELOW), F.lit("normal"))
        .when(s > F.lit(config.ATTACK_ABOVE), F.lit("attack"))
        .otherwise(F.lit("equivocal"))
    )
