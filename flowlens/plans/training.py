"""Training the two classifiers on labelled window rows with Spark MLlib.

Inputs per row are all columns of the min-max scaled training matrix (the 33
features and every one-hot slot column seen), assembled per row into one
vector in column-name order. Rows whose line number is a multiple of 5 are
held out; the rest, where the label is one of the seven model classes, train
the model. Logistic regression is deterministic, so reruns give the same
model. The fitted pipeline is saved for the scoring jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import config
from flowlens.operators import encoding as E
from flowlens.operators import scaling as SC
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.scoring import verdict
from flowlens.schema import LINE_KEY
from flowlens.sources import feature_csv as CSV

# Every fifth line of each file is held out to check a trained model; a fixed
# stride keeps held-out lines even in a file of a few lines, where a hashed
# share can pick none.
HOLDOUT_EVERY = 5


def training_vectors(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per valid line: keys, trimmed class, class index and input vector."""
    rows = CSV.feature_rows(lines)
    scaled = SC.min_max_scale(E.fill_missing(E.training_matrix(rows)))
    vectors = scaled.groupBy(*LINE_KEY).agg(F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("cols"))
    vectors = vectors.select(*LINE_KEY, array_to_vector(F.transform("cols", lambda c: c.getField("value"))).alias("features"))
    labels = rows.select(*LINE_KEY, "class").join(
        broadcast_if_small(classes.select(F.col("label").alias("class"), "class_index")), "class", "left"
    )
    return vectors.join(labels, list(LINE_KEY)).withColumn(
        "held_out", F.pmod(F.col("line_no"), F.lit(HOLDOUT_EVERY)) == 0
    )


def input_names(lines: DataFrame) -> list[str]:
    """Model input names in vector order: the training matrix columns, sorted.

    One name per encoded column, so the list is as long as the model is
    wide; it is saved with the model so scoring can align windows to it.
    """
    matrix = E.training_matrix(CSV.feature_rows(lines))
    return sorted(r.feature for r in matrix.select("feature").distinct().collect())


def fit_classifier(train: DataFrame, label: str, family: str):
    """A logistic regression of `label` on `features`, as a pipeline."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, family=family, maxIter=200, regParam=1e-4)
    model = Pipeline(stages=[lr]).fit(train)
    if model.stages[0].numClasses > len(config.CLASS_LABELS):
        raise ValueError(f"the rows have {model.stages[0].numClasses} classes; the labels name {len(config.CLASS_LABELS)}")
    return model


def _fit(train: DataFrame, label: str, family: str, path: str, names: list[str]):
    model = fit_classifier(train, label, family)
    model.write().save(path)
    spark = train.sparkSession
    spark.createDataFrame(list(enumerate(names)), "position int, feature string").write.parquet(
        f"{path}/inputs"
    )
    return model


def load_trained(spark, path: str, binary: bool = False):
    """A saved model with its input names, ready for the scoring jobs."""
    from flowlens.operators.scoring import SparkMLModel

    names = [r.feature for r in spark.read.parquet(f"{path}/inputs").orderBy("position").collect()]
    outputs = 1 if binary else len(config.CLASS_LABELS)
    return names, SparkMLModel(path, positive_only=binary, outputs=outputs)


def train_multiclass(lines: DataFrame, classes: DataFrame, model_path: str) -> DataFrame:
    """Fit the seven-class model and report its predictions on held-out labelled rows."""
    data = training_vectors(lines, classes)
    known = data.filter(F.col("class_index").isNotNull()).withColumn("label", F.col("class_index").cast("double"))
    model = _fit(known.filter(~F.col("held_out")), "label", "multinomial", model_path, input_names(lines))
    n = len(config.CLASS_LABELS)
    probs = vector_to_array(F.col("probability"))
    scores = F.slice(F.concat(probs, F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(n) - F.size(probs)))), 1, n)
    labels = F.array(*[F.lit(x) for x in config.CLASS_LABELS])
    out = model.transform(known.filter(F.col("held_out")))
    return out.select(
        *LINE_KEY,
        "class",
        F.get(labels, F.col("prediction").cast("int")).alias("predicted_class"),
        scores.alias("scores"),
    )


def train_binary(lines: DataFrame, classes: DataFrame, model_path: str) -> DataFrame:
    """Fit the attack-versus-normal model; check it on held-out rows, unknown attacks included."""
    data = training_vectors(lines, classes).withColumn("is_attack", F.col("class") != F.lit(config.NORMAL_CLASS))
    data = data.withColumn("label", F.col("is_attack").cast("double"))
    model = _fit(
        data.filter(~F.col("held_out") & F.col("class_index").isNotNull()), "label", "binomial", model_path,
        input_names(lines),
    )
    out = model.transform(data.filter(F.col("held_out")))
    score = F.get(vector_to_array(F.col("probability")), 1)
    return out.select(*LINE_KEY, "class", "is_attack", score.alias("binary_score"), verdict(score).alias("verdict"))
