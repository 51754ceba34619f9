"""Clean a corpus of documents: toxicity, near duplicates, benchmark passages, personal data, mix of sources.

Each stage takes (spark, docs, folder) and returns the documents that it keeps;
`run` applies all of them to `<folder>/documents.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.llm import decontamination, mixing, near_duplicates, surrogates, toxicity
from flowlens.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    markers = toxicity.learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_toxicity(docs, markers).filter("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without much benchmark text."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return surrogates.replace_entities(docs, key="surrogates of the corpus")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus, each document as often as the mix takes it."""
    return mixing.emit_copies(mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", replace_personal_data),
    ("mix of sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    out = run_dir(spark, "corpus_pipeline", folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
