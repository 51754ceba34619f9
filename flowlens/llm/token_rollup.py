"""Keep token totals by source, language and tokenizer version up to date from batches of changes.

A change adds or takes away one document's count: an insert is +1 document and its
tokens, a delete takes both away, a revised count is a delete of the old one and an
insert of the new one. Totals are sums of changes, so that batches may arrive in any
order. Each batch is summed up, written once under its name and counted when its
commit record exists; a repeated batch changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import run_dir

GROUP = ["source", "lang", "tokenizer"]
#: Splits text into the stretches that the vocabulary's merges apply to.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at a time.
ENCODED_AT_ONCE = 1 << 20


def load_encoding(path: str):
    """A byte-level BPE encoding from a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Tokens of each text: (doc_id, source, lang, tokenizer, tokens); null texts have none.

    The tokenizer's version is the name of its vocabulary file, which every
    executor finds at the same path.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            tokens = [len(encoding.encode_ordinary(text)) if text else 0 for text in (t.as_py() for t in batch["text"])]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(tokens, pa.int64())], [*kept, "tokens"])

    kept = ["doc_id", "source", "lang"]
    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    counted = docs.select(*kept, "text").mapInArrow(count, f"{schema}, tokens bigint")
    return counted.withColumn("tokenizer", F.lit(os.path.basename(path)))


def inserts(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(1).cast("long").alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    return deletes(old).unionByName(inserts(new))


class TokenRollup:
    """Token totals kept in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        store, path = self._path(folder)
        return sorted(f.getPath().getName() for f in store.listStatus(path)) if store.exists(path) else []

    def committed(self, batch: str) -> str | None:
        """The folder with the batch's sums, if an attempt came to its end; Spark adds the success file last."""
        for attempt in self._names(f"batches/{batch}"):
            if "_SUCCESS" in self._names(f"batches/{batch}/{attempt}"):
                return f"{self.folder}/batches/{batch}/{attempt}"
        return None

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Count a batch of signed changes once; False if it was counted before.

        A batch is named by letters, digits, `-` and `_`. Each attempt writes to a
        folder of its own and readers take one attempt of a batch, so that neither
        an attempt that broke off nor a second one is ever counted.
        """
        if not batch.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"not a name for a batch: {batch!r}")
        if self.committed(batch):
            return False
        sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(f"{self.folder}/batches/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that has any, over all committed batches."""
        done = [path for batch in self._names("batches") if (path := self.committed(batch))]
        if not done:
            raise ValueError("no batch has been committed")
        sums = self.spark.read.parquet(*done).groupBy(*GROUP)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0 or tokens != 0")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer.

    A first batch counts each byte as a token, which takes no vocabulary; a second
    one revises all counts to those of the tokenizer.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    first = docs.select("doc_id", "source", "lang", F.lit("bytes").alias("tokenizer"), size.alias("tokens"))
    rollup = TokenRollup(spark, run_dir(spark, "token_totals", folder))
    rollup.commit("load", inserts(first))
    rollup.commit("revised", revisions(first, count_tokens(docs)))
    return rollup.totals()
