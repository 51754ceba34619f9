"""Intermediate tables of one run, as Parquet in the shared folder.

Written tables cut lineage like a checkpoint, are compressed, and can be removed as
soon as no later step reads them, so that steps that repeat don't fill the disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import run_dir


class Scratch:
    """The tables of one run, in a new folder below the shared one."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.root, self.written = spark, run_dir(spark, job), {}

    def write(self, df: DataFrame) -> DataFrame:
        """Compute `df` once; what is returned reads the result."""
        path = f"{self.root}/{len(self.written)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.written[id(table)] = (table, path)
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote; nothing may read them any more."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self.written[id(table)][1])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def most_frequent(counts: DataFrame, times: str, most: int) -> DataFrame:
    """The rows with the largest counts, at most `most` of them; rows about equally frequent stay or go together.

    `counts` is read twice. The bound follows from a histogram, so that nothing is sorted in one place.
    """
    step = F.floor(16 * F.log2(F.col(times) + F.lit(1.0)))
    left, least = most, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["step"]
    return counts.filter(step >= least) if least is not None else counts.limit(0)
