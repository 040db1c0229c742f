"""Load the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.sources import files
from basketloom.sources.tables import table_path

# Columns required by the queries. Tables may contain additional columns.
COLUMNS = {
    "documents": ["doc_id", "text"],
    "labels": ["doc_id", "toxic"],
    "pages": ["page_id", "url", "html"],
    "embeddings": ["vec_id", "embedding", "label"],
    "conversations": ["conv_id", "turn", "role", "text"],
}

_SMALL_TABLE_BYTES = 64 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the required columns of a table."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, name)).select(COLUMNS[name])
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files, which Spark would otherwise process in only one or two tasks."""
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) < n_cores
        and sum(files.fingerprint(spark, path)[0] for path in paths)
        < _SMALL_TABLE_BYTES
    ):
        return df.repartition(n_cores)
    return df
