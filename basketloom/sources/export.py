"""Export tables as job input files, leaving their values unchanged.

Every writer creates a new scratch folder and returns the output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketloom.plans.materialize import create_scratch_folder
from basketloom.sources import files

# Each file is written by a single task, so longer files are split into chunks of this many lines.
LINES_PER_FILE = 2_000_000


def _create_export_path(df: DataFrame) -> str:
    return f"{create_scratch_folder(df.sparkSession)}/export"


def write_json_lines(df: DataFrame) -> str:
    """Write one JSON object per row, omitting null fields."""
    path = _create_export_path(df)
    df.write.json(path)
    return path


def write_text_lines(df: DataFrame) -> str:
    """Write a DataFrame with a single string column as one line per row."""
    path = _create_export_path(df)
    df.write.text(path)
    return path


def write_csv_files(lines: DataFrame, lines_per_file: int = LINES_PER_FILE) -> str:
    """Write a table of numbered lines as CSV files. Each chunk of a long file starts with that file's header."""
    path = _create_export_path(lines)
    chunked_lines = lines.selectExpr(
        "file_id", f"line_no DIV {lines_per_file} AS piece", "line_no", "line"
    )
    headers = (
        chunked_lines.groupBy("file_id")
        .agg(
            expr("collect_set(piece) AS pieces"),
            expr("collect_set(line) FILTER (WHERE line_no = 1) AS header"),
        )
        .selectExpr(
            "file_id",
            "explode(pieces) AS piece",
            "1L AS line_no",
            "coalesce(get(header, 0), '') AS line",
        )
    )
    sorted_lines = (
        headers.union(chunked_lines.filter("line_no > 1"))
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_no")
    )
    sorted_lines.drop("line_no").write.option("maxRecordsPerFile", 0).partitionBy(
        "file_id", "piece"
    ).text(path)
    if not any(
        entry.name.startswith("file_id=")
        for entry in files.list_backwards(lines.sparkSession, path)
    ):
        files.write_text(lines.sparkSession, f"{path}/empty.csv", "\n")
    return path


def write_parquet_files(df: DataFrame, n_files: int) -> str:
    """Repartition the rows evenly into ``n_files`` Parquet files for use as a streaming source."""
    path = _create_export_path(df)
    df.repartition(n_files).write.parquet(path)
    return path
