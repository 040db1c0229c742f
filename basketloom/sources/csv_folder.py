"""Read and write folders of standard CSV part files that any tool can read. Reruns overwrite the output."""

from __future__ import annotations

import json
import re
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketloom.sources import files

# Standard CSV with a header. Null is written as an empty field, and the empty string as "".
_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fields may contain line breaks, which makes part files non-splittable, so cap their size.
WRITE_OPTIONS = {**_DIALECT_OPTIONS, "maxRecordsPerFile": "2000000"}
# Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": chr(0xFFFF) * 4,
}

_PART_FILE_PATTERN = re.compile(r"part-\d{7}\.csv")


def _status_path(folder: str) -> str:
    return f"{folder}/_status.json"


def read_status(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the last write's ``finished`` flag and ``note``, or an empty dict if there is no status file."""
    path = _status_path(folder)
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}


def write_csv_folder(df: DataFrame, folder: str, note: Any = None) -> None:
    """Make the rows the content of ``part-0000000.csv`` and so on, each with a header.

    The parts are drafted first, so a job that fails leaves the folder as it was. They then take the
    names of the earlier parts, and any of those left over are reduced to their header. While that
    goes on, ``status`` says that the folder is not finished.
    """
    spark = df.sparkSession
    staging_folder = files.TemporaryFolder(spark, f"{folder}/_draft-")
    df.write.options(**WRITE_OPTIONS).csv(staging_folder.path, mode="append")
    existing_parts = [
        entry
        for entry in files.list_backwards(spark, folder)
        if _PART_FILE_PATTERN.fullmatch(entry.name)
    ]
    files.write_text(spark, _status_path(folder), json.dumps({"finished": False}))
    for index, (staged_part, _) in enumerate(
        zip_longest(files.list_part_files(spark, staging_folder.path), existing_parts)
    ):
        path = f"{folder}/part-{index:07d}.csv"
        if staged_part:
            files.commit_file(spark, staged_part.path, path)
        else:
            files.write_text(spark, path, ",".join(df.columns) + "\n")
    files.write_text(
        spark, _status_path(folder), json.dumps({"finished": True, "note": note})
    )
    staging_folder.remove()


def read_csv_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv_folder``."""
    return spark.read.options(**READ_OPTIONS).csv(folder, schema)
