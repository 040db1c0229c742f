"""Write JSON reports with arbitrarily large, DataFrame-backed arrays."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, to_json, when

from basketloom.sources import files


@dataclass(frozen=True)
class RowList:
    """A JSON array with one element per row.

    Attributes:
        rows: DataFrame already sorted by its 1-based ``position`` column, as returned by the
            functions in ``plans.ranking``.
        element: Expression that serializes a row to JSON.
        level: Optional name of a 1-based level column. If set, the output has one nested array
            per level, and ``position`` restarts in each.
    """

    rows: DataFrame
    element: Column
    level: str | None = None

    def render(self, folder: str) -> list[str | files.FileEntry]:
        """Write the elements to the folder from the executors, and return the array's fragments in order."""
        array_prefix = (
            when(col(self.level) > 1, "], [").otherwise("[") if self.level else lit("")
        )
        separator = when(col("position") > 1, ",").otherwise(array_prefix)
        self.rows.select(concat(separator, self.element)).write.text(
            folder, compression="none"
        )
        parts = [
            part
            for part in files.list_part_files(self.rows.sparkSession, folder)
            if part.n_bytes
        ]
        return ["[\n", *parts, "]]" if self.level and parts else "]"]


def json_tuple(*columns: str) -> Column:
    """Serialize the given columns, which may have different types, as a JSON array."""
    return to_json(array(*[col(name).cast("variant") for name in columns]))


def write_report(
    spark: SparkSession, path: str, report: Mapping[str, Any], multipart: bool = False
) -> None:
    """Write one JSON object of any size to ``path``. Its values are plain JSON values or ``RowList``s.

    The executors write the arrays as part files, which are then concatenated into a single file. Set
    ``multipart`` to skip that copy for very large reports: the parts stay in a folder next to ``path``,
    and the file holds the manifest ``{"report_parts": [paths in order]}``.
    """
    if not multipart and not any(
        isinstance(value, RowList) for value in report.values()
    ):
        files.write_text(
            spark, path, json.dumps(report, indent=2, ensure_ascii=False) + "\n"
        )
        return

    folder = files.TemporaryFolder(spark, f"{path}.parts-")
    fragments: list[str | files.FileEntry] = []
    for index, (key, value) in enumerate(report.items()):
        fragments.append((", " if index else "{") + f"{json.dumps(key)}: ")
        fragments += (
            value.render(f"{folder.path}/list-{index}")
            if isinstance(value, RowList)
            else [json.dumps(value)]
        )
    fragments.append("}\n")

    if not multipart:
        files.concatenate(spark, fragments, path)
        folder.remove()
        return

    part_paths = []
    for index, fragment in enumerate(fragments):
        part_paths.append(
            f"{folder.path}/text-{index}"
            if isinstance(fragment, str)
            else fragment.path
        )
        if isinstance(fragment, str):
            files.write_text(spark, part_paths[-1], fragment)
    folder.keep()
    files.write_text(spark, path, json.dumps({"report_parts": part_paths}))
