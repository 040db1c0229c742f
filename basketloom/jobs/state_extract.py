"""Extract one state's user-business pairs from review and business files to CSV."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.reviews import get_pairs_in_state
from basketloom.plans.materialize import create_scratch_folder
from basketloom.sources import files
from basketloom.sources.csv_folder import (
    WRITE_OPTIONS,
    read_csv_folder,
    read_status,
    write_csv_folder,
)
from basketloom.sources.json_lines import read_businesses, read_reviews

EXTRACT_NAME = "user_business"
_SCHEMA = "user_id string, business_id string"


def _source_metadata(
    spark: SparkSession, review_path: str, business_path: str, state: str
) -> dict[str, Any]:
    """Return the state, input paths and file fingerprints that identify an extract."""
    inputs = [
        [str(path), *files.fingerprint(spark, path)]
        for path in (review_path, business_path)
    ]
    return {"state": state, "inputs": inputs}


def write_state_pairs(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_dir: str,
    state: str = "NV",
    single_file: bool = False,
    infer_schema: bool = True,
) -> DataFrame:
    """Write a CSV of user and business IDs for every review of a business in the given state.

    Part files are written to ``<output_dir>/user_business``, which is overwritten on each run and can be
    used as input to the itemset jobs. With ``single_file`` they are also concatenated into
    ``<output_dir>/user_business.csv``. If that file exists, it is always rewritten so it cannot go stale.
    """
    metadata = _source_metadata(spark, review_path, business_path, state)
    reviews_df = read_reviews(
        spark, review_path, infer_schema, ["user_id", "business_id"]
    )
    businesses_df = read_businesses(
        spark, business_path, infer_schema, ["business_id", "state"]
    )
    extract_dir = f"{output_dir}/{EXTRACT_NAME}"
    single_file_path = f"{output_dir}/{EXTRACT_NAME}.csv"
    write_csv_folder(
        get_pairs_in_state(reviews_df, businesses_df, state), extract_dir, note=metadata
    )
    pairs_df = read_csv_folder(spark, extract_dir, _SCHEMA)
    if single_file or files.exists(spark, single_file_path):
        headerless_dir = f"{create_scratch_folder(spark)}/parts"
        pairs_df.write.options(**WRITE_OPTIONS).csv(headerless_dir, header=False)
        header = ",".join(pairs_df.columns) + "\n"
        files.concatenate(
            spark,
            [header, *files.list_part_files(spark, headerless_dir)],
            single_file_path,
        )
    return pairs_df


def get_or_create_state_pairs(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_dir: str,
    state: str,
) -> DataFrame:
    """Reuse a completed extract in ``output_dir`` if its input files and state match, otherwise write a new one."""
    extract_dir = f"{output_dir}/{EXTRACT_NAME}"
    if read_status(spark, extract_dir).get("note") == _source_metadata(
        spark, review_path, business_path, state
    ):
        return read_csv_folder(spark, extract_dir, _SCHEMA)
    return write_state_pairs(
        spark, review_path, business_path, output_dir, state, infer_schema=False
    )
