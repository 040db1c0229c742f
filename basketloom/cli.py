"""Command-line interface. Each job's options are generated from its function signature.

DataFrame parameters are exposed as Parquet table paths. For streaming jobs, the first one is the
source directory to monitor for new files.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs import (
    derived_tables,
    itemset_reports,
    itemset_store,
    loads,
    merges,
    review_reports,
    state_extract,
    text_index,
)
from basketloom.operators.mining.support import RelativeSupport
from basketloom.queries.catalog import QUERIES
from basketloom.session import get_session
from basketloom.sources.versioned import publish
from basketloom.streaming import baskets, feeds, reviews
from basketloom.streaming.runner import FILES_PER_BATCH, StreamJob, read_stream


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a predefined query on a directory of Parquet tables and write or preview the result."""
    if name not in QUERIES:
        raise SystemExit(
            f"there is no query {name!r}; choose from: {', '.join(QUERIES)}"
        )
    result_df = QUERIES[name](spark, data_dir)
    if output_path:
        publish(result_df, output_path)
    else:
        result_df.show()


BATCH_JOBS: dict[str, Callable[..., object]] = {
    "summary": review_reports.write_summary,
    "top-categories": review_reports.write_top_categories,
    "prolific-users": review_reports.write_prolific_users,
    "state-pairs": state_extract.write_state_pairs,
    "yearly-itemsets": itemset_reports.write_yearly_itemsets,
    "active-user-itemsets": itemset_reports.write_active_user_itemsets,
    "state-itemsets": itemset_reports.write_state_itemsets,
    "load-reviews": loads.load_review_lines,
    "load-visits": loads.load_visit_lines,
    "load-pairs": loads.load_pair_lines,
    "merge-reviews": merges.merge_review_feed,
    "merge-businesses": merges.merge_business_feed,
    "reviews-by-user": derived_tables.write_reviews_by_user,
    "user-baskets": derived_tables.write_user_baskets,
    "business-baskets": derived_tables.write_business_baskets,
    "frequent-sets": derived_tables.write_frequent_sets,
    "chunk-candidates": derived_tables.write_chunk_candidates,
    "audience-signatures": derived_tables.write_audience_signatures,
    "refresh-itemsets": itemset_store.refresh_itemsets,
    "index-reviews": text_index.write_review_index,
    "copied-reviews": text_index.write_copied_reviews,
    "query": run_query,
}

STREAM_JOBS: dict[str, Callable[..., StreamJob]] = {
    "stream-yearly-counts": reviews.yearly_counts,
    "stream-category-ranking": reviews.category_ranking,
    "stream-prolific-users": reviews.prolific_user_tracker,
    "stream-top-words": feeds.daily_top_words,
    "stream-state-extract": feeds.state_extract,
    "stream-daily-ratings": feeds.daily_ratings,
    "stream-frequent-pairs": baskets.pair_tracker,
    "stream-watch-sets": baskets.watch_set_tracker,
}

# Maps a job's first parameter name to the table that defines the stream's schema.
_STREAMED_TABLES = {"reviews": "reviews", "feed": "review_feed"}


def support(text: str) -> int | RelativeSupport:
    """Parse a support threshold: a basket count such as ``10``, or a fraction such as ``1/100``."""
    return (
        RelativeSupport(one_in=int(text.removeprefix("1/")))
        if text.startswith("1/")
        else int(text)
    )


def _argparse_kwargs(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type hint."""
    type_args = typing.get_args(type_hint) or (type_hint,)
    if type_hint is DataFrame:
        return {"metavar": "PARQUET_PATH"}
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(type_hint) is typing.Literal:
        return {"choices": type_args}
    return {"type": support if RelativeSupport in type_args else type_args[0]}


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if parameter.annotation is SparkSession:
            continue
        kwargs = _argparse_kwargs(parameter.annotation)
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        subparser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    return "\n".join(["queries:", *entries])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketloom", description="Review analytics and basket mining on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                default=FILES_PER_BATCH,
                help="default: %(default)s",
            )
            subparser.add_argument(
                "--every",
                help="keep running at an interval such as '1 minute'; default: catch up",
            )
    return parser


def _resolve_job_arguments(
    job: Callable[..., object], spark: SparkSession, options: dict[str, Any]
) -> dict[str, Any]:
    """Build the job's keyword arguments, loading table paths as DataFrames and adding ``spark`` if needed."""
    hints = typing.get_type_hints(job)
    tables = {
        name: spark.read.parquet(path)
        for name, path in options.items()
        if hints[name] is DataFrame
    }
    return options | tables | ({"spark": spark} if "spark" in hints else {})


def _run_stream(
    job: Callable[..., StreamJob],
    spark: SparkSession,
    files_per_batch: int,
    every: str | None,
    **options: Any,
) -> None:
    source_param = next(iter(inspect.signature(job).parameters))
    stream_df = read_stream(
        spark,
        options.pop(source_param),
        _STREAMED_TABLES[source_param],
        files_per_batch,
    )
    job(stream_df, **_resolve_job_arguments(job, spark, options)).start(
        every
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    spark = get_session(f"basketloom {name}")
    if name in STREAM_JOBS:
        _run_stream(STREAM_JOBS[name], spark, **options)
    else:
        BATCH_JOBS[name](**_resolve_job_arguments(BATCH_JOBS[name], spark, options))
