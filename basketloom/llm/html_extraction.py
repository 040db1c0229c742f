"""Extract article text from web pages using content paths learned per host.

On a single page, a long teaser or disclaimer can outscore a short article. Pages from one host
share a few templates, so each page votes for its highest-scoring container path, and a second pass
extracts the text at each host's top-voted paths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower, nullif, regexp_extract

from basketloom.llm.batches import map_columns
from basketloom.llm.html_blocks import Page, read_page
from basketloom.llm.rows import utf8, with_lookup_fields
from basketloom.plans.materialize import materialize, release
from basketloom.plans.skew import skew_join

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def _extract_host() -> Column:
    return nullif(
        regexp_extract(lower(col("url").cast("string")), _HOST_PATTERN, 1), lit("")
    )


def _select_content_path(page: Page, winners: list[str]) -> str | None:
    """Return the first path in ``winners`` found on the page, falling back to its highest-scoring path with text."""
    scores: Counter[str] = Counter()
    for container in page.containers:
        scores[container.path] += container.score
    fallback_path = max(+scores, key=scores.get, default=None)
    return next((path for path in winners if path in scores), fallback_path)


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    return map(read_page, (html.as_py().decode(errors="replace") for html in htmls))


def _votes(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [_select_content_path(page, []) for page in _parse_pages(htmls)], pa.string()
    )


def _articles(htmls: pa.Array, winners: pa.Array) -> pa.Array:
    articles = []
    for page, paths in zip(_parse_pages(htmls), winners.to_pylist()):
        path = _select_content_path(page, paths or [])
        matches = (container for container in page.containers if container.path == path)
        articles.append(
            (
                " ".join(
                    block
                    for match in matches
                    for block in page.blocks[match.start : match.stop]
                ),
                path,
            )
        )
    return pa.array(
        articles, pa.struct({"text": pa.string(), "content_path": pa.string()})
    )


def learn_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Materialize each ``host`` with its ``paths`` that reach ``min_votes`` and ``min_share``, most votes first.

    Votes are partially aggregated before the shuffle, and a host has at most ``1 / min_share`` paths.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"the share of the votes must be above 0 and at most 1, not {min_share}"
        )
    votes = pages.select(
        _extract_host().alias("host"),
        map_columns(_votes, "string", utf8("html")).alias("path"),
    )
    vote_counts = materialize(
        votes.filter("host IS NOT NULL")
        .groupBy("host", "path")
        .agg(count("*").alias("n_votes"))
    )
    valid_counts = vote_counts.filter("path IS NOT NULL")
    host_totals = valid_counts.groupBy("host").agg(F.sum("n_votes").alias("n_cast"))
    content_paths = materialize(
        skew_join(
            valid_counts.filter(col("n_votes") >= min_votes), host_totals, ["host"]
        )
        .filter(col("n_votes") / col("n_cast") >= min_share)
        .groupBy("host")
        .agg(expr("sort_array(collect_list((-n_votes, path))).path AS paths"))
    )
    release(vote_counts)
    return content_paths


def extract_articles(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Add the main ``text`` of each page's ``html`` and the ``content_path`` it was extracted from.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.
    Whitespace is collapsed, and blocks are joined in document order with single spaces. ``winners``
    defaults to ``learn_content_paths(pages)``; pass an earlier crawl's result to skip that pass.

    A page with no host in its ``url``, or none of its host's paths, falls back to its highest-scoring
    container. Score ties go to the outermost or first path, and vote ties to the path that sorts
    first. A null page or one without an article yields empty text. Duplicate rows each vote and get
    identical results. Pages of any length or depth are parsed in full, and an empty input returns
    an empty DataFrame.
    """
    return with_lookup_fields(
        pages,
        {"host": _extract_host()},
        learn_content_paths(pages) if winners is None else winners,
        lambda match: map_columns(
            _articles, "text string, content_path string", utf8("html"), match["paths"]
        ),
    )
