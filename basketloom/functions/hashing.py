"""Hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    expr,
    lit,
    md5,
    pmod,
    substring,
    xxhash64,
)


def portable_hash(text: Column | str) -> Column:
    """The first eight hex digits of the text's MD5, as an unsigned number.

    Used wherever a bucket number is published, since any other tool can compute it too.
    """
    return conv(substring(md5(text), 1, 8), 16, 10).cast("long")


def portable_bucket(text: Column | str, n_buckets: int) -> Column:
    """The text's bucket from 0 to ``n_buckets - 1``. Null goes to bucket 0."""
    if n_buckets < 1:
        raise ValueError(f"the number of buckets must be at least 1, not {n_buckets}")
    return coalesce(portable_hash(text) % n_buckets, lit(0)).cast("int")


def fast_bucket(n_buckets: Column | int, *values: Column | str) -> Column:
    """A cheap bucket number for spreading work. It is the same when a task is run again."""
    return pmod(xxhash64(*values), lit(n_buckets)).cast("int")


def set_digest(column: str) -> Column:
    """An aggregate: a 128-bit hash of the column's values, which must be distinct, in any order."""
    halves = (f"bit_xor(xxhash64({seed}, {column}))" for seed in (1, 2))
    return expr(f"unhex(md5(concat_ws(',', count(*), {', '.join(halves)})))")
