"""Integer encoding of IDs, for jobs that shuffle basket entries many times."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketloom.operators.baskets import Baskets
from basketloom.plans.materialize import materialize
from basketloom.plans.ranking import with_position
from basketloom.plans.skew import skew_join


class IndexedBaskets(NamedTuple):
    """Integer-encoded baskets with ``number`` to ``id`` lookup tables. Item encoding preserves ID sort order."""

    baskets: Baskets
    basket_ids: DataFrame
    item_ids: DataFrame


def _map_column_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = skew_join(df, mapping.toDF(column, "_other").hint("merge"), [column])
    return joined.withColumn(column, col("_other")).select(df.columns)


def decode_ids(df: DataFrame, column: str, id_lookup: DataFrame) -> DataFrame:
    """Map the encoded integers in ``column`` back to their original IDs."""
    return _map_column_values(df, column, id_lookup.select("number", "id"))


def encode_baskets(baskets: Baskets) -> IndexedBaskets:
    """Encode the basket and item IDs of ungrouped baskets as integers."""
    sizes = baskets.census.sizes
    basket_ids = materialize(
        sizes.selectExpr(
            "basket AS id", "monotonically_increasing_id() AS number", "size"
        )
    )
    items = with_position(baskets.entries.select("item").distinct(), ["item"])
    item_ids = materialize(items.toDF("id", "number"))
    entries = _map_column_values(
        baskets.entries.select("basket", "item"), "basket", basket_ids.drop("size")
    )
    encoded = Baskets(
        materialize(_map_column_values(entries, "item", item_ids)),
        long_basket=baskets.long_basket,
    )
    encoded.census = baskets.census._replace(
        sizes=basket_ids.selectExpr("number AS basket", "size")
    )
    return IndexedBaskets(encoded, basket_ids, item_ids)
