"""Expressions for tokenizing review text and splitting category lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    ltrim,
    regexp_replace,
    sort_array,
    split,
)

# Characters removed before tokenization.
PUNCTUATION = "(),.!?:;[]"

# Delimiter between names in a business's category list.
CATEGORY_SEPARATOR = ", "

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    # Fast path: most tokens start with a visible ASCII character, and a range check is far cheaper than trimming.
    return ~text.between("!", "~") & (ltrim(text, lit(WHITE_SPACE)) == "")


def pieces(text: Column | str) -> Column:
    """Tokenize text by removing punctuation, lowercasing and splitting on spaces. Blank tokens are kept.

    Punctuation is removed without inserting a space, so ``Good.Food`` becomes ``goodfood``. Tabs,
    line breaks and non-breaking spaces are not treated as delimiters.
    """
    return split(lower(regexp_replace(text, f"[{re.escape(PUNCTUATION)}]", "")), " ")


def distinct_words(text: Column | str) -> Column:
    """Return a sorted array of the text's distinct non-blank tokens."""
    return sort_array(
        F.filter(array_distinct(pieces(text)), lambda token: ~is_blank(token))
    )


def split_categories(categories: Column | str) -> Column:
    """Split a category list into names, preserving whitespace, duplicates and empty strings."""
    return split(categories, CATEGORY_SEPARATOR)
