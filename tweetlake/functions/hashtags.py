"""Parsing of the hashtag text stored with each tweet.

The column holds a list of ``{text, indices}`` objects written with single
quotes (most dumps) or double quotes (JSON).  ``[]`` is an empty list.  Any
other value, including a bare object, trailing text, or an entry without both
keys, yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHTAG_SCHEMA = "array<struct<text:string,indices:array<int>>>"


def parse_hashtags(c: Column) -> Column:
    """``array<struct<text, indices>>`` of the tag entries, or null when the value does not parse."""
    trimmed = F.trim(c)
    # Within an object, text after the list breaks the JSON; on its own it would be ignored.
    whole = F.concat(F.lit('{"tags":'), c, F.lit("}"))
    options = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}
    parsed = F.from_json(whole, f"struct<tags:{HASHTAG_SCHEMA}>", options)["tags"]
    complete = F.forall(parsed, lambda e: e["text"].isNotNull() & e["indices"].isNotNull())
    shaped = trimmed.startswith("[") & trimmed.endswith("]")
    return F.when(shaped & complete, parsed)


def tag_texts(c: Column) -> Column:
    """Array of tag texts in list order; null when the value does not parse."""
    return F.transform(parse_hashtags(c), lambda e: e["text"])
