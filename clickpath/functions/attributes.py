"""Decode and encode the clickstream ``attributes`` text.

The source stores a Python dict rendered as text, e.g.
``{'campaign_id': 512, 'channel_id': 'VK Ads'}``; deliveries also carry JSON
style double quotes, quoted campaign numbers, odd channel spelling and texts
cut off mid-way. Decoding is done with Java regular expressions on the JVM
(no Python UDF), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.schemas import CHANNELS

_STR = r"""(?:'[^']*'|"[^"]*")"""
_VALUE = r"""(?:'[^']*'|"[^"]*"|-?\d+(?:\.\d+)?|True|False|None)"""
_PAIR = rf"""{_STR}\s*:\s*{_VALUE}"""
# A whole text that is a dict of quoted string keys to simple values.
DICT_PATTERN = rf"""^\s*\{{\s*(?:{_PAIR}(?:\s*,\s*{_PAIR})*)?\s*\}}\s*\z"""
# One key/value pair with the key and the value captured.
PAIR_PATTERN = rf"""({_STR})\s*:\s*({_VALUE})"""
# A value wrapped in matching single or double quotes.
QUOTED_PATTERN = r"""^(?:'.*'|".*")$"""


def _unquote(c: Column) -> Column:
    quoted = c.rlike(QUOTED_PATTERN)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def canonical_channel(c: Column) -> Column:
    """Map a channel name to its canonical spelling, ignoring case and outer spaces."""
    lookup = F.create_map(*[x for name in CHANNELS for x in (F.lit(name.lower()), F.lit(name))])
    return F.try_element_at(lookup, F.lower(F.trim(c)))


DECODED_FIELDS = ["parsed", "campaign_id", "channel_id", "purchase_id"]


def add_decoded(df: DataFrame, text: str = "attributes", prefix: str = "a_") -> DataFrame:
    """Add ``{prefix}parsed``, ``campaign_id``, ``channel_id`` and ``purchase_id`` decoded from ``text``.

    ``parsed`` is null for a null text. When the text is not a whole dict all
    three values are null; missing keys give null; other keys are ignored.
    Each step is its own projection, so every regular expression runs once
    per row (a single nested expression would be inlined many times over).
    """
    t = F.col(text)
    d = (df.withColumn("__parsed", t.rlike(DICT_PATTERN))
           .withColumn("__keys", F.transform(F.regexp_extract_all(t, F.lit(PAIR_PATTERN), 1), _unquote))
           .withColumn("__vals", F.regexp_extract_all(t, F.lit(PAIR_PATTERN), 2)))
    raw = {}
    for key in ["campaign_id", "channel_id", "purchase_id"]:
        pos = F.array_position(F.col("__keys"), F.lit(key))
        raw[key] = f"__raw_{key}"
        d = d.withColumn(raw[key], F.when(F.col("__parsed") & (pos > 0), F.get(F.col("__vals"), (pos - 1).cast("int"))))
    for key, col in raw.items():
        d = d.withColumn(col, _unquote(F.col(col)))
    purchase = F.lower(F.trim(F.col(raw["purchase_id"])))
    d = d.select(
        "*",
        F.col("__parsed").alias(f"{prefix}parsed"),
        F.when(F.col(raw["campaign_id"]).rlike(r"^\d+$"), F.col(raw["campaign_id"]).try_cast("int"))
        .alias(f"{prefix}campaign_id"),
        canonical_channel(F.col(raw["channel_id"])).alias(f"{prefix}channel_id"),
        F.when(purchase != F.lit(""), purchase).alias(f"{prefix}purchase_id"),
    )
    return d.drop("__parsed", "__keys", "__vals", *raw.values())


def encode(event_type: Column, campaign_id: Column, channel_id: Column, purchase_id: Column) -> Column:
    """Canonical dict text published in CSV, or null when there is nothing to carry."""
    et = F.lower(F.trim(event_type))
    open_text = F.format_string("{'campaign_id': %d, 'channel_id': '%s'}", campaign_id, channel_id)
    purchase_text = F.format_string("{'purchase_id': '%s'}", purchase_id)
    return (
        F.when((et == "app_open") & campaign_id.isNotNull() & channel_id.isNotNull(), open_text)
        .when((et == "purchase") & purchase_id.isNotNull(), purchase_text)
    )
