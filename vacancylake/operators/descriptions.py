"""Canonical skills mentioned in delivered advertisement descriptions, with counts as evidence.

Descriptions run to tens of thousands of characters, so the scan is one vectorised Python pass
per Arrow batch (parse the payload, fold case, one Aho-Corasick sweep); the dictionary travels
to executors as a broadcast variable and the result is a plain exploded DataFrame.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancylake.functions.jsontext import strict_loads
from vacancylake.functions.mentions import build_matcher, count_mentions

MENTIONS_TYPE = T.ArrayType(
    T.StructType([T.StructField("skill", T.StringType()), T.StructField("mentions", T.LongType())])
)

_matchers: dict[tuple, object] = {}


def _matcher(bc):
    """The automaton of a broadcast dictionary, built once per Python worker."""
    key = tuple(bc.value)
    m = _matchers.get(key)
    if m is None:
        m = build_matcher(bc.value)
        _matchers[key] = m
    return m


def description_skill_mentions(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per (delivery, canonical skill) mentioned in its description."""
    spark = deliveries.sparkSession
    pairs = aliases.select("alias", "skill").collect()
    bc = spark.sparkContext.broadcast([(r.alias, r.skill) for r in pairs])

    @F.pandas_udf(MENTIONS_TYPE)
    def mentions(payloads: pd.Series) -> pd.Series:
        matcher = _matcher(bc)
        out = []
        for text in payloads:
            value, reason = strict_loads(text) if text is not None else (None, "missing")
            desc = value.get("description") if reason is None and isinstance(value, dict) else None
            if not isinstance(desc, str):
                out.append(None)
                continue
            found = count_mentions(desc, matcher)
            out.append([{"skill": k, "mentions": v} for k, v in sorted(found.items())])
        return pd.Series(out, dtype=object)

    mentions = mentions.asNondeterministic()
    found = deliveries.select("arrival_seq", "payload").select(
        "arrival_seq", F.explode(mentions(F.col("payload"))).alias("m")
    )
    return found.select("arrival_seq", F.col("m.skill").alias("skill"), F.col("m.mentions").alias("mentions"))
