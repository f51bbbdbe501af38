"""The nested structure of delivered payloads: every path, its types, how often it occurs and its number of values.

Payloads are counted where they are read, some at a time. Different values are told apart by 128-bit hashes of their
canonical text and are counted in two steps, so that no path, however frequent, is counted in one task.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from vacancylake.functions.jsontext import canonical
from vacancylake.operators.payloads import prepare_delivery_payloads

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
PAYLOADS_AT_ONCE = 1000  # their values are held in memory until they are counted
COUNTS = "path string, json_type string, value binary, payloads bigint, occurrences bigint"


def nested_values(payload: dict) -> Iterator[tuple[str, object]]:
    """(path, value) of everything below the top. Array elements share the path '/*'."""
    waiting = [("", payload)]
    while waiting:
        path, value = waiting.pop()
        if path:
            yield path, value
        if isinstance(value, dict):
            waiting += [(f"{path}/{key.replace('~', '~0').replace('/', '~1').replace('*', '~2')}", own) for key, own in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}/*", own) for own in value]


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = (batch["payload"].iloc[start : start + PAYLOADS_AT_ONCE] for batch in batches for start in range(0, len(batch), PAYLOADS_AT_ONCE))
    for texts in parts:
        payloads, occurrences, values = Counter(), Counter(), set()
        for text in texts:
            found = Counter()
            for path, value in nested_values(json.loads(text)):
                kind = TYPES[type(value)]
                found[path, kind] += 1
                if kind not in ("object", "array"):
                    values.add((path, kind, xxh3_128_digest(canonical(value).encode())))
            occurrences.update(found)
            payloads.update(found.keys())
        rows = [(*key, None, payloads[key], n) for key, n in occurrences.items()] + [(*value, 0, 0) for value in values]
        yield pd.DataFrame(rows, columns=[column.split()[0] for column in COUNTS.split(", ")])


def payload_structure(deliveries: DataFrame) -> DataFrame:
    """One row per path and JSON type found in the payloads that preparation accepts."""
    texts = prepare_delivery_payloads(deliveries).where("reject_reason is null").select("payload")
    each = texts.mapInPandas(_count_batches, COUNTS).groupBy("path", "json_type", "value").agg(F.sum("payloads").alias("payloads"), F.sum("occurrences").alias("occurrences"))
    return each.groupBy("path", "json_type").agg(
        F.sum("payloads").alias("payloads"),
        F.sum("occurrences").alias("occurrences"),
        F.when(~F.col("json_type").isin("object", "array"), F.count("value")).alias("distinct_values"),
    )
