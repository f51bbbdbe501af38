"""Typed reads from canonical JSON payloads with Spark's Variant functions.

Stored payloads are canonical JSON, which Variant parses exactly, so field access stays on the
JVM. A field is only taken when its JSON type is the expected one: Variant would otherwise
cast a number to text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancylake.functions.jsontext import json_kind


def parsed(text: Column) -> Column:
    return F.try_parse_json(text)


def is_object(text: Column) -> Column:
    """True when the text is a single JSON object under strict parsing."""
    return json_kind(text) == F.lit("object")


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The string at ``path``, or NULL when it is missing, null or another JSON type."""
    return F.when(_type_of(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``, or NULL when it is not an array."""
    return F.when(_type_of(v, path).startswith("ARRAY"), F.try_variant_get(v, path, "array<variant>"))


def string_elements(arr: Column) -> Column:
    """String elements of an ``array<variant>`` in order; other elements are dropped."""
    kept = F.filter(arr, lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(kept, lambda x: F.try_variant_get(x, "$", "string"))


def element_string(x: Column, field: str) -> Column:
    """The string ``field`` of one variant array element (NULL for non-objects or non-strings)."""
    path = f"$.{field}"
    return F.when(F.schema_of_variant(F.try_variant_get(x, path, "variant")) == "STRING", F.try_variant_get(x, path, "string"))


def normalise_name_text(text: str | None) -> str | None:
    """NFKC form, white space trimmed and collapsed to single spaces, case folded."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).split()).casefold()


@F.pandas_udf(T.StringType())
def normalise_name(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`normalise_name_text` for employer names."""
    return pd.Series([normalise_name_text(t) for t in texts], dtype=object)


# marked non-deterministic so Catalyst never copies the call into a pushed-down filter
normalise_name = normalise_name.asNondeterministic()