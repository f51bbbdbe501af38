"""Strict JSON parsing and canonical serialisation of payload text.

Payload hashes must be byte-exact, and Spark's JSON and Variant readers rewrite numbers, accept
trailing text and reject duplicate keys. So payload preparation runs one vectorised (Arrow)
Python pass over the text column: parse strictly with the standard library, drop the top-level
contact list, and write canonical JSON. The SHA-256 of the result is taken on the JVM with
``sha2``. Everything else about payloads reads the canonical text, which the JVM's Variant
functions handle exactly.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level key that holds personal contact data and never enters the stored tables.
CONTACT_KEY = "contactList"

# Reject reasons, in the order the checks run.
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
NON_FINITE = "non_finite"

_MAX_DOUBLE = sys.float_info.max
# Digits and sign of the longest integer that a double can hold; longer texts need no conversion.
MAX_DIGITS = sys.float_info.max_10_exp + 2


class _NonFinite(ValueError):
    pass


def _parse_constant(name: str):
    raise _NonFinite(name)


def _parse_float(text: str) -> float:
    value = float(text)
    if math.isinf(value):
        raise _NonFinite(text)
    return value


def _parse_int(text: str) -> int:
    if len(text) > MAX_DIGITS:
        raise _NonFinite(text)
    value = int(text)
    if abs(value) > _MAX_DOUBLE:
        raise _NonFinite(text)
    return value


def loads_structure(text: str):
    """Parse JSON text with every number read as 0, so that none is too large; NaN and infinities are let through.

    Text that is not JSON, or nested too deeply to be read, raises ValueError.
    """
    zero = lambda _: 0
    try:
        return json.loads(text, parse_constant=zero, parse_float=zero, parse_int=zero)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def strict_loads(text: str):
    """Parse JSON text; duplicate keys keep the last value. Returns ``(value, reason)``.

    NaN, infinities and numbers beyond the double range raise no error here but give the
    ``non_finite`` reason, after the structural reasons of the whole text are known.
    """
    try:
        value = json.loads(text, parse_constant=_parse_constant, parse_float=_parse_float, parse_int=_parse_int)
    except _NonFinite:
        try:
            value = loads_structure(text)
        except ValueError:
            return None, INVALID_JSON
        if not isinstance(value, dict):
            return None, NOT_OBJECT
        return None, NON_FINITE
    except (ValueError, RecursionError):
        return None, INVALID_JSON
    return value, None


def canonical(value) -> str:
    """Keys sorted by code point at every depth, compact, non-ASCII kept, array order kept."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def prepare_text(text: str | None, contact_key: str = CONTACT_KEY):
    """Prepare one payload: ``(canonical_without_contacts, reason, top_keys, null_keys)``."""
    if text is None:
        return None, INVALID_JSON, None, None
    value, reason = strict_loads(text)
    if reason is not None:
        return None, reason, None, None
    if not isinstance(value, dict):
        return None, NOT_OBJECT, None, None
    keys = list(value.keys())
    null_keys = [k for k, v in value.items() if v is None]
    value.pop(contact_key, None)
    try:
        out = canonical(value)
        out.encode("utf-8")
    except (ValueError, RecursionError):
        return None, INVALID_JSON, None, None
    return out, None, keys, null_keys


# Texts that are converted at once; a batch can hold thousands of long payloads.
TEXTS_AT_ONCE = 200


def convert_texts(texts: pa.Array, convert: Callable[[str | None], object], result: pa.DataType) -> pa.Array:
    """``convert`` of each text. Only a few texts and results at a time are Python objects, so workers stay small."""
    starts = range(0, len(texts), TEXTS_AT_ONCE)
    parts = [pa.array([convert(text) for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist()], result) for start in starts]
    pa.default_memory_pool().release_unused()  # what the batch before took
    return pa.concat_arrays(parts) if parts else pa.array([], result)


PREPARED_TYPE = T.StructType(
    [
        T.StructField("payload", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("top_keys", T.ArrayType(T.StringType())),
        T.StructField("null_keys", T.ArrayType(T.StringType())),
    ]
)


PREPARED_ARROW = pa.struct([("payload", pa.string()), ("reject_reason", pa.string()), ("top_keys", pa.list_(pa.string())), ("null_keys", pa.list_(pa.string()))])


@F.arrow_udf(PREPARED_TYPE)
def _prepare_batch(texts: pa.Array) -> pa.Array:
    return convert_texts(texts, lambda text: dict(zip(PREPARED_TYPE.names, prepare_text(text))), PREPARED_ARROW)


# marked non-deterministic so Catalyst never copies the call into a pushed-down filter
_prepare_batch = _prepare_batch.asNondeterministic()

def prepare_payload(text: Column) -> Column:
    """Struct of canonical payload (contacts removed), reject reason, top-level keys and keys
    whose value is null, computed in one Arrow batch pass."""
    return _prepare_batch(text)


def json_kind_of(text: str | None) -> str | None:
    """``object``, ``array``, ``string``, ``number``, ``boolean``, ``null`` or ``invalid``."""
    if text is None:
        return None
    try:
        value = loads_structure(text)
    except ValueError:
        return "invalid"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


@F.arrow_udf(T.StringType())
def json_kind(texts: pa.Array) -> pa.Array:
    """JSON type of each text under strict parsing (trailing text is invalid)."""
    return convert_texts(texts, json_kind_of, pa.string())


# marked non-deterministic so Catalyst never copies the call into a pushed-down filter
json_kind = json_kind.asNondeterministic()

def top_level_values_of(text: str | None):
    """Map of top-level key to the canonical JSON of its value, for object texts only."""
    if text is None:
        return None
    value, reason = strict_loads(text)
    if reason is not None or not isinstance(value, dict):
        return None
    try:
        return {k: canonical(v) for k, v in value.items()}
    except (ValueError, RecursionError):
        return None


@F.arrow_udf(T.MapType(T.StringType(), T.StringType()))
def top_level_values(texts: pa.Array) -> pa.Array:
    """Top-level key to canonical value text of each object payload; NULL for non-objects."""
    return convert_texts(texts, top_level_values_of, pa.map_(pa.string(), pa.string()))


# marked non-deterministic so Catalyst never copies the call into a pushed-down filter
top_level_values = top_level_values.asNondeterministic()