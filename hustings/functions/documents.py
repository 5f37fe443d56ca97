"""Flatten JSON documents that have no declared schema.

Spark's JSON functions either require a schema or lose field order and number formatting, so this
step runs as a Python UDF.
"""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


class _Decimal(str):
    """The original text of a JSON number with a fraction or an exponent."""


def flatten_json(document: Column | str) -> Column:
    """Flatten a valid JSON object into a map from dotted leaf paths to string values.

    Strings are decoded, nulls are preserved, and other values become compact JSON; arrays are not
    flattened. If two fields share a path, the later one is used, and maps to null if an object.
    """

    @F.arrow_udf("map<string, string>")
    def flatten(documents: pa.Array) -> pa.Array:
        parsed = (
            json.loads(text, parse_float=_Decimal) for text in documents.to_pylist()
        )
        return pa.array(
            map(_flatten_document, parsed), pa.map_(pa.string(), pa.string())
        )

    return flatten(document)


def _flatten_document(document: dict) -> list[tuple[bytes, bytes | None]]:
    flattened = {}
    for path, value in _fields(document, ""):
        key = path.encode(errors="replace")
        if value is not None and not isinstance(value, dict):
            text = value if isinstance(value, str) else _to_compact_json(value)
            flattened[key] = text.encode(errors="replace")
        elif value is None or key in flattened:
            flattened[key] = None
    return list(flattened.items())


def _fields(document: dict, prefix: str) -> Iterator[tuple[str, object]]:
    for name, value in document.items():
        yield prefix + name, value
        if isinstance(value, dict):
            yield from _fields(value, f"{prefix}{name}.")


def _to_compact_json(value: object) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                ":".join(map(_to_compact_json, field)) for field in value.items()
            )
            + "}"
        )
    return (
        value if isinstance(value, _Decimal) else json.dumps(value, ensure_ascii=False)
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
