"""Strict parsing of JSON strings, such as response bodies.

On its own, ``from_json`` ignores anything after the first value and returns partial results for
malformed input. Each body is therefore wrapped in an array and followed by a sentinel. The array
and the sentinel use a random field name that the input cannot predict, so the sentinel is parsed as
the second element only if the body is exactly one well-formed value.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructType,
    VariantType,
)

from hustings.schemas import build_struct

_SENTINEL = f"seal_{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def is_json_object(body: Column | str) -> Column:
    """Return whether the body is exactly one complete, valid JSON object."""
    return _parse_strict(body, build_struct()).isNotNull()


def parse_payload(body: Column | str, value_type: DataType) -> Column:
    """Parse the ``value`` field of a JSON body as ``value_type``, returning null if invalid.

    Fields outside the schema are ignored. A field of the wrong type becomes null, and a non-object
    array element becomes a struct of nulls. Neither affects its siblings, and only bodies with such
    a type mismatch are parsed more than once.
    """
    permissive = F.from_json(
        body, build_struct(value=_with_untyped_entries(value_type))
    )["value"]
    return F.coalesce(
        _parse_strict(body, build_struct(value=value_type))["value"],
        F.when(is_json_object(body), _with_typed_entries(permissive, value_type)),
    )


def parse_objects(text: Column, schema: StructType) -> Column:
    """Parse a JSON object or array of objects, without leading whitespace, into a struct array.

    The result is null for any other input, or if a field's type does not match the schema.
    """
    listed = _parse_strict(text, schema, listed=True)
    single = F.array(_parse_strict(text, schema))
    return F.transform(
        F.array(F.when(text.startswith("["), listed).otherwise(single)),
        lambda objects: F.when(F.forall(objects, lambda obj: obj.isNotNull()), objects),
    )[0]


def object_texts(text: Column) -> Column:
    """Like ``parse_objects``, but return each object as a JSON string."""
    texts = F.when(text.startswith("["), F.from_json(text, "array<string>"))
    return F.when(
        parse_objects(text, build_struct()).isNotNull(), texts.otherwise(F.array(text))
    )


def _parse_strict(
    body: Column | str, schema: StructType, listed: bool = False
) -> Column:
    """Parse an object, or an array of objects if ``listed``; null on a syntax or type error."""
    sentinel = f'{{"{_SENTINEL}":true}}'
    entry_type = StructType(list(schema)).add(_SENTINEL, BooleanType())
    if listed:
        sentinel = f"[{sentinel}]"
        entry_type = ArrayType(entry_type)
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f",{sentinel}]}}"))
    wrapper_type = build_struct(fault=StringType()).add(
        _SENTINEL, ArrayType(entry_type)
    )

    def unwrap(wrapper: Column) -> Column:
        entries = wrapper[_SENTINEL]
        sentinel_entry = F.get(F.get(entries, 1), 0) if listed else F.get(entries, 1)
        return F.when(wrapper["fault"].isNull() & sentinel_entry[_SENTINEL], entries[0])

    # The one-element array binds the parsed wrapper to a variable, so it is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped, wrapper_type, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def _with_untyped_entries(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(VariantType())
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: _with_untyped_entries(field.dataType) for field in data_type}
        )
    return data_type


def _with_typed_entries(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        entry_type = data_type.elementType
        empty_entry = F.from_json(F.lit("{}"), entry_type)

        def cast_entry(entry: Column) -> Column:
            is_present = entry.isNotNull() & ~F.is_variant_null(entry)
            return F.when(
                is_present, F.coalesce(entry.try_cast(entry_type), empty_entry)
            )

        return F.transform(value, cast_entry)
    if data_type == _with_untyped_entries(data_type):
        return value
    fields = [
        _with_typed_entries(value[f.name], f.dataType).alias(f.name) for f in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))
