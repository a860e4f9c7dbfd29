"""Reading the item list out of a response body, ``{"soLieu": {"items": [...]}}``.

``from_json`` alone is too lenient about the document and too strict about its elements: it
ignores whatever follows the first value, and one element that is not an object loses the list.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructType,
    VariantType,
)

from meterflow.functions.vectors import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The key is random so that a body cannot inject JSON that closes and reopens the wrapper.
_SENTINEL_KEY = f"k{uuid.uuid4().hex}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def _parse_with_sentinel(
    body: Column,
    schema: DataType,
    is_sentinel: Callable[[Column], Column],
    *,
    must_fit: bool,
) -> Column:
    """Return ``[parsed body, sentinel]``, or null unless the body is one complete JSON value."""
    wrapper_schema = (
        StructType().add(_SENTINEL_KEY, ArrayType(schema)).add("misfit", StringType())
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), body, lit(f",{_SENTINEL_JSON}]}}")
    )

    def validate(parsed: Column) -> Column:
        is_complete = is_sentinel(get(parsed[_SENTINEL_KEY], 1))
        return when(
            is_complete & parsed["misfit"].isNull() if must_fit else is_complete,
            parsed[_SENTINEL_KEY],
        )

    return bind_once(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), validate
    )


def _parse_item_array(
    body: Column, item_schema: DataType, *, must_fit: bool = False
) -> Column:
    envelope = StructType().add(
        "soLieu", StructType().add("items", ArrayType(item_schema))
    )
    schema = envelope.add(_SENTINEL_KEY, BooleanType())
    return _parse_with_sentinel(
        body, schema, lambda last: last[_SENTINEL_KEY], must_fit=must_fit
    )[0]["soLieu"]["items"]


def is_valid_json(body: Column) -> Column:
    """Return true if the body is exactly one valid JSON value."""
    return _parse_with_sentinel(
        body, StringType(), lambda last: last == _SENTINEL_JSON, must_fit=True
    ).isNotNull()


def _parse_object(
    item_json: Column, blanked_json: Column, item_schema: DataType
) -> Column:
    """Parse one item from its JSON and a copy of that JSON with the string values blanked.

    A duplicate key in a variant leaves the parser inside the nested object, where it would mistake
    nested keys for item fields. Variants are therefore read as strings, then parsed individually.
    """
    fields = item_schema.fields if isinstance(item_schema, StructType) else []
    variant_names = [field.name for field in fields if field.dataType == VariantType()]
    if not variant_names:
        return from_json(item_json, item_schema, _STRICT_JSON_OPTIONS)
    string_schema = ", ".join(f"{name} STRING" for name in item_schema.names)

    def parse_variants(values: Column, blanked_values: Column) -> Column:
        return zip_with(
            *(
                array(*(row[name] for name in variant_names))
                for row in (values, blanked_values)
            ),
            lambda value, blanked: coalesce(
                try_parse_json(blanked), value.cast("variant")
            ),
        )

    def build_struct(values: Column, variants: Column) -> Column:
        columns = (
            variants[variant_names.index(n)] if n in variant_names else values[n]
            for n in item_schema.names
        )
        return struct(*columns).cast(item_schema)

    parsed_pair = array(
        from_json(item_json, string_schema, _STRICT_JSON_OPTIONS),
        from_json(blanked_json, string_schema, _STRICT_JSON_OPTIONS),
    )
    return bind_once(
        parsed_pair,
        lambda pair: bind_once(
            parse_variants(pair[0], pair[1]),
            lambda variants: build_struct(pair[0], variants),
        ),
    )


def blank_string_values(body: Column) -> Column:
    """Blank every string value in valid JSON so that none can be mistaken for another type."""
    key_or_value = rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")'
    return regexp_replace(body, key_or_value, "$1$2$3")


def parse_items(body: Column, item_schema: DataType) -> Column:
    """Parse the body's item array, or return null if it has none. Non-object elements are null.

    A well-formed array is parsed in one pass; only the others fall back to per-element parsing.
    """
    blanked_json = blank_string_values(body)
    for key in ("soLieu", "items"):
        blanked_json = from_json(blanked_json, f"{key} STRING")[key]
    fallback_items = zip_with(
        _parse_item_array(body, StringType()),
        from_json(blanked_json, "ARRAY<STRING>"),
        lambda text, blanked: when(
            blanked.startswith("{"), _parse_object(text, blanked, item_schema)
        ),
    )
    return coalesce(
        _parse_item_array(body, item_schema, must_fit=True),
        when(is_valid_json(body), fallback_items),
    )
