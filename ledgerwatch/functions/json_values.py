"""Strict parsing of JSON whose fields may be missing, null or of an unexpected type."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

# By default, the parser rejects strings longer than 20 million characters.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_LENGTH_OPTIONS,
}


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters don't re-evaluate it.

    Predicate pushdown inlines a projected expression into each filter, but Spark never
    pushes a filter through the generator that produces the filter's input.
    """
    return explode(array(expression))


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into strings. Return null unless ``text`` is exactly one JSON array."""
    # from_json ignores content after the first value. Append a checksum as a sentinel: if it is
    # parsed as the very next value, the text has no trailing content.
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',["'), checksum, lit('"]]'))
    validated = transform(
        array(from_json(wrapped_json, "array<array<string>>", STRICT_JSON_OPTIONS)),
        lambda values: when(get(values, 1) == array(checksum), get(values, 0)),
    )
    return validated[0]


class JsonField(NamedTuple):
    """A field of a JSON record parsed both with an explicit string schema and as a variant.

    The string preserves the full precision of long numbers. The variant distinguishes ``"0"`` from
    ``0``, and a missing key from a null.
    """

    text: Column
    value: Column

    @property
    def exists(self) -> Column:
        return self.value.isNotNull()

    @property
    def is_null(self) -> Column:
        """True for a JSON null, false for any other value or a missing key."""
        return is_variant_null(self.value)

    @property
    def is_string(self) -> Column:
        return schema_of_variant(self.value).eqNullSafe("STRING")

    @property
    def string(self) -> Column:
        """The value if it is a JSON string, otherwise null."""
        return when(self.is_string, self.text)

    @property
    def filled_string(self) -> Column:
        """The value if it is a non-empty JSON string, otherwise null."""
        return when((self.text != "") & self.is_string, self.text)

    @property
    def integer(self) -> Column:
        """The value if it is a JSON integer that fits in 64 bits, otherwise null."""
        return when(~self.is_string, self.text).try_cast("bigint")

    @property
    def boolean(self) -> Column:
        """The value if it is a JSON boolean, otherwise null."""
        return cast_variant_strict(self.value, "BOOLEAN")


def get_variant_field(variant: Column | str, path: str) -> Column:
    """Return the variant field at a dotted path, or null if the path is missing."""
    return try_variant_get(variant, f"$.{path}", "variant")


def cast_variant_strict(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``BIGINT``, ``BOOLEAN`` or ``STRING``. Return null if its type differs."""
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))
