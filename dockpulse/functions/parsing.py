"""Strict parsing of JSON objects held in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON reader on its own accepts single quotes, a bare NaN and anything after the first value.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "timeZone": "UTC"}

_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def explode_object(text: Column, object_type: str) -> Column:
    """A generator giving one row: the text as a struct or a map of VARIANT, or null when it is not exactly one JSON object.

    The text is parsed as the first of two elements of a JSON list. The second holds a
    hash of the text, so that no text can end the list by itself: broken text, text
    after the object and further objects break the list, change its length or leave
    another second element. Absent and wrongly typed fields are null. Being a generator,
    it keeps later filters on the fields above it: Spark never copies the parse into a
    filter, and each text is parsed once.
    """
    is_struct = object_type.startswith("struct<")
    element = object_type.replace("struct<", "struct<_seal: string, ", 1) if is_struct else object_type
    seal = F.hex(F.xxhash64(text))
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_seal":"'), seal, F.lit('"}]')), f"array<{element}>", _STRICT)

    def whole(parsed: Column) -> Column:
        both = parsed["pair"]
        last = F.get(both, F.lit(1))
        found = last["_seal"] if is_struct else F.variant_get(F.try_element_at(last, F.lit("_seal")), "$", "string")
        return F.when((F.size(both) == 2) & (found == parsed["seal"]), F.get(both, F.lit(0)))

    return F.explode(F.transform(F.array(F.struct(pair.alias("pair"), seal.alias("seal"))), whole))


def iso_instant(text: Column) -> Column:
    """ISO-8601 date and time to an instant, in UTC unless the text names an offset; null for other text."""
    timed = F.regexp_replace(text, r"^(.{16})(?!:)", "$1:00")  # seconds may be left out
    zoned = F.when(text.rlike(_HAS_ZONE), timed).otherwise(F.concat(timed, F.lit("Z")))
    return F.when(text.rlike(_ISO_INSTANT), zoned.try_cast("timestamp"))


def json_string(v: Column) -> Column:
    """The text of a VARIANT holding a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
