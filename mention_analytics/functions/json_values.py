"""Strictly typed reads from JSON text, evaluated in the JVM.

JSON text is parsed once into a ``variant`` (``try_parse_json``: NULL when
the text is not JSON).  Each field is then read only when its JSON type is
the expected one, so a quoted number, ``"n/a"`` or an object where a list
belongs gives NULL for that field alone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
END_MARK = "\u241fend of value\u241f"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def parse(text: Column) -> Column:
    """Variant of the JSON text, NULL when the text does not start with a JSON value.

    The parser stops after the first value; ``complete`` tells whether
    anything but blanks follows it.
    """
    return F.try_parse_json(text)


def complete(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else.

    The text is parsed again as the first of two list elements; anything after
    its value breaks the list or leaves another element than the mark behind.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))),
                             "$", "array<variant>")
    last = F.try_variant_get(F.get(pair, F.lit(1)), "$", "string")
    return F.coalesce((F.size(pair) == 2) & (last == END_MARK), F.lit(False))


def kind(v: Column, path: str | None = None) -> Column:
    """JSON type name of ``v`` (or of the value at ``path``): OBJECT<...>, ARRAY<...>,
    STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null); NULL if missing."""
    target = v if path is None else F.variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def is_object(v: Column, path: str | None = None) -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str | None = None) -> Column:
    return F.coalesce(kind(v, path).startswith("ARRAY"), F.lit(False))


def is_string(v: Column, path: str | None = None) -> Column:
    return F.coalesce(kind(v, path) == "STRING", F.lit(False))


def is_number(v: Column, path: str | None = None) -> Column:
    return F.coalesce(kind(v, path).rlike(NUMBER_TYPES), F.lit(False))


def get_string(v: Column, path: str) -> Column:
    return F.when(is_string(v, path), F.try_variant_get(v, path, "string"))


def get_double(v: Column, path: str) -> Column:
    return F.when(is_number(v, path), F.try_variant_get(v, path, "double"))


def get_long(v: Column, path: str) -> Column:
    return F.when(F.coalesce(kind(v, path).rlike(INTEGER_TYPES), F.lit(False)),
                  F.try_variant_get(v, path, "bigint"))


def get_boolean(v: Column, path: str) -> Column:
    return F.when(F.coalesce(kind(v, path) == "BOOLEAN", F.lit(False)),
                  F.try_variant_get(v, path, "boolean"))


def get_strings(v: Column, path: str) -> Column:
    """A JSON list of strings (an empty list included); anything else is NULL."""
    k = kind(v, path)
    ok = F.coalesce(k.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
    return F.when(ok, F.try_variant_get(v, path, "array<string>"))


def elements(v: Column) -> Column:
    """The elements of a JSON list as an array of variants."""
    return F.try_variant_get(v, "$", "array<variant>")
