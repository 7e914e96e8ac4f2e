"""Lenient reading of JSON leaves held in a VARIANT column.

Feeds send numbers as numbers or as text, leave fields out and sometimes
send junk. Payloads are parsed once with ``try_parse_json`` and leaves are
read with ``try_variant_get``, so nothing is row-at-a-time Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\r\n"
# What counts as a number in text; casts alone also take "NaN", "12d" and "7f".
NUMBER = r"^\s*[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?\s*$"


def parse(payload: Column | str) -> Column:
    """Parse JSON text into a VARIANT; null for null, empty or malformed text.

    The parser stops after the first value, so the text is read as the only
    element of an array: whatever follows the value then makes it malformed.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    return bind(wrapped, lambda v: F.when(F.try_variant_get(v, "$[1]", "variant").isNull(), F.try_variant_get(v, "$[0]", "variant")))


def bracketed(payload: Column) -> Column:
    """Text that starts with '{' or '[' and ends with '}' or ']' (no junk after the value)."""
    t = F.trim(payload, F.lit(WHITE_SPACE))
    return F.substring(t, 1, 1).isin("{", "[") & F.substring(t, -1, 1).isin("}", "]")


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` as a bound variable.

    Catalyst may inline a projected column into every filter and expression
    that uses it; for an expensive value such as a parsed JSON payload that
    means parsing again per use. Inside a higher-order function the value is
    a lambda variable, computed once per row.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def as_array(v: Column) -> Column:
    """The elements of a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    """True when the value is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def objects_of(v: Column) -> Column:
    """A lone object as a one-element array, an array as itself, anything else null."""
    return F.when(as_array(v).isNotNull(), as_array(v)).when(is_object(v), F.array(v))


def field(v: Column, path: str) -> Column:
    """A nested value as VARIANT (SQL null when absent)."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str) -> Column:
    """A leaf as text: strings as sent, numbers and booleans rendered, JSON null as null."""
    return F.try_variant_get(v, path, "string")


def array_of(v: Column, path: str) -> Column:
    """A nested JSON array as ``array<variant>``, null when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def json_text(v: Column, path: str) -> Column:
    """The JSON text of a nested value; null when absent or JSON null."""
    node = field(v, path)
    return F.when(node.isNotNull() & ~F.is_variant_null(node), F.to_json(node))


def _whole(d: Column) -> Column:
    return F.when(d.isNotNull() & (F.floor(d) == d) & (F.abs(d) < F.lit(9.2e18)), d.cast("bigint"))


def long_value(v: Column, path: str) -> Column:
    """A whole number from a number or numeric text; null when absent or not numeric."""
    return F.coalesce(F.try_variant_get(v, path, "bigint"), _whole(double_value(v, path)))


def int_value(v: Column, path: str) -> Column:
    """Like :func:`long_value` for 32-bit counters; out-of-range values are null."""
    return F.coalesce(F.try_variant_get(v, path, "int"), _whole(double_value(v, path)).try_cast("int"))


def double_value(v: Column, path: str) -> Column:
    """A number from a number or numeric text; null when absent or not numeric."""
    return double_text(text(v, path))


def digit_seconds(v: Column, path: str) -> Column:
    """Whole epoch seconds from a number or from digit text (white space trimmed)."""
    t = F.trim(text(v, path), F.lit(WHITE_SPACE))
    return F.when(t.rlike(r"^[0-9]{1,18}$"), t.cast("bigint"))


def text_struct(v: Column, fields: list[str]) -> Column:
    """Read several top-level fields of an object at once, each as text (one cast per value).

    Numbers and booleans are rendered, nested values become JSON text, absent
    fields and JSON null are null. Use :func:`long_text` and friends to type them.
    """
    return F.try_variant_get(v, "$", "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">")


def long_text(t: Column) -> Column:
    """A whole number from numeric text; null when not numeric or not whole."""
    return F.coalesce(t.try_cast("bigint"), _whole(double_text(t)))


def double_text(t: Column) -> Column:
    """A number from numeric text; null when it is anything else."""
    return F.when(t.rlike(NUMBER), t.try_cast("double"))
