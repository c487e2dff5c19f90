"""One rule for what counts as valid JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A bare NaN in a number's place is accepted; it stands for null in the strict test.
BARE_NAN = r"([:\[,]\s*)NaN(?=\s*[,\]}])"
# An object without inner braces can't have anything but white space after it.
_FLAT_OBJECT = r"^\s*\{[^{}]*\}\s*$"

#: Options of ``from_json`` that go with ``is_json``.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def is_json(text: Column, plain: Column | None = None) -> Column:
    """Whether the whole text is one JSON value (false for null and invalid UTF-8).

    Spark's parsers stop after the first value. Inside an array and inside an
    object, though, whatever follows that value breaks one or the other.
    ``plain`` is the text without bare NaNs, if the caller has a cheaper way to it.
    """
    plain = F.regexp_replace(text, BARE_NAN, "$1null") if plain is None else plain
    inside = [F.try_parse_json(F.concat(F.lit(a), plain, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"v":', "}"))]
    return F.coalesce(F.is_valid_utf8(text) & inside[0] & inside[1], F.lit(False))


def _braces_only_at_ends(text: Column) -> Column:
    """Whether the text's first and last characters are its only braces.

    That is so for most messages, and costs less to see than the pattern.
    """
    size = F.octet_length(text) - 1
    closing, opening = F.substring_index(text, "}", 1), F.substring_index(text, "{", -1)
    return (F.octet_length(closing) == size) & (F.octet_length(opening) == size)


def json_object_text(text: Column) -> Column:
    """``text`` where ``from_json`` may read it as an object, else null.

    Flat objects skip the strict test: ``from_json`` itself rejects broken ones.
    """
    flat = _braces_only_at_ends(text) | text.rlike(_FLAT_OBJECT)
    readable = F.when(flat, F.is_valid_utf8(text)).otherwise(is_json(text))
    return F.when(readable, text)
