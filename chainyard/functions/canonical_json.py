"""One text for every JSON value, so that payloads join and group by value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainyard.functions.text import single_json_value

# What a JSON text without white space consists of: strings, numbers, and the rest.
_TOKENS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][-+.0-9E]*+|[^"0-9-]++'
# A number that was written with an exponent, as Spark prints it.
_FROM_EXPONENT = r"[0-9](\.0\b|(\.[0-9]+)?E-?[0-9])"


def _plain_number(token: Column) -> Column:
    """A printed number without exponent and closing zeros; those beyond 38 digits stay as they are."""
    # Texts, as decimals of different scales would be rounded to a common one.
    small, usual, large = (token.try_cast(f"decimal(38, {scale})").cast("string") for scale in (37, 18, 0))
    exact = F.when(token.contains("E-"), small).otherwise(F.coalesce(usual, large))
    # Parsed and printed again, a number has no closing zeros.
    return F.coalesce(F.to_json(F.try_parse_json(exact)), token)


def canonical_json(text: Column) -> Column:
    """The JSON value of ``text`` as one text: equal values give equal texts.

    White space, member order, escapes and the way a number is written (4,
    4.0, 4e0) don't matter; list order, letter case and null members do. JSON
    null gives NULL, and text that is not one JSON value stays as it is.
    """
    # A parsed object holds its members by name, and numbers without closing zeros.
    value = F.when(single_json_value(text), F.to_json(F.try_parse_json(text)))
    return canonical_print(F.coalesce(value, text), value)


def canonical_print(printed: Column, value: Column | None = None) -> Column:
    """:func:`canonical_json` of a text that Spark printed from a parsed value, without parsing it again.

    ``value`` is NULL where ``printed`` is no JSON value and stays as it is.
    """
    value = printed if value is None else value
    tokens = F.regexp_extract_all(value, F.lit(_TOKENS), 0)
    plain = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), _plain_number(t)).otherwise(t)), "")
    canonical = F.when(value.rlike(_FROM_EXPONENT), plain).otherwise(printed)
    return F.nullif(canonical, F.lit("null"))
