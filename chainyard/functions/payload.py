"""Typed extraction of top-level payload members from a parsed JSON variant.

For every staging column this yields three expressions over the event row:
its typed value (NULL when absent or unfit), whether a present value (not
absent and not JSON null) is unfit for the column, and its JSON text.
Unpacking, type checks and required checks all read these.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainyard import schemas as S
from chainyard.functions.text import UUID_PATTERN, parse_iso_date, parse_iso_timestamp

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
# Wide enough for every staging number (the widest is decimal(14,2)) and
# 18 fractional digits, so rounding to the column scale is exact.
_WIDE_DECIMAL = "decimal(38,18)"


@dataclass(frozen=True)
class Member:
    value: Column
    unfit: Column
    raw_json: Column


def member(variant: Column, key: str) -> Column:
    """The payload member ``key`` as a variant, SQL NULL when absent."""
    return F.try_variant_get(variant, f"$['{key}']", "variant")


def is_number(schema: Column) -> Column:
    return schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | schema.startswith(
        "DECIMAL"
    )


def member_column(col: S.Column) -> str:
    return f"_m_{col.name}"


def schema_column(col: S.Column) -> str:
    return f"_t_{col.name}"


def plain_column(col: S.Column) -> str:
    return f"_p_{col.name}"


def value_column(col: S.Column) -> str:
    return f"_v_{col.name}"


def unfit_column(col: S.Column) -> str:
    return f"_u_{col.name}"


def _present(col: S.Column) -> Column:
    x = F.col(member_column(col))
    return x.isNotNull() & ~F.is_variant_null(x)


def _plain(col: S.Column) -> Column:
    """The member as a plain text, number, list or flag; NULL if it is of another JSON type."""
    x, schema = F.col(member_column(col)), F.col(schema_column(col))
    kind = col.kind
    text = F.when(schema == "STRING", F.try_variant_get(x, "$", "string"))
    if kind in (S.UUID, S.TIMESTAMP, S.DATE):
        return text
    if kind in (S.TEXT, S.DELIVERY_KIND):
        return F.when(_present(col), text.otherwise(F.to_json(x)))
    if kind in (S.INT, S.DECIMAL):
        number = F.when(is_number(schema), F.try_variant_get(x, "$", _WIDE_DECIMAL))
        return F.round(number, 0 if kind == S.INT else 2)
    if kind == S.BOOL:
        return F.when(schema == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
    if kind == S.UUID_LIST:
        return F.when(schema.startswith("ARRAY"), F.try_variant_get(x, "$", "array<string>"))
    if kind == S.JSON:
        return F.when(_present(col), F.to_json(x))
    raise ValueError(f"{col.name}: kind {kind} is not a payload column")


def _fitting(col: S.Column) -> Column:
    """The plain value in the column's type; NULL if it doesn't fit."""
    plain, kind = F.col(plain_column(col)), col.kind
    if kind == S.UUID:
        return F.when(plain.rlike(UUID_PATTERN), F.lower(plain))
    if kind == S.DELIVERY_KIND:
        return F.when(plain == "Pickup", F.lit("P")).when(plain == "Delivery", F.lit("D"))
    if kind == S.TEXT and col.length is not None:
        return F.when(F.char_length(plain) <= col.length, plain)
    if kind == S.INT:
        return F.when(plain.between(_INT_MIN, _INT_MAX), plain.cast("int"))
    if kind == S.DECIMAL:
        fit = F.abs(plain) < F.lit(10 ** (col.precision - 2))
        return F.when(fit, plain.cast(f"decimal({col.precision},2)"))
    if kind == S.TIMESTAMP:
        return parse_iso_timestamp(plain)
    if kind == S.DATE:
        return parse_iso_date(plain)
    if kind == S.UUID_LIST:
        fit = F.forall(plain, lambda e: F.coalesce(e.rlike(UUID_PATTERN), F.lit(False)))
        return F.when(fit, F.transform(plain, lambda e: F.lower(e)))
    return plain


def with_members(rows: DataFrame, variant: str, columns: list[S.Column]) -> DataFrame:
    """Add each member's variant, typed value and unfit flag, step by step.

    Every step is a projection of its own, so that the next one refers to its
    columns: as one expression, a member would be extracted, matched and
    converted again wherever its value or flag is used.
    """
    added = lambda name, make: [make(c).alias(name(c)) for c in columns]
    rows = rows.select("*", *added(member_column, lambda c: member(F.col(variant), c.name)))
    rows = rows.select("*", *added(schema_column, lambda c: F.schema_of_variant(F.col(member_column(c)))))
    rows = rows.select("*", *added(plain_column, _plain))
    rows = rows.select("*", *added(value_column, _fitting))
    # Any text is a delivery kind, if an unknown one; it is then missing.
    unfit = lambda c: F.lit(c.kind != S.DELIVERY_KIND) & _present(c) & F.col(value_column(c)).isNull()
    return rows.select("*", *added(unfit_column, unfit))


def typed_member(col: S.Column) -> Member:
    """Typed value, unfit flag and JSON text for one payload column.

    Reads the columns added by :func:`with_members`.
    """
    x, value, unfit = (F.col(name(col)) for name in (member_column, value_column, unfit_column))
    if col.default is not None:
        default = F.array().cast("array<string>") if col.kind == S.UUID_LIST else F.lit(col.default)
        value = F.when(~unfit, F.coalesce(value, default))
    return Member(value=value, unfit=unfit, raw_json=F.to_json(x))
