"""Discount terms as numbers.

A discount term is either `X:Y` ("spend X, save Y", a *manjian* offer) or a
plain price multiplier such as `0.9`. The four numbers below feed the
redemption model and the discount reports. Everything is a built-in
expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from couponspark.functions.columns import decimal_sql, exprs, missing_sql

DISCOUNT_FEATURES = ("rate", "is_manjian", "threshold", "discount_amt")


def discount_parts(term: str) -> dict[str, str]:
    """The numbers before and after the first colon of a term, as SQL; a term without one is all before it."""
    return {name: decimal_sql(f"get(split({term}, ':'), {i})") for i, name in enumerate(("_spend", "_save"))}


def discount_sql(term: str) -> dict[str, str]:
    """rate (share of the price paid), is_manjian, threshold and discount_amt of a term, as SQL over its `discount_parts`.

    Missing terms give (1.0, 0, 0.0, 0.0). For `X:Y` each number is NULL when
    it cannot be read, and rate is NULL also when X is 0. Any other text is
    read as a multiplier, NULL when it is not a plain number.
    """
    t = term
    spend, save = discount_parts(t)
    manjian = f"(NOT {missing_sql(t)} AND contains({t}, ':'))"
    return {
        "rate": f"(CASE WHEN {missing_sql(t)} THEN 1.0D WHEN contains({t}, ':') "
                f"THEN (CASE WHEN {spend} != 0 THEN 1.0D - {save} / {spend} END) ELSE {spend} END)",
        "is_manjian": f"(CASE WHEN {manjian} THEN 1 ELSE 0 END)",
        "threshold": f"(CASE WHEN {manjian} THEN {spend} ELSE 0.0D END)",
        "discount_amt": f"(CASE WHEN {manjian} THEN {save} ELSE 0.0D END)",
    }


def with_discount_features(df: DataFrame, term: str = "discount_rate") -> DataFrame:
    """Adds the four discount columns, computed from `term`, whose text is read once for all of them."""
    return df.select("*", *exprs(**discount_parts(term))).select(*df.columns, *exprs(**discount_sql(term)))
