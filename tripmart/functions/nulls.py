"""Missing-value normalisation: NaN and CSV missing-value tokens become NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.functions.sqltext import ident, literal
from tripmart.schemas import MISSING_TOKENS


def nan_to_null_sql(c: str) -> str:
    """NULL where the double is NaN, else the value (Spark orders NaN above every number)."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def token_to_null_sql(c: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """NULL where the text equals one of the missing-value tokens exactly, else the text."""
    return f"CASE WHEN {c} IN ({', '.join(literal(t) for t in tokens)}) THEN NULL ELSE {c} END"


def tokens_to_nulls(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into NULL in every text column, keeping column order and names."""
    return df.selectExpr(*[
        f"{token_to_null_sql(ident(f.name))} AS {ident(f.name)}" if isinstance(f.dataType, T.StringType) else ident(f.name)
        for f in df.schema.fields])


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, keeping column order and names."""
    exprs = []
    for f in df.schema.fields:
        q = ident(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(f"{nan_to_null_sql(q)} AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)
