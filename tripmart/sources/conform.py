"""Match a file's columns to a declared layout by exact name, before any cast."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.functions.sqltext import ident, literal

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A file lacks one or more expected columns; the message names them."""

    def __init__(self, source: str, missing: list[str]):
        self.missing = missing
        super().__init__(f"{source}: missing expected column(s): {', '.join(missing)}")


@dataclass(frozen=True)
class ColumnDiff:
    missing: list[str]
    extra: list[str]


def diff_columns(actual: list[str], expected: list[str]) -> ColumnDiff:
    """Missing and extra column names, compared case-sensitively; order is ignored."""
    have = set(actual)
    want = set(expected)
    return ColumnDiff(
        missing=[c for c in expected if c not in have],
        extra=[c for c in actual if c not in want],
    )


def conform(df: DataFrame, fields: list[tuple[str, T.DataType]], source: str) -> DataFrame:
    """Select the declared columns by exact name, in declared order, cast to their types.

    A missing column raises :class:`MissingColumnsError`; extra columns are dropped with a
    warning. Spark resolves names case-insensitively by default, so the check compares the
    schema's names directly and selects through ``df[name]`` on the exact field.
    """
    expected = [n for n, _ in fields]
    d = diff_columns(df.columns, expected)
    if d.missing:
        raise MissingColumnsError(source, d.missing)
    if d.extra:
        log.warning("%s: dropping unexpected column(s): %s", source, ", ".join(d.extra))
    by_name = {f.name: f for f in df.schema.fields}
    exprs = []
    for name, dtype in fields:
        q = ident(name)
        exprs.append(q if by_name[name].dataType == dtype
                     else f"CAST({q} AS {dtype.simpleString()}) AS {q}")
    return df.selectExpr(*exprs)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header as text, byte for byte; a row with too few or too many values raises.

    Quoted text may hold line breaks, so each file is read by one task: export large tables as many files.
    """
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
            .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def strict_cast_sql(column: str, kind: T.DataType) -> str:
    """Text as ``kind``, where a whole number may end in ``.0``; text that doesn't fit raises and is named."""
    q, name = ident(column), kind.simpleString()
    text = f"regexp_replace({q}, '[.]0*$', '')" if isinstance(kind, (T.IntegerType, T.LongType)) else q
    misfit = f"raise_error(concat({literal(f'{column} can not hold: ')}, {q}))"
    return f"CASE WHEN {q} IS NOT NULL THEN coalesce(try_cast({text} AS {name}), CAST({misfit} AS {name})) END"


def strict_casts(df: DataFrame, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """Cast those of ``fields`` that ``df`` has from text, by exact name; other columns stay as they are."""
    kinds = {n: t for n, t in fields if not isinstance(t, T.StringType)}
    return df.selectExpr(*[f"{strict_cast_sql(c, kinds[c])} AS {ident(c)}" if c in kinds else ident(c) for c in df.columns])
