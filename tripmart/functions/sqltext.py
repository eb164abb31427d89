"""Helpers for writing Spark SQL expression text.

Expressions on the hot path are built as SQL text and handed to Spark in one ``selectExpr``:
Catalyst produces the same plan as for composed ``Column`` objects, but the plan is built with
one call instead of one round trip per sub-expression.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A quoted SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
