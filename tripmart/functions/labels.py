"""Code-to-label mappings and the rounding casts used on raw double codes, as SQL text."""

from __future__ import annotations

from tripmart.functions.sqltext import literal
from tripmart.schemas import PAYMENT_FALLBACK, PAYMENT_LABELS


def round_half_even_int(c: str) -> str:
    """Double to int, rounding ties to even (2.5 -> 2, 3.5 -> 4) instead of truncating."""
    return f"CAST(rint({c}) AS INT)"


def payment_label(payment_type: str) -> str:
    """Label of the payment code after rounding to the nearest int; others and NULL -> Unknown."""
    arms = " ".join(f"WHEN {v}D THEN {literal(label)}" for v, label in PAYMENT_LABELS.items())
    return f"CASE rint({payment_type}) {arms} ELSE {literal(PAYMENT_FALLBACK)} END"
