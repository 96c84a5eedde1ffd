"""Cleaning rules for message rows: ids, delivery states, days, channels, subjects."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical delivery states, keyed by their accent-free lower-case spelling.
CANONICAL_STATES = {
    "enviado": "Enviado",
    "leido": "Leído",
    "rebotado": "Rebotado",
    "fallido": "Fallido",
}

# Precedence of states when two rows of a message have the same event time
# (higher wins): Leído, Rebotado, Fallido, Enviado, then unknown.
STATE_RANK = {"Leído": 4, "Rebotado": 3, "Fallido": 2, "Enviado": 1}

KNOWN_CHANNELS = ["email", "sms", "push", "whatsapp"]

# Lower-case Latin letters that Unicode decomposes into a plain letter and marks.
_FOLDED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xDF, 0x250), *range(0x1E00, 0x1F00))
           if chr(c).islower() and unicodedata.normalize("NFD", chr(c))[0].isascii()}


def clean_user_id(c: Column) -> Column:
    """Blanks trimmed; empty text becomes null."""
    t = F.trim(c)
    return F.when(t != "", t)


def fold_accents(c: Column) -> Column:
    """Lower-case and strip accents, whether precomposed or combining marks."""
    return F.regexp_replace(F.translate(F.lower(c), "".join(_FOLDED), "".join(_FOLDED.values())), r"\p{M}+", "")


def canonical_estado(c: Column) -> Column:
    """Map any spelling of a delivery state to its canonical name, else null."""
    key = fold_accents(F.trim(c))
    expr = None
    for raw, canon in CANONICAL_STATES.items():
        expr = F.when(key == raw, F.lit(canon)) if expr is None else expr.when(key == raw, F.lit(canon))
    return expr


def state_rank(canonical: Column) -> Column:
    """Precedence of a canonical state when event times tie (unknown lowest)."""
    expr = None
    for state, rank in STATE_RANK.items():
        expr = F.when(canonical == state, F.lit(rank)) if expr is None else expr.when(canonical == state, F.lit(rank))
    return expr.otherwise(F.lit(0))


def parse_fecha(c: Column) -> Column:
    """Read a day written as yyyy-MM-dd, dd/MM/yyyy or yyyy-MM-ddTHH:mm:ssZ."""
    t = F.trim(c)
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
              F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))))
    )


def clean_channel(c: Column) -> Column:
    """Channel trimmed and lower-cased."""
    return F.lower(F.trim(c))


def trim_blanks_and_tabs(c: Column) -> Column:
    """Text without blanks and tabs at either end."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
