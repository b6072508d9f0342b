"""Header synonyms of the CSV exports and of the loose merge.

The synonym table is data: each canonical column lists the substrings that
identify it in a cleaned (lower-cased, stripped) header. Rules are tried in
order and the first match wins. Accents are not folded, so ``séance`` and
``clôture`` stay unmapped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions.text import strip_ws

# Canonical column -> substrings of the cleaned header that select it, in rule order.
# The CODE rule is special (see CODE_* below) and sits third.
HEADER_SYNONYMS = [
    ("SEANCE", ["seance", "date", "session"]),
    ("GROUPE", ["group", "grp"]),
    ("CODE", None),
    ("VALEUR", ["valeur", "lib", "societe", "company", "name"]),
    ("OUVERTURE", ["ouverture", "open"]),
    ("CLOTURE", ["cloture", "close", "fermeture"]),
    ("PLUS_BAS", ["plus_bas", "min", "low"]),
    ("PLUS_HAUT", ["plus_haut", "max", "high"]),
    ("QUANTITE_NEGOCIEE", ["quantite", "volume", "qty", "negociee"]),
    ("NB_TRANSACTION", ["nb_tran", "trans", "count"]),
    ("CAPITAUX", ["capitaux", "capital", "montant", "amount", "value"]),
]

# CODE: the header contains "code" together with one of these ...
CODE_QUALIFIERS = ["val", "isin"]
# ... or equals one of these.
CODE_EXACT = ["code", "code_valeur", "symbol"]

# Loose merge: a header holding one of these (upper-cased) is the date column,
# one holding VALEUR_KEY is the name column.
LOOSE_DATE_KEYS = ["DATE", "SEANCE"]
LOOSE_NAME_KEY = "VALEUR"


def clean_header(field: Column) -> Column:
    """Lower-case, turn non-breaking spaces into spaces, strip."""
    return strip_ws(F.lower(F.replace(field, F.lit("\u00a0"), F.lit(" "))))


def _contains_any(col: Column, parts: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [col.contains(p) for p in parts])


def header_target(cleaned: Column) -> Column:
    """Canonical column a cleaned header maps to, or null."""
    expr = None
    for target, parts in HEADER_SYNONYMS:
        if parts is None:
            cond = (cleaned.contains("code") & _contains_any(cleaned, CODE_QUALIFIERS)) | cleaned.isin(CODE_EXACT)
        else:
            cond = _contains_any(cleaned, parts)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(F.lit(None).cast("string"))


def loose_header(field: Column) -> Column:
    """Header as the loose merge reads it: stripped and upper-cased."""
    return F.upper(strip_ws(field))


def is_loose_date_header(cleaned: Column) -> Column:
    return _contains_any(cleaned, LOOSE_DATE_KEYS)


def is_loose_name_header(cleaned: Column) -> Column:
    return cleaned.contains(LOOSE_NAME_KEY)
