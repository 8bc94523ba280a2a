"""Text normalisation as Spark column expressions (no Python UDFs).

Spark's ``trim`` removes only ASCII spaces and its ``initcap`` starts words
only after white space, so both are rebuilt here from regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulso import config

# Leading or trailing Unicode white space (space, tab, no-break space...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A word (letters, digits, apostrophes) or any single other character.
_TOKENS = r"[\p{L}\p{N}']+|[^\p{L}\p{N}']"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


# Marks a space inserted after a word boundary, removed again after
# ``initcap``; text that already holds it takes the token-by-token path.
_MARK = "\ue000"


def title_case(col: Column) -> Column:
    """Lower-case the text, then upper-case the first letter of every word.

    A word starts after any character that is not a letter, digit or
    apostrophe, so ``luis-felipe`` becomes ``Luis-Felipe`` and ``o'neil``
    becomes ``O'neil``. Empty text stays empty; null stays null.

    Spark's ``initcap`` starts words only after a space, so a marked space
    is put after every boundary character, ``initcap`` runs, and the marks
    are taken out again: three built-in, code-generated calls per value.
    """
    spaced = F.regexp_replace(F.lower(col), r"([^\p{L}\p{N}'])", "$1" + _MARK + " ")
    fast = F.regexp_replace(F.initcap(spaced), _MARK + " ", "")
    tokens = F.regexp_extract_all(F.lower(col), F.lit(_TOKENS), 0)
    capped = F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 2147483647)))
    slow = F.array_join(capped, "")
    return F.when(F.instr(col, _MARK) > 0, slow).otherwise(fast)


def clean_name(col: Column) -> Column:
    """Trimmed, title-cased name (customers and products)."""
    return title_case(trim_ws(col))


def clean_code(col: Column) -> Column:
    """Trimmed, upper-cased code (gender)."""
    return F.upper(trim_ws(col))


def canonical_payment(col: Column, labels=config.PAYMENT_LABELS) -> Column:
    """Map a payment method to its canonical label.

    Known spellings (compared trimmed and upper-cased) get their label; any
    other value is title-cased, never dropped.
    """
    trimmed = trim_ws(col)
    key = F.upper(trimmed)
    out = None
    for spelling, label in labels:
        cond = key == F.lit(spelling)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = title_case(trimmed)
    return fallback if out is None else out.otherwise(fallback)
