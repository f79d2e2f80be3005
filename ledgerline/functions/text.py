"""Text normalisation for statuses, genders and place names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.numbers import as_column


def _accent_folding_table(first: int = 0x00C0, last: int = 0x24FF) -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database rather than written out: for every code
    point in the Latin ranges, decompose it (NFD) and keep it when the result
    is a single non-mark character followed only by combining marks. The
    pair (sources, targets) feeds Spark's ``translate``.
    """
    sources, targets = [], []
    for code in range(first, last + 1):
        char = chr(code)
        decomposed = unicodedata.normalize("NFD", char)
        if len(decomposed) < 2:
            continue
        base, marks = decomposed[0], decomposed[1:]
        if unicodedata.combining(base) or not all(unicodedata.combining(m) for m in marks):
            continue
        sources.append(char)
        targets.append(base)
    return "".join(sources), "".join(targets)


_FOLD_FROM, _FOLD_TO = _accent_folding_table()


def fold_accents(text) -> Column:
    """Text with accents removed: decomposed letters keep their base letter and
    combining marks are dropped ('São' -> 'Sao', 'São' -> 'Sao')."""
    folded = F.translate(as_column(text), _FOLD_FROM, _FOLD_TO)
    return F.regexp_replace(folded, r"\p{M}+", "")


def strip_whitespace(text) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(as_column(text), r"(?U)^\s+|\s+\z", "")


def place_key(city) -> Column:
    """Comparable form of a place name: accents removed, upper case, trimmed,
    inner runs of white space made one space. NULL or blank gives NULL, so
    two spellings that differ only in case, accents or spacing share a key."""
    key = F.regexp_replace(strip_whitespace(F.upper(fold_accents(city))), r"(?U)\s+", " ")
    return F.when(key != "", key)


def state_key(state) -> Column:
    """State code trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(as_column(state)))


def status_key(status) -> Column:
    """Status text without surrounding white space, in upper case. Spellings are
    not merged: 'CANCELLED' and 'CANCELED' stay different."""
    return F.upper(strip_whitespace(status))


def gender_code(gender) -> Column:
    """'F' or 'M' when the trimmed text starts with that letter in either case
    ('Feminino', 'f', 'F '); anything else, blank and NULL give NULL."""
    first = F.upper(F.substring(strip_whitespace(gender), 1, 1))
    return F.when(first.isin("F", "M"), first)
