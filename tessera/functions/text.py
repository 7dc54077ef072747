"""Text column functions: trimming, blank and missing tests, tokens, cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that separates tokens: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# Characters trimmed from fields: everything up to and including U+0020.
CONTROL_AND_SPACE_CLASS = "[\\x00-\\x20]"
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 at both ends (tabs, CR, spaces, ...)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def rtrim_whitespace(c: Column | str) -> Column:
    """Remove trailing ASCII whitespace."""
    return F.regexp_replace(_col(c), f"{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for an empty or whitespace-only value."""
    return _col(c).rlike(f"^{WHITESPACE_CLASS}*$")


def missing_to_null(c: Column | str) -> Column:
    """Trimmed value, or null when it is null, empty or the word NULL in any case."""
    trimmed = trim_control(c)
    return F.when((trimmed != "") & (F.upper(trimmed) != "NULL"), trimmed)


def tokens(c: Column | str, keep_leading_empty: bool = False) -> Column:
    """Array of the non-empty pieces of a value split on runs of ASCII whitespace.

    With ``keep_leading_empty`` an indented, non-blank value also yields one
    empty first token, as a plain split on whitespace runs does.
    """
    value = _col(c)
    pieces = F.split(value, f"{WHITESPACE_CLASS}+")
    if keep_leading_empty:
        return F.filter(pieces, lambda t, i: (t != "") | ((i == 0) & ~is_blank(value)))
    return F.filter(pieces, lambda t: t != "")


def clean_word(c: Column | str) -> Column:
    """Delete every character outside a-z and A-Z, then lower-case.

    Accented letters disappear with their letter: ``alinéa`` becomes ``alina``.
    """
    return F.lower(F.regexp_replace(_col(c), "[^a-zA-Z]", ""))
