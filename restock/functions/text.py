"""Column expressions for the text of stock sheets and catalogs.

Every function here maps Columns to a Column, so it stays inside Spark's
generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, as Python's str.isspace defines it: ASCII tab to carriage
# return, the separators \x1c-\x1f, space, next line, no-break space, ogham
# space, en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII white space, the only padding a plain number may carry.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# A plain decimal number, optionally signed, with an optional exponent and
# ASCII padding. Anything else ('n/a', '1,5', 'NaN', 'inf', ' ') is not one.
PLAIN_NUMBER = r"^[ \t\n\x0B\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0B\f\r]*\z"

# A bracketed note: from a '(' to the last ')' after it on the same line.
NOTE = r"\([^\n]*\)"

# The label that marks the one-size quantity in the long stock table.
ONE_SIZE_LABEL = "SIZE F"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL or the empty string; white space alone is not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to(c: Column | str, value: str) -> Column:
    """Replace a blank cell (NULL or '') by ``value``; other text stays."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(value))


def blank_to_null(c: Column | str) -> Column:
    """Turn '' into NULL; other text stays."""
    return F.nullif(_col(c), F.lit(""))


def strip_whitespace(c: Column | str) -> Column:
    """Remove white space (see WHITESPACE) from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_note(c: Column | str) -> Column:
    """Remove every bracketed note, greedy to the last ')' on the same line.

    'JK090 (NEW)' gives 'JK090 ', 'A(x)B(y)-S' gives 'A-S', 'A(x' stays.
    Text without a '(' is returned as it is, without running the pattern.
    """
    c = _col(c)
    return F.when(F.instr(c, "(") == F.lit(0), c).otherwise(F.regexp_replace(c, NOTE, ""))


def normalise_sku(c: Column | str) -> Column:
    """Upper-case (full Unicode), then strip outer white space."""
    return strip_whitespace(F.upper(_col(c)))


def parent_sku(normalised: Column | str) -> Column:
    """Parent of a normalised SKU: note removed, cut before the first '-'.

    The result is not stripped again, so 'JK090 -S' has the parent 'JK090 '.
    """
    return F.substring_index(strip_note(normalised), "-", 1)


def variant_sku(style: Column | str, label: Column | str, note_free: Column | str | None = None) -> Column:
    """SKU of a sized stock cell: strip(strip_note(style) + '-' + label).

    No case change here. A blank style gives NULL rather than a made-up SKU.
    ``note_free`` may pass strip_note(style) computed once per line.
    """
    style = _col(style)
    stripped = strip_note(style) if note_free is None else _col(note_free)
    composed = strip_whitespace(F.concat(stripped, F.lit("-"), _col(label)))
    return F.when(is_blank(style), F.lit(None).cast("string")).otherwise(composed)


def parse_quantity(c: Column | str) -> Column:
    """Decimal value of a plain number, NULL for any other text or NULL.

    The text '0', which every blank cell becomes, skips the pattern.
    """
    c = _col(c)
    return F.when(c == F.lit("0"), F.lit(0.0)).when(
        c.rlike(PLAIN_NUMBER),
        F.btrim(c, F.lit(ASCII_WHITESPACE)).try_cast("double"),
    )


def size_label(column_name: str) -> str:
    """Size label of a stock column, upper-cased: what follows 'qty_' with '_' as '.', or the heading itself.

    'qty_xs' gives 'XS' and 'qty_7_5' gives '7.5'; 'uk 8' gives 'UK 8' and 'EU_38' stays.
    """
    label = column_name.upper()
    return label[4:].replace("_", ".") if label.startswith("QTY_") else label
