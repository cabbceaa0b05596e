"""Column expressions for the text found in price sheets and capital files.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal number may hold: digits, a sign, a point, an exponent.
DECIMAL_CHARS = "0123456789+-.eE"
# White space stripped from both ends of a cell: all of Unicode's, the non-breaking space
# (00a0) included, and the separators 1c to 1f.
WHITE_SPACE = (
    " \t\n\r\f\u000b\u001c\u001d\u001e\u001f"
    "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def parse_dmy_date(text: Column, date_format: str = "d/M/yyyy") -> Column:
    """Trimmed day/month/four-digit-year text as a date; NULL when it is not a real date.

    The pattern accepts one or two digits for day and month and exactly a
    four-digit year, and rejects impossible dates such as 31/02/2016.

    Almost every cell already has one of the plain shapes, which need neither
    trimming nor a pattern; only the others take the general way.
    """
    # Spark reads a signed year of any length, so other signs than the format's own are ruled out first.
    t = strip_ws(text)
    signs = "".join(sorted({c for c in date_format if not c.isalpha()}))
    general = F.when(F.translate(t, "0123456789" + signs, "") == "", F.try_to_date(t, date_format))
    if date_format != "d/M/yyyy":
        return general
    plain = F.translate(text, "123456789", "000000000").isin("0/0/0000", "00/0/0000", "0/00/0000", "00/00/0000")
    year, month = F.substring_index(text, "/", -1), F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), F.substring_index(text, "/", 1))
    return F.when(plain, iso.try_cast("date")).otherwise(general)


def parse_decimal(text: Column) -> Column:
    """Trimmed decimal text as a finite double; NULL otherwise.

    ``try_cast`` alone would accept ``NaN``, ``Infinity`` and suffixes such
    as ``1d``, so the text must consist of decimal characters only; grouping
    commas make it unparseable. The check is a character translation, far
    cheaper than a regular expression on the widest table. Short text of
    digits, signs and points cannot overflow and is converted at once.
    """
    t = strip_ws(text)
    v = F.when(F.translate(t, DECIMAL_CHARS, "") == "", t.try_cast("double"))
    general = F.when((v < F.lit(float("inf"))) & (v > F.lit(float("-inf"))), v)
    plain = (F.length(text) < 300) & (F.translate(text, "0123456789+-.", "") == "")
    return F.when(plain, text.try_cast("double")).otherwise(general)


def parse_percent(text: Column) -> Column:
    """Percent text such as ``83.72%`` or a bare ``80`` as a fraction (0.8372, 0.8)."""
    t = F.regexp_replace(strip_ws(text), "%$", "")
    return parse_decimal(t) / F.lit(100.0)


def first_word(text: Column) -> Column:
    """Text up to its first white space, or the whole text when it has none."""
    return F.regexp_extract(text, r"^(\S*)", 1)


def shortest_double_text(col: Column) -> Column:
    """A double as the shortest decimal text that reads back to the same value.

    Tries 15 and 16 significant digits and keeps the first that round-trips,
    else falls back to Spark's full representation. Trailing zeros of the
    mantissa are removed, so 0.5 prints as ``0.5`` and 1e-05 as ``1e-05``.
    """

    def trimmed(digits: int) -> Column:
        s = F.format_string(f"%.{digits}g", col)
        mant = F.regexp_extract(s, r"^([^e]*)", 1)
        expo = F.regexp_extract(s, r"(e.*)$", 1)
        mant = F.when(mant.contains("."), F.regexp_replace(F.regexp_replace(mant, "0+$", ""), r"\.$", ".0")).otherwise(mant)
        mant = F.when(expo != "", F.regexp_replace(mant, r"\.0$", "")).otherwise(mant)
        return F.concat(mant, expo)

    s15 = trimmed(15)
    s16 = trimmed(16)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(s15.try_cast("double") == col, s15)
        .when(s16.try_cast("double") == col, s16)
        .otherwise(col.cast("string"))
    )
