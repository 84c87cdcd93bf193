"""Column expressions for stripping, numerals and letter case.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.isspace() defines it: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# U+001C-U+001F, space, next line U+0085, no-break space U+00A0, ogham space
# mark U+1680, the spaces U+2000-U+200A, line and paragraph separators
# U+2028 and U+2029, narrow no-break space U+202F, medium mathematical space
# U+205F and ideographic space U+3000.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same characters as a plain string, for SQL trim functions.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# A plain decimal numeral: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"
# Fields of a CSV file that stand for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")
# Numerals that decimal(38,18) holds without rounding.
EXACT_NUMERAL = r"^[+-]?[0-9]{1,20}(\.[0-9]{0,18})?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_c(c), _EDGE_WHITESPACE, "")


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters only."""
    return F.btrim(_c(c), F.lit(" "))


def numeral_value(c) -> Column:
    """The double value of a plain decimal numeral, else null."""
    c = _c(c)
    return F.when(c.rlike(NUMERAL), c.try_cast("double"))


def _whole_digits(c: Column, most: int) -> Column:
    """The integer digits of a numeral whose value is whole and has at most ``most`` digits, else null.

    Only the numeral's own digits and exponent decide, so nothing is rounded.
    """
    text = F.regexp_extract(c, r"^[+-]?([0-9]*)\.?([0-9]*)", 0)
    digits = F.regexp_replace(text, r"[+.-]", "")
    kept = F.rtrim(digits, F.lit("0"))
    point = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    power = F.coalesce(F.nullif(F.regexp_extract(c, r"[eE]([+-]?[0-9]+)$", 1), F.lit("")), F.lit("0")).try_cast("int")
    zeros = power.cast("long") - point + F.length(digits) - F.length(kept)
    value = F.ltrim(kept, F.lit("0"))
    return (F.when(value == "", "0")
            .when((zeros >= 0) & (F.length(value) + zeros <= most),
                  F.concat(F.when(c.startswith("-"), "-").otherwise(""), value, F.repeat(F.lit("0"), zeros.cast("int")))))


def whole_value(c) -> Column:
    """The integer value of a numeral whose value is whole and fits 64 bits, else null.

    '3.0', '4e0' and '30e-1' are whole; '1e-20' and '2.5' are not.
    """
    c = _c(c)
    return (F.when(c.rlike(INTEGER_NUMERAL), c.try_cast("bigint"))
            .when(c.rlike(NUMERAL), _whole_digits(c, 19).try_cast("bigint")))


def canonical_number_text(c) -> Column:
    """Canonical text of a numeral's value.

    Whole values of up to 38 digits are plain integer digits ('3.0' and '+3'
    give '3'); other values are the text of their double, so two cells get the
    same text exactly when their double values are equal.  Non-numerals give null.
    """
    c = _c(c)
    return F.when(c.rlike(NUMERAL), F.coalesce(_whole_digits(c, 38), c.try_cast("double").cast("string")))


def number_text(c, data_type) -> Column:
    """Canonical text of a numeric column's value: equal numbers of any type get equal text.

    Decimals keep all their digits, so totals one cent apart differ at any size.
    """
    c = _c(c)
    name = data_type.simpleString()
    if name in ("tinyint", "smallint", "int", "bigint"):
        return c.cast("string")
    if name.startswith("decimal"):
        return _digits(c)
    return _double_digits(c.cast("double"))


def numeral_digits(c) -> Column:
    """The text that ``number_text`` gives a number equal to this numeral, else null.

    Numerals of up to 20 digits before and 18 after the point are exact,
    others have the precision of a double.
    """
    c = _c(c)
    return F.when(c.rlike(NUMERAL), F.when(c.rlike(EXACT_NUMERAL), _digits(c.try_cast("decimal(38,18)")))
                  .otherwise(_double_digits(c.try_cast("double"))))


def _digits(c: Column) -> Column:
    """All digits of a decimal, without trailing zeros."""
    return F.call_function("format_number", c, F.lit("0." + "#" * 38))


def _double_digits(d: Column) -> Column:
    """The shortest digits that give the double back, as ``_digits`` writes them.

    Values that no decimal type holds keep the double's own text.
    """
    exact = [d.try_cast(f"decimal(38,{scale})") for scale in (0, 18, 38)]
    return F.coalesce(*[F.when(e.cast("double") == d, _digits(e)) for e in exact], d.cast("string"))


def title_case(c) -> Column:
    """Capitalise each maximal run of letters; other characters stay as they are.

    'guinea-vesta' gives 'Guinea-Vesta' and 'UK' gives 'Uk'.  The text is cut
    into letter and non-letter runs, each letter run is rewritten, and the
    runs are joined again, all with built-in array functions.
    """
    runs = F.regexp_extract_all(_c(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_c(c).isNotNull(), F.array_join(fixed, ""))
