"""Text helpers that reproduce the report conventions with built-in expressions.

The reports were written for Python readers, so "white space", "integer" and
"number" follow Python's `str.strip`, `int()` and `float()` rules. Each helper
returns a Column and stays inside the JVM (no Python UDFs).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts.
PY_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                 "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# The same set as a Java regex character class (for patterns that say "white space").
WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in PY_WHITESPACE) + "]"

# Word characters of the report patterns: Unicode letters, digits and '_'.
WORD = r"[\p{L}\p{Nd}_]"

# Line breaks: LF, CR LF or CR.
LINE_BREAK = r"\r\n|\r|\n"

_PY_INT = r"^[+-]?\d+(_\d+)*$"
_PY_FLOAT = (r"(?i)^[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?"
             r"|inf|infinity|nan)$")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim leading and trailing white space (Python `str.strip`)."""
    return F.btrim(col(c), F.lit(PY_WHITESPACE))


def lines(c) -> Column:
    """Split a document into its lines (LF, CR LF or CR)."""
    return F.split(col(c), LINE_BREAK, -1)


def py_int(c) -> Column:
    """Integer value of a string as Python's int() reads it after stripping; NULL if unreadable."""
    s = strip(c)
    return F.when(s.rlike(_PY_INT), F.regexp_replace(s, "_", "").try_cast("bigint"))


def py_float(c) -> Column:
    """Float value of a string as Python's float() reads it after stripping; NULL if unreadable."""
    s = strip(c)
    return F.when(s.rlike(_PY_FLOAT), F.regexp_replace(s, "_", "").try_cast("double"))


def int_or_zero(c) -> Column:
    """Count field: commas removed, unreadable or missing gives 0."""
    return F.coalesce(py_int(F.regexp_replace(col(c), ",", "")), F.lit(0).cast("bigint"))


def pct_or_zero(c) -> Column:
    """Percentage field: trailing '%' removed, unreadable or missing gives 0.0."""
    return F.coalesce(py_float(F.regexp_replace(col(c), "%+$", "")), F.lit(0.0))


def json_value(body, typ: str) -> Column:
    """The whole text as one JSON value of a type; NULL if it is anything else.

    The value is read inside a document of ours whose last member must be reached, so text after
    the value and single-quoted strings make it invalid. So that the text can't add members of its own to
    that document, it must also be the only element of an array. Repeated keys are allowed once
    `allow_repeated_keys` was called: the later value wins.
    """
    wrapped = F.concat(F.lit('{"value":'), col(body), F.lit(',"complete":true}'))
    doc = F.from_json(wrapped, f"value {typ}, complete boolean", {"allowSingleQuotes": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), col(body), F.lit("]"))) == 1
    return F.when(doc["complete"] & alone, doc["value"])


def allow_repeated_keys(spark) -> None:
    """Lets JSON objects repeat a key; stays set, since results are computed later."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
