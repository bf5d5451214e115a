"""Parsing of text values: booleans, integers, numbers, JSON envelopes.

Every parser is a native Column expression, so it runs inside whole-stage code
generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words a setting may use for a boolean, compared after trimming and lower-casing.
SETTING_TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
SETTING_FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Words a sensor may send for a boolean reading, compared after trimming and lower-casing.
READING_TRUE_WORDS = ("true", "on", "1", "t", "yes")
READING_FALSE_WORDS = ("false", "off", "0", "f", "no")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bool(c, true_words=SETTING_TRUE_WORDS, false_words=SETTING_FALSE_WORDS) -> Column:
    """Boolean from text by vocabulary; NULL for anything else."""
    t = F.lower(F.trim(col_of(c)))
    return (F.when(t.isin(*true_words), F.lit(True))
            .when(t.isin(*false_words), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_integer(c, spark_type: str = "bigint") -> Column:
    """Whole number written in decimal digits, surrounding spaces allowed."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_PATTERN), _try_cast(t, spark_type))


def parse_number(c) -> Column:
    """Finite decimal number (optionally with exponent) as double; NULL for NaN, infinity or junk."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMBER_PATTERN), _try_cast(t, "double"))


def _try_cast(c: Column, spark_type: str) -> Column:
    return c.try_cast(spark_type)


def json_doc(c) -> Column:
    """Parse text as JSON into a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(col_of(c))


OBJECT_START = r"^\s*\{"


def is_json_object(text: Column, doc: Column) -> Column:
    """True when ``text`` parsed (as ``doc``) into a JSON object: valid JSON starting with '{'."""
    return F.coalesce(doc.isNotNull() & text.rlike(OBJECT_START), F.lit(False))


def member(doc: Column, key: str) -> Column:
    """VARIANT of one top-level member; SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(doc, f"$.{key}", "variant")


def member_text(doc: Column, key: str) -> Column:
    """Text of one top-level member: strings unquoted, numbers and booleans as written."""
    return F.try_variant_get(doc, f"$.{key}", "string")


def envelope_value(raw) -> Column:
    """Unwrap a reading envelope.

    A JSON object carrying a ``value`` member yields that member as text (a JSON string
    without quotes, a number or boolean as written, JSON null as NULL); anything else
    yields the whole text unchanged.
    """
    raw = col_of(raw)
    doc = json_doc(raw)
    wrapped = raw.rlike(OBJECT_START) & member(doc, "value").isNotNull()
    # Parsers normalise numbers (24.0 becomes 24), so the digits are taken from the text if they mean the same number.
    digits = F.regexp_extract(raw, r'"value"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    as_written = digits.try_cast("double") == F.try_variant_get(doc, "$.value", "double")
    return F.when(wrapped & as_written, digits).when(wrapped, member_text(doc, "value")).otherwise(raw)
