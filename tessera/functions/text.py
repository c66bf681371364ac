"""Column expressions for raw text: missing markers, number parsing, join keys and names.

All helpers return ``Column`` expressions built from Spark's own functions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell markers the hospital exports use for a missing value.
MISSING_TOKENS: tuple[str, ...] = ("Not Available", "Too Few to Report", "Not Applicable", "N/A")

# Sentinels the hospital recipes configure for validation and cleaning.
RECIPE_SENTINELS: tuple[str, ...] = ("Not Available", "Too Few to Report", "Not Applicable")

# Field values a CSV reader takes as missing at read time (besides the empty field).
CSV_NA_TOKENS: tuple[str, ...] = ("NA", "N/A", "null", "NaN", "None")

# A decimal or exponent literal, blanks around it allowed: 12, -0.5, .5, 1e3.
# Thousands separators, type suffixes such as 12D, inf and words do not match.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An integer id, possibly exported through a float: 01000123, 1000123.0.
INTEGRAL_ID_PATTERN = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(quote(c)) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Backtick-quote a column name that may hold spaces, dots or slashes."""
    return "`" + name.replace("`", "``") + "`"


def null_if_tokens(c: str | Column, tokens: Iterable[str]) -> Column:
    """NULL where the whole cell equals one of ``tokens`` (exact case, no trimming)."""
    col = col_of(c)
    tokens = list(tokens)
    if not tokens:
        return col
    return F.when(~col.isin(tokens) | col.isNull(), col)


def is_missing_text(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    col = col_of(c)
    return col.isNull() | col.isin(list(tokens))


def is_number(c: str | Column) -> Column:
    """True when the text is a decimal or exponent literal; NULL for NULL input."""
    return col_of(c).rlike(NUMBER_PATTERN)


def to_number(c: str | Column) -> Column:
    """The text as DOUBLE when it is a number literal, else NULL.

    ``try_cast`` alone is not enough: Spark reads ``'12D'`` and ``'01014F'`` as
    numbers, so the literal pattern guards the cast.
    """
    col = col_of(c).cast("string")
    return F.when(col.rlike(NUMBER_PATTERN), F.trim(col).try_cast("double"))


def numeric_value(c: str | Column, dtype: T.DataType) -> Column:
    """A column as DOUBLE: numbers are cast, text is parsed, NaN becomes NULL."""
    col = col_of(c)
    if isinstance(dtype, T.StringType):
        return to_number(col)
    value = col.cast("double")
    return F.when(~F.isnan(value), value)


def facility_key(c: str | Column) -> Column:
    """One BIGINT join key from any export of a facility id.

    ``'01000123'`` and ``'1000123.0'`` both give 1000123; ids with letters such as
    ``'0000066F'``, fractions with a non-zero digit and empty text give NULL.
    """
    col = col_of(c).cast("string")
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(col.rlike(INTEGRAL_ID_PATTERN), digits.try_cast("bigint"))


def not_nan(c: str | Column) -> Column:
    """NULL in place of NaN for a floating column."""
    col = col_of(c)
    return F.when(~F.isnan(col), col)


def is_finite(c: str | Column) -> Column:
    col = col_of(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def snake_case(name: str) -> str:
    """``'Facility ID'`` -> ``'facility_id'``; ``'City/Town'`` -> ``'city_town'``."""
    out = re.sub(r"[^0-9A-Za-z]+", "_", name.strip()).strip("_")
    return out.lower()


def safe_name(name: str) -> str:
    """A column name that ``VectorAssembler`` and SQL accept without quoting."""
    out = re.sub(r"[^0-9A-Za-z_]+", "_", name).strip("_")
    if not out or out[0].isdigit():
        out = "c_" + out
    return out


def sql_string_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
