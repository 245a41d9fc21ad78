"""Identifier cleaning for fund and security codes.

Codes are six-character strings.  Vendors deliver them as floats (``510100.0``), with
surrounding white space, or with leading zeros lost.  The same cleaning is not right at
every call site, so :func:`normalize_code` takes a mode:

``pad``         left-pad to six with zeros, never truncate
``float``       drop a trailing ``.0``, then pad
``float_trim``  drop a trailing ``.0``, trim white space, then pad
``strict``      trim, pad, and require six ASCII digits (else NULL)
``extract``     the first run of six consecutive digits anywhere (else NULL)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_LENGTH = 6
# Any Unicode white space at either end, including tabs and the ideographic space.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
SIX_DIGITS = r"^[0-9]{6}$"


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trim_ws(value: Column | str) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(value), EDGE_WHITESPACE, "")


def pad_code(value: Column | str) -> Column:
    """Left-pad with zeros to six characters; longer values are kept whole."""
    column = _col(value)
    return F.when(F.length(column) < CODE_LENGTH, F.lpad(column, CODE_LENGTH, "0")).otherwise(column)


def drop_float_suffix(value: Column | str) -> Column:
    return F.regexp_replace(_col(value), r"\.0$", "")


def normalize_code(value: Column | str, mode: str = "float_trim") -> Column:
    """Clean a code column according to ``mode`` (see the module docstring)."""
    column = _col(value)
    if mode == "pad":
        return pad_code(column)
    if mode == "float":
        return pad_code(drop_float_suffix(column))
    if mode == "float_trim":
        return pad_code(trim_ws(drop_float_suffix(column)))
    if mode == "strict":
        padded = pad_code(trim_ws(column))
        return F.when(padded.rlike(SIX_DIGITS), padded)
    if mode == "extract":
        return F.regexp_substr(column, F.lit(r"[0-9]{6}"))
    raise ValueError(f"unknown code mode: {mode}")
