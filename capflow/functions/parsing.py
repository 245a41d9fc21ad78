"""Parsing expressions for vendor text: split ratios, symbols, type codes, days, numbers."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor type codes of the security list.
SECURITY_TYPE_CODES = {"1": "stock", "2": "index", "3": "other", "4": "convertible_bond", "5": "etf"}

# Display label and order of each security type in sample reports; any other type gets
# its own name as label and order 5.
SECURITY_TYPE_LABELS = {"stock": "股票", "etf": "ETF", "convertible_bond": "可转债", "index": "指数", "unknown": "未匹配"}
SECURITY_TYPE_ORDER = {"stock": 0, "etf": 1, "convertible_bond": 2, "index": 3, "unknown": 4}
OTHER_TYPE_ORDER = 5

# Vendor symbol prefixes of the two exchanges.
EXCHANGE_PREFIXES = {"sh": "SSE", "sz": "SZSE"}


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(item) for item in chain.from_iterable(mapping.items())])


def nan_to_null(value: Column | str) -> Column:
    """NaN becomes NULL, so it can neither pass a positivity rule nor count as profit."""
    column = _col(value)
    return F.nanvl(column, F.lit(None).cast("double"))


def split_ratio(text: Column | str) -> Column:
    """Parse ``1:x`` into x as a double; anything else, or x not above 0, gives NULL."""
    column = _col(text)
    sides = F.transform(F.split(column, ":"), lambda side: F.trim(side))
    old, new = F.get(sides, 0), F.get(sides, 1)
    plain = F.translate(new, "0123456789", "").isin("", ".") & ~new.startswith(".") & ~new.endswith(".")
    value = F.when(plain, new.try_cast("double"))
    return F.when((F.size(sides) == 2) & (old == "1") & (value > 0), value)


def symbol_exchange(symbol: Column | str) -> Column:
    """Exchange of a vendor symbol such as ``sh.600000``; an unknown prefix gives NULL."""
    prefix = F.substring_index(_col(symbol), ".", 1)
    return F.try_element_at(_literal_map(EXCHANGE_PREFIXES), prefix)


def symbol_code(symbol: Column | str) -> Column:
    """The code part of a vendor symbol, left-padded to six."""
    from capflow.functions.codes import pad_code

    column = _col(symbol)
    return pad_code(F.when(F.instr(column, ".") > 0, F.substring_index(column, ".", -1)).otherwise(column))


def vendor_symbol(exchange: Column | str, code: Column | str) -> Column:
    """Vendor symbol of an (exchange, code) key: ``sh.`` for SSE, ``sz.`` otherwise."""
    prefix = F.when(_col(exchange) == "SSE", F.lit("sh")).otherwise(F.lit("sz"))
    return F.concat_ws(".", prefix, _col(code))


def decode_security_type(type_code: Column | str) -> Column:
    """Vendor type code to type name; unknown codes give ``unknown``."""
    return F.coalesce(F.try_element_at(_literal_map(SECURITY_TYPE_CODES), _col(type_code)), F.lit("unknown"))


def security_type_label(security_type: Column | str) -> Column:
    column = _col(security_type)
    return F.coalesce(F.try_element_at(_literal_map(SECURITY_TYPE_LABELS), column), column)


def security_type_order(security_type: Column | str) -> Column:
    column = _col(security_type)
    return F.coalesce(F.try_element_at(_literal_map(SECURITY_TYPE_ORDER), column), F.lit(OTHER_TYPE_ORDER)).cast("int")


def lenient_date(value: Column | str) -> Column:
    """A day from ISO text, ``yyyyMMdd`` text, a timestamp or a date; unparseable gives NULL."""
    column = _col(value).cast("string")
    return F.coalesce(
        F.try_to_date(column, "yyyy-MM-dd"),
        F.try_to_date(column, "yyyyMMdd"),
        F.try_to_date(column, "yyyy-MM-dd HH:mm:ss"),
        F.try_to_date(F.substring(column, 1, 10), "yyyy-MM-dd"),
    )


def lenient_number(value: Column | str) -> Column:
    """A double from text or a number; blanks and bad text give NULL, NaN gives NULL."""
    return nan_to_null(_col(value).cast("string").try_cast("double"))


def strict_violation(raw: Column | str, parsed: Column) -> Column:
    """True where non-blank input failed to parse: the strict form of a cast."""
    column = _col(raw).cast("string")
    return column.isNotNull() & (F.length(F.trim(column)) > 0) & parsed.isNull()
