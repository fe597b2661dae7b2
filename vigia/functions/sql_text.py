"""DuckDB spellings of the place and date rules, used to state queries as independent SQL checks."""

from __future__ import annotations


def place_key_sql(x: str) -> str:
    """Place key of a text expression: ASCII fold, lower case, then the saint-prefix rule."""
    step = ("CASE WHEN starts_with(replace(acc, t, 's.'), rtrim(t)) "
            "THEN replace(replace(acc, t, 's.'), rtrim(t), 's.') ELSE replace(acc, t, 's.') END")
    return (f"list_reduce(['sao ', 'sto ', 'santa ', 'santo ', 's. '], lambda acc, t: {step}, "
            f"lower(strip_accents({x})))")


def day_first_sql(x: str) -> str:
    """``dd/MM/yyyy`` text to a date, null when invalid."""
    return f"CAST(try_strptime({x}, '%d/%m/%Y') AS DATE)"


def hour_sql(x: str) -> str:
    """Integer text before the first ``:``; null without a colon or digits."""
    head = f"split_part({x}, ':', 1)"
    return f"CASE WHEN strpos({x}, ':') > 0 AND regexp_full_match({head}, '[0-9]+') THEN TRY_CAST({head} AS INTEGER) END"


def minute_sql(x: str) -> str:
    tail = f"substr({x}, strpos({x}, ':') + 1)"
    return f"CASE WHEN strpos({x}, ':') > 0 AND regexp_full_match({tail}, '[0-9]+') THEN TRY_CAST({tail} AS INTEGER) END"


def decimal_comma_sql(x: str) -> str:
    return f"TRY_CAST(replace({x}, ',', '.') AS DOUBLE)"


def dataset_sql(x: str = "SOURCE_FILE") -> str:
    return f"split_part({x}, '/', 1)"
