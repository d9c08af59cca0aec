"""Column expressions that format numeric and binary values as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base64_unchunked(data: Column | str) -> Column:
    """Encode as padded base64, without the line breaks that Spark inserts."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def format_plain_decimal(col_name: str) -> Column:
    """Format a double as its shortest round-trip decimal, with a decimal point and no exponent."""
    # JVMs before 19 print some very large or very small doubles with redundant digits.
    candidates = (f"printf('%.{precision}E', {col_name})" for precision in (14, 15, 16))
    shortest = f"""
        CASE WHEN abs({col_name}) BETWEEN 1e-3 AND 1e15 THEN string({col_name})
             {" ".join(f"WHEN double({text}) = {col_name} THEN {text}" for text in candidates)}
             ELSE string({col_name}) END"""
    exponent = "int(substring_index(text, 'E', -1))"
    digits = "translate(substring_index(text, 'E', 1), '-.', '')"
    padded = f"concat(repeat('0', -{exponent}), {digits}, repeat('0', {exponent}))"
    num_int_digits = f"greatest({exponent}, 0) + 1"
    fraction = f"trim(TRAILING '0' FROM substr({padded}, {num_int_digits} + 1))"
    without_exponent = f"""
        concat(if(startswith(text, '-'), '-', ''), left({padded}, {num_int_digits}),
               '.', if({fraction} = '', '0', {fraction}))"""
    # Bind the string to a lambda variable so it is evaluated once despite repeated references.
    return F.expr(
        f"transform(array({shortest}), text -> if(text LIKE '%E%', {without_exponent}, text))[0]"
    )
