"""Rounding, exact integer division and strict numeric parsing.

Operands are SQL expression strings, such as column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# An ASCII decimal with optional sign and exponent. Groups: integer digits, fractional digits, exponent.
DECIMAL = r"\A[+-]?(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))?\z"
_PLAIN_INTEGER = r"\A[+-]?[0-9]++(?:\.0*+)?\z"


def finite_or_null(value: str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return expr(f"if(abs({value}) < double('inf'), {value}, null)")


def round_half_even(value: str, decimals: int) -> Column:
    """Round a double to ``decimals`` places by scaling it, rounding half to even and scaling back.

    Spark's ``round`` and ``bround`` use the decimal string representation, so their results can differ near ties.
    """
    return expr(f"rint(({value}) * {10**decimals}) / {10**decimals}")


def divide_half_even(dividend: str, divisor: str) -> Column:
    """Divide two non-negative integers using exact arithmetic, rounding half to even."""
    quotient = f"(({dividend}) div ({divisor}))"
    remainder = f"(({dividend}) % ({divisor}))"
    return expr(
        f"{quotient} + if(2 * {remainder} + {quotient} % 2 > ({divisor}), 1, 0)"
    )


def divide_half_away(dividend: str, divisor: str) -> Column:
    """Divide an integer by a positive integer using exact arithmetic, rounding half away from zero."""
    return expr(
        f"(2 * ({dividend}) + if(({dividend}) < 0, -1, 1) * ({divisor})) div (2 * ({divisor}))"
    )


def floor_divide(dividend: str, divisor: str) -> Column:
    """Floor-divide two integers using exact arithmetic. Return null unless the divisor is positive."""
    return expr(
        f"if(({divisor}) > 0, (({dividend}) - pmod({dividend}, {divisor})) div ({divisor}), null)"
    )


def parse_double(text: str) -> Column:
    """Parse a finite double, or return null. Unlike a cast, this rejects padding, "NaN", "1d" and hexadecimal."""
    value = f"try_cast({text} as double)"
    return expr(
        f"if({text} rlike r'{DECIMAL}' and abs({value}) < double('inf'), {value}, null)"
    )


def parse_bigint(text: str) -> Column:
    """Parse an integer-valued decimal string, such as "75000.0" or "7.5e4", as a bigint; otherwise return null.

    The integer check inspects the digits, because a double cannot distinguish 2**53 + 0.5 from 2**53.
    """
    integer_part, fraction, exponent = (
        f"regexp_extract(written, r'{DECIMAL}', {group})" for group in (1, 2, 3)
    )
    n_significant_digits = (
        f"length(trim(trailing '0' from concat({integer_part}, {fraction})))"
    )
    n_integer_digits = (
        f"length({integer_part}) + coalesce(try_cast({exponent} as double), 0)"
    )
    fallback_sql = f"""case
        when written not rlike r'{DECIMAL}' then null
        when {n_significant_digits} = 0 then 0
        when {n_integer_digits} < {n_significant_digits} or {n_integer_digits} > length(written) + 19 then null
        else try_cast(try_cast(written as decimal(38)) as bigint)
    end"""
    # The lambda excludes the rare fallback from codegen; the generated code would otherwise be too large for the JVM to compile.
    return expr(f"""case
            when {text} rlike r'{_PLAIN_INTEGER}' then try_cast(substring_index({text}, '.', 1) as bigint)
            when {text} != '' then transform(array({text}), written -> {fallback_sql})[0]
        end""")
