"""Exact token arithmetic.

Amounts are ``decimal(38,18)``, which is Spark's maximum precision. Spark silently reduces the scale of
``+``, ``-``, ``*`` and ``/`` results to avoid overflow, and ``abs`` and unary minus silently round to 34
digits. The expressions here preserve full precision.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    btrim,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    lpad,
    replace,
    signum,
    substring,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import DecimalType

from pegflow.functions import as_column

MAX_DECIMALS = 18
AMOUNT_TYPE = DecimalType(38, MAX_DECIMALS)
WHOLE_NUMBER_TYPE = DecimalType(38, 0)
WEI_PER_GWEI = 1e9

# One digit less precision than AMOUNT_TYPE, leaving room for the carry of a sum or difference.
_OPERAND_TYPE = DecimalType(37, MAX_DECIMALS)


def digits_or_null(text: Column | str) -> Column:
    """Return the text if it is 1 to 38 ASCII digits, otherwise null."""
    text = as_column(text).cast("string")
    return when(text.rlike(r"\A[0-9]{1,38}\z"), text)


def safe_decimal(text: Column | str) -> Column:
    """Parse an unsigned integer, returning null for malformed, signed, fractional or oversized values."""
    return digits_or_null(text).cast(WHOLE_NUMBER_TYPE)


def is_valid_decimals(decimals: Column | str) -> Column:
    """Check that a token's decimal places fit the scale of ``AMOUNT_TYPE``. Never returns null."""
    return coalesce(as_column(decimals).between(0, MAX_DECIMALS), lit(False))


def scale_units(units: Column | str, decimals: Column | int) -> Column:
    """Return ``units / 10^decimals`` as an amount, or null on overflow (10^20 and above).

    Division would keep only six decimal places, so the value is scaled by parsing it in scientific notation.
    """
    exponent = lit(decimals).cast("string")
    return concat(as_column(units).cast("string"), lit("E-"), exponent).try_cast(
        AMOUNT_TYPE
    )


def to_plain_string(amount: Column | str) -> Column:
    """Format a decimal in full without scientific notation, which ``cast`` guarantees only in ANSI mode."""
    return as_column(amount).try_cast("string")


def to_base_units(amount: Column | str) -> Column:
    """Convert an amount to integer base units (10^-18 tokens), which can be multiplied without precision loss."""
    return replace(to_plain_string(amount), lit("."), lit("")).cast(WHOLE_NUMBER_TYPE)


def to_approx_tokens(units: Column | str) -> Column:
    """Convert base units to a floating-point number of tokens."""
    return as_column(units).cast("double") / float(10**MAX_DECIMALS)


def exact_sum(left: Column | str, right: Column | str) -> Column:
    """Return ``left + right`` without precision loss, for amounts below 10^19."""
    return as_column(left).cast(_OPERAND_TYPE) + as_column(right).cast(_OPERAND_TYPE)


def exact_difference(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right`` without precision loss, for amounts below 10^19."""
    return as_column(left).cast(_OPERAND_TYPE) - as_column(right).cast(_OPERAND_TYPE)


def exact_abs(amount: Column | str) -> Column:
    """Return the absolute value of an amount without precision loss."""
    amount = as_column(amount)
    return when(amount < 0, exact_difference(lit(0), amount)).otherwise(amount)


def sign_of_weighted_squares(numbers: Column, weights: Column) -> Column:
    """Return the exact sign of sum(weight * number^2) for arrays of integers and small integer weights.

    A square has up to 76 digits, so each number is split into three 13-digit limbs and the products are summed per limb.
    The sums are combined most significant first, and the total is clamped once lower limbs cannot change its sign.
    """

    def weighted_square_limbs(number: Column, weight: Column) -> Column:
        digits = lpad(btrim(to_plain_string(number), lit("-")), 39, "0")
        high, middle, low = (
            substring(digits, start, 13).cast(WHOLE_NUMBER_TYPE)
            for start in (1, 14, 27)
        )
        products = (
            high * high,
            2 * high * middle,
            2 * high * low + middle * middle,
            2 * middle * low,
            low * low,
        )
        return array(*[weight * product for product in products])

    def accumulate_limb(acc: Column, limb: Column) -> Column:
        clamp_limit = lit(Decimal(10**21))
        return greatest(least(acc, clamp_limit), 0 - clamp_limit) * 10**13 + limb

    zero = lit(0).cast(WHOLE_NUMBER_TYPE)
    terms = zip_with(numbers, weights, weighted_square_limbs)
    limb_sums = aggregate(
        terms,
        array_repeat(zero, 5),
        lambda acc, term: zip_with(acc, term, lambda a, b: a + b),
    )
    return signum(aggregate(limb_sums, zero, accumulate_limb))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, treating nulls and an empty sum as 0."""
    value = as_column(value)
    return zero_if_null(F.sum(value if where is None else when(where, value)))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def fee_wei(
    gas: Column | str = "gas_used", price: Column | str = "effective_gas_price_wei"
) -> Column:
    """Multiply gas by price as decimals, since the fee can overflow 64 bits."""
    return as_column(gas).cast(WHOLE_NUMBER_TYPE) * as_column(price).cast(
        WHOLE_NUMBER_TYPE
    )


def wei_to_eth(wei: Column | str) -> Column:
    return scale_units(wei, 18)
