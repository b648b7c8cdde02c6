"""Compare column expressions with Python's arithmetic, CSV handling and formatting. Malformed inputs are synthetic."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal, localcontext

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from pegflow.functions import amounts, dates, text
from pegflow.sources.schemas import LONG
from tests.settings import session_settings

batch_test_settings = settings(
    max_examples=3, deadline=None, database=None, derandomize=True
)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=60)


def evaluate(spark, values, schema, *expressions):
    input_rows = [value if isinstance(value, tuple) else (value,) for value in values]
    result = spark.createDataFrame(input_rows, schema).select(*expressions).collect()
    return [tuple(row) if len(expressions) > 1 else row[0] for row in result]


@batch_test_settings
@given(batch_strategy(st.tuples(st.integers(0, 10**38 - 1), st.integers(0, 18))))
@example(
    [
        (10**38 - 1, 18),
        (10**20, 0),
        (10**20 - 1, 0),
        (1, 18),
        (1234567890123456789, 18),
        (0, 6),
    ]
)
def test_scale_units_preserves_precision(spark, cases):
    expected = [
        Decimal(f"{units}E-{decimals}") if units < 10 ** (20 + decimals) else None
        for units, decimals in cases
    ]
    input_rows = [(str(units), decimals) for units, decimals in cases]
    scaled = amounts.scale_units("units", col("places"))
    assert evaluate(spark, input_rows, "units string, places int", scaled) == expected


@batch_test_settings
@given(batch_strategy(st.tuples(*[st.integers(-(10**37) + 1, 10**37 - 1)] * 2)))
@example([(10**37 - 1, -(10**37) + 1), (-(10**37) + 1, 1), (1, 0)])
def test_decimal_arithmetic_preserves_precision(spark, units):
    with localcontext(prec=60):
        pairs = [(Decimal(a).scaleb(-18), Decimal(b).scaleb(-18)) for a, b in units]
        expected = [(a + b, a - b, abs(a), a.scaleb(18)) for a, b in pairs]
    expressions = (
        amounts.exact_sum("a", "b"),
        amounts.exact_difference("a", "b"),
        amounts.exact_abs("a"),
    )
    assert (
        evaluate(
            spark,
            pairs,
            "a decimal(38,18), b decimal(38,18)",
            *expressions,
            amounts.to_base_units("a"),
        )
        == expected
    )


def test_safe_decimal_accepts_only_ascii_digits(spark):
    invalid_values = [
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "-1",
        "1.0",
        "1e3",
        "0x10",
        "١٢",
        "1" * 39,
    ]
    parsed = evaluate(
        spark,
        ["007", "9" * 38, *invalid_values],
        "cell string",
        amounts.safe_decimal("cell"),
    )
    assert parsed == [7, 10**38 - 1] + [None] * len(invalid_values)


def test_fee_exceeding_64_bits_does_not_overflow(spark):
    max_long = 2**63 - 1
    fee = amounts.wei_to_eth(amounts.fee_wei("gas", "price"))
    fees = evaluate(
        spark, [(max_long, max_long), (21_000, None)], "gas long, price long", fee
    )
    assert fees == [Decimal(f"{max_long * max_long}E-18"), None]


def test_amounts_format_without_scientific_notation_when_ansi_is_disabled(spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        formatted = evaluate(
            spark,
            [Decimal(0), Decimal("1E-18")],
            "a decimal(38,18)",
            amounts.to_plain_string("a"),
        )
    assert formatted == ["0.000000000000000000", "0.000000000000000001"]


def test_dates_are_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 2, 23, 59, 59, 999_999, UTC),
        datetime(2025, 3, 3, tzinfo=UTC),
    ]
    date_col = dates.utc_date("at")
    assert evaluate(
        spark, timestamps, "at timestamp", date_col, dates.week_start(date_col)
    ) == [
        (date(2025, 3, 2), date(2025, 2, 24)),
        (date(2025, 3, 3), date(2025, 3, 3)),
    ]


@batch_test_settings
@given(batch_strategy(st.lists(st.text('a ,"é\\', max_size=5), min_size=2, max_size=5)))
@example(
    [
        ["", "", ""],
        ['"' * 30_000, "x," * 30_000],
        [str(number) for number in range(2_000)],
    ]
)
def test_csv_fields_round_trip(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    cells = transform(text.split_csv_cells("line"), text.unquote)
    assert evaluate(spark, buffer.getvalue().splitlines(), "line string", cells) == rows


def test_invalid_numbers_default_to_zero_and_counts_are_truncated(spark):
    cells = [
        " 12 ",
        "-1.59E1",
        "+.5",
        "0E-18",
        "1,204.5",
        "NaN",
        "Infinity",
        "1d",
        "\t1",
        "",
        None,
    ]
    numbers = evaluate(
        spark,
        cells,
        "cell string",
        text.number_or_zero("cell"),
        text.number_or_zero("cell", LONG),
    )
    assert numbers == [(12.0, 12), (-15.9, -15), (0.5, 0)] + [(0.0, 0)] * 8


def test_date_and_boolean_parsing_is_stricter_than_casting(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29 10:00",
        "0000-01-01",
    ]
    assert (
        evaluate(spark, date_strings, "cell string", text.date_or_null("cell"))
        == [date(2024, 2, 29)] + [None] * 5
    )
    flags = ["TRUE", "1", "yes", " true", "t", None]
    assert (
        evaluate(spark, flags, "cell string", text.flag_or_false("cell"))
        == [True, True] + [False] * 4
    )


@batch_test_settings
@given(batch_strategy(st.floats(-1e20, 1e20).map(lambda value: value + 0.0)))
@example(
    [
        0.5,
        1.5,
        2.5,
        -0.3,
        0.125,
        2.675,
        0.00005,
        -0.00001,
        999.995,
        1234567.891,
        0.0,
        1e15 + 0.125,
        2.0**63,
    ]
)
def test_format_metric_matches_python_format(spark, values):
    formats = {
        ".2f": text.format_metric("value", 2),
        ",.4f": text.format_metric("value", 4, grouped=True),
        "+,.0f": text.format_metric("value", 0, grouped=True, signed=True),
    }
    formatted = evaluate(spark, values, "value double", *formats.values())
    assert formatted == [
        tuple(format(value, spec) for spec in formats) for value in values
    ]
