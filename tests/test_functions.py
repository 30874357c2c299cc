"""Tests for date, number, text and CSV field functions. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import (
    NULL_TOKENS,
    field_value,
    split_fields,
    unquote,
)
from tallyhouse.functions.dates import (
    calendar_parts,
    month_label,
    parse_day_first,
    parse_iso_day,
)
from tallyhouse.functions.numbers import (
    line_total,
    markup_price,
    parse_amount,
    parse_number,
)
from tallyhouse.functions.text import comparable_name, document_name, product_label
from tallyhouse.sources.schemas import INT, REAL
from tests.support import create_df


def assert_function_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    input_df = create_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert dict(input_df.select("x", column_fn(F.col("x"))).collect()) == cases


def fields(line):
    return F.transform(split_fields(line, ","), unquote)


def test_parse_day_first_accepts_four_formats(spark):
    date_strings = ["03/04/2023", "3/4/2023", "3-04-2023", "3/4/23", "2023-04-03"]
    assert_function_results(
        spark, parse_day_first, dict.fromkeys(date_strings, date(2023, 4, 3))
    )


def test_parse_day_first_enforces_year_range(spark):
    cases = {
        f"1/1/{y}": date(y, 1, 1) if 1678 <= y <= 2261 else None
        for y in range(1500, 2400)
    }
    assert_function_results(
        spark, parse_day_first, cases | {"1/1/99": date(2099, 1, 1)}
    )


def test_parse_day_first_returns_null_for_invalid_input(spark):
    invalid = [
        "31/02/2023",
        "3-4-23",
        "3/4-2023",
        "2023-4-3",
        " 3/4/23",
        "3/4/23\n",
        "3/4/23 10:00",
    ]
    assert_function_results(
        spark, parse_day_first, dict.fromkeys([*invalid, "0", "", None])
    )


def test_custom_date_formats_override_defaults(spark):
    cases = {"3.4.2023": date(2023, 4, 3), "3x4x2023": None, "3/4/2023": None}
    assert_function_results(
        spark, lambda text: parse_day_first(text, ["d.M.yyyy"]), cases
    )


def test_iso_date_parsing_is_strict(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29T00",
        "2024",
        "0000-01-01",
    ]
    assert_function_results(
        spark, parse_iso_day, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_month_and_weekday_labels_use_full_names(spark):
    day = date(2023, 10, 4)
    assert_function_results(spark, month_label, {day: "October 2023"}, "date")
    assert_function_results(
        spark, lambda x: calendar_parts(x)["weekday"], {day: "Wednesday"}, "date"
    )


def test_parse_number_returns_null_for_invalid_or_out_of_range_input(spark):
    assert_function_results(
        spark,
        lambda x: parse_number(x, INT),
        {"-007": -7, "2147483648": None, "1.0": None},
    )
    invalid = ["NaN", "Infinity", "1d", "1,5", ".5", " 1", "1e100"]
    assert_function_results(
        spark,
        lambda x: parse_number(x, REAL),
        {"1.5e-2": 0.015} | dict.fromkeys(invalid),
    )


def test_parse_amount_trims_spaces_and_does_not_round(spark):
    invalid = ["1.234", "123456789", "\t1", "+1", "1."]
    assert_function_results(
        spark, parse_amount, {" -1.5 ": Decimal("-1.50")} | dict.fromkeys(invalid)
    )


def test_half_cents_round_away_from_zero(spark):
    half = F.lit(Decimal("0.5"))
    cases = {Decimal("5.35"): Decimal("2.68"), Decimal("-0.05"): Decimal("-0.03")}
    assert_function_results(
        spark, lambda x: line_total(half, x), cases, "decimal(10,2)"
    )
    assert_function_results(
        spark, lambda x: markup_price(x, half), cases, "decimal(10,2)"
    )


def test_name_formatting_and_normalization(spark):
    assert_function_results(
        spark,
        lambda x: document_name("P", x),
        {42: "P00042", 1234567: "P1234567"},
        "bigint",
    )
    assert_function_results(
        spark, lambda x: product_label(x, F.lit("TV")), {"lumo": "Lumo TV"}
    )
    assert_function_results(spark, comparable_name, {"  ÁNGEL   Ruiz ": "ángel ruiz"})


def test_field_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    cases = {}
    for _ in range(300):
        record = [
            "".join(rng.choices('ab,"\\ é🍷', k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        cases[buffer.getvalue()] = record
    assert_function_results(spark, fields, cases)


def test_malformed_quoting_returns_null(spark):
    assert_function_results(
        spark, fields, dict.fromkeys(['a,"cut', 'a"b', '"a"b', '"a" ,b', '"a""'])
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert_function_results(
        spark, fields, {'"' + 'a""' * 100_000 + '",b': ['a"' * 100_000, "b"]}
    )


def test_null_tokens_are_opt_in(spark):
    assert_function_results(
        spark, field_value, {"": None, '""': None, "NA": "NA", '" "': " "}
    )
    assert_function_results(
        spark,
        lambda x: field_value(x, NULL_TOKENS),
        {'"NA"': None, "null": None, "na": "na"},
    )
