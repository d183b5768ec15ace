"""Test time, text and JSON column expressions. Names and email addresses are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import parse_json
from pyspark.sql.types import ArrayType

from repotide.functions import json, text, time
from repotide.sources.schemas import BOOLEAN, LONG, STRING, build_struct
from tests.helpers import at, rows_of


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, cases: dict, data_type: str = "string"):
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"n int, value {data_type}"
        )
        actual = rows_of(input_df.select("n", expression.alias("result")))
        assert dict(zip(cases, (result for _, result in actual))) == cases

    return assert_expression_results


def test_week_label_and_start_match_strftime_over_fifty_years(spark):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '1990-01-01', DATE '2040-12-31')) AS day"
    )
    actual = rows_of(
        days_df.withColumns(
            {"label": time.week_label("day"), "first": time.week_start("day")}
        )
    )
    start_by_label = {}
    for day, label, week_start in actual:
        assert label == day.strftime("%Y-W%W")
        assert week_start == start_by_label.setdefault(label, day)


def test_week_label_is_null_for_null_date(check):
    check(time.week_label("value"), {None: None, date(2025, 1, 1): "2025-W00"}, "date")


def test_format_period_label_only_changes_month_labels(check):
    unchanged = [
        "2023-W41",
        "2023-01-01",
        "2023-Q1",
        "2023-13",
        "2023-8",
        "2023-08\n",
        None,
    ]
    check(
        time.format_period_label("value"),
        {"2023-08": "2023-Aug", **dict(zip(unchanged, unchanged))},
    )


def test_dates_and_formatted_timestamps_use_utc(check):
    timestamps = [at("1969-12-31T23:59:59.5"), at("2024-09-28T14:30:00"), None]
    expected_dates = [date(1969, 12, 31), date(2024, 9, 28), None]
    expected_strings = ["1969-12-31T23:59:59Z", "2024-09-28T14:30:00Z", None]
    check(time.utc_day("value"), dict(zip(timestamps, expected_dates)), "timestamp")
    check(
        time.format_rfc3339("value"),
        dict(zip(timestamps, expected_strings)),
        "timestamp",
    )


def test_elapsed_time_truncates_seconds_before_subtraction_and_days_after(check):
    start = time.timestamp_literal(at("2024-01-01T00:00:00.9"))
    ends = [
        at("2024-01-02T00:00:00.1"),
        at("2024-01-02T00:00:00.9"),
        at("2023-12-31T23:59:59"),
    ]
    check(
        time.elapsed_seconds(start, "value"),
        dict(zip(ends, [86_400, 86_400, -1])),
        "timestamp",
    )
    check(time.elapsed_days(start, "value"), dict(zip(ends, [0, 1, -1])), "timestamp")


def test_parse_rfc3339_accepts_only_valid_timestamps(check):
    invalid = [
        "",
        "unknown",
        "2025-04-01",
        "2025-04-01T10:00:00",
        "2025-02-30T10:00:00Z",
    ]
    cases = {
        "2025-04-01T10:00:00Z": at("2025-04-01T10:00:00"),
        "2025-04-01t10:00:00.25z": at("2025-04-01T10:00:00.25"),
        "2025-04-01T01:00:00+05:30": at("2025-03-31T19:30:00"),
        "2016-12-31T23:59:60Z": at("2016-12-31T23:59:59"),
        "2017-01-01T05:29:60.5+05:30": at("2016-12-31T23:59:59.5"),
        "2016-12-31T23:60:00Z": None,
        "0000-00-00T00:00:00Z": None,
        **dict.fromkeys(invalid),
    }
    check(time.parse_rfc3339("value"), cases)


def test_like_any_ignores_ascii_case_only(check):
    kelvin_sign = "K"
    cases = {"a@WORK.example": True, f"a@wor{kelvin_sign}.example": False, None: False}
    check(text.like_any("value", ["%Work.example", "b@%"]), cases)
    check(text.like_any("value", []), {"a": False})


def test_email_domain_follows_the_last_at_sign(check):
    cases = {"a@b@É.Example ": "É.example ", "a@": None, "plain": None, None: None}
    check(text.email_domain("value"), cases)


def test_normalize_letters_lowercases_and_strips_accents_and_non_letters(check):
    cases = {
        "Aná  Bell-2": "anabell",
        "Aná Bell": "anabell",
        "Ана": "ана",
        " 1 ": None,
    }
    check(text.normalize_letters("value"), cases)


def test_first_matching_token_returns_leftmost_whole_token(check):
    cases = {"x_ARM64_arm": "arm64", "armv7-arm": "arm", "charm": None}
    check(text.first_matching_token("value", ["arm", "arm64"]), cases)


def test_parse_object_requires_single_complete_object(spark):
    # These inputs are intentionally malformed.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += [
        '{"a":3},{"_end_of_document":0}] junk',
        '{"x":1,"x":2} x',
        '{"x":1,"x":2},{}',
    ]
    invalid += [
        '{"x":1,"x":2}],"items":[{}',
        '{"x":1,"x":"\\q"}',
        '{"x":1,"x":[1 2],"a":1}',
    ]
    input_df = spark.createDataFrame(
        [(t,) for t in [*invalid, " {\n} "]], "text string"
    )
    parsed_df = input_df.select(
        "text", json.parse_object("text", build_struct(a=LONG)).alias("parsed")
    )
    assert parsed_df.count() == len(invalid) + 1
    assert rows_of(parsed_df.filter("parsed IS NOT NULL").select("text")) == [
        (" {\n} ",)
    ]


@pytest.mark.parametrize(
    ("data_type", "readable"),
    [(LONG, {"5": 5}), (STRING, {'"5"': "5"}), (BOOLEAN, {"true": True})],
)
def test_get_typed_value_does_not_coerce_types(check, data_type, readable):
    values = ["5", '"5"', "5.0", "true", "null", "[5]", "9" * 20]
    check(
        json.get_typed_value(parse_json("value"), data_type),
        {**dict.fromkeys(values), **readable},
    )


def test_conforms_to_schema_rejects_only_type_mismatches_in_nested_values(check):
    schema = build_struct(items=ArrayType(build_struct(n=LONG)))
    valid = ["{}", '{"items": null}', '{"items": [null, {"n": 1, "extra": "x"}]}']
    invalid = ["[]", '{"items": {}}', '{"items": [1]}', '{"items": [{"n": "1"}]}']
    valid += ['{"items": [], "unknown": {"n": "not the declared one"}}']
    invalid += [
        f'{{"items": [{{"n": 1}}, {{"n": {n}}}]}}' for n in ("1.0", "1e2", "true", "{}")
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    check(json.conforms_to_schema(parse_json("value"), schema), cases)
