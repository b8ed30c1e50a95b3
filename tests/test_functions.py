"""Tests for column expressions and tail probabilities."""

import math
import random
import sys
from datetime import date
from statistics import NormalDist

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablemill.functions import dates, numbers, text
from tablemill.functions.distributions import (
    f_survival,
    t_critical,
    t_two_sided_p_value,
)
from tablemill.sources.tables import from_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``v`` for each input value."""

    def evaluate_expression(expression, values, data_type="string") -> list:
        return [
            row[0]
            for row in from_rows(spark, zip(values), f"v {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    spaces = "".join(
        char
        for char in map(chr, range(0x3001))
        if char.isspace() and not "\x1c" <= char <= "\x1f"
    )
    assert evaluate(text.strip("v"), [f"{spaces}å \tb{spaces}", spaces, None]) == [
        "å \tb",
        "",
        None,
    ]


def test_before_delimiter_preserves_trailing_space(evaluate):
    assert evaluate(text.before_delimiter("v"), ["Probe 2 (B)", "Probe 3", "(x)"]) == [
        "Probe 2 ",
        "Probe 3",
        "",
    ]


def test_full_name_propagates_nulls(evaluate):
    assert evaluate(text.full_name("v", "v"), ["Bo", "", None]) == ["Bo Bo", " ", None]


def test_split_literal_does_not_treat_separator_as_regex(evaluate):
    assert evaluate(text.split_literal("v", "|"), ["a||b|", ""]) == [
        ["a", "", "b", ""],
        [""],
    ]


def test_parse_number_accepts_only_well_formed_finite_values(evaluate):
    doubles = {
        "1.": 1.0,
        "-.5": -0.5,
        "+1E2": 100.0,
        "1e999": None,
        "NaN": None,
        "1d": None,
        "1\n": None,
        "": None,
    }
    assert evaluate(numbers.parse_number("v", "double"), doubles) == list(
        doubles.values()
    )
    integers = {"+7": 7, "-2147483648": -(2**31), "2147483648": None, "1.0": None}
    assert evaluate(numbers.parse_number("v", "int"), integers) == list(
        integers.values()
    )


def test_cut_uses_right_closed_bins(evaluate):
    bin_label = numbers.cut("v", [0, 50, 100], ["No", "Yes"])
    assert evaluate(bin_label, [0, 1, 50, 51, 100, 101, None], "int") == [
        None,
        "No",
        "No",
        "Yes",
        "Yes",
        None,
        None,
    ]


def test_percent_of_rounds_and_returns_null_for_zero_total(evaluate):
    assert evaluate(
        numbers.percent_of("v", 10_379_295, digits=2), [975_551, 233_839], "int"
    ) == [9.4, 2.25]
    assert evaluate(numbers.percent_of("v", 0), [1], "int") == [None]


def test_euclidean_distance(spark):
    pairs_df = from_rows(
        spark, [([1, 2, 3], [3, 5, 9])], "a array<int>, b array<float>"
    )
    assert pairs_df.select(numbers.euclidean_distance("a", "b")).first()[0] == 7


def test_above_line_indicator_is_zero_for_point_on_line(spark):
    points_df = from_rows(spark, [(1, 5.5), (1, 5), (1, 4.5)], "x double, y double")
    assert [
        row[0]
        for row in points_df.select(
            numbers.above_line_indicator("x", "y", 2, 3)
        ).collect()
    ] == [1, 0, 0]


@pytest.mark.parametrize("digits", [1, 2])
def test_format_fixed_point_matches_printf(evaluate, digits):
    rng = random.Random(0)
    values = [n / 1000 for n in range(3000)] + [
        n / 8 + 10**power for n in range(8) for power in range(18)
    ]
    values += [rng.random() * 10**power for power in range(-8, 30) for _ in range(30)]
    values += [5e-324, 5e-4, 1e23, 2.0**53, sys.float_info.max]
    values += [math.nextafter(value, 0) for value in values]
    values += [-value for value in values]
    assert evaluate(numbers.format_fixed_point("v", digits), values, "double") == [
        f"{v:.{digits}f}" for v in values
    ]


def test_extracts_gender_and_birth_year_from_national_id(evaluate):
    # These IDs are synthetic; none has a valid check digit.
    ids = ["690101-0020", "260101-0010 ", "270101-0000", "197001010030", "x", None]
    assert evaluate(dates.gender_from_national_id("v"), ids) == [
        "Female",
        "Male",
        "Female",
        "Male",
        "Male",
        "Male",
    ]
    assert evaluate(dates.birth_year_from_national_id("v", date(2026, 6, 1)), ids) == [
        1969,
        2026,
        1927,
        1970,
        None,
        None,
    ]
    assert evaluate(
        dates.birth_year_from_national_id("v", date(2027, 1, 1)), ids[2:3]
    ) == [2027]


def test_year_diff_counts_calendar_year_boundaries(evaluate):
    assert evaluate(
        dates.year_diff("v", date(2026, 1, 1)), [date(2025, 12, 31), None], "date"
    ) == [1, None]


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    date_strings = ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29 ", "0000-01-01"]
    assert evaluate(dates.parse_date("v"), date_strings) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


@given(st.floats(1e-6, 1e6))
def test_t_p_values_match_closed_forms(t):
    root = math.sqrt(2 + t * t)
    assert t_two_sided_p_value(t, 1) == pytest.approx(
        2 * math.atan(1 / t) / math.pi, rel=1e-11
    )
    assert t_two_sided_p_value(-t, 2) == pytest.approx(
        2 / (root * (root + t)), rel=1e-11
    )


@given(st.floats(1e-6, 500), st.integers(1, 10**13))
def test_f_survival_matches_closed_form_for_any_degrees_of_freedom(f, dof):
    assert f_survival(f, 2, dof) == pytest.approx(
        math.exp(-dof / 2 * math.log1p(2 * f / dof)), rel=1e-9, abs=0
    )


@pytest.mark.parametrize("t", [0.01, 0.9, 1.0, 1.1, 2, 8, 30])
def test_t_distribution_converges_to_normal(t):
    assert t_two_sided_p_value(t, 10**12) == pytest.approx(
        math.erfc(t / math.sqrt(2)), rel=1e-6, abs=0
    )


def test_tail_probability_edge_cases():
    assert [t_two_sided_p_value(t, 10**6) for t in (0, 40, math.inf)] == [1, 0, 0]
    assert f_survival(1, 7, 7) == pytest.approx(0.5)


def test_critical_values():
    assert t_critical(0.05, 3) == pytest.approx(3.182446305)
    assert t_critical(0.01, 10**12) == pytest.approx(NormalDist().inv_cdf(0.995))
    with pytest.raises(ValueError, match="alpha"):
        t_critical(1, 3)
