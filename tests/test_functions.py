"""Tests for column expressions on literal values. Phones, URLs and malformed JSON are synthetic."""

from __future__ import annotations

import json
import re
import string
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, struct

from placematch.functions import categories, contacts, geo, json_text, names, text
from placematch.session import create_literal_df
from placematch.sources.fsq_export import flatten_labels


def evaluate(spark, expression, values) -> list:
    df = create_literal_df(spark, enumerate(values), "position int, value string")
    return [
        row[1]
        for row in sorted(df.select("position", expression(col("value"))).collect())
    ]


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_haversine_distance_is_callable_from_sql(spark):
    geo.register_sql_functions(spark)
    same_point_km, nyc_to_la_km, antipodal_km, null_input_km = spark.sql(
        """SELECT haversine_distance(40.7128, -74.006, 40.7128, -74.006),
                  haversine_distance(40.7128, -74.006, 34.0522, -118.2437),
                  haversine_distance(8.0, 0, -8.0, 180), haversine_distance(NULL, 0, 0, 0)"""
    ).first()
    assert (same_point_km, null_input_km) == (0, None)
    assert (nyc_to_la_km, antipodal_km) == pytest.approx(
        (3935.746, 20015.087), abs=0.001
    )


def test_trigrams(spark):
    park_trigrams = "alp ark cen ent lpa ntr par ral tra".split()
    cases = {
        "Central Park": park_trigrams,
        "  Central   Park ": park_trigrams,
        "Ab-c D": ["abc", "bcd"],
    }
    cases |= {"aaaaa": ["aaa"], "Café": ["caf"], "OK": [], "": [], None: []}
    assert_expression_results(spark, names.trigrams, cases)


def test_trigram_codes_are_unique(spark):
    all_trigrams = "".join(
        map("".join, product(string.ascii_lowercase + string.digits, repeat=3))
    )
    assert evaluate(
        spark, lambda name: size(names.trigram_codes(name)), [all_trigrams]
    ) == [36**3]


def test_name_heuristics(spark):
    cases = {
        "Al's Pizza LLC": (
            "al's pizza llc",
            "als pizza llc",
            "alspizzallc",
            "als pizza",
            3,
            14,
        ),
        " Elm  Co, Inc. ": (
            " elm  co, inc. ",
            " elm  co inc ",
            "elmcoinc",
            "elm co",
            3,
            15,
        ),
        "A\tZ\xa0🌟": ("a\tz\xa0🌟", "az", "az", "az", 3, 5),
        "Zinc": ("zinc", "zinc", "zinc", "zinc", 1, 4),
        "LLC": ("llc", "llc", "llc", "", 1, 3),
        "": (None, None, None, None, 0, 0),
        None: (None, None, None, None, 0, 0),
    }
    assert_expression_results(
        spark, lambda name: struct(*names.heuristic_name_features(name)), cases
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("abZ9 -\t\xa0éİЖ", max_size=12), min_size=30, max_size=30))
def test_text_functions_match_python_reference(spark, values):
    def compute_expected(value: str) -> tuple:
        normalized = re.sub("[^a-z0-9]", "", value.lower())
        trigrams = set(map("".join, zip(normalized, normalized[1:], normalized[2:])))
        return sorted(trigrams), value.lower().strip(), len(value.split())

    def apply_text_functions(column):
        return struct(
            names.trigrams(column), text.clean(column), text.word_count(column)
        )

    assert evaluate(spark, apply_text_functions, values) == list(
        map(compute_expected, values)
    )


def test_canonical_category_uses_first_substring_match(spark):
    cases = {
        "restaurant": "restaurant",
        "coffee shop": "cafe",
        "atm": "bank",
        "garage": "parking",
    }
    cases |= {
        "parking": "park",
        "drugstore": "store",
        "barbershop": "bar",
        "café": "café",
    }
    cases |= {"fire_station": "transport", "transport": "transport", "": "", None: None}
    assert_expression_results(
        spark, lambda _: categories.canonical_category("value"), cases
    )


def test_category_label_normalization_per_source(spark):
    assert_expression_results(
        spark, categories.fsq_label, {"\xa0Gym\t, Bar": "gym", ", x": "", "": None}
    )
    assert_expression_results(spark, categories.osm_label, {"A, b": "a, b", None: ""})


def test_phone_keys(spark):
    cases = {
        "+1 (212) 555-0134": "12125550134",
        "٥٥ ５ x2": "٥٥５2",
        "n/a ²": None,
        "": None,
    }
    assert_expression_results(spark, contacts.phone_key, cases | {None: None})


def test_website_keys(spark):
    equivalent_urls = [
        "https://www.example.com/",
        "http://example.com",
        "\xa0WWW.Example.com//\n",
    ]
    cases = dict.fromkeys(equivalent_urls, "example.com") | dict.fromkeys(
        ["", "https://", "//", None]
    )
    cases |= {
        "www.www.a.test/b/?c": "www.a.test/b/?c",
        "www.http://a.test": "http://a.test",
    }
    assert_expression_results(spark, contacts.website_key, cases)


def test_numeric_string_parsing(spark):
    invalid_cases = dict.fromkeys(["1,5", "NaN", "inf", "1d", "0x1", "1\n", "", None])
    assert_expression_results(
        spark,
        text.decimal_number,
        invalid_cases | {" -1.5e1 ": -15.0, "+.5": 0.5, "2.": 2.0},
    )
    invalid_cases |= dict.fromkeys(["12.0", "9" * 19, "١٢", "1 2"])
    assert_expression_results(
        spark,
        text.whole_number,
        invalid_cases | {" +012 ": 12, str(-(2**63)): -(2**63)},
    )


def test_label_lists_are_flattened(spark):
    unchanged = [
        "Cafe",
        "[Cafe > Bar]",
        "[['Cut', 'off",
        "['a', ['b']]",
        "[1]",
        "['a'] x",
    ]
    cases = {
        "[['A', 'B'], [], [\"Kid's\"]]": "A, B, Kid's",
        "['', 'a, b']": ", a, b",
        "[]": "",
    }
    cases |= {r"['a\'b', 'c\\']": "a'b, c\\", "['two\nlines\n']": "two\nlines\n"}
    cases[str([["x"] * 3000] * 3)] = ", ".join(["x"] * 9000)
    assert_expression_results(
        spark, flatten_labels, cases | {value: value for value in unchanged}
    )


def test_json_parsing_requires_a_single_complete_object(spark):
    valid_json = r'{"a": [1, {"b": "}"}], "phone": "old", "n": null, "phone": "é\""}'
    corrupted = [valid_json[:end] for end in range(len(valid_json))]
    corrupted += [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    corrupted += [
        valid_json + " x",
        valid_json + "," + valid_json,
        valid_json + "]",
        f"[{valid_json}]",
        "{'phone': 'x'}",
    ]
    values = [
        valid_json,
        f" {valid_json}\n",
        '{"phone": 1}',
        "null",
        '"{}"',
        *corrupted,
    ]

    def compute_expected(value: str) -> tuple:
        try:
            phone = json.loads(value).get("phone")
        except (ValueError, AttributeError):
            return False, None, None
        return True, *[phone if isinstance(phone, str) else None] * 2

    def parse_phone(column):
        fields = json_text.parse_json_object(column, "phone variant")
        phones = fields["phone"], json_text.get_last_value(
            json_text.parse_json_map(column), "phone"
        )
        return struct(fields.isNotNull(), *map(json_text.string_value, phones))

    assert_expression_results(
        spark, parse_phone, {value: compute_expected(value) for value in values}
    )


@pytest.mark.parametrize(
    "box",
    [
        "1,2,3",
        "1,2,3,4,",
        "1,2,east,4",
        "nan,2,3,4",
        "3,2,1,4",
        [1, 2, 3],
        [1, 2, 3, "4"],
        5,
    ],
)
def test_malformed_bounding_boxes_are_rejected(box):
    with pytest.raises(ValueError):
        geo.Box.of(box)


def test_bounding_box_is_parsed_from_string():
    assert geo.Box.of(" -1e1, 2 ,3,4.5") == geo.Box(-10, 2, 3, 4.5)


@pytest.mark.parametrize("metres", [0, -1, float("nan"), float("inf")])
def test_invalid_thresholds_are_rejected(metres):
    with pytest.raises(ValueError):
        geo.threshold_to_km(metres)
