"""Edge-case tests for column functions. The malformed JSON is synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from rosterhouse.functions import json_values as js
from rosterhouse.functions import numbers, paths, text, times
from rosterhouse.model import ITEM_LIST
from tests.builders import ts_at, make_df


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``x`` maps each input to its expected result."""

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        df = make_df(spark, f"x {input_type}", [(value,) for value in cases])
        results = df.select(expression).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_hash_name_returns_sha256(check):
    archer_hash = "71f2149b5982e467908f4dd974d3cf0c1533bb97717bd9e85f845848553de00d"
    check(text.hash_name("x"), {"Archer": archer_hash, None: None})


def test_slug_does_not_collapse_or_trim_separators(check):
    cases = {
        "P.E.K.K.A": "p_e_k_k_a",
        " A  B": "_a__b",
        "ΟΔΟΣ 2": "οδοσ_2",
        "a\U0001f525½": "a_½",
    }
    check(text.slug("x"), cases)


def test_lower_case_handles_unicode(check):
    check(
        text.lower_case("x"),
        {word: word.lower() for word in ["İI", "ЖÑẞ", "\U00010400 ǅ"]},
    )


def test_urls_escape_tags_and_titles(check):
    check(text.build_tag_url(lit("u/"), "x"), {"#A#1": "u/%23A%231"})
    check(text.page_url(lit("u/"), "x"), {"Hog  Rider": "u/Hog__Rider"})


def test_parse_level_range_in_strict_and_lenient_modes(check):
    ranges = {"Level 03": [3, 3], "Level1-3": [1, 3], "Level\xa01 & 3": [1, 3]}
    invalid = [
        "Level 5-3",
        "level 3",
        "Level 3–4",
        "Level ٣",
        "Level 1-3000000000",
        "Level 3\n",
    ]
    check(
        array(*text.parse_level_range("x")),
        ranges | dict.fromkeys([*invalid, None], [None, None]),
    )
    lenient = array(*text.parse_level_range("x", lenient=True))
    check(lenient, {"level 3": [3, 3], "Level 3–4": [3, 4]})


def test_icon_key_preserves_query_string(check):
    cases = {
        "http://x/a/h.png?cb=1": "hog/2/h.png?cb=1.png",
        "h": "hog/2/h.png",
        "": "hog/2/.png",
    }
    check(paths.icon_key(lit("hog"), lit(2), "x"), cases)


def test_path_timestamps_round_trip(check):
    timestamps = ["2025-12-09 02:00:04+00:00", "2025-03-09 02:30:04.000100+00:00"]
    cases = {ts: ts for ts in timestamps} | {"2025-12-09 02:00:04": None}
    check(paths.stamp(paths.parse_path_timestamp("x")), cases)


def test_parse_iso_timestamp_requires_time_zone(check):
    cases = {
        "2025-12-09T01:00:00Z": ts_at(1),
        "2025-12-08T20:30:00.000-05:30": ts_at(2),
        "2025-12-09T06:00+0300": ts_at(3),
        "2025-12-09T01:00:00": None,
        "2025-12-32T01:00:00Z": None,
        "2025": None,
    }
    check(times.parse_iso_timestamp("x"), cases)


def test_utc_functions_ignore_session_time_zone(check):
    cases = {ts_at(-0.001): date(2025, 12, 8), ts_at(0): date(2025, 12, 9)}
    check(times.to_utc_date("x"), cases, "timestamp")
    check(
        times.format_utc_timestamp("x"),
        {times.OPEN_END_DATE: "9999-12-31 00:00:00"},
        "timestamp",
    )


def test_means_round_half_away_from_zero_and_sizes_round_half_to_even(check):
    means = {201: Decimal("1.01"), -201: Decimal("-1.01")}
    check(numbers.exact_mean(col("x"), lit(200)), means, "bigint")
    check(
        numbers.exact_mean(lit(202), col("x")),
        {201: Decimal("1.00"), 0: None},
        "bigint",
    )
    sizes = {65536: Decimal("0.062"), 196608: Decimal("0.188")}
    check(numbers.bytes_to_mib(col("x")), sizes, "bigint")


def test_is_object_accepts_only_well_formed_json_objects(check):
    invalid = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},{}',
        '{"a": [1',
        "{'a': 1}",
        "[]",
        "null",
        "",
    ]
    invalid += [
        '{"items":[]},"x":1',
        '{"items":[]}}] junk',
        '5,"value":{"items":[1]}',
        '{},"x"]',
    ]
    cases = dict.fromkeys([" {} ", '{"_": "x"}'], True) | dict.fromkeys(
        [*invalid, None], False
    )
    check(js.is_object(js.parse_variant("x")), cases)


@pytest.mark.parametrize("as_written", [False, True])
def test_parse_variant_accepts_same_inputs_as_json_loads(check, as_written):
    rng = random.Random(8)
    tokens = [
        *'{}[],: "\\-.',
        '"a"',
        '"value":',
        "1",
        "0",
        "1.0",
        "2e3",
        "null",
        "{}",
        '{"a":1.50}',
    ]
    valid_tokens = [
        "{",
        '"a"',
        ":",
        "[",
        "1.0",
        ",",
        '"\\"1.0"',
        "]",
        ",",
        '"b"',
        ":",
        "-0",
        "}",
    ]

    def make_mutated_json() -> str:
        index = rng.randrange(len(valid_tokens) + 1)
        inserted = rng.choices(tokens, k=rng.randrange(4))
        return "".join(
            valid_tokens[:index] + inserted + valid_tokens[index + rng.randrange(2) :]
        )

    def is_valid_json(candidate: str) -> bool:
        try:
            json.loads(candidate)
        except ValueError:
            return False
        return True

    inputs = [make_mutated_json() for _ in range(10_000)]
    inputs += ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(10_000)]
    check(
        js.parse_variant("x", as_written).isNotNull(),
        {s: is_valid_json(s) for s in inputs},
    )


def test_as_written_preserves_number_formatting(check):
    value = js.parse_variant("x", as_written=True)
    big_integer = "1" * 40
    inputs = [
        f'{{"a":[9000.0,1E2,-0.10,{big_integer},7,0.5],"b":"1.0, \\"2.0"}}',
        "9000.0",
    ]
    check(js.encode(value), {s: s for s in inputs})
    check(
        js.kind(value),
        {big_integer: "integer", "1234567890123456789.0": "float", '"1.0"': "string"},
    )
    check(js.as_number(value), {"9000.0": 9000.0, '"9000.0"': None, "2": 2.0})
    check(js.as_integer(value, "bigint"), {"9000.0": None, str(2**63 - 1): 2**63 - 1})
    check(js.as_string(value), {"9000.0": None})


def test_json_values_are_not_implicitly_cast(check):
    value = js.parse_variant("x")
    mistyped = dict.fromkeys(
        ["1.0", "1e2", "true", "2147483648", '"-3"', '"1.5"', "[1]", "null"]
    )
    check(js.as_integer(value), {"-7": -7, '"7"': None} | mistyped)
    check(js.as_integer(value, or_digits=True), {"-7": -7, '"007"': 7} | mistyped)
    check(js.as_string(value), {'"123"': "123", "123": None, "{}": None})
    check(
        js.equals(value, False),
        {"false": True, '"false"': False, "0": False, None: False},
    )


def test_duplicate_json_key_uses_last_value(check):
    check(
        js.as_integer(js.field(js.parse_variant("x"), "a")),
        {'{"a": 1, "A": 5, "a": 2}': 2},
    )


def test_kind_classifies_json_values(check):
    cases = {"1": "integer", str(10**25): "integer", "10.0": "float", "1e2": "float"}
    cases |= {
        '"1"': "string",
        "true": "boolean",
        "[]": "nested",
        "{}": "nested",
        "null": None,
    }
    check(js.kind(js.parse_variant("x")), cases)


def test_json_round_trip_preserves_nested_nulls(check):
    inputs = [
        '[null,{"name":null,"level":1,"max_level":null,"village":"null"}]',
        "[]",
        None,
    ]
    check(
        js.encode(js.decode("x", ITEM_LIST)), {encoded: encoded for encoded in inputs}
    )


def test_as_type_enforces_types_at_every_depth(check):
    def item(**fields):
        return dict.fromkeys(ITEM_LIST.elementType.names) | fields

    check(
        js.as_type(
            js.parse_variant("x", as_written=True), ITEM_LIST, {"max_level": "maxLevel"}
        ),
        {
            '[{"name": "", "level": 1, "maxLevel": 2}]': [
                item(name="", level=1, max_level=2)
            ],
            '[{"name": 12, "level": "3", "maxLevel": true, "village": {}}]': [item()],
            '[{"name": 1.50, "level": 3.0, "maxLevel": 3000000000}]': [item()],
            '[{"Name": "a", "max_level": 2, "village": "home"}]': [
                item(village="home")
            ],
            '[{"name": null, "level": 1, "level": 2}]': [item(level=2)],
            '[null, 1, "a", [{"level": 1}], {}]': [None, None, None, None, item()],
            "[]": [],
            '{"name": "a"}': None,
            '"[]"': None,
            "null": None,
            None: None,
        },
    )
