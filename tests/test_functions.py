"""Tests for column expressions. All malformed JSON and HTML inputs are synthetic."""

import json
import random
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions import dates, labels, payloads, phrases, text, words
from hustings.functions.markup import extract_child_link
from hustings.plans.posts.search import find_phrase_occurrences
from tests.support import assert_rows, parse_utc, make_df, collect_tuples


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        input_df = make_df(spark, f"x {input_type}", [(value,) for value in cases])
        assert (
            dict(
                collect_tuples(input_df.select("x", expression(F.col("x")).alias("y")))
            )
            == cases
        )

    return assert_cases


def generate_texts(fragments: list[str]) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]


def test_normalize_postcode(check):
    cases = {
        "\tAB1  2CD ": "ab12cd",
        "\xa0Ü1　\r\n": "ü1",
        "A\tB": "a\tb",
        " ": "",
        None: None,
    }
    check(text.normalize_postcode, cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(" \t\n\xa0 aZ9É"), min_size=40))
def test_normalize_postcode_is_idempotent(spark, raw_postcodes):
    normalized = text.normalize_postcode("x")
    df = make_df(spark, "x string", zip(raw_postcodes)).select(
        "x", normalized, text.normalize_postcode(normalized)
    )
    for postcode, first_pass, second_pass in collect_tuples(df):
        assert first_pass == second_pass == postcode.strip().replace(" ", "").lower()


def test_only_ascii_spaces_are_treated_as_spaces(check):
    check(text.remove_spaces, {" a b ": "ab", "a\tb\xa0": "a\tb\xa0", None: None})
    check(text.is_filled, {"": False, "  ": False, "\t": True, " a": True, None: None})


def test_loose_equality_ignores_case_and_trailing_spaces_only(check):
    cases = {"ACTIVE  ": True, " Active": False, "Active\t": False, None: None}
    check(lambda x: text.loosely_equals(x, "Active"), cases)


def test_whole_number(check):
    valid = {"172": 172, " 00172.00 ": 172, "9" * 18: 10**18 - 1}
    malformed = dict.fromkeys(
        ["172.5", "172.", "-1", "1e3", "1" * 19, "172\n", "٣", "", None]
    )
    check(text.whole_number, valid | malformed)


def test_at_sign_removal(check):
    check(text.blank_at_sign, {"@a@b": " a b", None: None})
    check(text.bare_handle, {" @A @b\t": "Ab\t", "@": "", None: None})


def test_handle_from_url(check):
    check(
        text.handle_from_url,
        {
            "https://twitter.example/abc": "abc",
            "https://twitter.example/abc?lang=en": "abc?lang=en",
            "https://twitter.example/abc/": "",
            "https://twitter.example/abc.html": "html",
            "https://www.twitter.example/abc": None,
            "http://twitter.example/abc": None,
            None: None,
        },
    )


def test_name_slug_requires_both_names(check):
    check(
        lambda x: text.name_slug(x, F.lit("Lee")),
        {"Mary Ann": "Mary Ann-Lee", None: None},
    )


def test_ampersands_are_unescaped_once(check):
    check(text.unescape_ampersand, {"a &amp;amp; b &lt;": "a &amp; b &lt;"})


def test_utc_day_ignores_session_time_zone(check):
    cases = {
        parse_utc("2024-01-01 00:00"): date(2024, 1, 1),
        parse_utc("2023-12-31 23:59:59.999999"): date(2023, 12, 31),
        parse_utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check(dates.utc_day, cases, "timestamp")


def test_leading_date(check):
    invalid = dict.fromkeys(
        ["2023-02-29", "0000-01-01", "2023-1-1", " 2023-01-01", "2023", "", None]
    )
    check(dates.leading_date, {"2024-02-29T00:00:00": date(2024, 2, 29)} | invalid)


def test_house_label(check):
    check(labels.house_label, {1: "Commons", 2: "Lords", None: "Lords"}, "int")


@pytest.mark.parametrize(
    ("remark", "role"), [("Chaired", "Chair"), ("chaired", "Member"), (None, "Member")]
)
def test_job_titles(check, remark, role):
    check(
        lambda name: labels.chair_title(labels.committee_title(name), F.lit(remark)),
        {
            "Roads Committee": f"{role} of Roads Committee",
            "Member of a Committee": f"{role} of {role} of a Committee",
            "Roads Sub-committee": "Roads Sub-committee",
            None: None,
        },
    )


def test_phrases_match_as_whole_words(check):
    matches = ["An Electric Car!", "🚗electric car's", "x\nelectric car"]
    non_matches = [
        "electric cargo",
        "électric car",
        "_electric car",
        "electric car2",
        "electric  car",
    ]
    non_matches += ["𝐀electric car", "electric car𝐀", "٣electric car", ""]
    cases = (
        dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False) | {None: None}
    )
    check(lambda x: phrases.contains_phrase(x, "electric car"), cases)


def test_phrases_match_regex_metacharacters_literally(check):
    cases = {
        "C++ (beta)": True,
        "c (beta)": False,
        "[ÉTÉ]": True,
        "a.b": True,
        "axb": False,
    }
    check(
        lambda x: phrases.contains_phrase(
            x, ["c++ (beta)", "[été]", "a.b", "^", "&&", "\\"]
        ),
        cases,
    )


@pytest.mark.parametrize("searched", [[], [""], ""])
def test_rejects_empty_search_phrases(searched):
    with pytest.raises(ValueError):
        phrases.distinct_phrases(searched)


def test_finds_all_nested_and_overlapping_phrases(spark):
    posts_df = make_df(
        spark,
        "id int, text string",
        [(1, "Green CAR park"), (2, "green cars"), (3, None)],
    )
    result_df = find_phrase_occurrences(
        posts_df, ["green", "green car", "car park", "green cars"]
    )
    expected = [
        (1, "green"),
        (1, "green car"),
        (1, "car park"),
        (2, "green"),
        (2, "green cars"),
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "searched", [["a", "a b", "🚗", "\n"], ["ab ", "b a", "é-𝐀", "𝐀ab", "a]b"]]
)
def test_phrase_search_matches_brute_force(spark, searched):
    texts = generate_texts(
        ["a", "b", "A", "B", " ", " ", "É-", "_", "1", "]", "\n", "🚗", "𝐀"]
    )
    expected = [
        (post_id, phrase)
        for post_id, sample in enumerate(texts)
        for phrase in searched
        for _ in re.finditer(rf"(?i)(?<!\w)(?={re.escape(phrase)}(?!\w))", sample)
    ]
    assert {phrase for _, phrase in expected} == set(searched)
    posts_df = make_df(spark, "id int, text string", enumerate(texts))
    assert_rows(find_phrase_occurrences(posts_df, searched), expected)


def test_word_extraction_matches_brute_force(check):
    texts = generate_texts(
        ["a", "S", "s", "'", "'s", " ", "É", "_", "1", ",", "’", "🚗", "𝐀"]
    )
    tokens = {sample: re.findall(r"\w[\w']*", sample.lower()) for sample in texts}
    check(
        words.words,
        {sample: [w.removesuffix("'s") for w in tokens[sample]] for sample in tokens},
    )


def test_tokenize(check):
    check(
        words.tokenize,
        {
            "The VAN's vans, it's 42 ٣٤ 4x4 42's van": ["van", "vans", "4x4", "van"],
            "o'clock van’s 'quoted' x's's": ["o'clock", "van", "s", "quoted'", "x's"],
            "https://t.co/Éa_1 &amp; 🚗ロヴタ": ["éa_1", "ロヴタ"],
            "": [],
            None: None,
        },
    )


def test_is_json_object_requires_single_complete_object(check):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\r\n',
        '{"a":1,"a":2}',
        '{"frame_closed":false}',
    ]
    invalid = [
        "",
        " ",
        "null",
        "[{}]",
        "7",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        '{"a":[1}',
    ]
    invalid += ["{'a':1}", '{"a":1,}', '{"a":NaN}', '{"a":01}']
    invalid += ['{"a":{"b":"\t"}}', '{"a":{"b":tru}}']
    check(
        payloads.is_json_object,
        {body: body in valid for body in [*valid, *invalid, None]},
    )


def test_is_json_object_matches_strict_parser_on_fuzzed_input(check):
    def is_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    # Deliberately corrupt the bodies to try to escape any JSON wrapper added during parsing.
    valid_body = '{"value":{"id":1,"list":[{},"a"]}}'
    fragments = [
        *'{}[],:" 0\\\n',
        "",
        "null",
        "NaN",
        '],"x":[',
        '],"x":[1',
        ",{}",
        "]}",
        '},{"y":',
    ]
    rng = random.Random(0)
    bodies = [valid_body + '],"x":[1', valid_body + '],"frame_closed":true} junk']
    for _ in range(5_000):
        body = valid_body
        for _ in range(rng.randint(1, 3)):
            offset = rng.choice([0, len(body), rng.randint(0, len(body))])
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.randint(0, 1) :]
            )
        bodies.append(body)
    check(payloads.is_json_object, {body: is_object(body) for body in bodies})


def test_parse_payload_nulls_only_invalid_parts(check):
    value_type = StructType.fromDDL(
        "id bigint, party struct<id: int>, jobs array<struct<id: int>>"
    )
    all_null = {"id": None, "party": None, "jobs": None}
    null_job = {"id": None}
    check(
        lambda body: payloads.parse_payload(body, value_type),
        {
            '{"value":{"id":1,"more":{"id":2}}}': all_null | {"id": 1},
            '{"value":{"id":"1","party":{"id":2}}}': all_null | {"party": {"id": 2}},
            '{"value":{"id":1.0,"party":[{"id":2}]}}': all_null,
            '{"value":{"jobs":[7,{"id":3},null]}}': all_null
            | {"jobs": [null_job, {"id": 3}, None]},
            '{"value":{"party":{"id":tru},"id":1}}': None,
            '{"value":{"id":1},"links":[': None,
            '{"value":{"id":1}} x': None,
            '{"value":[{"id":1}]}': None,
            '{"value":""}': None,
            None: None,
        },
    )


def test_extract_child_link_counts_all_node_types(check):
    container = '<div class="a b">'
    link = '<a href="hit">x</a>'
    check(
        lambda page: extract_child_link(page, "a b", 3),
        {
            f"{container}<i></i><i></i>{link}</div>": "hit",
            f"{container} <!-- <a href=no> -->{link}": "hit",
            f"{container}<br><hr/>{link}": "hit",
            f"{container}<p><b>unclosed</p>1 &lt; 2 < 3{link}": "hit",
            f"{container}<div><div></div><a href=no></a></div></span> {link}": "hit",
            "<P ID=1 CLASS=' a\n b '><BR> <A HREF='?x=1&amp;y=&#50;'>": "?x=1&y=2",
            f"<script>'{container}<br><br><a href=no>'</script>{container}<br><br>{link}": "hit",
            f"<!--{container}<br><br><a href=no>-->{container}<br><br>{link}": "hit",
            f'<div class="a b c"><br><br><a href=no></a></div>{container}<br><br>{link}': "hit",
            f"{container}<br><br><a href>": "",
            f"{container}<br><br></div>{link}{container}<br><br>{link}": None,
            f"<main>{container}<br><br></main><p><p>{link}": None,
            f"{container}<br><br><span>{link}</span>": None,
            f"{container}<br><br>text{link}": None,
            f'<img class="a b"><br><br>{link}': None,
            f'<div class="b a"><br><br>{link}': None,
            f'<div class="A B"><br><br>{link}': None,
            "<![what[ <": None,
            "": None,
            None: None,
        },
    )
