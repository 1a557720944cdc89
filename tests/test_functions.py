"""Test column expressions against Python's built-in parsers and arithmetic."""

import json
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import col, lit, struct

from shopmill.functions.json_objects import (
    variant_to_int,
    parse_json_object,
    variant_to_string,
)
from shopmill.functions.money import convert_currency, two_places
from shopmill.functions.text import folded, extract_query_parameter
from shopmill.functions.timestamps import (
    truncate_to_hour,
    truncate_to_month,
    time_bucket_index,
    week_start,
)


def evaluate(spark, dtype, values, column_fn):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_folded_trims_only_spaces_and_lowercases_unicode(spark):
    cases = {
        " ÉCLAIR ": "éclair",
        "\tA\n": "\ta\n",
        "\u00a0Ж": "\u00a0ж",
        "  ": "",
        None: None,
    }
    assert evaluate(spark, "string", cases, folded) == list(cases.values())


def test_extract_query_parameter_matches_python_reference(spark):
    def extract_with_python(url):
        params = url.partition("#")[0].partition("?")[2].split("&")
        return next(
            (param[4:] or None for param in params if param.startswith("src=")), None
        )

    rng = Random(0)
    parts = ["?", "?", "&", "&", "#", "src=", "src=", "SRC=", "a", "b c", "\n", "="]
    urls = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(3000)]
    urls.append("/p?" + "x=1&" * 50_000 + "src=late")
    actual = evaluate(
        spark, "string", urls, lambda url: extract_query_parameter(url, "src")
    )
    assert actual == [extract_with_python(url) for url in urls]


def test_json_field_extraction_matches_strict_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_with_python(text):
        try:
            value = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return None, None
        fields = value if isinstance(value, dict) else {}
        platform = fields.get("platform")
        app = fields.get("app")
        build = app.get("build") if isinstance(app, dict) else None
        return (
            platform if isinstance(platform, str) else None,
            build if type(build) is int and -(2**31) <= build < 2**31 else None,
        )

    def parse_with_spark(text):
        parsed = parse_json_object(text, "platform variant, app struct<build variant>")
        return struct(
            variant_to_string(parsed["platform"]),
            variant_to_int(parsed["app"]["build"]),
        )

    # Synthetic JSON documents, fuzzed below by deleting and inserting characters.
    texts = [
        '{"platform":"w\\u00e9b","app":{"build":401}}',
        '{"app":{"build":2147483647,"x":[1,{"y":null}]},"platform":"web"}',
        ' {"x":"\\"","platform":"a","platform":"b","app":{"build":1,"build":2}}\n',
        '{"app":[{"build":3}],"platform":7}',
        '{"app":{"build":"4"},"platform":"web","x":NaN}',
        "{'platform':'web'}",
    ]
    rng = Random(0)
    for text in texts * 1500:
        offset = rng.randrange(len(text) + 1)
        inserted = "".join(rng.choices('{}[]",:0.e-x\\\t ', k=rng.randrange(3)))
        texts.append(
            text[:offset] + inserted + text[offset + rng.choice([0, 0, 1, 2, 99]) :]
        )
    parsed = evaluate(spark, "string", texts, parse_with_spark)
    assert [
        (text, actual)
        for text, actual in zip(texts, parsed)
        if actual != parse_with_python(text)
    ] == []


def test_two_places_rounds_shortest_decimal_representation(spark):
    rng = Random(0)
    numbers = [
        rng.randrange(-(10**digits), 10**digits) / 10**scale
        for digits in range(1, 16)
        for scale in (2, 3, 4)
        for _ in range(50)
    ]
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in numbers
    ]
    assert evaluate(spark, "double", numbers, two_places) == expected
    invalid = [None, float("nan"), float("inf"), -1e13, 1e300]
    assert evaluate(spark, "double", invalid, two_places) == [None] * len(invalid)


def test_currency_conversion_rounds_only_once(spark):
    rate = lit(Decimal("0.499999")).cast("decimal(10,6)")
    amounts = [Decimal("0.01"), Decimal("-0.0101")]
    converted = evaluate(
        spark, "decimal(38,4)", amounts, lambda amount: convert_currency(amount, rate)
    )
    assert converted == [Decimal("0.00"), Decimal("-0.01")]


def test_timestamps_in_dst_gap_are_not_shifted(strained_spark):
    def truncate_to_periods(ts):
        return struct(truncate_to_hour(ts), week_start(ts), truncate_to_month(ts))

    (actual,) = evaluate(
        strained_spark,
        "timestamp_ntz",
        [datetime(2024, 3, 10, 2, 30)],
        truncate_to_periods,
    )
    assert actual == (datetime(2024, 3, 10, 2), date(2024, 3, 4), date(2024, 3, 1))


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    width = timedelta(minutes=30)
    epoch = datetime(1970, 1, 1)
    timestamps = [
        epoch - width,
        epoch - timedelta(microseconds=1),
        epoch,
        epoch + width,
    ]
    buckets = evaluate(
        spark, "timestamp_ntz", timestamps, lambda ts: time_bucket_index(ts, width)
    )
    assert [bucket - buckets[2] for bucket in buckets] == [-1, -1, 0, 1]


def test_parse_json_object_rejects_forged_end_marker(spark):
    # Synthetic input, intentionally malformed.
    forged = '{"platform":"web"},{"_shopmill_end_of_text":true}'
    texts = [forged, f"{forged}]"]
    actual = evaluate(
        spark, "string", texts, lambda text: parse_json_object(text, "platform string")
    )
    assert actual == [None, None]
