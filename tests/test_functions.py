import hashlib
import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from avaluo.functions import csv_fields, dates, draws, numbers, text
from avaluo.functions.columns import literal_array, match_column_names
from tests.odd_tables import csv_line
from tests.support import values


@pytest.fixture
def apply(spark):
    def evaluate(expression, inputs, dtype="string"):
        return values(
            spark.createDataFrame([(x,) for x in inputs], f"x {dtype}"), expression
        )

    return evaluate


def test_nan_and_infinities_become_null(apply):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(numbers.finite_or_null("x"), inputs, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_unit_price_is_null_for_zero_or_null_area(apply):
    areas = [4.0, 0.0, -0.0, None]
    assert apply(numbers.unit_price(lit(10), "x"), areas, "double") == [
        2.5,
        None,
        None,
        None,
    ]


def test_bucketize_supports_right_and_left_closed_intervals(apply):
    ages = [20, 21, 40, 41, 60, 61, None]
    assert apply(numbers.bucketize("x", [20, 40, 60]), ages, "int") == [
        1,
        2,
        2,
        3,
        3,
        4,
        None,
    ]
    assert apply(numbers.bucketize("x", [20, 40], "left"), [19, 20, 40], "int") == [
        1,
        2,
        3,
    ]


def test_prices_are_restored_and_converted(apply):
    assert apply(numbers.restore_price(lit(50), "x"), [math.log1p(200)], "double") == [
        pytest.approx(10_000)
    ]
    assert apply(
        numbers.restore_price(lit(50), "x", logged=False), [3.0], "double"
    ) == [150]
    assert apply(numbers.convert_currency("x", 20), [100.0], "double") == [5]


def test_skewness_and_correlation_are_null_for_constant_column_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).withColumn("x", lit(0.1))
    stats = df.agg(numbers.skewness("x"), numbers.correlation("x", "id")).first()
    assert tuple(stats) == (None, None)


def test_dates_ignore_the_session_time_zone(apply):
    dst_gap_time = datetime(2016, 4, 3, 2, 30, 0, 7)
    date = col("x").cast("timestamp_ntz")
    inputs = [str(dst_gap_time), "1969-12-31", "9999-01-01"]
    seconds = int(dst_gap_time.replace(tzinfo=UTC).timestamp())
    assert apply(dates.epoch_nanos(date), inputs) == [
        seconds * 10**9 + 7000,
        -86_400 * 10**9,
        None,
    ]
    assert apply(dates.year_month(date), inputs) == [201604, 196912, 999901]
    assert apply(array(*dates.date_parts(date)), inputs[:1]) == [[3, 4, 2016]]
    assert apply(dates.rebase_age(lit(5), date, 2016), ["2013-06-01"]) == [8]


def test_hash_uniform_and_hash_fold_derive_from_md5_of_key(apply):
    keys = [0, -7, 2**40]
    digests = [hashlib.md5(str(key).encode()).hexdigest() for key in keys]
    assert apply(draws.hash_uniform("x"), keys, "bigint") == [
        int(h[:8], 16) / 2**32 for h in digests
    ]
    assert apply(draws.hash_fold("x", 5), keys, "bigint") == [
        int(h[-8:], 16) % 5 for h in digests
    ]


def test_tokens_are_runs_of_unicode_word_characters(apply):
    titles = ["Baño, 80m² a_b", "jardi\u0301n \U0001f3e0", "", None]
    assert apply(text.tokenize("x"), titles) == [
        ["Baño", "80m²", "a_b"],
        ["jardi", "n"],
        [],
        [],
    ]


def test_token_filter_preserves_duplicates_and_case(apply):
    filtered_tokens = text.filter_tokens(text.tokenize("x"), ["en"])
    assert apply(filtered_tokens, ["sol en En 3 ½ 3a sol"]) == [
        ["sol", "En", "3a", "sol"]
    ]


def test_accent_folding_only_affects_lowercase_vowels(apply):
    assert apply(text.fold_accents("x"), ["Ático pingüino ñandú"]) == [
        "Ático pinguino ñandu"
    ]


def test_flags_and_categories_become_terms(spark):
    df = spark.createDataFrame(
        [(True, 0, "x"), (None, 1, None)], "a boolean, b int, c string"
    )
    assert values(df, text.flags_to_terms(["a", "b"])) == [["a"], ["b"]]
    assert values(df, text.category_terms(["c"])) == [["c=x"], []]
    assert values(df, text.category_terms(["c"], with_null=True)) == [["c=x"], ["c"]]


def test_literal_array_preserves_special_characters(spark):
    words = ["ñ", '"\\', "\U0001f3e0", ""]
    assert values(spark.range(1), literal_array(words, "string")) == [words]


def test_patterns_must_match_a_column():
    assert match_column_names(["b*", "a", "b1"], ["a", "b1", "b2"]) == ["b1", "b2", "a"]
    with pytest.raises(ValueError, match="no column matches"):
        match_column_names(["c"], ["a"])


def test_csv_records_round_trip(apply):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a ,"\n\r\\ñ\U0001f3e0', k=rng.randint(0, 5)))
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    records.append(['x",' * 50_000, *[""] * 5_000])
    assert apply(csv_fields.split_record("x"), map(csv_line, records)) == records


def test_split_record_returns_null_for_malformed_quoting(apply):
    # Synthetic records with deliberately malformed quoting.
    malformed_records = ['a,"b', '"a"b,c', 'a,b"c', 'a, "b"', '"a""']
    assert apply(csv_fields.split_record("x"), malformed_records) == [None] * len(
        malformed_records
    )


@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (
            csv_fields.parse_decimal,
            {"-1.5": -1.5, "007": 7},
            ["1e3", " 1", "1\n", ".5", "9" * 400],
        ),
        (
            csv_fields.parse_whole,
            {"7.0": 7, f"-{2**63}": -(2**63)},
            ["7.5", str(2**63), "+1", ""],
        ),
        (csv_fields.parse_flag, {"1.0": 1, "-0": 0}, ["2", "si", "0.5", str(2**32)]),
        (
            csv_fields.parse_date,
            {
                "2016-02-29": datetime(2016, 2, 29),
                "2016-04-03 02:30:00": datetime(2016, 4, 3, 2, 30),
            },
            [
                "2015-02-29",
                "2016-1-1",
                "2016-01-01 24:00:00",
                "2016-01-01T00:00:00",
                "0000-01-01",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(apply, parse, accepted, rejected):
    expected = [*accepted.values(), *[None] * len(rejected)]
    assert apply(parse("x"), [*accepted, *rejected]) == expected


def test_hex_hash_comparison_matches_numeric_comparison(apply):
    boundary = int(hashlib.md5(b"7").hexdigest()[:8], 16) / 2**32
    fractions = [
        -0.5,
        0,
        0.001,
        0.2,
        0x3333 / 0x10000,
        boundary,
        math.nextafter(boundary, 1),
        1,
        1.5,
    ]
    equality_checks = [
        draws.hash_uniform_below("x", fraction).eqNullSafe(
            draws.hash_uniform("x") < fraction
        )
        for fraction in fractions
    ]
    assert all(
        map(all, apply(array(*equality_checks), [None, *range(-5, 2000)], "bigint"))
    )
