import math

import pytest

from avaluo.operators import encoders, lookup
from avaluo.operators.lookup import create_local_dataframe

COLUMNS = ["colour"]


@pytest.fixture(params=["broadcast", "salted"])
def encode(request, spark, monkeypatch):
    """Fit on red, red, green, blue and null, then encode red, blue, null and an unseen value."""
    if request.param == "salted":
        monkeypatch.setattr(lookup, "BROADCAST_ROWS", 1)
    train_records = [
        ("red", 10.0),
        ("red", 30.0),
        ("green", 5.0),
        ("blue", 1.0),
        (None, 4.0),
    ]
    train_df = create_local_dataframe(spark, train_records, "colour string, y double")
    test_df = create_local_dataframe(
        spark, enumerate(["red", "blue", None, "Red"]), "id int, colour string"
    )

    def fit_transform(estimator, transform=lambda model, df: model.transform(df)):
        return (
            transform(estimator.fit(train_df), test_df)
            .toPandas()
            .sort_values("id")
            .drop(columns="id")
        )

    return fit_transform


def test_target_encoding_shrinks_toward_global_mean(encode):
    weight = 1 / (1 + math.exp(-1))
    encoded = encode(encoders.TargetEncoder(COLUMNS, "y")).colour
    assert encoded.tolist() == pytest.approx(
        [20 * weight + 10 * (1 - weight), 10, 10, 10]
    )


def test_prior_mean_encoding_weights_prior_as_one_observation(encode):
    encoded = encode(encoders.PriorMeanEncoder(COLUMNS, "y", "_cb")).colour_cb
    assert encoded.tolist() == pytest.approx([50 / 3, 10, 10, 10])


def test_count_and_label_encoding(encode):
    assert encode(encoders.CountEncoder(COLUMNS)).colour.tolist() == [2, 1, 0, 0]
    assert encode(encoders.LabelEncoder(COLUMNS)).colour.tolist() == [2, 0, -1, -1]


def test_binary_encoding_puts_most_significant_bit_first(encode):
    encoded = encode(encoders.BinaryEncoder(COLUMNS))
    assert encoded.colour_bits.tolist() == ["11", "01", "00", "00"]
    assert encoded.colour_bit_0.tolist() == [1, 0, 0, 0]
    assert encoded.colour_bit_1.tolist() == [1, 1, 0, 0]


@pytest.mark.parametrize("with_null", [False, True])
def test_one_hot_encoding_creates_indicator_columns(encode, with_null):
    encoded = encode(
        encoders.OneHotEncoder(COLUMNS, with_null),
        encoders.OneHotEncoderModel.as_columns,
    )
    expected = {
        "colour=blue": [0, 1, 0, 0],
        "colour=green": [0] * 4,
        "colour=red": [1, 0, 0, 0],
    }
    expected |= {"colour_missing": [0, 0, 1, 0]} if with_null else {}
    assert encoded.drop(columns="colour").to_dict("list") == expected


def test_binary_encoding_uses_one_bit_for_all_null_column(spark):
    df = create_local_dataframe(spark, [(None,)], "colour string")
    encoded = encoders.BinaryEncoder(COLUMNS).fit(df).transform(df)
    assert tuple(encoded.first()) == (None, "0", 0)
