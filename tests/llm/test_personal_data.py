# All names, addresses, numbers and keys in this file are synthetic test data.
import random
import re

import numpy as np
import pytest

from avaluo.llm.personal_data import (
    estimate_reliabilities,
    fit_personal_data,
    mask_personal_data,
    with_personal_data,
)
from tests.llm.corpus import assert_other_columns_preserved, documents, collect_sorted
from tests.support import get_physical_plan

MASKING_CASES = {
    "write to jo.b@mail.example.com today": "write to [EMAIL] today",
    "😀 from 10.0.0.255\ufeff or 10.0.0.256": "😀 from [IP]\ufeff or 10.0.0.256",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112": "card [CARD], not 4111 1111 1111 1112",
    "+1 (202) 555-0143": "[PHONE]",
    "please call (202) 555-0143 now": "please call [LOCAL_PHONE] now",
    "my ssn is 219-09-9999.": "my ssn is [NATIONAL_ID].",
    "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "she lives at 12 Maple Street, upstairs": "she lives at [ADDRESS], upstairs",
    "we met Mary Smith and Dr. Zork Blatt": "we met [NAME] and Dr. [NAME]",
    "Dear John Doe, hello": "Dear [NAME], hello",
    "a 1.2.3.4@example.org b": "a [IP] b",
}
CLEAN_TEXTS = [
    "see commit 0123456789abcdef0123456789abcdef01234567 for more",
    "the General Public License, version 3.",
    "Der Der Der Der Der Der",
    "a tour of Blue Mountain in 2016",
    "order 4111111111111112 has shipped",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data(documents(spark, [*MASKING_CASES, *CLEAN_TEXTS]))


def test_masks_personal_data_and_preserves_other_text(spark, model):
    long_text = "a@b.co 10.0.0.1; " * 2000 + "7" * 100_000
    texts = [*MASKING_CASES, *CLEAN_TEXTS, None, "", long_text]
    rows = collect_sorted(mask_personal_data(documents(spark, texts), model), "doc_id")
    expected = [
        *MASKING_CASES.values(),
        *CLEAN_TEXTS,
        None,
        "",
        "[EMAIL] [IP]; " * 2000 + "7" * 100_000,
    ]
    assert [row["text"] for row in rows] == expected


def find_reference_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        luhn_doubled = [
            sum(divmod(2 * digit, 10)) for digit in extract_digits(value)[-2::-2]
        ]
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(value)[::-2] + luhn_doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_high_confidence_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a@._-+ ()é😀\n",
        "1",
        "0007",
        "255.",
        "256.",
        "1.2.",
        "@x.y",
        "+49 30",
        "4111" * 2,
    ]
    fragments += ["4111 1111 1111 1111", "1234567", "000.", "9" * 25]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)] + [
        "a@b.c_d@e.f"
    ]
    rows = collect_sorted(with_personal_data(documents(spark, texts), model), "doc_id")
    for row in rows:
        actual_spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["personal_data"]
            if s["certain"]
        ]
        assert actual_spans == find_reference_high_confidence_spans(row["text"])
    assert len({span["kind"] for row in rows for span in row["personal_data"]}) >= 4


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < true_reliabilities, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    estimates = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(true_reliabilities, abs=0.03)


def test_edge_case_rows_require_no_python_udf_or_shuffle(odd_docs):
    untrained_model = fit_personal_data(odd_docs.limit(0))
    result_df = with_personal_data(odd_docs, untrained_model)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows = collect_sorted(result_df)
    assert_other_columns_preserved(rows)
    assert all(row["personal_data"] == [] for row in rows)
