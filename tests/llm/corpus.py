"""Synthetic text for testing the corpus operators."""

import random

from avaluo.operators.lookup import create_local_dataframe

SYLLABLES = {
    "aa": "ka ki ko ta to mi mo su".split(),
    "bb": "sch ung ein ber lich keit ü ge".split(),
    "cc": "eau ment que é oi ier ç elle".split(),
}


def prose(seed: int, words: int = 60, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "word"),
    (5, prose(5)),
    (5, prose(5)),
    (5, prose(6)),
    (None, prose(7)),
    (8, prose(5)),
    (9, "Ünï\u0301 😀 \0 İ ΟΔΟΣ 漢字 \ufeff12, 34."),
    (10, prose(10, 60_000)),
    (11, "x" * 200_000),
    (12, "123 ... 456"),
]
CONFLICTING_COLUMNS = (
    "key label root count start source fingerprint spans language ids _salt".split()
)


def documents(spark, texts):
    """Create a DataFrame from the texts, with a sequential ``doc_id`` starting at 0."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def collect_sorted(df, key: str = "row") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def assert_other_columns_preserved(actual: list[dict], *output_columns: str) -> None:
    assert [(row["doc_id"], row["text"]) for row in actual] == EDGE_CASE_ROWS
    assert {
        row[name]
        for row in actual
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    } == {"kept"}
