# The conversations in this file are synthetic test data.
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from avaluo.llm.chat import audit_conversations, format_conversations
from avaluo.llm.chat_template import ROLE_MARKERS, FALLBACK_ROLE_MARKERS, ChatTemplate
from avaluo.operators.lookup import create_local_dataframe

CONTROL_TOKENS = [
    *(token for pair in ROLE_MARKERS.values() for token in pair),
    *FALLBACK_ROLE_MARKERS,
]
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [*CONTROL_TOKENS, *"<[\\x\n", "/s>", "INST]"]

adversarial_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(ROLE_MARKERS)) | adversarial_text, adversarial_text
        ),
        max_size=5,
    )
)
def test_format_and_parse_round_trip_arbitrary_turns(turns):
    formatted, _ = ChatTemplate().format(turns)
    parsed = list(ChatTemplate().parse(formatted))
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert not any(
        token in formatted[turn.start : turn.end]
        for turn in parsed
        for token in CONTROL_TOKENS
    )


def test_only_conflicting_turns_are_escaped():
    turns = [("user", r"a\b <i> [x]"), ("assistant", "</s>[INST]"), ("tool", r"<\s>")]
    assert ChatTemplate().format(turns)[0] == (
        r"[INST]a\b <i> [x][/INST]<s><\/s>[\INST]</s>[ROLE]tool[TEXT]<\\s>[/ROLE]"
    )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="prefix-free"):
        ChatTemplate({"user": ("<u>", "<u>>")})


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_edge_cases_and_multipart_conversations(spark):
    conversations = {
        1: [
            (-1, "system", "s"),
            (0, "user", None),
            (1, "assistant", "</s>[INST] é😀 [/INST]"),
        ],
        2: [
            (0, None, "x"),
            *[(0, "assistant", "b")] * 12,
            (0, "user", "a"),
            (None, "user", "z"),
        ],
        3: [(n, "assistant" if n % 2 else "user", f"{n}<s>") for n in range(500)],
        4: [(40, "user", "late start"), (41, "assistant", "no first section")],
        5: [(0, "user", "early"), (900, "assistant", "late")],
        6: [(None, "assistant", "unnumbered")],
        None: [(0, "assistant", "long " * 100_000), (1, "assistant", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    conflicting_columns = {
        name: lit("clash") for name in ("section", "piece", "formatted")
    }
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    parts_df = format_conversations(turns_df, part_turns=8, part_characters=1000)
    assert parts_df.filter("conv_id = 3").count() == 63
    assert [row.conv_id for row in parts_df.filter("whole").collect()] == [1]

    actual = {row.conv_id: row for row in audit_conversations(parts_df).collect()}
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        assert actual[conv_id][1:5] == (
            len(turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )
    assert audit_conversations(format_conversations(turns_df.limit(0))).collect() == []
