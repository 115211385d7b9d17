"""Exact round-trip and validation tests for chat formatting. All turns are synthetic."""

import random
from dataclasses import replace

import pytest

from arrivalcast.llm.chat_format import ChatTemplate, Role, _assign_chunks
from arrivalcast.sources.tables import create_stats_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TEMPLATE = ChatTemplate()
TAGGED_TEMPLATE = replace(
    TEMPLATE,
    header="<|{}|>\n",
    footer="<|end|>",
    controls=("<|",),
    escape="~",
    train_footer=True,
)
FRAGMENTS = [
    "#",
    "###",
    "\\",
    "\\0",
    "1",
    "</turn>",
    "</turn",
    ">\n",
    "### Assistant: ",
    "<|",
    "<",
    "end|>",
    "~",
    "x",
]


def make_turns_df(spark, rows):
    return create_stats_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


@pytest.mark.parametrize(
    "template", [TEMPLATE, TAGGED_TEMPLATE], ids=["default", "tagged"]
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant(spark, template):
    rng = random.Random(0)
    texts = [
        *("".join(rng.choices(FRAGMENTS, k=8)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        "###" * 200_000,
    ]
    roles = rng.choices(
        ["user", "assistant", "Assistant", "a: b|>\n</turn>\n", None], k=len(texts)
    )
    turns_df = with_conflicting_columns(
        make_turns_df(
            spark, [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))]
        ),
        "run",
    )
    segments = [
        segment
        for row in template.format(turns_df).orderBy("position").collect()
        for segment in row.segments
    ]
    expected_turns = [(role or "", text or "") for role, text in zip(roles, texts)]
    assert (
        list(template.parse("".join(segment.text for segment in segments)))
        == expected_turns
    )
    expected_loss_text = "".join(
        text + template.footer * template.train_footer
        for role, text in expected_turns
        if role == "assistant"
    )
    assert (
        template.unescape("".join(segment.text for segment in segments if segment.loss))
        == expected_loss_text
    )


def test_state_machine_accepts_only_declared_role_transitions(spark):
    cases = {
        "system user assistant tool tool assistant": (None, True),
        "user assistant user": (None, False),
        "assistant": (0, False),
        "user user assistant": (1, False),
        "user assistant system user assistant": (2, False),
        "user narrator assistant": (1, False),
    }
    rows = [
        (conv_id, turn, role, "hi")
        for conv_id, case in enumerate(cases)
        for turn, role in enumerate(case.split())
    ]
    expected = [
        (conv_id, len(case.split()), *outcome)
        for conv_id, (case, outcome) in enumerate(cases.items())
    ]
    assert_same_rows(
        TEMPLATE.validate(TEMPLATE.format(make_turns_df(spark, rows[::-1]))), expected
    )


def test_state_carries_across_chunks_of_large_conversation(spark):
    role_expr = "if(id % 2 = 0 OR id = 8191, 'user', 'assistant') AS role"
    turns_df = spark.range(9000).selectExpr(
        "1 AS conv_id", "7 * id - 5000 AS turn", role_expr, "id AS text"
    )
    formatted_df = TEMPLATE.format(turns_df)
    assert formatted_df.filter("position != segments[1].text").isEmpty()
    assert_same_rows(
        formatted_df.filter("NOT accepted").select("position"), [(8191,), (8192,)]
    )


def test_chunks_large_conversation_with_duplicate_and_null_turn_numbers(spark):
    turn_expr = "nullif(id % 3, 2) AS turn"
    role_expr = "if(id % 7 = 0, 'assistant', 'user') AS role"
    turns_df = spark.range(21_000).selectExpr(
        "null::bigint AS conv_id",
        turn_expr,
        role_expr,
        "md5(string(id % 9000)) AS text",
    )
    assert (
        _assign_chunks(turns_df).groupBy("run").count().filter("count > 1000").isEmpty()
    )
    sorted_rows = sorted(
        turns_df.collect(),
        key=lambda row: (row.turn is None, row.turn or 0, row.role, row.text),
    )
    previous_roles = ["assistant", *(row.role for row in sorted_rows)]
    expected = [
        (position, row.text, row.role != previous_roles[position])
        for position, row in enumerate(sorted_rows)
    ]
    assert_same_rows(
        TEMPLATE.format(turns_df).selectExpr(
            "position", "segments[1].text", "accepted"
        ),
        expected,
    )


def test_turn_order_is_deterministic_with_ties_nulls_and_duplicates(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    actual_df = TEMPLATE.format(make_turns_df(spark, rows)).selectExpr(
        "position", "segments[1].text", "accepted"
    )
    assert_same_rows(
        actual_df, [(0, "a", True), (1, "a", False), (2, "b", False), (3, "last", True)]
    )
    assert TEMPLATE.validate(TEMPLATE.format(make_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"footer": "\n"},
        {"header": "{}"},
        {"roles": [Role("a", "A", ["b"])]},
        {"escape": "#"},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(TEMPLATE, **change)
