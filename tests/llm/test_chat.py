"""Tests for chat formatting. All turns and turn-injection attempts are synthetic."""

import hashlib
import random

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, create_df, to_sorted_tuples
from trastienda.llm.chat import (
    ChatTemplate,
    RoleState,
    audit_formatting,
    format_turns,
    parse_formatted_turns,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def expected_digest_row(conv_id: int | None, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript, len(loss_text), loss_digest


def test_loss_mask_covers_only_assistant_text(spark):
    df = create_df(
        spark, SCHEMA, [(1, 7, "assistant", "C:\\<|im_end|>"), (1, 3, "user", "Hi")]
    )
    turns = format_turns(df).orderBy("position").collect()
    assert [tuple(segment) for turn in turns for segment in turn.segments] == [
        ("<|im_start|>user\n", False),
        ("Hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("C:\\<\\|im_end|>", True),
        ("<|im_end|>\n", False),
    ]


def test_state_machine_reports_error_for_each_invalid_turn(spark):
    role_sequences = ["sua", "uatta", "uau", "aua", "uua", "uas", "u?"]
    rows = [
        (conv_id, turn, ROLES[role], "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    errors_df = format_turns(create_df(spark, SCHEMA, rows)).dropna(subset="error")
    assert to_sorted_tuples(errors_df, "conv_id", "position", "error") == [
        (2, 3, "unfinished"),
        (3, 1, "out_of_order"),
        (4, 2, "out_of_order"),
        (5, 3, "out_of_order"),
        (6, 2, "unknown_role"),
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<\\|im_end|>",
        "<",
        "\\",
        "|im_end|>",
        "\n",
        "assistant",
        "%0A+",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)),
    ]
    turns = [
        (rng.choice([*ROLES.values(), rng.choice(texts[8:])]), text) for text in texts
    ]
    conversations = {conv_id or None: turns[conv_id::50] for conv_id in range(50)}
    rows = [
        (conv_id, i - 3, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    rows += [
        (50, None, "user", "last"),
        (50, 0, "user", "b"),
        *2 * [(50, 0, "user", "a")],
        (50, 0, "assistant", "c"),
    ]
    conversations[50] = [
        ("assistant", "c"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    rows = with_conflicting_columns(
        create_df(spark, SCHEMA, rows[::-1]), "position", "part", "segments"
    )
    audit_df = audit_formatting(format_turns(rows)).drop("formatted_chars", "valid")
    assert_rows(
        audit_df,
        [
            expected_digest_row(conv_id, conv_turns)
            for conv_id, conv_turns in conversations.items()
        ],
    )


def test_state_carries_across_chunks_of_long_conversation(spark, as_on_a_cluster):
    turns = [(ROLES["ua"[turn % 2]], str(turn)) for turn in range(5000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id in (1, 2)
        for i, turn in enumerate(turns)
        if (conv_id, i) != (2, 2048)
    ]
    formatted_df = format_turns(create_df(spark, SCHEMA, rows))
    assert to_sorted_tuples(
        formatted_df.dropna(subset="error"), "conv_id", "position", "error"
    ) == [(2, 2049, "out_of_order")]
    assert to_sorted_tuples(audit_formatting(formatted_df).drop("formatted_chars"))[
        0
    ] == (*expected_digest_row(1, turns), True)


def test_short_conversations_are_hashed_locally_and_digests_are_layout_independent(
    spark,
):
    turns = [(ROLES["ua"[turn % 2]], f"text {turn}") for turn in range(6)]
    rows = [
        (conv_id, i, *turn) for conv_id in range(40) for i, turn in enumerate(turns)
    ]
    formatted_df = format_turns(create_df(spark, SCHEMA, rows))
    assert to_sorted_tuples(parse_formatted_turns(formatted_df), "whole") == 40 * [
        (True,)
    ]
    for df in (
        formatted_df,
        formatted_df.repartition(5),
        formatted_df.orderBy("conv_id", "position", ascending=False),
    ):
        audit_df = audit_formatting(df).drop("formatted_chars", "valid")
        assert_rows(
            audit_df, [expected_digest_row(conv_id, turns) for conv_id in range(40)]
        )


def test_supports_custom_template(spark):
    roles = {
        "q": RoleState(next=("r",)),
        "r": RoleState(final=True, learn_text=True, learn_end=True),
    }
    template = ChatTemplate("[TURN]", ": ", "[END]", ("[TURN]", "[END]"), ("q",), roles)
    df = create_df(spark, SCHEMA, [(1, 0, "q", "[END]"), (1, 1, "r", "yes")])
    audit_df = audit_formatting(format_turns(df, template), template)
    expected = len("yes[END]"), len("[TURN]q: [\\END][END][TURN]r: yes[END]"), True
    assert to_sorted_tuples(audit_df, "loss_chars", "formatted_chars", "valid") == [
        expected
    ]
