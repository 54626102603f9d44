"""Test quote-based thread reconstruction on handwritten and generated synthetic messages."""

import random
import textwrap

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_tuples
from tillhouse.llm import quotations
from tillhouse.llm.quotations import format_chats, link_replies
from tillhouse.operators.frames import create_local_df

MESSAGES_SCHEMA = "message_id string, sent_at int, role string, text string"
QUESTION = "How do I descale the old kettle? It rattles when it boils."
MAILING_LIST_MESSAGES = [
    ("ask", 1, "user", QUESTION),
    ("other", 2, "user", "Is the garden open on Sundays? Thanks."),
    (
        "vinegar",
        3,
        "assistant",
        f"Ann wrote:\r\n\r\n> {QUESTION}\r\n\r\nTry vinegar overnight.",
    ),
    (
        "part",
        4,
        None,
        "> how do I DESCALE\n> the old kettle?\nLemon.\n> Thanks.\n\nWelcome.",
    ),
    ("smell", 5, "user", f"It smells!\n > > {QUESTION}\n > Try vinegar overnight."),
    (
        "gap",
        6,
        "user",
        f">> {QUESTION}\n> A message that the archive has lost. Thanks.\nAgreed.",
    ),
    ("early", 0, "user", "> Try vinegar overnight.\nThis was sent before that."),
    (
        "stranger",
        7,
        "user",
        "> Nobody here has ever said any of this. Thanks.\nShe wrote:\nNo.",
    ),
]


@pytest.fixture(scope="module")
def linked(spark):
    return link_replies(
        with_conflicting_columns(
            create_local_df(
                spark,
                MAILING_LIST_MESSAGES + MAILING_LIST_MESSAGES[:3],
                MESSAGES_SCHEMA,
            )
        )
    )


def test_links_replies_to_parent_messages(linked):
    assert collect_tuples(linked.drop("role").orderBy("conversation_id", "turn")) == [
        (1, 0, "early", None, 0, "This was sent before that."),
        (2, 0, "ask", None, 0, QUESTION),
        (2, 1, "vinegar", "ask", 1, "Try vinegar overnight."),
        (2, 2, "part", "ask", 1, "Lemon.\n\nWelcome."),
        (2, 3, "gap", "ask", 1, "Agreed."),
        (2, 4, "smell", "vinegar", 2, "It smells!"),
        (3, 0, "other", None, 0, "Is the garden open on Sundays? Thanks."),
        (8, 0, "stranger", None, 0, "She wrote:\nNo."),
    ]


def test_formats_long_conversations_in_chunks_without_python_udfs(linked):
    chats_df = format_chats(
        linked.filter("conversation_id = 2"), "%s: %s|", turns_per_chat=2
    )
    assert collect_tuples(chats_df.orderBy("part")) == [
        (
            2,
            0,
            ("ask", "vinegar"),
            f"user: {QUESTION}|assistant: Try vinegar overnight.|",
        ),
        (2, 1, ("part", "gap"), "user: Lemon.\n\nWelcome.|user: Agreed.|"),
        (2, 2, ("smell",), "user: It smells!|"),
    ]
    assert not any(node in get_executed_plan(chats_df) for node in ("Python", "Arrow"))


def test_prefers_full_quote_match_over_later_partial_match(spark):
    disclaimer = (
        "This message is confidential and meant only for the people it is addressed to."
    )
    rows = [
        ("lunch", 1, "user", f"Lunch at noon? {disclaimer}"),
        ("budget", 2, "user", f"The budget is late. {disclaimer}"),
        ("yes", 3, "user", f"> Lunch at\n> noon?\n> {disclaimer}\nYes."),
    ]
    result_df = link_replies(create_local_df(spark, rows, MESSAGES_SCHEMA))[
        "message_id", "parent_id"
    ]
    assert_same_rows(result_df, [("lunch", None), ("budget", None), ("yes", "lunch")])


@pytest.mark.parametrize("edit", [str, str.upper], ids=["quoted in full", "edited"])
def test_reconstructs_threads_with_deep_chain_high_fanout_and_duplicate_roots(
    spark, monkeypatch, edit
):
    monkeypatch.setattr(quotations, "_MESSAGES_PER_BLOCK", 16)
    rng = random.Random(4)
    bodies = []
    rows = []
    expected = []
    last_duplicate_root = None
    for n in range(400):
        parent_candidates = [
            None,
            0,
            0,
            last_duplicate_root,
            rng.choice([0, *range(1, n, 2)]),
        ]
        parent = None if n == 0 else n - 1 if n < 20 else rng.choice(parent_candidates)
        is_duplicate_root = parent is None and n and n % 2 == 0
        bodies.append(
            "The same opening as ever."
            if is_duplicate_root
            else f"Hello. {generate_text(n, 14)}."
        )
        last_duplicate_root = n if is_duplicate_root else last_duplicate_root
        quote = (
            ""
            if parent is None
            else textwrap.indent(textwrap.fill(bodies[parent], 25), "> ")
        )
        rows.append((str(n), n, "user", f"{edit(quote)}\n{bodies[n]}"))
        _, _, parent_depth, conversation_id = (
            (0, 0, -1, n + 1) if parent is None else expected[parent]
        )
        expected.append(
            (
                str(n),
                None if parent is None else str(parent),
                parent_depth + 1,
                conversation_id,
            )
        )
    result_df = link_replies(
        create_local_df(spark, rows, MESSAGES_SCHEMA).repartition(5)
    )
    assert_same_rows(
        result_df["message_id", "parent_id", "depth", "conversation_id"], expected
    )


def test_edge_case_messages_start_new_conversations_unless_quoting(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        *((None, None, None, text) for text in EDGE_CASE_TEXTS),
        ("re", 1, None, f"> {long_text}"),
    ]
    rows.append(("deep", 1, None, ">" * 50_000 + " x" + "\n" * 50_000))
    actual = link_replies(create_local_df(spark, rows, MESSAGES_SCHEMA)).collect()
    assert sorted(row.depth for row in actual) == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert [row.text for row in actual if row.depth] == ["", ""]
    assert long_text in [row.text for row in actual]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(
            link_replies(create_local_df(spark, [], MESSAGES_SCHEMA))
        ).collect()
        == []
    )
