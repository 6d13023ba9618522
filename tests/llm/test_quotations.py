"""Tests for linking quotations to their source messages. All messages are synthetic."""

import random
from collections import Counter
from textwrap import fill, indent

from pyspark.sql.functions import array_join, lit

from controlscope.llm.quotations import (
    build_conversations,
    link_quotations,
    parse_messages,
    run_chat_formatting,
)
from controlscope.sources.tables import create_local_df
from tests.llm.support import assert_native, generate_text
from tests.support import collect_multiset, connect_duckdb, collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    "How do I bake rye bread? My loaves come out flat.",
    "On Monday, Kim wrote:\r\n> how do I bake\r\n> RYE bread?\r\n\r\nUse a sourdough.",
    "> My loaves come out flat.\nIs the oven hot?\n> Never said by anyone.\nCheck it: a > b.",
    "> > How do I bake rye bread?\n>\n> Use a sourdough.\n\nThat worked!",
    "Glad to hear it.",
]


def make_thread_df(spark, texts):
    return create_local_df(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)], SCHEMA
    )


def test_links_each_quote_level_to_its_source_message(spark):
    parsed_df = parse_messages(make_thread_df(spark, THREAD))
    turns = dict(collect_tuples(parsed_df.select("message", "turn")))
    links = {
        (turns[message_id], level, turns[source_id])
        for message_id, level, source_id, _ in collect_tuples(
            link_quotations(parsed_df)
        )
    }
    assert links == {(1, 1, 0), (2, 1, 0), (3, 1, 1), (3, 2, 0)}


def test_threads_replies_by_quote_and_strips_linked_quotes(spark):
    chats_df = build_conversations(make_thread_df(spark, THREAD))
    actual_df = chats_df.select(
        "first_turn", "quoted_links", "messages.turn", "messages.text"
    )
    assert sorted(collect_tuples(actual_df)) == [
        (
            0,
            2,
            [0, 1, 3, 4],
            [THREAD[0], "Use a sourdough.", "That worked!", THREAD[4]],
        ),
        (
            2,
            1,
            [0, 2],
            [THREAD[0], "Is the oven hot?\n> Never said by anyone.\nCheck it: a > b."],
        ),
    ]


def test_preserves_code_blocks_and_unmatched_quotes(spark):
    code = "Try this:\n```python\n>>> 1 + 1\n> How many?\n```"
    texts = [
        "How many?\n1 + 1\n3 is needed",
        f"> How many?\n>= 3 is needed\n{code}",
        "A poet wrote:\n> Words from elsewhere.",
        "> How many?\n" * 30_000 + "~~~\n> How many?",
    ]
    [(actual,)] = collect_tuples(
        build_conversations(make_thread_df(spark, texts[:3])).select("messages.text")
    )
    assert actual == [texts[0], f">= 3 is needed\n{code}", texts[2]]
    [(levels,)] = collect_tuples(
        parse_messages(make_thread_df(spark, texts[3:])).select("blocks.level")
    )
    assert levels == [1, 0]


def test_conversations_match_reference_reply_tree(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(40):
        bodies, chats = [f"{generate_text((conv_id, 0), 9)}."], [[0]]
        texts = bodies.copy()
        for turn in range(1, rng.randint(1, 14)):
            parent = rng.choice([turn - 1, rng.randrange(turn)])
            bodies.append(f"{generate_text((conv_id, turn), 9)}.")
            quoted_text = rng.choice([texts[parent], fill(bodies[parent].upper(), 25)])
            quote = "Kim wrote:\n" + indent(quoted_text, "> ", bool) + "\n\n"
            texts.append(
                rng.choice([quote, "" if parent == turn - 1 else quote]) + bodies[turn]
            )
            if parent_chats := [chat for chat in chats if chat[-1] == parent]:
                parent_chats[0].append(turn)
            else:
                chats.append([parent, turn])
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
        expected += [(conv_id, chat, [bodies[turn] for turn in chat]) for chat in chats]
    chats = build_conversations(create_local_df(spark, rows, SCHEMA).repartition(3))
    actual = collect_tuples(chats.select("conv_id", "messages.turn", "messages.text"))
    assert sorted(actual) == sorted(expected)


def test_splits_long_reply_chain_without_losing_messages(spark):
    bodies = [generate_text(turn, 30_000 if turn == 7 else 12) for turn in range(700)]
    texts = [
        bodies[0],
        *(f"> {quoted}\n{text}" for quoted, text in zip(bodies, bodies[1:])),
    ]
    parts = sorted(
        collect_tuples(
            build_conversations(make_thread_df(spark, texts)).select(
                "part", "messages.text", "quoted_links"
            )
        )
    )
    assert [text for _, part, _ in parts for text in part] == bodies
    assert [links for *_, links in parts] == [255, 256, 188]


def test_shared_parent_message_starts_every_branch(spark):
    texts = [
        "Who is in?",
        *(f"> Who is in?\nNumber {turn} is." for turn in range(1, 400)),
    ]
    chats_df = build_conversations(make_thread_df(spark, texts)).select("messages.turn")
    assert sorted(collect_tuples(chats_df)) == [([0, turn],) for turn in range(1, 400)]


def test_handles_nulls_duplicates_ties_and_column_name_conflicts(spark):
    rows = [
        *[(1, 1, "user", "> Later words.\nTwice.")] * 2,
        (1, None, None, None),
        (1, 2, "user", "Later words."),
        (2, 0, "user", "> Twice."),
        (None, 5, "a", "Tied."),
        (None, 5, "b", "Tied."),
    ]
    conflicting_columns = {
        name: lit(0) for name in ("message", "head", "place", "lines", "passages")
    }
    chats_df = build_conversations(
        create_local_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    )
    assert collect_multiset(
        chats_df, "conv_id", "quoted_links", array_join("messages.text", "|")
    ) == Counter(
        [
            (1, 0, "|> Later words.\nTwice.|Later words."),
            (2, 0, "> Twice."),
            (None, 0, "Tied.|Tied."),
        ]
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    assert build_conversations(make_thread_df(spark, [])).isEmpty()
    assert_native(
        spark, monkeypatch, lambda: build_conversations(make_thread_df(spark, THREAD))
    )


def test_conversations_without_quotes_preserve_turn_order(spark, sample_dir):
    expected = connect_duckdb(sample_dir).execute(
        "SELECT conv_id, list(trim(text, e' \\t\\n') ORDER BY turn) FROM conversations GROUP BY 1"
    )
    chats_df = run_chat_formatting(spark, sample_dir).select("conv_id", "messages.text")
    assert sorted(collect_tuples(chats_df)) == sorted(expected.fetchall())
