"""Tests for chat formatting: escaping, prefix tree packing and conversation round trips.

All chat turns are synthetic.
"""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.chat_template import ChatTemplate
from nightledger.llm.chat_trees import ChatPacker
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = ["<s>", "</s>", "[TEXT]", "[INST]", "[/INST]", *"\\<[/s>\na"]


def make_turns_df(spark, conversations: dict):
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows[::-1], TURNS_SCHEMA)


def read_back(packer: ChatPacker, packed) -> dict:
    rows = packed.members.join(packer.read_back(packed.trees), "path_id").collect()
    assert len(rows) == packed.members.count()
    return {row.conv_id: row for row in rows}


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escape_removes_control_strings_and_is_reversible(text):
    template = ChatTemplate()
    escaped = template.escape(text)
    assert not any(
        control in escaped for control in (*template.markers, *template.reserved)
    )
    assert template.unescape(escaped) == text


def test_train_end_includes_end_marker_in_loss_mask(byte_ranks):
    codec = byte_ranks.load()
    token_ids, loss_mask = ChatTemplate(train_end=True).encode_turn(
        "assistant", "hi </s>", codec
    )
    assert ChatTemplate().render(token_ids, codec) == r"<s>assistant[TEXT]hi <\/s></s>"
    assert (
        ChatTemplate().render(list(itertools.compress(token_ids, loss_mask)), codec)
        == r"hi <\/s></s>"
    )


def test_tokens_attend_to_exactly_their_conversation_prefix(spark, byte_ranks):
    system = ("system", "Be brief.")
    question = ("user", "Tea?")
    answer = ("assistant", "Yes.")
    conversations = {
        1: [system, question, answer],
        2: [system, question, ("assistant", "No, thanks.")],
        3: [system, question, answer, ("user", "Milk?"), answer],
        4: [system, ("user", "Coffee?"), answer],
        5: [system, question, answer],
        6: [system],
    }
    packer = ChatPacker(byte_ranks)
    codec = byte_ranks.load()
    packed = packer.pack(make_turns_df(spark, conversations))
    (tree,) = packed.trees.collect()
    assert sorted(path.copies for path in tree.paths) == [1, 1, 1, 1, 2]

    # Expect each token once per distinct turn prefix, with all preceding tokens as its context.
    expected = {}
    for turns in conversations.values():
        context = []
        for depth, turn in enumerate(turns, 1):
            for token, in_loss in zip(*packer.template.encode_turn(*turn, codec)):
                context.append(token)
                expected[(*turns[:depth], len(context))] = (
                    list(context),
                    len(context) - 1,
                    in_loss,
                )
    actual = [
        (
            [tree.token_ids[j] for j in range(i + 1) if i < tree.visible_until[j]],
            position,
            in_loss,
        )
        for i, (position, in_loss) in enumerate(zip(tree.position_ids, tree.loss_mask))
    ]
    assert sorted(actual) == sorted(expected.values())
    assert {
        c: row.turns for c, row in read_back(packer, packed).items()
    } == conversations


def test_common_first_turn_is_split_into_trees_within_max_tokens(spark, byte_ranks):
    system = ("system", generate_text(0, 20))
    conversations = {
        n: [
            system,
            ("user", generate_text(n // 3, 5)),
            ("assistant", generate_text(n, 10)),
        ]
        for n in range(300)
    }
    packer = ChatPacker(byte_ranks, max_tokens=400)
    packed = packer.pack(make_turns_df(spark, conversations))
    sizes = [len(tree.token_ids) for tree in packed.trees.collect()]
    assert max(sizes) <= 400 and 10 < len(sizes) < 60
    assert len(packed.trees.inputFiles()) > 4
    assert {
        c: row.turns for c, row in read_back(packer, packed).items()
    } == conversations


def test_conversations_are_grouped_into_trees_by_first_turn(spark, byte_ranks):
    rows = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi"),
        (2, 7, "user", "Hello"),
        (2, 7, "user", "Tied"),
        (None, None, "user", "Hello"),
        (3, 0, "user", "Tied"),
        (4, 0, "system", "Hello"),
        (5, 0, "user", "Unique"),
        (5, 1, "user", "Hello"),
    ]
    packer = ChatPacker(byte_ranks)
    actual = read_back(packer, packer.pack(spark.createDataFrame(rows, TURNS_SCHEMA)))
    assert actual[1].tree_id == actual[2].tree_id == actual[None].tree_id
    assert len({actual[conv_id].tree_id for conv_id in (1, 3, 4, 5)}) == 4


@pytest.mark.parametrize("role", ["assistant", "user"])
def test_edge_case_texts_round_trip(spark, byte_ranks, role):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "ends in \\",
        generate_text(1, 60_000),
    ]
    packer = ChatPacker(byte_ranks)
    packed = packer.pack(make_turns_df(spark, {1: [(role, text) for text in texts]}))
    row = read_back(packer, packed)[1]
    assert row.turns == [(role, text or "") for text in texts]
    assert row.loss_text == "".join(text or "" for text in texts if role == "assistant")
    assert row.formatted.count("</s>") == len(texts)


def test_handles_edge_case_rows_and_empty_input(spark, byte_ranks):
    rows = [
        (1, None, "user", "no turn"),
        (1, 0, "user", "tie b"),
        (1, 0, "user", "tie a"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (2, 0, None, None),
        (None, 0, "</s>", "no conversation"),
    ]
    packer = ChatPacker(byte_ranks)
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    actual = read_back(packer, packer.pack(with_conflicting_columns(turns_df)))
    assert [text for _, text in actual[1].turns] == [
        "tie a",
        "tie b",
        "twice",
        "twice",
        "no turn",
    ]
    assert actual[1].loss_text == "twicetwice"
    assert actual[2].turns == [("", "")] and actual[None].turns == [
        ("</s>", "no conversation")
    ]
    assert read_back(packer, packer.pack(spark.createDataFrame([], TURNS_SCHEMA))) == {}
