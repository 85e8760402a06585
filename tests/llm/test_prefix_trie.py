"""Test sparse tables and the conversation prefix trie against brute force. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, to_sorted_rows
from tests.llm.corpora import NO_BROADCAST_CONF, create_df
from tests.sessions import configured
from wickline.llm.prefix_trie import PrefixTrie, collect_turns
from wickline.llm.queries import conversation_prefixes, trie_report
from wickline.llm.queries_sql import CONVERSATION_PREFIXES
from wickline.llm.range_minimum import SparseTable

CONVERSATION_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>"


def brute_force_prefix_report(conversations: dict[int, tuple]) -> list[tuple]:
    """Compute the expected report rows by enumerating every prefix in a dictionary."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    rows = []
    for prefix, conv_ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        n_leaves = sum(not children[node] for node in subtree)
        words_saved = sum(
            (len(members[node]) - 1) * len(node[-1][1].split())
            for node in subtree
            if node
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        )
        id_fields = (
            conv_ids[0],
            len(prefix),
            members[prefix[:-1]][0] if prefix else None,
        )
        rows.append(
            (
                *id_fields,
                len(conv_ids),
                len(children[prefix]),
                n_leaves,
                words_saved,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return to_sorted_rows(rows)


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values, np.int64))
    positions = np.arange(len(values) + 1)
    starts, stops = np.triu_indices(len(positions), 1)
    assert table.minimum(starts, stops).tolist() == [
        min(values[start:stop]) for start, stop in zip(starts, stops)
    ]
    bounds = [
        -1,
        *(pos for pos, value in enumerate(values) if value < threshold),
        len(values),
    ]
    assert table.reach_left(positions, threshold).tolist() == [
        max(bound for bound in bounds if bound < pos) + 1 for pos in positions
    ]
    assert table.reach_right(positions, threshold).tolist() == [
        min(bound for bound in bounds if bound >= pos) for pos in positions
    ]


def test_report_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        conversation_prefixes(spark, corpus_dir), corpus_dir, CONVERSATION_PREFIXES
    )


@pytest.mark.parametrize(
    ("block", "lookups"), [(1, {}), (7, NO_BROADCAST_CONF), (1000, {})]
)
def test_nodes_match_brute_force_for_any_block_size(spark, block, lookups):
    rng = random.Random(block)
    turn_pool = [("system", "be brief and kind")] * 3 + [
        ("user", "hi there"),
        ("use", "rhi there"),
        ("", ""),
        ("bot", "ok"),
    ]
    turns = [tuple(rng.choices(turn_pool, k=rng.randrange(7))) for _ in range(200)]
    turns += [tuple(turn_pool[2:5])] * 100 + [
        tuple(turn_pool * 20),
        tuple(turn_pool * 30),
    ]
    conversations = dict(zip(rng.sample(range(-500, 2000), len(turns)), turns))
    with configured(spark, lookups):
        trie = PrefixTrie.build(
            spark.createDataFrame(conversations.items(), CONVERSATION_SCHEMA), block
        )
        assert to_sorted_rows(trie_report(trie)) == brute_force_prefix_report(
            conversations
        )
    terminal_ids = trie.endings.toArrow()["ends"].to_pylist()
    assert (
        sorted(sum(terminal_ids, [])) == sorted(conversations)
        and max(map(len, terminal_ids)) <= block
    )


def test_empty_conversations_end_at_childless_root(spark):
    trie = PrefixTrie.build(
        spark.createDataFrame(
            [(9, None), (10, []), (None, [("user", "hi")])], CONVERSATION_SCHEMA
        )
    )
    assert to_sorted_rows(trie_report(trie)) == [
        (9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())
    ]


def test_collect_turns_orders_deterministically_and_ignores_extra_columns(spark):
    turns = [
        (2, "b", "last"),
        (None, None, "first"),
        (1, "b", None),
        (1, "a", "tied"),
        (1, "a", "tied"),
    ]
    schema = "conv_id int, turn int, role string, text string, said string"
    (conversation,) = collect_turns(
        create_df(spark, [(7, *turn, "x") for turn in turns], schema)
    ).collect()
    assert conversation == (
        7,
        [("", "first"), ("a", "tied"), ("a", "tied"), ("b", ""), ("b", "last")],
    )


def test_members_have_contiguous_ranks_and_node_turns_reconstruct_conversations(spark):
    rng = random.Random(5)
    turn_pool = [("system", "be brief"), ("user", "hi"), ("", "")]
    conversations = {
        conv_id: tuple(rng.choices(turn_pool, k=rng.randrange(5)))
        for conv_id in range(-9, 70)
    }
    df = spark.createDataFrame(conversations.items(), CONVERSATION_SCHEMA).selectExpr(
        "*", "'own' depth", "'own' text"
    )
    trie = PrefixTrie.build(df, block_conversations=6)
    ranks, ids_by_rank = zip(*sorted(trie.order.select("rank", "conv_id").collect()))
    nodes = {(node.conv_id, node.depth): node for node in trie.with_turns(df).collect()}

    def rebuild_prefix(conv_id: int, depth: int) -> tuple:
        node = nodes[conv_id, depth]
        return (
            (*rebuild_prefix(node.parent_conv_id, depth - 1), (node.role, node.text))
            if depth
            else ()
        )

    def find_members(conv_id: int, depth: int) -> list[int]:
        return [
            other_id
            for other_id, turns in conversations.items()
            if turns[:depth] == rebuild_prefix(conv_id, depth)
        ]

    assert list(ranks) == list(range(len(conversations)))
    for node_key, node in nodes.items():
        assert sorted(
            ids_by_rank[node.first_rank : node.first_rank + node.n_convs]
        ) == find_members(*node_key)
    assert {
        conv_id: rebuild_prefix(*node_key)
        for *node_key, terminal_ids in trie.endings.collect()
        for conv_id in terminal_ids
    } == conversations
    first_turn_key = min(node_key for node_key in nodes if node_key[1] == 1)
    assert sorted(
        row.conv_id for row in trie.members(*first_turn_key).collect()
    ) == find_members(*first_turn_key)
    assert trie.members(1000, 1).isEmpty()
