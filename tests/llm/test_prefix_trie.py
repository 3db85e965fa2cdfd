"""Test the radix tree against a dict and the trie against brute-force prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from operator import add

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import size, split

from newsloom.llm import queries
from newsloom.llm.prefix_trie import NODE_STAT_COLUMNS, TrieLimits, build_trie
from newsloom.llm.radix_tree import Node4, Node16, Node48, Node256, RadixTree
from tests.llm.rows import TURNS_SCHEMA, prose, table
from tests.llm.sql import run_sql_on_tables
from tests.support import assert_rows, collect_by_key, collect_rows, settings

TINY_LIMITS = TrieLimits(band_turns=3, tree_bytes=200, turns_per_task=5)
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def reference_trie_nodes(conversations):
    """Yield the expected trie node rows for ``{conv_id: tuple of (role, text)}`` by enumerating every prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    children = {
        node: {conversations[n][: len(node) + 1] for n in conv_ids} - {node}
        for node, conv_ids in ids_by_prefix.items()
    }
    for node, conv_ids in ids_by_prefix.items():
        subtree = {
            conversations[n][:depth]
            for n in conv_ids
            for depth in range(len(node), len(conversations[n]) + 1)
        }
        terminal_ids = ",".join(str(n) for n in conv_ids if conversations[n] == node)
        yield {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": len(children[node]),
            "n_leaves": sum(not children[prefix] for prefix in subtree),
            "saved_tokens": sum(
                (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
        }


def assert_trie_matches(trie, conversations):
    actual = trie.with_end_digests().select(*NODE_STAT_COLUMNS, "ends_sha256")
    assert_rows(actual, reference_trie_nodes(conversations), ["conv_id", "depth"])


def reconstruct_conversations(nodes, ends):
    nodes = collect_by_key(nodes, "node_id")
    conversations = {}
    for conv_id, node_id in collect_by_key(ends, "conv_id", "node_id").items():
        conversations[conv_id] = ()
        while (node := nodes[node_id])["depth"]:
            conversations[conv_id], node_id = (
                (node["role"], node["text"]),
                *conversations[conv_id],
            ), node["parent_id"]
    return conversations


def test_radix_tree_is_sorted_map_with_path_compression():
    rng = random.Random(0)
    tree = RadixTree()
    expected = defaultdict(int)
    for value in range(1, 4000):
        key = bytes(
            rng.choices(
                rng.choice([[0, 1, 255], range(30), range(256)]), k=rng.randrange(7)
            )
        )
        tree.insert(key, value, add)
        expected[key] += value

    def collect_items(path, node, child_items):
        assert node.value is not None or len(child_items) > 1
        return sum(child_items, [] if node.value is None else [(path, node.value)])

    assert tree.fold(collect_items) == sorted(expected.items())


def test_node_grows_from_node4_to_node256():
    tree, node_types = RadixTree(), []
    tree.insert(b"opening", 0, add)
    for byte in random.Random(0).sample(range(256), 256):
        tree.insert(b"opening%ctail" % byte, byte, add)
        (branch,) = tree.root.children
        node_types.append(type(branch.children))
        assert (branch.prefix, branch.children.find(byte).prefix) == (
            b"opening",
            b"%ctail" % byte,
        )
    assert node_types == [Node4] * 4 + [Node16] * 12 + [Node48] * 32 + [Node256] * 208
    assert [child.value for child in branch.children] == list(range(256))


@pytest.mark.parametrize("limits", [TrieLimits(), TINY_LIMITS])
def test_random_conversations_with_shared_prefixes_and_duplicates(spark, limits):
    rng, conversations = random.Random(1), {}

    def make_turns(n_turns):
        texts = ["Hi", "Olá \U0001f600", "", prose(rng.random(), 3)]
        return tuple(
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(n_turns)
        )

    duplicate_conv = make_turns(6)
    long_conv = make_turns(40)
    for conv_id in rng.sample(range(-900, 3000), 400):
        base_conv = rng.choice(
            [duplicate_conv[:1], long_conv, (), *list(conversations.values())[-3:]]
        )
        forked_conv = base_conv[: rng.randrange(len(base_conv) + 1)] + make_turns(
            rng.randrange(4)
        )
        conversations[conv_id] = duplicate_conv if conv_id % 3 == 0 else forked_conv
    rows = [
        (n, 2 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    conv_ids = table(spark, zip(conversations), TURNS_SCHEMA)
    with settings(spark, MANY_PARTITIONS_CONF):
        trie = build_trie(turns_df, conv_ids, limits=limits)
    assert () in conversations.values()
    assert_trie_matches(trie, conversations)
    assert (
        reconstruct_conversations(trie.with_turns(turns_df), trie.ends) == conversations
    )


def test_handles_edge_case_rows(spark, join_mode):
    long_text = prose(0, 40_000)
    min_id = -(2**63)
    max_id = 2**63 - 1
    rows = [
        (max_id, 5, "a", long_text),
        (max_id, None, None, None),
        (min_id, 0, "", ""),
        (min_id, 1, "a", long_text),
    ]
    rows += [(1, 0, "a", "b")] * 2 + [
        (2, 0, "a", "b"),
        (3, 0, "ab", ""),
        (4, 0, "", "ab"),
        (None, 0, "a", "lost"),
    ]
    rows += [(5, 0, None, ""), (5, 1, "a", f"{long_text}!")]
    expected = dict.fromkeys([min_id, max_id], (("", ""), ("a", long_text))) | {
        5: (("", ""), ("a", f"{long_text}!"))
    }
    expected |= {
        1: (("a", "b"),) * 2,
        2: (("a", "b"),),
        3: (("ab", ""),),
        4: (("", "ab"),),
    }
    assert_trie_matches(build_trie(table(spark, rows, TURNS_SCHEMA)), expected)


def test_breaks_turn_ties_deterministically_and_uses_custom_size_function(spark):
    rows = [
        (1, 0, "user", "one two"),
        (1, 0, "user", "three"),
        (2, 7, "user", "three"),
        (2, 7, "user", "one two"),
    ]
    nodes = build_trie(
        table(spark, rows, TURNS_SCHEMA), size=lambda text: size(split(text, " "))
    ).nodes
    assert collect_by_key(nodes, "depth", "n_convs") == {0: 2, 1: 2, 2: 2}
    assert collect_by_key(nodes, "depth", "saved_tokens")[0] == 3


def test_empty_input_has_root_only_when_conv_ids_are_given(spark):
    empty_df = table(spark, [], TURNS_SCHEMA)
    assert collect_rows(build_trie(empty_df).with_end_digests()) == []
    assert_trie_matches(
        build_trie(empty_df, table(spark, [(4,), (4,), (None,), (10,)], TURNS_SCHEMA)),
        {4: (), 10: ()},
    )


def test_conversation_trie_query_matches_sql_and_publishes_all_conversations(
    spark, small_dir, store
):
    turns = pq.read_table(f"{small_dir}/conversations.parquet")
    expected = run_sql_on_tables(
        queries.TRIE_NODES_SQL,
        turns=turns,
        members="SELECT DISTINCT conv_id FROM turns",
    )
    assert_rows(
        queries.conversation_trie(spark, small_dir, store.root),
        expected,
        ["conv_id", "depth"],
    )
    conversations = defaultdict(tuple)
    published = store.load("datasets/trie")
    for row in turns.sort_by("turn").to_pylist():
        conversations[row["conv_id"]] += ((row["role"], row["text"]),)
    assert (
        reconstruct_conversations(published.table("nodes"), published.table("ends"))
        == conversations
    )
