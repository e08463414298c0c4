import hashlib

from haulmetrics.llm.trie import prefix_trie
from tests.llm.conversations import TURNS, in_order, made_up_turns


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, ends = {}, {}
    for conv, turns in conversations.items():
        said = tuple((role or "", text or "") for _, role, text in turns)
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv)
        ends.setdefault(said, []).append(conv)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].split() if node else [])
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children.get(node, 0),
             leaves[node], saved[node], digest(node)) for node, convs in members.items()}


def test_nodes_equal_those_of_a_plain_trie(spark):
    rows = made_up_turns()
    more = spark.createDataFrame([(5,), (-40,), (2000,), (None,)], "conv_id long")
    want = plain_trie(in_order(rows) | {conv: [] for conv in (-40, 2000)} | {5: in_order(rows).get(5, [])})
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), more).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert max(r.depth for r in found) == 700


def test_many_equal_conversations_end_at_one_node(spark, monkeypatch):
    monkeypatch.setattr("haulmetrics.llm.trie.ENDS_BITS", 3)
    turns = spark.range(-50, 250).selectExpr("id as conv_id", "0L as turn", "'user' as role", "'two words' as text")
    root, only = sorted(prefix_trie(turns).collect(), key=lambda r: r.depth)
    assert (root.n_convs, root.n_leaves, root.saved_tokens, only.saved_tokens) == (300, 1, 598, 598)
    assert only.ends_sha256 == hashlib.sha256(",".join(map(str, range(-50, 250))).encode()).hexdigest()


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
