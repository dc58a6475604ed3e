"""The prefix trie against one that is built turn by turn from small conversations."""

from hashlib import sha256
from random import Random

import pytest

from sequin.llm.prefix_trie import MEMBERS, prefix_trie, turn_sequences

TURNS = "conv_id long, turn int, role string, text string, ids string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_nodes(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        found.append((
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def nodes(trie):
    return sorted((tuple(r) for r in trie.select(*COLUMNS).collect()), key=str)


def made_up_chats(count, seed=3):
    """Invented chat turns, many of them shared."""
    r = Random(seed)
    turns = [("user", "hi"), ("assistant", "é"), ("user", ""), ("", "hi"), ("user", "how?\n")]
    return {k * 3: [turns[min(r.randrange(9), 4)] for _ in range(r.randrange(6))] for k in range(count)}


@pytest.mark.parametrize("container", [5_000, 7, 1])
def test_nodes_equal_a_plain_trie(spark, container):
    chats = made_up_chats(70)
    chats |= {9_000 + k: [("user", "same")] * 3 for k in range(5)} | {MEMBERS * 3 + k: [("user", "same")] * 3 for k in range(4)}
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    Random(1).shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", "x"))
    sequences = turn_sequences(spark.createDataFrame(rows, TURNS))
    told = {c: turns for c, turns in chats.items() if turns}
    assert nodes(prefix_trie(sequences, container)) == plain_nodes(told)


def test_conversations_without_turns_are_members_of_the_root(spark):
    rows = [(4, [], []), (2, [], []), (3, [b"a"], [5]), (9, [b"a"], [5])]
    sequences = spark.createDataFrame(rows, "conv_id long, ids array<binary>, sizes array<long>")
    root, a = nodes(prefix_trie(sequences))
    assert root == (2, 0, None, 4, 1, 1, 5, sha256(b"2,4").hexdigest())
    assert a == (3, 1, 2, 2, 0, 1, 5, sha256(b"3,9").hexdigest())
    assert prefix_trie(sequences.limit(0)).count() == 0


def test_equal_turn_numbers_and_repeated_rows_keep_all_turns(spark):
    rows = [(1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (1, 0, "user", "b", "x"), (2, 0, "user", "b", "x"), (2, 0, "user", "a", "x"), (2, 0, "user", "a", "x")]
    found = turn_sequences(spark.createDataFrame(rows, TURNS)).collect()
    assert len(found[0]["ids"]) == 3 and found[0]["ids"] == found[1]["ids"]
