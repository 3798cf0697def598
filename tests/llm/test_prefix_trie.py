"""The conversation trie equals a count of all beginnings."""

import random
from collections import defaultdict
from hashlib import sha256

from votedelta.llm import prefix_trie


def _tree(conversations):
    """Depth, smallest id, parent's, conversations, children, leaves, saved words
    and ends of every beginning."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[conversations[c][:depth]].append(c)
    rows = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n)
        ends = ",".join(str(c) for c in convs if conversations[c] == node)
        rows.append((len(node), convs[0], members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved,
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def _nodes(found):
    return sorted((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found.collect())


def test_random_conversations(spark, monkeypatch):
    draw = random.Random(5)
    for held in (500_000, 40):
        monkeypatch.setattr(prefix_trie, "TURNS_HELD", held)
        conversations = {c: tuple((draw.choice("ua"), " ".join("x" * draw.randint(1, 2))) for _ in range(draw.choice([0, 1, 3, 6, 11]))) for c in range(-20, 150)}
        rows = [(c, turn, role, text, "") for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
        draw.shuffle(rows)
        turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
        everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        assert _nodes(prefix_trie.prefix_trie(turns, everyone)) == _tree(conversations)


def test_long_copies_share_one_way(spark):
    way = tuple(("u", f"w{i}") for i in range(700))
    conversations = {c: way[:c] for c in (1, 64, 65, 650, 700)} | {701: way}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert _nodes(found) == _tree(conversations)


def test_odd_rows(spark):
    kind = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "u", "a"), (1, 2, None, None), (2, 1, "u", "a"), (2, 3, "", ""), (None, 1, "u", "a"), (3, 1, "u", "a"), (3, 1, "u", "a"), (4, 0, "ua", "")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, kind))
    a, same = ("u", "a"), ("", "")
    assert _nodes(found) == _tree({1: (a, same), 2: (a, same), 3: (a, a), 4: (("ua", ""),)})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], kind)).count() == 0
