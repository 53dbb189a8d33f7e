"""The conversation trie against a plain one; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from tripworks.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain(turns, ids=()):
    conversations = {c: [] for c in ids}
    for c, _, role, text in sorted(turns, key=lambda x: (x[0], x[1] is not None, x[1] or 0)):
        conversations.setdefault(c, []).append((role or "", text or ""))
    members, below = defaultdict(list), defaultdict(set)
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
            if d:
                below[tuple(said[:d - 1])].add(tuple(said[:d]))
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        inside, last = members[node], node[-1][1] if node else ""
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = sum(saved[x] for x in below[node]) + (len(inside) - 1) * len(last.encode())
        ends = ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(node))))
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(below[node]), leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(spark, turns, ids=None):
    rows = spark.createDataFrame([(*x, "an own column") for x in turns], TURNS).repartition(3)
    found = prefix_trie(rows, None if ids is None else spark.createDataFrame([(x,) for x in ids], "conv_id bigint"))
    return sorted(map(tuple, found.collect()), key=str)


def test_shared_prefixes_nulls_and_copies(spark):
    said = [("user", "héllo"), ("assistant", "hi"), (None, None), ("user", "x" * 5000), ("", "bye")]
    turns = [(c, t or None, *said[(t * (c % 4) + t) % 5]) for c in range(40) for t in range(c % 7)]
    turns += [(c, t, *said[t]) for c in range(5000, 5300) for t in range(4)]  # one large group of copies
    assert trie(spark, turns, range(45)) == plain(turns, range(45))
    assert trie(spark, turns) == plain(turns)


def test_long_conversations_are_split_over_tasks(spark):
    long = [(c, t, "user", str(t % 3)) for c in (7, 8, 9) for t in range(3000 - c)] + [(8, 5000, "user", "end")]
    assert trie(spark, long) == plain(long)


def test_no_conversations(spark):
    assert trie(spark, []) == []
    assert trie(spark, [], [3, 1]) == plain([], [3, 1])
    assert trie(spark, [(None, 1, "user", "a")]) == []


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = [(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a")]
    assert trie(spark, turns) == plain(turns)
