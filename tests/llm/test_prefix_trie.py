"""The prefix tree against one built node by node."""

import hashlib
import random
import re

from followscope.llm.prefix_trie import conversation_prefixes

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth int"


def tree(conversations):
    """Rows of all nodes of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, own in members.items():
        subtree = [x for x in members if x[: len(node)] == node]
        words = lambda x: len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) if x else 0
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append(
            (
                min(own),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(own),
                sum(len(x) == len(node) + 1 for x in subtree),
                sum(not any(y[:-1] == x for y in members if y) for x in subtree),
                sum((len(members[x]) - 1) * words(x) for x in subtree),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def test_nodes_equal_brute_force(spark, tmp_path):
    # Made-up chats of few different turns, so that prefixes are shared at every depth.
    made = random.Random(3)
    says = [("user", "a b"), ("user", "a  b c"), ("usera", " b"), ("", ""), ("bot", "é x\ty")]
    chats = {made.randrange(-(10**6), 10**6): [made.choice(says[: made.randint(1, 5)]) for _ in range(made.choice((1, 2, 3, 5, 8, 17)))] for _ in range(150)}
    chats |= {c: [says[0]] * 9 for c in range(2_000_000, 2_000_040)} | {5_000_000: [], 5_000_001: [says[1]] * 70}
    rows = [(c, None if k == 0 else k * 3, r or None, t or None, 0) for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    made.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", 0))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    got = conversation_prefixes(spark, spark.createDataFrame(rows, COLUMNS).repartition(5), str(tmp_path), ids)
    assert sorted(map(tuple, got.collect())) == tree(chats)


def test_ids_of_many_pieces(spark, tmp_path):
    chats = {c: [("user", "hello")] for c in range(-200_000, 200_000, 5000)}
    rows = spark.createDataFrame([(c, 0, *t[0], 0) for c, t in chats.items()], COLUMNS)
    assert sorted(map(tuple, conversation_prefixes(spark, rows, str(tmp_path)).collect())) == tree(chats)


def test_empty_table(spark, tmp_path):
    assert conversation_prefixes(spark, spark.createDataFrame([], COLUMNS), str(tmp_path)).count() == 0
