"""The tree of shared beginnings, against a plain version over small invented conversations."""

import hashlib
from collections import defaultdict

from dealsight.llm.prefix_tree import prefix_tree, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string, id string"


def plain_tree(rows, others=()):
    """The expected rows, from whole conversations in memory."""
    conversations = {c: [] for c in others}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        turns = tuple(t[2:] for t in sorted(turns))
        ends[turns].append(conv)
        for n in range(len(turns) + 1):
            members[turns[:n]].append(conv)
            if n:
                kids[turns[:n - 1]].add(turns[:n])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
        saved[node] = sum(saved[k] for k in kids[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return {(min(convs), len(node)): (min(members[node[:-1]]) if node else None, len(convs), len(kids[node]), leaves[node],
                                      saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, convs in members.items()}


def found(tree):
    rows = tree.collect()
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    return {(r[0], r[1]): tuple(r)[2:] for r in rows}


def test_tree_equals_a_plain_version(spark):
    # Made-up chat turns: a common beginning, a deep chain, many equal conversations, nulls, ties and repeated rows.
    rows = [(c, t, "user", f"turn {t if t < 3 else c % 4 * t}", "x", None) for c in range(20) for t in range(c % 7)]
    rows += [(100, t, "user", "again", "x", "y") for t in range(70)] + [(101, t, "user", "again", "x", "y") for t in range(50)]
    rows += [(c, 0, "user", "Hello", "x", "y") for c in range(200, 1300)]
    rows += [(30, None, None, None, "x", "y"), (30, 0, "user", "b", "x", "y"), (30, 0, "user", "a", "x", "y"),
             (31, 1, "", "", None, "y"), (31, 2, "user", "a", "x", "y"), (None, 0, "user", "lost", "x", "y"),
             (32, 5, "user", "é" * 70_000, "x", "y"), (32, 5, "user", "é" * 70_000, "x", "y")]
    others = [0, 7, 5000]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in others], "conv_id long"))
    assert found(tree) == plain_tree(rows, others)


def test_no_conversation_gives_no_node(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_totals_of_chains_and_wide_nodes(spark):
    """Two chains of 300 nodes below one root, one of them with 50 leaves at its end."""
    parents = {1: None, **{n: n - 1 for n in range(2, 302)}, 302: 1, **{n: n - 1 for n in range(303, 602)},
               **{n: 601 for n in range(602, 652)}}
    depth, kids, total = {}, defaultdict(int), defaultdict(int)
    for n, parent in parents.items():
        depth[n] = depth.get(parent, -1) + 1
        kids[parent] += 1
    for n in sorted(parents, key=depth.get, reverse=True):
        total[n] += n
        total[parents[n]] += total[n]
    tree = spark.createDataFrame([(n, p, depth[n], kids[n], n) for n, p in parents.items()],
                                 "id long, parent long, depth long, kids long, weight long")
    assert {r.id: r.weight for r in subtree_totals(tree, ["weight"]).collect()} == {n: total[n] for n in parents}
