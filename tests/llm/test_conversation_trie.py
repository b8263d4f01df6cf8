"""The prefix trie against one built in memory.  All turns are made up for the tests."""

import random
from hashlib import sha256

import pytest

from tallystream.llm import conversation_trie as ct

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(turns, conversations):
    paths = {c: [] for c in conversations}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        if conv is not None:
            paths.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        childless = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:-1] == n for m in subtree)]
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in subtree), len(childless),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n),
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up_turns(seed, n=60):
    rng, turns = random.Random(seed), []
    for conv in rng.sample(range(-20, 1000), n):
        for turn in range(rng.randrange(1, 7)):
            turns.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "grüß dich", None, f"only {conv}"])))
    copy = [(None, "user", "same"), (None, "user", "also same"), (4, None, "x"), (4, "a", "x"), (9, "user", "end")]
    turns += [(2000 + i, *t) for i in range(25) for t in copy] + [(3000, *t) for t in copy[:3]]
    return turns + [(None, 1, "user", "no conversation"), (4000, 1, "user", "y" * 100_000)]


def trie(spark, turns, conversations=None):
    ids = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in ct.prefix_trie(spark.createDataFrame(turns, TURNS), ids).collect()), key=repr)


def test_trie_equals_plain_trie(spark):
    turns = made_up_turns(1)
    assert trie(spark, turns, [t[0] for t in turns] + [5000, 5001]) == plain_trie(turns, [5000, 5001])


@pytest.mark.parametrize("turns,conversations", [([], []), ([(7, 1, "user", "a"), (7, 2, "user", "b")], None), ([], [3]), ([], [3, 4])])
def test_few_conversations(spark, turns, conversations):
    assert trie(spark, turns, conversations) == plain_trie(turns, conversations or [])


def test_trie_is_right_where_the_sketch_errs(spark, monkeypatch):
    # One counter in each row of the sketch is above one by mistake, so a node amid a tail looks shared.
    real = ct.mark_shared

    def marked(prefixes):
        wrong = ct.F.expr("conv_id = 7 AND depth = 3"), ct.F.expr("conv_id = 7 AND depth = 4")
        return (real(prefixes).withColumn("shared", ct.F.col("shared") | wrong[0])
                .withColumn("parent_shared", ct.F.col("parent_shared") | wrong[1]))

    monkeypatch.setattr(ct, "mark_shared", marked)
    turns = [(c, t, "user", "hi" if t == 0 else f"{c} {t}") for c in (5, 7) for t in range(5)]
    assert trie(spark, turns) == plain_trie(turns, [])


def test_ids_are_joined_in_chunks(monkeypatch):
    monkeypatch.setattr(ct, "IDS_IN_CHUNK", 2)
    rows = [{"depth": d, "key1": k, "key2": 0, "conv_id": c} for d, k, c in
            [(1, 5, -3), (1, 5, 2), (1, 5, 10), (1, 6, 1), (2, 6, 1), (2, 6, 4)]]
    batch = ct.pa.RecordBatch.from_pylist(rows)
    found = [r for b in ct._hash_ids(ct._join_ids(iter([batch.slice(0, 2), batch.slice(2)]))) for r in b.to_pylist()]
    digest = lambda ids: sha256(ids.encode()).hexdigest()
    assert [r["ends_sha256"] for r in found] == [digest("-3,2,10"), digest("1"), digest("1,4")]


def test_a_full_sketch_only_shuffles_more(monkeypatch):
    monkeypatch.setattr(ct, "SKETCH_BITS", 16)
    rng = ct.np.random.default_rng(1)
    keys = rng.integers(-2**63, 2**63 - 1, (2, 5000))
    batch = ct.pa.RecordBatch.from_arrays([ct.pa.array(ct.np.append(k, k[:100])) for k in keys], names=["key1", "key2"])
    halves = [p for half in (batch.slice(0, 2500), batch.slice(2500)) for p in ct.sketch_keys(iter([half]))]
    bits = {r["piece"]: ct.np.unpackbits(ct.np.frombuffer(r["counters"], ct.np.uint8)) for b in ct.merge_sketches(iter(halves)) for r in b.to_pylist()}
    above_one = bits[0][ct._cells(batch["key1"])] & bits[1][ct._cells(batch["key2"])]
    assert above_one[:100].all() and above_one[5000:].all() and above_one.mean() < 0.1
