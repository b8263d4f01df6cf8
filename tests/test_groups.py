"""Groups of editors against a search that compares all pairs."""

import os
import random
from itertools import combinations

import pytest

from tallystream.operators import groups


def joined(pairs):
    """Every node of the links with the smallest node it can reach and the number of nodes there."""
    near, found = {}, {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    for node in sorted(near):
        if node not in found:
            group, waiting = {node}, [node]
            while waiting:
                new = near[waiting.pop()] - group
                group |= new
                waiting += new
            found |= {member: (node, len(group)) for member in group}
    return found


def plain_search(rows, shared, overlap):
    sets = {}
    for user, title in rows:
        sets.setdefault(user, set()).add(title)
    return joined((a, b) for a, b in combinations(sets, 2) if (n := len(sets[a] & sets[b])) >= shared
                  and 100 * n >= overlap * len(sets[a] | sets[b]))


def search(articles, shared, overlap):
    return {r.user: (r.group_id, r.editors) for r in groups.editor_groups(articles, shared, overlap).collect()}


@pytest.mark.parametrize("shared, overlap", [(3, 30), (1, 60), (2, 0), (4, 100)])
def test_groups_of_made_up_editors(spark, monkeypatch, shared, overlap):
    monkeypatch.setattr(groups, "BLOCK", 7)  # so that busy articles are dealt out
    rng = random.Random(shared)
    titles = [f"T{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    rows = {(f"ü{u}" if u % 9 == 0 else f"u{u}", t) for u in range(150)
            for t in rng.choices(titles, weights, k=rng.choice([1, 3, 5, 8, 20, 60]))}
    rows |= {(f"twin{u}", f"own{t}") for u in range(30) for t in range(12)}
    found = search(spark.createDataFrame(sorted(rows), "user string, title string"), shared, overlap)
    assert found == plain_search(rows, shared, overlap) and found


def test_long_chains_and_stars_are_connected(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(200)] + [(2001, 2000), (5, 5)]
    random.Random(2).shuffle(links)
    found = groups.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.member: r.group for r in found} == {n: g for n, (g, _) in joined(x for x in links if x[0] != x[1]).items()}
    assert len(found) == 301 + 201 + 2


def test_no_links_give_no_groups(spark):
    none = spark.createDataFrame([("u", "t"), ("v", "t")], "user string, title string")
    assert search(none, 3, 30) == {} == search(none.where("false"), 3, 30)
