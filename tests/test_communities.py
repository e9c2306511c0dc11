"""Communities: planted groups are found, and hardly any partition has a higher modularity."""

from __future__ import annotations

import random
from collections import Counter

from crateflow.plans.communities import communities


def modularity(weights: dict[tuple[str, str], int], label: dict[str, str]) -> float:
    total, inner, size = sum(weights.values()), Counter(), Counter()
    for (a, b), w in weights.items():
        size[label[a]] += w
        inner[label[a]] += w if label[a] == label[b] else 0
    return sum(inner[c] / total - (size[c] / total) ** 2 for c in size)


def partitions(nodes: list[str]):
    """Every way to split ``nodes`` into groups, as a label for each node."""
    if not nodes:
        yield {}
        return
    first, rest = nodes[0], nodes[1:]
    for label in partitions(rest):
        for group in {*label.values(), first}:
            yield {**label, first: group}


def both_ways(links: dict[tuple[str, str], int]) -> dict[tuple[str, str], int]:
    return links | {(b, a): w for (a, b), w in links.items()}


def found(spark, nodes, weights):
    rows = [(a, b, w) for (a, b), w in weights.items()]
    got = communities(spark.createDataFrame([(n,) for n in nodes], "artist_id string"), spark.createDataFrame(rows, "a string, b string, w long")).collect()
    label = {r.artist_id: r.community_id for r in got}
    assert len(got) == len(label) == len(nodes)
    sizes = Counter(label.values())
    for r in got:
        assert r.community_size == sizes[r.community_id]
        assert r.community_id == min(n for n in label if label[n] == r.community_id)
    for community in sizes:  # reachable over members alone
        reached, open_ends = {community}, [community]
        while open_ends:
            end = open_ends.pop()
            near = {b for a, b in weights if a == end and label[b] == community} - reached
            reached |= near
            open_ends += near
        assert len(reached) == sizes[community]
    return label


def test_planted_groups(spark):
    links = {(f"{g}{i}", f"{g}{j}"): 3 for g in "abc" for i in range(5) for j in range(i)}
    links |= {("a0", "b0"): 1, ("b1", "c1"): 1, ("c2", "a2"): 1}
    weights = both_ways(links)
    label = found(spark, sorted({a for a, _ in weights} | {"alone"}), weights)
    assert label == {**{f"{g}{i}": f"{g}0" for g in "abc" for i in range(5)}, "alone": "alone"}


def test_close_to_the_best_partition(spark):
    draw = random.Random(8)
    nodes = list("abcdefgh")
    weights = both_ways({(a, b): draw.randint(1, 4) for a in nodes for b in nodes if a < b and draw.random() < 0.4})
    nodes = sorted({a for a, _ in weights})
    best = max(modularity(weights, label) for label in partitions(nodes))
    assert modularity(weights, found(spark, nodes, weights)) > best - 0.05


def test_no_links(spark):
    assert found(spark, ["x", "y"], {}) == {"x": "x", "y": "y"}
