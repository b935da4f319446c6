"""Connected components against a union of sets, on chains, stars, rings and random links."""

import random

import pytest

from tidemark.llm.components import connected_components


def brute_force(links):
    least = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def random_links():
    deal = random.Random(5)
    return [(deal.randrange(-60, 60), deal.randrange(-60, 60)) for _ in range(50)]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(2, 1), (1, 2), (2, 1)],
        [(i, i + 1) for i in range(20)],
        [(9, i) for i in range(9)] + [(20, 21), (22, 20), (21, 22)],
        random_links(),
    ],
    ids=["empty", "repeated", "chain", "star and ring", "random"],
)
def test_components_equal_a_union_of_sets(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = brute_force([link for link in links if link[0] != link[1]])
    assert sorted(map(tuple, found)) == sorted(expected.items())
