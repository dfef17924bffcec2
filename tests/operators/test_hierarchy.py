import random

import pytest

from tablewright.frames import create_local_df
from tablewright.operators.hierarchy import find_roots
from tests.support import bag, rows


def walk_to_root(node, parents):
    current, visited = node, set()
    while parents[current] in parents:
        if current in visited:
            return node, None, None
        visited.add(current)
        current = parents[current]
    return node, current, len(visited)


def random_parent_map(size):
    rng = random.Random(size)
    return {
        node: rng.choice([None, *rng.sample(range(size + 5), 20)])
        for node in range(size)
    }


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param({}, id="empty"),
        pytest.param({1: 1, 2: 3, 3: 2, 4: 3}, id="only loops"),
        pytest.param(
            {node: node - 1 for node in range(5)},
            id="chain as long as one pass reaches",
        ),
        pytest.param(
            {node: node - 1 for node in range(300)} | {-7: -8, -8: -7},
            id="long chain beside a loop",
        ),
        pytest.param(random_parent_map(400), id="random"),
    ],
)
def test_find_roots_matches_reference_traversal(spark, parents):
    roots_df = find_roots(
        create_local_df(spark, parents.items(), "id bigint, owner bigint"),
        "id",
        "owner",
    )
    assert rows(roots_df) == bag(*(walk_to_root(node, parents) for node in parents))
