import math
import random

import numpy as np
import pytest

from harrow.llm.hard_negatives import CoverNode, lifted, mine_hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int"


def brute_force(rows, step, positives=5, negatives=10):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for a in whole:
        if a % step:
            continue
        v, label = whole[a]
        scores = sorted((-product(v, w), i, other == label) for i, (w, other) in whole.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2]][:positives]:
            fits = [(s, i) for s, i, same in scores if not same and -30 * ps <= -100 * s <= -90 * ps][:negatives]
            found |= {(a, p, rank, i, -ps, -s) for rank, (s, i) in enumerate(fits, 1)}
    return found


def clustered(rng, n, width):
    """Vectors around a few centres, of different lengths, with copies and zeros among them."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre, spread = rng.choice(centres), rng.choice([0.0, 0.05, 0.5])
        rows.append((i, [c + rng.gauss(0, spread) if spread else c for c in centre], rng.randrange(4)))
    rows[3] = (3, [0.0] * width, 1)
    return rows


@pytest.mark.parametrize("n, width", [(700, 6), (5000, 3)])
def test_negatives_equal_brute_force(spark, n, width):
    rows = clustered(random.Random(n), n, width)
    odd = [(n, None, 1), (n + 1, [1.0, None, 0.0], 1), (n + 2, [math.nan] * width, 1), (None, [1.0] * width, 1), (n + 3, [1.0] * width, None)]
    vectors = spark.createDataFrame(rows + odd, COLUMNS)
    found = [tuple(r) for r in mine_hard_negatives(vectors, vectors["vec_id"] % 50 == 0).collect()]
    assert len(set(found)) == len(found)
    assert set(found) == brute_force(rows, 50)


def test_random_directions_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(20)], rng.randrange(10)) for i in range(600)]
    vectors = spark.createDataFrame(rows, COLUMNS)
    found = {tuple(r) for r in mine_hard_negatives(vectors, vectors["vec_id"] % 100 == 0).collect()}
    assert found == brute_force(rows, 100)


def test_nothing_to_find(spark):
    for rows in ([], [(0, [1.0], 1)], [(0, None, None)]):
        vectors = spark.createDataFrame(rows, COLUMNS)
        assert mine_hard_negatives(vectors, vectors["vec_id"] % 100 == 0).collect() == []


def test_cover_tree_holds_every_row_within_its_radius():
    points = np.floor(256 * np.random.default_rng(1).normal(size=(3000, 2)))
    flat = lifted(points, np.sqrt((points**2).sum(axis=1)).max())
    waiting, held = [CoverNode(flat, np.arange(len(points)))], []

    def below(node):
        return np.concatenate([node.rows, *map(below, node.children)]).astype(int)

    while waiting:
        node = waiting.pop()
        rows = below(node)
        assert np.sqrt(((flat[rows] - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-3
        assert all(child.radius <= node.radius / 2 + 1e-3 for child in node.children)
        held += node.rows.tolist()
        waiting += node.children
    assert sorted(held) == list(range(3000))
