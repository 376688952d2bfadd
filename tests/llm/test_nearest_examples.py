"""The search for the nearest labelled examples against a comparison with every example."""

import numpy as np

from spawnlens.llm import toxicity


def test_posting_lists_find_the_nearest_examples_exactly():
    random, terms = np.random.default_rng(5), 60
    idf = random.uniform(0.5, 4, terms)

    def draw():
        return {int(t): int(random.integers(1, 4)) for t in random.choice(terms, random.integers(1, 12))}

    same = draw()
    examples = [(i, i % 2, same if i % 10 == 0 else draw()) for i in range(400)]
    model = toxicity.build({f"t{i}": i for i in range(terms)}, idf, examples, {0: 1.0, 1: 1.0})
    whole = np.zeros((len(examples), terms))
    counts = {i: c for i, _, c in examples}
    for row, i in enumerate(model.ids):
        at, weight = toxicity.unit_vector(counts[i], idf)
        whole[row, at] = weight
    for asked in [same, {59: 1}, *(draw() for _ in range(200))]:
        at, weight = toxicity.unit_vector(asked, idf)
        cosines = np.round(whole[:, at] @ weight, 9)
        near = np.lexsort((np.arange(len(whole)), -cosines))[: toxicity.NEIGHBOURS]
        rows, found = model.nearest(asked)
        assert rows.tolist() == near[cosines[near] > 0].tolist()
        assert np.allclose(found, cosines[rows])


def test_nothing_is_near_without_examples():
    model = toxicity.build({"t": 0}, np.ones(1), [], {})
    assert [len(part) for part in model.nearest({0: 1})] == [0, 0]
