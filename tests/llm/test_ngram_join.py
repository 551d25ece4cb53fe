"""Near copies that mostly just miss the threshold, made up for this test."""

import itertools
import random

from atelier.llm import ngram_join


def test_a_group_that_nearly_links(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = [base]
    for i in range(60):
        text = list(base)
        for k in rng.sample(range(0, 150, 5), rng.choice([1, 2, 3, 4])):
            text[k] = f"x{i}-{k}"
        texts.append(text)
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    near = 0
    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(sets[i] & sets[j])
        if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
        else:
            near += 1
    assert near > 500
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in range(len(sets))}
