"""The similarity join against all pairs, on made-up texts."""

import random
import tracemalloc

import numpy as np
import pytest

from valuecast.llm import jaccard_join
from valuecast.llm.jaccard_join import jaccard_groups, linked_sets, without_near_copies


def shingles(text, width):
    words = (text or "").split()
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def groups(rows, width, percent):
    sets, parent = [shingles(text, width) for _, text in rows], list(range(len(rows)))

    def top(k):
        return k if parent[k] == k else top(parent[k])
    for k, one in enumerate(sets):
        for j in range(k):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                parent[top(k)] = top(j)
    return sorted((doc, len(sets[k]), min(rows[j][0] for j in range(len(rows)) if top(j) == top(k)))
                  for k, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_same_groups_as_all_pairs(spark, width, percent):
    chance, rows = random.Random(width), []
    for size in [1, 2, 4, 9, 12, 14, 21, 22, 23, 40, 90, 300] * 2:
        words = [f"w{chance.randrange(500)}" for _ in range(size)]
        for _ in range(8):
            copy = list(words)
            for _ in range(chance.randrange(4)):
                copy[chance.randrange(size)] = f"w{chance.randrange(500)}"
            rows.append((len(rows), " ".join(copy)))
    found = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), width, percent)
    assert sorted(map(tuple, found.collect())) == groups(rows, width, percent)


def test_odd_rows(odd_documents):
    found = {(row.doc_id, row.component_id) for row in jaccard_groups(odd_documents).collect()}
    assert found == {(1, 1), (2, 1), (None, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7)}
    kept = without_near_copies(odd_documents)
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3, 4, 5, 6, 7]
    assert kept.columns == odd_documents.columns
    assert without_near_copies(odd_documents.limit(0)).count() == 0


def test_many_sets_are_compared_in_little_memory():
    """Groups of similar sets, made up for the test, as large as a task gets them."""
    rng = np.random.default_rng(2)
    bases = rng.integers(0, 2**63, (40, 900), np.uint64)
    sets = [np.sort(np.where(rng.random(900) < 0.02, rng.integers(0, 2**63, 900, np.uint64), bases[i % 40])) for i in range(4000)]
    tracemalloc.start()
    first = linked_sets(sets, 90)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (first == np.arange(4000) % 40).all() and peak < 100e6


def test_few_texts_are_held_at_once(spark, monkeypatch):
    # Made-up texts; with Spark's own batch size a task would hold all of them.
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before, stored = spark.conf.get(name), jaccard_join.stored
    monkeypatch.setattr(jaccard_join, "stored", lambda df, to: seen.append(int(spark.conf.get(name))) or stored(df, to))
    docs = spark.createDataFrame([(k, f"one two three four five {k % 2}") for k in range(6)], "doc_id long, text string")
    groups = jaccard_join.jaccard_groups(docs, 3, 90)
    assert sorted(row.component_id for row in groups.collect()) == [0, 0, 0, 1, 1, 1]
    assert seen and max(seen) <= 1000 and spark.conf.get(name) == before
