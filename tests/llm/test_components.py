"""Connected components against hand-made graphs."""

from valuecast.llm.components import connected_components


def test_stars_chains_and_loops(spark):
    star = [(100 + i, 100) for i in range(1, 40)]
    chain = [(i + 1, i) for i in range(40)]
    edges = spark.createDataFrame([*star, *chain, (500, 500), (None, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == ({i: 0 for i in range(41)} | {100 + i: 100 for i in range(40)}
                   | {500: 500})
