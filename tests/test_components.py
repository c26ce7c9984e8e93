from crashlens.operators.components import connected_components


def test_components_of_chains_and_stars(spark):
    edges = [(k + 1, k) for k in range(20)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(k, 0) for k in range(21)] + [(100 + k, 100) for k in range(30)]
