"""Clustering against Lloyd's algorithm on plain integers."""

import random

from ledgerlens.llm import clustering


def plain_lloyd(vectors, centroids, rounds):
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return [nearest(v) for v in vectors], centroids


def test_clusters_equal_the_plain_algorithm(spark):
    rng = random.Random(3)
    vectors = [[rng.randrange(-9, 9) for _ in range(70)] for _ in range(2500)] + [[0] * 70] * 5
    far = [10_000] * 70
    start = [vectors[0], vectors[1], vectors[1], far, vectors[7]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(None, vectors[0]), (9999, None)]
    df = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    assigned, centroids = clustering.cluster(df, start, rounds=2)
    want, want_centroids = plain_lloyd(vectors, start, 2)
    assert centroids.tolist() == want_centroids and centroids[3].tolist() == far
    assert sorted(map(tuple, assigned.collect())) == [(i, c, d) for i, (d, c) in enumerate(want)]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert clustering.first_by_hash(none, 16, 1) == []
    assert clustering.cluster(none, [], 3)[0].collect() == []
    assigned, centroids = clustering.cluster(none, [[1, 2]], 3)
    assert assigned.collect() == [] and centroids.tolist() == [[1, 2]]


def test_quantize(spark):
    rows = [([0.5, -0.001],), ([1.0],), (None,), ([None, 1.0],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],)]
    got = spark.createDataFrame(rows, "v array<float>").select(clustering.quantize("v", 64, 2)).collect()
    assert [r[0] for r in got] == [[32, -1], None, None, None, None, None]
