"""Vector codes against Lloyd's rounds over all distances."""

import numpy as np
from clickflow.llm.vector_codes import codebook_digest, compress_vectors, with_label_errors


def expected(vectors, rounds=4):
    """Codes, errors and codebooks of vectors that are sorted by id."""
    x = np.stack(np.split(np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64), 4, axis=1))
    books = x[:, :256].copy()
    for step in range(rounds + 1):
        distance = ((x[:, :, None] - books[:, None]) ** 2).sum(3)
        found = distance.argmin(2)
        if step < rounds:
            for part in range(4):
                for entry in set(found[part]):
                    members = x[part, found[part] == entry]
                    books[part, entry] = members.sum(0) // len(members)
    return ["".join(f"{e:02x}" for e in row) for row in found.T], distance.min(2).sum(0).tolist(), books


def compare(spark, vectors, scale):
    rows = [(i, (x * scale).tolist(), [None, 1, 2][i % 3], "b") for i, x in enumerate(vectors)]
    odd = [(-1, None, 1, "b"), (-2, [float("nan")] * 8, 1, "b"), (-3, [float("inf")] + [0.0] * 7, None, "b"), (-4, [None] * 8, 2, "b")]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>, label int, bounds string").repartition(3)
    coded, books = compress_vectors(df)
    got = {r.vec_id: (r.code, r.error, r.label, r.label_error) for r in with_label_errors(coded).collect()}
    codes, errors, wanted_books = expected([r[1] for r in rows])
    by_label = {label: sum(e for e, r in zip(errors, rows) if r[2] == label) for label in (None, 1, 2)}
    assert got == {r[0]: (c, e, r[2], by_label[r[2]]) for r, c, e in zip(rows, codes, errors)}
    assert codebook_digest(books) == codebook_digest(wanted_books)


def test_clustered_vectors_with_ties_and_copies(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-4, 5, (12, 8))
    vectors = centres[rng.integers(0, 12, 1500)] + (rng.random((1500, 8)) < 0.2)
    compare(spark, vectors, 1.0)


def test_large_components_stay_exact(spark):
    compare(spark, np.random.default_rng(6).normal(size=(400, 8)), 30_000.0)


def test_fewer_vectors_than_entries_and_none(spark):
    compare(spark, np.random.default_rng(7).normal(size=(5, 8)), 0.3)
    coded, books = compress_vectors(spark.createDataFrame([], "vec_id bigint, vector array<float>, label int"))
    assert coded.collect() == [] and books.size == 0
