"""Codes, errors and codebooks against k-means that compares every part with every entry, in plain integers."""

import hashlib
import math
import os

import numpy as np
import pytest

from tidewatch.llm import vector_codes as codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows):
    """{(vec_id, code, error, label_error)} and the codebooks' digest, by the rules alone."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(kept[0][1]) // 8
    parts = [[tuple(math.floor(4096 * float(x)) for x in r[1][p * width : (p + 1) * width]) for r in kept] for p in range(8)]
    books = [list(p[:16]) for p in parts]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for book, own in zip(books, parts):
            groups = {}
            for part in own:
                groups.setdefault(nearest(book, part)[1], []).append(part)
            for i, group in groups.items():
                book[i] = tuple(sum(c) // len(group) for c in zip(*group))
    found = [[nearest(book, part) for part in own] for book, own in zip(books, parts)]
    errors = [sum(f[i][0] for f in found) for i in range(len(kept))]
    labels = {}
    for r, e in zip(kept, errors):
        labels[r[2]] = labels.get(r[2], 0) + e
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    out = sorted((r[0], "".join(f"{f[i][1]:02x}" for f in found), errors[i], labels[r[2]]) for i, r in enumerate(kept))
    return out, hashlib.sha256(text.encode()).hexdigest()


def compressed(df):
    found, books = codes.compress(df)
    rows = codes.with_label_errors(found).select("vec_id", "code", "error", "label_error").collect()
    return sorted(tuple(r) for r in rows), codes.digest(books)


@pytest.mark.parametrize("count", [1, 9, 300])
def test_equals_plain_kmeans(spark, count):
    """Made-up vectors: a third are one common vector, some parts tie between entries, some rows are unusable."""
    rng = np.random.default_rng(count)
    rows = []
    for i in range(count):
        vector = rng.normal(size=16) if i % 3 else np.full(16, 0.25)
        vector = np.round(vector, 1) if i % 2 else vector
        rows.append((i * 7 - 3, [float(np.float32(x)) for x in vector], None if i % 4 == 0 else i % 5, "x"))
    odd = [(-90, None, 1, "x"), (-91, [float("nan")] * 16, 1, "x"), (-92, [float("inf")] + [0.0] * 15, 1, "x"), (-93, [None] + [0.0] * 15, 1, "x")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    assert compressed(df) == plain(rows + odd)


def test_trees_find_the_nearest_entry():
    rng = np.random.default_rng(5)
    for spread in (2, 40, 4000):
        vectors = rng.integers(-spread, spread, (700, 24))
        vectors[rng.random(700) < 0.3] = vectors[0]
        books = codes._parts(vectors[:16]).copy()
        books[:, 9] = books[:, 4]
        far = ((codes._parts(vectors)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        entries, errors = codes.Chunk.build(vectors).encode(books)
        assert (entries.T == far.argmin(axis=2)).all() and (errors == far.min(axis=2).sum(axis=0)).all()


def test_no_usable_vectors(spark):
    found, _ = codes.compress(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert codes.with_label_errors(found).count() == 0


def test_repeated_rows_and_other_lengths(spark):
    rows = [(i // 2, [float(i // 2)] * 8, 1, "x") for i in range(12)] + [(99, [1.0] * 16, 1, "x")]
    found, _ = codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["vec_id"], r["error"]) for r in found.collect()) == [(i // 2, 0) for i in range(12)]


def test_given_vectors(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    assert compressed(df) == plain([tuple(r) for r in df.select("vec_id", "embedding", "label").collect()])
