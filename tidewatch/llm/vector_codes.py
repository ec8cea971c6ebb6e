"""Short codes for vectors: product quantisation with exact integer k-means, sped up by trees on both sides.

A vector is cut into PARTS equal parts, and each part position has a codebook of ENTRIES entries. Vectors are dealt into chunks, and
every chunk keeps its parts in trees: a node knows the box around its parts, their sum and their number. The entries of a
codebook form a tree too. Going down both trees at once, the distances between two boxes tell which entries can't be nearest to any
part of a node. When one entry is left, the whole node goes to it by its stored sum. Leaves that stay uncertain compare their parts
one by one. All numbers are integers, so the result is the same however rows are spread.

Components are scaled by SCALE and rounded down. Vectors that are null, hold a null or a number that isn't finite, have another
length than the first kept one, or a component beyond LARGEST (whose squared distances would not fit 64 bits) are left out. Repeated
rows each get their code. With fewer than ENTRIES vectors, the codebooks are shorter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.joins import join_groups
from tidewatch.session import materialize

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE, LARGEST = 4096, 65536
#: Vectors in one chunk, and parts in one leaf.
CHUNK, LEAF = 4096, 32


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)


def _parts(vectors: np.ndarray) -> np.ndarray:
    """(part position, vector, component) of integer vectors."""
    return vectors.reshape(len(vectors), PARTS, vectors.shape[1] // PARTS).transpose(1, 0, 2)


def plant(points: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Trees over points (tree, point, component): the points' order, and the same points in that order.

    Nodes are halved along their widest side until they hold at most ``leaf`` points. To fill the leaves, the last point is
    repeated; such copies have indices from the number of points on.
    """
    trees, count, width = points.shape
    size = leaf
    while size < count:
        size *= 2
    order = np.tile(np.arange(size), (trees, 1))
    points = np.concatenate((points, np.repeat(points[:, -1:], size - count, axis=1)), axis=1)
    while size > leaf:
        side = np.argmax(np.ptp(points, axis=1), axis=1)
        values = np.take_along_axis(points, side[:, None, None], axis=2)[:, :, 0]
        halves = np.argpartition(values, size // 2, axis=1)
        size //= 2
        order = np.take_along_axis(order, halves, axis=1).reshape(-1, size)
        points = np.take_along_axis(points, halves[:, :, None], axis=1).reshape(-1, size, width)
    return order.reshape(trees, -1), points.reshape(trees, -1, width)


def _levels(low: np.ndarray, high: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Boxes of all nodes, level by level from the roots down, given those of the leaves (node, component)."""
    levels = [(low, high)]
    while len(levels[-1][0]) > PARTS:
        low, high = (x.reshape(-1, 2, x.shape[1]) for x in levels[-1])
        levels.append((low.min(axis=1), high.max(axis=1)))
    return levels[::-1]


@dataclass
class Chunk:
    """Trees over the parts of some vectors: the parts in tree order, their indices, and box, sum and number of parts per leaf."""

    count: int
    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Chunk":
        order, points = plant(_parts(vectors), LEAF)
        leaves, real = points.reshape(-1, LEAF, points.shape[2]), (order < len(vectors)).reshape(-1, LEAF)
        return cls(len(vectors), order, points, leaves.min(axis=1), leaves.max(axis=1), (leaves * real[:, :, None]).sum(axis=1), real.sum(axis=1))

    def assign(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, in tree order, and per (part position, entry) the sum of its parts and their number.

        ``books`` is (part position, entry, component). Of entries at equal distance the first counts.
        """
        width, entries = books.shape[2], books.shape[1]
        numbers, leaves = plant(books, 1)
        numbers = np.minimum(numbers, entries - 1).ravel()
        own, theirs = _levels(self.low, self.high), _levels(*[leaves.reshape(-1, width)] * 2)
        depth, last = len(own) - 1, len(theirs) - 1
        nearest = np.zeros(self.points.shape[:2], dtype=np.uint8)
        totals = np.zeros((PARTS, entries, width + 1), dtype=np.int64)
        sums, levels = np.column_stack((self.sums, self.sizes)), []
        for _ in own:
            levels.append(sums)
            sums = sums.reshape(-1, 2, width + 1).sum(axis=1) if len(sums) > PARTS else sums
        levels = levels[::-1]

        a = b = np.arange(PARTS)  # pairs of a node of parts and a node of entries, sorted by a
        for step in range(max(depth, last) + 1):
            i, j = min(step, depth), min(step, last)
            (low, high), (first, end) = (x[a] for x in own[i]), (x[b] for x in theirs[j])
            least = (np.maximum(0, np.maximum(first - high, low - end)) ** 2).sum(axis=1)
            most = (np.maximum(end - low, high - first) ** 2).sum(axis=1)
            starts = np.flatnonzero(np.diff(a, prepend=-1))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(a))))
            bound = np.minimum.reduceat(most, starts)[group] if len(a) else most
            keep = least <= bound
            if j == last and len(a):  # single entries: of those at the same distance from all parts, the first stays
                winner = np.minimum.reduceat(np.where(most == bound, numbers[b], entries), starts)[group]
                keep = (least < bound) | (keep & (numbers[b] <= winner))
            a, b = a[keep], b[keep]
            if j == last:
                a, b = np.divmod(np.unique(a * entries + numbers[b]), entries)  # by number from here on; repeated entries go
                alone = np.ones(len(a), dtype=bool)
                alone[1:] &= a[1:] != a[:-1]
                alone[:-1] &= a[1:] != a[:-1]
                done, entry = a[alone], b[alone]
                nearest.reshape(len(own[i][0]), -1)[done] = entry[:, None]
                np.add.at(totals, (done * PARTS // len(own[i][0]), entry), levels[i][done])
                a, b = a[~alone], b[~alone]
                if step >= depth:
                    break
                inverse = np.empty((PARTS, entries), dtype=np.int64)
                inverse[np.arange(len(numbers)) * PARTS // len(numbers), numbers] = np.arange(len(numbers))
                b = inverse[a * PARTS // len(own[i][0]), b]
            if i < depth:
                a, b = np.concatenate((2 * a, 2 * a + 1)), np.concatenate((b, b))
            if j < last:
                a, b = np.concatenate((a, a)), np.concatenate((2 * b, 2 * b + 1))
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
        self._compare(books, a, b, nearest, totals)
        return nearest, totals

    def _compare(self, books: np.ndarray, a: np.ndarray, b: np.ndarray, nearest: np.ndarray, totals: np.ndarray) -> None:
        """Assigns the parts of uncertain leaves one by one; ``a`` are leaves, ``b`` the entries that are left for them."""
        if not len(a):
            return
        width, leaves = books.shape[2], len(self.low)
        points = self.points.reshape(leaves, LEAF, width)
        largest = int(max(self.high.max(), books.max()) - min(self.low.min(), books.min()))
        small = np.int32 if width * largest**2 < 1 << 31 else np.int64
        gaps = points.astype(small)[a] - books.astype(small)[a * PARTS // leaves, b][:, None]
        far = np.einsum("ijk,ijk->ij", gaps, gaps)
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(a))))
        best = np.minimum.reduceat(far, starts, axis=0)[group]
        entry = np.minimum.reduceat(np.where(far == best, b[:, None], books.shape[1]), starts, axis=0)
        leaf = a[starts]
        nearest.reshape(leaves, LEAF)[leaf] = entry
        real = self.order.reshape(leaves, LEAF)[leaf] < self.count
        values = np.concatenate((points[leaf], np.ones((len(leaf), LEAF, 1), dtype=np.int64)), axis=2)
        part = np.repeat(leaf * PARTS // leaves, LEAF).reshape(-1, LEAF)
        np.add.at(totals, (part[real], entry[real]), values[real])

    def encode(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers (vector, part position) and the squared distance of each vector from its entries."""
        nearest, _ = self.assign(books)
        far = ((self.points - books[np.arange(PARTS)[:, None], nearest]) ** 2).sum(axis=2)
        codes, errors = np.empty_like(nearest), np.empty_like(far)
        np.put_along_axis(codes, self.order, nearest, axis=1)
        np.put_along_axis(errors, self.order, far, axis=1)
        return codes[:, : self.count].T, errors[:, : self.count].sum(axis=0)


_FIELDS = {"order": np.int16, "points": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64, "sizes": np.int16}


def _read(batch: pa.RecordBatch, row: int) -> Chunk:
    """The chunk stored in a row of the table of trees."""
    count, width = len(batch["vec_ids"][row]), batch["width"][row].as_py()
    shapes = {"order": (PARTS, -1), "points": (PARTS, -1, width), "sizes": (-1,)}
    arrays = {f: np.frombuffer(batch[f][row].as_buffer(), kind).astype(np.int64).reshape(shapes.get(f, (-1, width))) for f, kind in _FIELDS.items()}
    return Chunk(count, **arrays)


def kept_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and label of the vectors that can be coded."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return vectors.select("vec_id", "embedding", "label").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound)


def plant_trees(kept: DataFrame, length: int) -> DataFrame:
    """One row per chunk of vectors with ``length`` components: ids, labels and the trees over their parts, written once."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(first, CHUNK)
                chunk = Chunk.build(_whole(np.asarray(batch["embedding"].flatten()).reshape(-1, length)))
                stored = [pa.array([getattr(chunk, f).astype(kind).tobytes()], pa.binary()) for f, kind in _FIELDS.items()]
                edges = pa.array([0, batch.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(edges, batch[c]) for c in ("vec_id", "label")), pa.array([length // PARTS], pa.int32()), *stored],
                    names=["vec_ids", "labels", "width", *_FIELDS])

    lists = [T.StructField(f"{c}s", T.ArrayType(kept.schema[c].dataType)) for c in ("vec_id", "label")]
    schema = T.StructType([*lists, *T.StructType.fromDDL("width int, " + ", ".join(f"{f} binary" for f in _FIELDS))])
    return materialize(kept.where(F.size("embedding") == length).mapInArrow(build, schema))


def improve(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay.

    Each task adds up its own parts; the driver gets one number per component of the codebooks.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                totals += _read(batch, row).assign(books)[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["slot", "total"])

    added = trees.mapInArrow(add, "slot long, total long").groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = np.array([int(r["total"]) for r in sorted(added.collect())], dtype=object).reshape(*books.shape[:2], -1)
    means = books.copy()
    for part, entry in np.argwhere(totals[:, :, -1] > 0):
        means[part, entry] = totals[part, entry, :-1] // totals[part, entry, -1]
    return means


def encode(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (entry numbers as two hex digits each) and error (squared distance) of every vector."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                entries, errors = _read(batch, row).encode(books)
                digits = np.frombuffer(np.ascontiguousarray(entries).tobytes().hex().encode(), f"S{2 * PARTS}")
                yield pa.RecordBatch.from_arrays([batch["vec_ids"][row].values, batch["labels"][row].values,
                                                  pa.array(digits).cast(pa.string()), pa.array(errors)], names=["vec_id", "label", "code", "error"])

    kinds = [T.StructField(c, trees.schema[f"{c}s"].dataType.elementType) for c in ("vec_id", "label")]
    return trees.mapInArrow(codes, T.StructType([*kinds, *T.StructType.fromDDL("code string, error long")]))


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all kept ``vectors`` (vec_id, embedding, label), and the codebooks (part position, entry, component).

    The codebooks start as the parts of the vectors with the smallest ids. The first result has vec_id, label, code and error.
    """
    kept = kept_vectors(vectors)
    first = kept.orderBy("vec_id", "embedding").limit(ENTRIES).collect()
    length = len(first[0]["embedding"]) if first else PARTS
    if length % PARTS:
        raise ValueError(f"vectors have {length} components, which can't be cut into {PARTS} equal parts")
    seeds = [r["embedding"] for r in first if len(r["embedding"]) == length]
    books = _parts(_whole(np.array(seeds, dtype=np.float64).reshape(-1, length)))
    trees = plant_trees(kept, length)
    for _ in range(rounds if seeds else 0):
        books = improve(trees, books)
    return encode(trees, books), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the errors of all vectors with the same label added up; null is a label too."""
    written = materialize(codes)
    labels = written.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("size"))
    return join_groups(written, labels, ["label"], "size", written.count())


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components, by part position, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
