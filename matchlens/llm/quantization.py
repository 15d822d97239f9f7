"""Product quantization of vectors, with k-means that skips most distances.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in that part's codebook.  The
codebooks are trained by rounds of k-means over all vectors, in whole numbers, so results do not depend on the order
of additions.

Comparing a part with every entry is the costly step.  When a part was last compared with all of them, the distance to
its second nearest entry was kept with the number of that round.  The codebooks of all rounds are kept too, so the way
each entry has moved since then is known as one straight distance, which is never more than the sum of its moves.  By
the triangle inequality no other entry can have come closer than the kept distance less the farthest such way.  Only
parts whose own entry is not clearly nearer than that are compared with all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.staging import materialize

SCALE = 1024
# Scaled components stay below this size, so that squared distances of any vector fit into 64 bits.
LARGEST = 1 << 26
STATE = "points array<int>, codes array<int>, stamps array<int>, bounds array<double>"


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id``, ``label`` and ``points`` (components times 1024, rounded down) of usable rows.

    A row is usable when its vector has components, none of them null, not finite or beyond 65,536 either way.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST // SCALE, F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.coalesce((F.size(vector) > 0) & fine, F.lit(False))).select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{label_col}`").alias("label"),
        F.transform(vector, lambda x: F.floor(x * SCALE).cast("int")).alias("points"),
    )


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold whole numbers up to 2^53; beyond that the slower product of integers is needed.
    kind = np.float64 if float(largest) ** 2 * 4 * points.shape[1] < 2.0**53 else np.int64
    a, b = points.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def farthest_others(now: np.ndarray, then: np.ndarray) -> np.ndarray:
    """For every entry, how far the farthest of the other entries is from where it was."""
    way = np.sqrt(((now - then).astype(np.float64) ** 2).sum(axis=1))
    if len(way) < 2:
        return np.zeros(len(way))
    order = np.argsort(way)
    found = np.full(len(way), way[order[-1]])
    found[order[-1]] = way[order[-2]]
    return found


def assign_part(
    points: np.ndarray, history: list[np.ndarray], code: np.ndarray, stamp: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """New codes, stamps and bounds of one part of many vectors, and the squared distances to their entries.

    ``history`` holds the part's codebook of every round, the current one last.  A code of -1 was never assigned.
    """
    entries, now = history[-1], len(history) - 1
    away = np.array([farthest_others(entries, then) for then in history])
    own = ((points - entries[code]) ** 2).sum(axis=1)
    # The margin covers rounding of square roots.
    other = bound - away[stamp, code] - 1e-6 * (1 + bound)
    scan = np.flatnonzero((code < 0) | (np.sqrt(own.astype(np.float64)) >= other))
    code, stamp, bound = code.copy(), stamp.copy(), bound.copy()
    for some in np.array_split(scan, -(-len(scan) // 4096)) if len(scan) else []:
        far = squared_distances(points[some], entries)
        nearest = far.argmin(axis=1)  # the first of equals
        rows = np.arange(len(some))
        own[some] = far[rows, nearest]
        far[rows, nearest] = np.iinfo(np.int64).max
        code[some], stamp[some] = nearest, now
        bound[some] = np.sqrt(far.min(axis=1).astype(np.float64))
    return code, stamp, bound, own


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1]).cast(pa.list_(pa.from_numpy_dtype(matrix.dtype)))


def _assign(state: DataFrame, books: list[np.ndarray], parts: int) -> DataFrame:
    """``state`` with every part assigned to the last of ``books``, and ``error``.

    ``books`` holds an array of (part, entry, component) per round: a few hundred entries, whatever the input.
    """
    width = books[0].shape[0] * books[0].shape[2]
    kinds = {name: kind for name, kind in state.dtypes if name in ("id", "label")}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = _matrix(batch.column("points"), width).astype(np.int64).reshape(len(batch), parts, -1)
            old = [_matrix(batch.column(name), parts) for name in ("codes", "stamps", "bounds")]
            done = [
                assign_part(points[:, p], [book[p] for book in books], *(x[:, p] for x in old)) for p in range(parts)
            ]
            code, stamp, bound, own = (np.stack(x, axis=1) for x in zip(*done, strict=True))
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "label": batch.column("label"),
                    "points": batch.column("points"),
                    "codes": _rows(code.astype(np.int32)),
                    "stamps": _rows(stamp.astype(np.int32)),
                    "bounds": _rows(bound),
                    "error": own.sum(axis=1),
                }
            )

    return state.mapInArrow(assign, f"id {kinds['id']}, label {kinds['label']}, {STATE}, error long")


def _next_book(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of the parts assigned to it, rounded down; unused entries stay."""
    parts, entries, width = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            entry = (_matrix(batch.column("codes"), parts) + np.arange(parts) * entries).ravel()
            np.add.at(sums, entry, _matrix(batch.column("points"), parts * width).reshape(-1, width))
            counts += np.bincount(entry, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch({"entry": used, "count": counts[used], "sums": _rows(sums[used])})

    added = state.select("points", "codes").mapInArrow(add, "entry long, count long, sums array<long>")
    totals = added.groupBy("entry").agg(F.sum("count").alias("count"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    new = book.reshape(-1, width).copy()
    for row in totals.collect():  # one row per entry
        new[row["entry"]] = [row[f"s{i}"] // row["count"] for i in range(width)]
    return new.reshape(book.shape)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as an array of (part, entry, component).

    The codebooks start with the parts of the vectors that have the smallest ids and are trained for ``rounds`` rounds.
    The codes are ``id``, ``label``, ``codes`` (an entry per part), and ``error``, the squared distance to the vector
    that the codes stand for.

    Rows whose vector is null, empty or holds a null, a value that is not finite or one beyond 65,536 are left out, and
    so are vectors of another length than the one with the smallest id.  Rows may repeat an id; each gets its code.
    With fewer vectors than ``entries`` the codebooks are smaller; without any, both results are empty.  Other columns
    are ignored.
    """
    whole = materialize(whole_vectors(vectors, id_col, vector_col, label_col), "whole-vectors")
    # As many rows as a codebook has entries; the points settle the order of rows that repeat an id.
    first = whole.orderBy("id", "points").limit(entries).select("points").collect()
    width = len(first[0]["points"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = np.array([row["points"] for row in first if len(row["points"]) == width], np.int64).reshape(-1, parts, width // parts)
    books = [start.transpose(1, 0, 2)]
    fresh = lambda value, kind: F.array_repeat(F.lit(value).cast(kind), parts)
    state = whole.where(F.size("points") == width).select(
        "*", fresh(-1, "int").alias("codes"), fresh(0, "int").alias("stamps"), fresh(0.0, "double").alias("bounds")
    )
    for _ in range(rounds if first else 0):
        state = materialize(_assign(state, books, parts), "vector-codes")
        books.append(_next_book(state, books[-1]))
    coded = materialize(_assign(state, books, parts).select("id", "label", "codes", "error"), "vector-codes")
    return coded, books[-1]


def codebook_digest(book: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()


def coded_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Every usable vector with its ``code`` in hex, its ``error``, the ``label_error`` of all vectors with its label
    (null is one of them), and ``codebooks_sha256``; see :func:`compress_vectors`."""
    coded, book = compress_vectors(vectors, id_col, vector_col, label_col)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digits = F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col),
        F.lower(F.array_join(digits, "")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(book)).alias("codebooks_sha256"),
    )
