"""Near-duplicate documents by SimHash, linked through vantage-point trees.

A fingerprint is cut into four 16-bit slices.  Two fingerprints that differ in at most ``max_bits`` bits differ in
at most ``max_bits // 4`` bits in one of the slices, so it is enough to search every slice with that small radius.
For each slice a vantage-point tree splits the slice values by their Hamming distance from a chosen value.  A
fingerprint lives in one leaf and also visits the leaves across a boundary that the triangle inequality does not
rule out.  Leaves are searched side by side, exactly, on whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.components import Forest
from matchlens.llm.staging import ROW_KEY, keep_rows, materialize, row_keys, whole_text
from matchlens.operators.components import connected_components

SLICES = 4
SLICE_BITS = 16
HASH_SEED = 42


def simhash(text: str, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero if it has no word.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, ends[width - 1 :], strict=False)], dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def document_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint(whole_text(text_col)).alias("fingerprint"))


def vantage_tree(counts: np.ndarray, radius: int, leaf_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves of a vantage-point tree over all slice values that occur.

    ``counts`` holds the number of fingerprints per slice value, so the work here is bounded by the number of
    values, not of fingerprints.  Returns three arrays that list visits: slice value, leaf, and whether the value
    lives there.
    """
    values = np.flatnonzero(counts).astype(np.uint16)
    out: list[tuple[np.ndarray, int, np.ndarray]] = []
    pending = [(values, values)] if len(values) else []
    while pending:
        own, visitors = pending.pop()
        split = None
        if len(own) > 1 and counts[own].sum() > leaf_rows:
            distance = np.bitwise_count(own ^ own[np.argmax(counts[own])])
            order = np.argsort(distance, kind="stable")
            total = np.cumsum(counts[own][order])
            middle = distance[order][np.searchsorted(total, total[-1] / 2)]
            bound = int(min(middle, distance.max() - 1))
            split = own[np.argmax(counts[own])], bound, distance
        if split is None:
            out.append((visitors, len(out), np.isin(visitors, own)))
            continue
        vantage, bound, distance = split
        reach = np.bitwise_count(visitors ^ vantage).astype(np.int64)
        pending.append((own[distance <= bound], visitors[reach <= bound + radius]))
        pending.append((own[distance > bound], visitors[reach > bound - radius]))
    if not out:
        return np.empty(0, np.uint16), np.empty(0, np.int32), np.empty(0, bool)
    return (
        np.concatenate([v for v, _, _ in out]),
        np.concatenate([np.full(len(v), leaf, np.int32) for v, leaf, _ in out]),
        np.concatenate([home for _, _, home in out]),
    )


def _leaf_links(leaf: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that join all fingerprints of one leaf within ``max_bits``: a spanning forest, never all pairs."""
    leaf = leaf.sort_values("home", ascending=False, kind="stable")
    prints = leaf["fingerprint"].to_numpy().view(np.uint64)
    homes = int(leaf["home"].sum())
    forest = Forest(len(leaf))
    step = max(1, (1 << 21) // max(1, homes))
    for start in range(0, len(prints), step):
        near = np.bitwise_count(prints[start : start + step, None] ^ prints[None, :homes]) <= max_bits
        row, home = np.nonzero(near)
        forest.join(row + start, home)
    nodes = leaf["node"].to_numpy()
    linked = np.flatnonzero(forest.root != np.arange(len(leaf)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[forest.root[linked]]})


def near_links(prints: DataFrame, max_bits: int = 4, leaf_rows: int = 2048) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``.  The links connect exactly the nodes
    that all such pairs would connect.  A leaf whose slice value cannot be split further is dealt out in blocks,
    each of which every visitor of the leaf still meets.
    """
    spark = prints.sparkSession
    slices = F.array(*[F.shiftrightunsigned("fingerprint", i * SLICE_BITS).bitwiseAND(0xFFFF) for i in range(SLICES)])
    sliced = prints.select("fingerprint", "node", F.posexplode(slices).alias("slice", "value"))
    # At most one row for each of the 4 x 65,536 slice values.
    histogram = sliced.groupBy("slice", "value").count().toPandas()
    visits, blocks_of, leaves = {}, [], 0
    for i in range(SLICES):
        counts = np.zeros(1 << SLICE_BITS, dtype=np.int64)
        own = histogram[histogram["slice"] == i]
        counts[own["value"]] = own["count"]
        value, leaf, home = vantage_tree(counts, max_bits // SLICES, leaf_rows)
        rows = np.bincount(leaf[home], counts[value[home]], minlength=int(leaf.max()) + 1 if len(leaf) else 0)
        blocks_of.append(np.maximum(1, np.ceil(rows / (4 * leaf_rows))).astype(np.int64))
        order = np.argsort(value, kind="stable")
        starts = np.searchsorted(value[order], np.arange((1 << SLICE_BITS) + 1))
        visits[i] = starts, leaf[order] + leaves, home[order]
        leaves += len(rows)
    blocks = np.concatenate(blocks_of) if leaves else np.ones(1, np.int64)
    table = spark.sparkContext.broadcast((visits, blocks))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        visits, blocks = table.value
        for batch in batches:
            prints, nodes = batch["fingerprint"].to_numpy(), batch["node"].to_numpy()
            for i, (starts, leaf, home) in visits.items():
                value = (prints.view(np.uint64) >> np.uint64(i * SLICE_BITS)).astype(np.uint16).astype(np.int64)
                many = starts[value + 1] - starts[value]
                row = np.repeat(np.arange(len(prints)), many)
                at = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts[value], many)
                # A resident goes to one block of its leaf and visits the others.
                copies = blocks[leaf[at]]
                again = np.repeat(np.arange(len(row)), copies)
                block = np.arange(len(again)) - np.repeat(np.cumsum(copies) - copies, copies)
                row, at = row[again], at[again]
                mine = (prints[row].view(np.uint64) >> np.uint64(7)) % copies[again].astype(np.uint64) == block
                yield pd.DataFrame(
                    {
                        "leaf": leaf[at].astype(np.int64) << 24 | block,
                        "fingerprint": prints[row],
                        "node": nodes[row],
                        "home": home[at] & mine,
                    }
                )

    routed = prints.select("fingerprint", "node").mapInPandas(route, "leaf long, fingerprint long, node long, home boolean")
    return routed.groupBy("leaf").applyInPandas(lambda leaf: _leaf_links(leaf, max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """For every row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link when they differ in at most ``max_bits`` bits; ``component_id`` is the smallest id reachable
    over such links, the row's own id included.  A null text counts as empty; texts without a word have fingerprint
    zero and are linked like any other.  Ids must be whole numbers that are not null.  Equal fingerprints are
    collapsed before the search, so a large group of copies costs one fingerprint.  An empty table gives an empty
    result; other columns are ignored.
    """
    prints = materialize(document_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")), "fingerprint-nodes")
    components = connected_components(near_links(nodes, max_bits))
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with only the smallest id left of every group of near-duplicates, all columns unchanged.

    Where ids repeat or are missing, the earliest row of a group stays.
    """
    rows = row_keys(docs, id_col, ROW_KEY)
    found = near_duplicates(rows, ROW_KEY, text_col, shingle_words, max_bits)
    return keep_rows(rows, found.filter(F.col(ROW_KEY) == F.col("component_id")), ROW_KEY).drop(ROW_KEY)
