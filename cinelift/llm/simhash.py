"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint is the bitwise majority over the XXH64 hashes of its word shingles.
Fingerprints that differ in few bits belong together. Copies share a fingerprint, so only
distinct fingerprints are searched:

1. The 64 bits are cut into `max_bits + 1` blocks. Two fingerprints within `max_bits` bits agree
   on at least one block, so each fingerprint is sent once per block to the task that holds
   everything sharing that block's bits.
2. A task sorts its fingerprints, rotated so that the shared block leads, by Gray rank.
   Neighbours in that order share long bit patterns, which become the nodes of a hierarchy. The
   search walks node pairs from the top, adds up their differing bits, and drops a pair of
   groups as soon as the sum exceeds the limit.
3. A task returns a forest of the links it found, not all pairs; `components.connected` joins
   the forests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinelift.llm.components import connected
from cinelift.session import cut_lineage
from cinelift.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shingles hashed at a time, fingerprints indexed at a time, node pairs compared at a time.
SHINGLE_CHUNK, INDEX_ROWS, PAIR_CHUNK = 1 << 16, 1 << 20, 1 << 20
#: A fingerprint with more than one in so many documents is joined without a shuffle.
FREQUENT = 1000
#: Bits that each level of the hierarchy adds below the shared block.
LEVEL_BITS = 11


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text as an unsigned 64-bit number; 0 for text without words.

    bytes.lower() and bytes.split() touch ASCII letters and ASCII white space only.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), SHINGLE_CHUNK):
        part = shingles[start : start + SHINGLE_CHUNK]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in part], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fp) and the columns named in carry per row of docs; fp is the fingerprint as a
    signed bigint. Null text counts as empty and gets fingerprint 0."""
    carried = docs.select(*carry).schema.fields
    kind = StructType([StructField("doc_id", LongType()), StructField("fp", LongType()), *carried])

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(1).cast(pa.binary()).to_pylist()
            fps = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [b.column(0).cast(pa.int64()), pa.array(fps.view(np.int64)), *b.columns[2:]], kind.names
            )

    return docs.select("doc_id", "text", *carry).mapInArrow(hash_batches, kind)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _expand(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All child pairs of parent pairs, as (row of the parent pair, left child, right child).
    left and right hold the first child and the child count of each parent."""
    (l0, ln), (r0, rn) = left, right
    sizes = ln * rn
    row = np.repeat(np.arange(len(sizes)), sizes)
    k = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return row, l0[row] + k // rn[row], r0[row] + k % rn[row]


def linked_pairs(codes: np.ndarray, lead_bits: int, max_bits: int) -> Iterator[tuple]:
    """Index pairs (i, j), i < j, of codes that share their first lead_bits and differ in at most
    max_bits bits. codes: distinct uint64 values in order of Gray rank."""
    levels = [min(64, lead_bits + k * LEVEL_BITS) for k in range(2 + (63 - lead_bits) // LEVEL_BITS)]
    starts = []
    for bits in levels:  # a node is a run of codes with the same first `bits` bits
        head = codes >> np.uint64(64 - bits)
        starts.append(np.flatnonzero(np.r_[True, head[1:] != head[:-1]]))
    top = len(starts[0])
    todo = [(0, np.arange(top), np.arange(top), np.zeros(top, np.int64))]
    while todo:
        level, a, b, apart = todo.pop()
        if level == len(levels) - 1:
            i, j = starts[level][a], starts[level][b]
            yield i[i < j], j[i < j]
            continue
        first = np.searchsorted(starts[level + 1], starts[level])
        count = np.diff(np.r_[first, len(starts[level + 1])])
        work = np.cumsum(count[a] * count[b])
        cuts = np.searchsorted(work, np.arange(PAIR_CHUNK, work[-1] + PAIR_CHUNK, PAIR_CHUNK)) + 1
        for lo, hi in zip(np.r_[0, cuts[:-1]], cuts):
            pa_, pb = a[lo:hi], b[lo:hi]
            if not len(pa_):
                continue
            row, x, y = _expand((first[pa_], count[pa_]), (first[pb], count[pb]))
            cx, cy = codes[starts[level + 1][x]], codes[starts[level + 1][y]]
            mask = np.uint64(((1 << (levels[level + 1] - levels[level])) - 1) << (64 - levels[level + 1]))
            total = apart[lo:hi][row] + np.bitwise_count((cx ^ cy) & mask)
            keep = (total <= max_bits) & (x <= y)
            if keep.any():
                todo.append((level + 1, x[keep], y[keep], total[keep]))


def forest(n: int, pairs: Iterator[tuple]) -> np.ndarray:
    """Smallest index reachable from each of n items over the pairs."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            if (a == b).all():
                break
            low = np.minimum(a, b)
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(first bit from the left, width) of each block."""
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _rotate(codes: np.ndarray, by: int) -> np.ndarray:
    return codes if by == 0 else (codes << np.uint64(by)) | (codes >> np.uint64(64 - by))


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): a forest that connects all distinct fingerprints within max_bits of each other."""
    blocks = _blocks(max_bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(block: np.ndarray, fp: np.ndarray) -> Iterator[pa.RecordBatch]:
            for k, (first, width) in enumerate(blocks):
                own = fp[block == k].view(np.uint64)
                if len(own) < 2:
                    continue
                turned = _rotate(own, first)
                order = np.argsort(gray_rank(turned))
                root = forest(len(own), linked_pairs(turned[order], width, max_bits))
                own, moved = own[order].view(np.int64), root != np.arange(len(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[moved]), pa.array(own[root[moved]])], ["a", "b"]
                )

        held: list[np.ndarray] = []
        for b in batches:
            held.append(np.stack([b.column(i).to_numpy() for i in range(3)]))
            if sum(x.shape[1] for x in held) >= INDEX_ROWS:
                block, head, fp = rows = np.concatenate(held, axis=1)
                last = np.flatnonzero((block != block[-1]) | (head != head[-1]))
                cut = last[-1] + 1 if len(last) else 0  # the last group may go on
                yield from found(block[:cut], fp[:cut])
                held = [rows[:, cut:]]
        if held:
            block, _, fp = np.concatenate(held, axis=1)
            yield from found(block, fp)

    heads = [
        F.struct(
            F.lit(k).cast("bigint").alias("block"),
            F.expr(f"shiftrightunsigned(shiftleft(fp, {a}), {64 - w})").alias("head"),
        )
        for k, (a, w) in enumerate(blocks)
    ]
    sent = fps.select("fp", F.explode(F.array(*heads)).alias("at")).select("at.block", "at.head", "fp")
    return (
        sent.repartition("block", "head")
        .sortWithinPartitions("block", "head")
        .mapInArrow(search, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of docs: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over fingerprints that differ in max_bits bits
    or fewer, the document itself included. Null and empty texts have fingerprint zero and are
    linked like any other. Rows without doc_id get the component of their text and are never its
    id; it is null where no member has an id. Repeated rows stay repeated. An empty table gives an
    empty result. Other columns are ignored.
    """
    hashed = cut_lineage(fingerprints(docs, shingle_words))
    distinct = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    roots = connected(links(distinct.select("fp"), max_bits))
    of_root = (
        roots.join(distinct, roots.node == distinct.fp)
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    linked = roots.join(of_root, "root").select(F.col("node").alias("fp"), "component_id")
    members = cut_lineage(
        distinct.join(linked, "fp", "left").select(
            "fp", "n", F.coalesce("component_id", "first_id").alias("component_id")
        )
    )
    total = members.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.broadcast(members.where(F.col("n") * FREQUENT > total))  # fewer than FREQUENT rows
    rest = hashed.join(frequent, "fp", "left_anti").join(members, "fp")
    return hashed.join(frequent, "fp").unionByName(rest).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """docs without near duplicates: one row of each component stays.

    Only texts decide what is dropped: ids may be null or repeated. The row that stays is the one
    with the smallest doc_id, one without id only if no other has one. Columns are those of docs.
    """
    # Rows with the same key have the same id and text, so it doesn't matter which of them stays.
    own = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text"))
    key = F.unhex(F.md5(F.concat_ws(":", *own))).alias("key")
    hashed = cut_lineage(fingerprints(docs.select("doc_id", "text", key), shingle_words, ("key",)))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    firsts = hashed.groupBy("fp").agg(F.min(first).alias("first"))
    roots = connected(links(firsts.select("fp"), max_bits))
    kept = (
        firsts.join(roots, firsts.fp == roots.node, "left")
        .groupBy(F.coalesce("root", "fp").alias("root"))
        .agg(F.min("first").alias("first"))
        .select("first.key")
    )
    # Repeated rows go before the join: each task then sends one of them.
    rows = docs.select(key, F.struct("*").alias("row")).dropDuplicates(["key"])
    return rows.join(kept, "key", "left_semi").select("row.*")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))
