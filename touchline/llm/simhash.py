"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.sources.storage import cut_lineage

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, so a very long text needs no more memory than this many hashes.
CHUNK_WORDS = 200_000

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    bit is 1 if it is set in over half of the hashes of all shingles, repeats
    included. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros((8, 8), np.int64)
    for begin in range(0, last, CHUNK_WORDS):
        end = min(last, begin + CHUNK_WORDS)
        columns = [words[begin + k : end + k] for k in range(min(shingle_words, len(words)))]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*columns)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        set_bits += np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(set_bits.ravel() * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row of ``docs``."""

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids_and_texts in tables:
            prints = [fingerprint(text.as_py(), shingle_words) for text in ids_and_texts.column(1)]
            yield pa.RecordBatch.from_arrays(
                [ids_and_texts.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(batches, f"doc_id {dict(rows.dtypes)['doc_id']}, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _balls(max_distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(segment, its mask, bits to flip) for every point of every segment's Hamming ball.

    If two fingerprints differ in at most ``max_distance`` bits, then in some
    segment they differ in no more than that segment's radius.
    """
    radius, spare = divmod(max_distance, segments)
    edges = [BITS * k // segments for k in range(segments + 1)]
    found = []
    for segment, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = (1 << high) - (1 << low)
        for flips in range((radius if segment <= spare else radius - 1) + 1):
            for bits in combinations(range(low, high), flips):
                found.append((segment, _signed(mask), _signed(sum(1 << bit for bit in bits))))
    return found


def close_fingerprints(prints: DataFrame, max_distance: int, segments: int = 2) -> DataFrame:
    """Pairs of rows whose fingerprints differ in at most ``max_distance`` bits.

    ``prints`` has distinct fingerprints in column ``fingerprint`` and a name for
    each in ``node``. Every fingerprint is posted once per segment; lookups
    visit all segment values within the segment's radius, and complete distances
    are then checked. Of two different segment values only the smaller looks up
    the larger, which halves the lookups. Returns columns ``a`` and ``b``, a pair
    at most once per segment. However large a group of near copies is, one
    fingerprint has at most sum(C(64, k), k <= max_distance) partners.
    """
    balls = _balls(max_distance, segments)
    ball = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(m).alias("m"), F.lit(f).alias("f")) for s, m, f in balls])
    post = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(m).alias("m")) for s, m in sorted({b[:2] for b in balls})])
    own = F.col("fingerprint").bitwiseAND(F.col("at.m"))
    lookups = (
        prints.select("node", "fingerprint", F.explode(ball).alias("at"))
        .select("node", "fingerprint", F.col("at.s").alias("segment"), own.alias("own"), own.bitwiseXOR(F.col("at.f")).alias("key"))
        .where(F.col("key") >= F.col("own"))
    )
    posted = prints.select(
        F.col("node").alias("b"), F.col("fingerprint").alias("other"), F.explode(post).alias("at")
    ).select("b", "other", F.col("at.s").alias("segment"), F.col("other").bitwiseAND(F.col("at.m")).alias("key"))
    far = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    once = (F.col("key") != F.col("own")) | (F.col("fingerprint") < F.col("other"))
    return lookups.join(posted, ["segment", "key"]).where((far <= max_distance) & once).select(F.col("node").alias("a"), "b")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document with its fingerprint and its group of near copies.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest doc_id reachable over links between fingerprints that differ in at
    most ``max_distance`` bits. Equal fingerprints are reduced to one before the
    search, so large groups of copies cost one entry.

    NULL and empty texts, and texts of white space, have fingerprint 0 and link
    like any other. Rows with a NULL id belong to their group but never name it;
    a group of such rows only has a NULL component_id. Repeated rows stay
    repeated. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_column, text_column))
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    roots = connected_components(close_fingerprints(classes, max_distance))
    groups = classes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
