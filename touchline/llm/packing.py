"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.storage import cut_lineage

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Tokens that a task packs at a time: 16 MB of two-byte ids.
BLOCK_TOKENS = 8_000_000


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``.tiktoken`` rank file, with the end-of-text mark as its next id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def fullest_bin(available: dict[int, int], lengths: list[int], capacity: int) -> list[int]:
    """The fullest bin that holds one piece of the largest length.

    ``lengths`` are the keys of ``available`` in ascending order. Bit s of
    ``sums`` says whether some of the pieces looked at so far add up to s.
    Lengths are tried from long to short, which leaves short pieces for later
    bins, until the room is filled exactly or no length is left.
    """
    largest = lengths[-1]
    room = capacity - largest
    sums, steps = 1, []
    for at in range(bisect_left(lengths, room + 1) - 1, -1, -1):
        length = lengths[at]
        left = min(available[length] - (length == largest), room // length)
        copies = 1
        while left > 0 and not sums >> room:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= (sums << length * copies) & ((2 << room) - 1)
            left -= copies
            copies *= 2
        if sums >> room:
            break
    chosen, total = [largest], sums.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * copies
            total -= length * copies
    return chosen


def minimum_slack_bins(counts: dict[int, int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Bins for all pieces, as (lengths in the bin, number of such bins).

    Each bin is the fullest that the remaining lengths allow; it is repeated for
    as long as its lengths last.
    """
    available = {length: count for length, count in counts.items() if count}
    lengths = sorted(available)
    while lengths:
        chosen = fullest_bin(available, lengths, capacity)
        uses = Counter(chosen)
        repeats = min(available[length] // count for length, count in uses.items())
        for length, count in uses.items():
            available[length] -= count * repeats
            if not available[length]:
                del available[length]
                del lengths[bisect_left(lengths, length)]
        yield chosen, repeats


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, offset in the bin and slack of the bin for each piece."""
    bins, offsets, slack = (np.zeros(len(lengths), np.int64) for _ in range(3))
    order = np.argsort(lengths, kind="stable")
    values, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    next_of = dict(zip(values.tolist(), starts.tolist()))
    first = 0
    for chosen, repeats in minimum_slack_bins(dict(zip(values.tolist(), counts.tolist())), capacity):
        offset = 0
        for length in chosen:
            pieces = order[next_of[length] : next_of[length] + repeats]
            next_of[length] += repeats
            bins[pieces] = np.arange(first, first + repeats)
            offsets[pieces] = offset
            slack[pieces] = capacity - sum(chosen)
            offset += length
        first += repeats
    return bins, offsets, slack


def _pack(tables: Iterator[pa.RecordBatch], capacity: int, level: int) -> Iterator[pa.RecordBatch]:
    """Adds sequence_id, offset and slack to pieces, packing up to BLOCK_TOKENS at a time."""
    first = (2 * TaskContext.get().partitionId() + level) << 32
    held, tokens = [], 0

    def packed() -> Iterator[pa.RecordBatch]:
        nonlocal first
        block = pa.Table.from_batches(held)
        bins, offsets, slack = place(block.column("length").to_numpy(), capacity)
        for name, values in (("sequence_id", first + bins), ("offset", offsets), ("slack", slack)):
            block = block.append_column(name, pa.array(values, pa.int64()))
        first += int(bins.max()) + 1
        yield from block.to_batches()

    for batch in tables:
        if batch.num_rows:
            held.append(batch)
            tokens += int(batch.column("length").to_numpy().sum())
        if tokens >= BLOCK_TOKENS:
            yield from packed()
            held, tokens = [], 0
    if held:
        yield from packed()


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenizes every document and packs them into few sequences of ``capacity`` tokens.

    A document is its token ids and then ``end_id``. One longer than a sequence
    is cut into pieces of ``capacity`` tokens, of which the first may be shorter.
    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``tokens`` (the ids as little-endian
    integers, two bytes each if the vocabulary has at most 65,536 ids, else
    four), ``sequence_id`` and ``offset`` (its place there, without gaps).

    Bins are filled by minimum bin slack. Each task packs the pieces it has just
    tokenized, so tokens stay where they are; only the pieces of bins that could
    not be filled are packed again, together with those of other tasks.

    NULL and empty texts are a document of ``end_id`` alone. Repeated rows and rows
    with a NULL id are packed like any other. Other columns are ignored.
    ``rank_file`` must be readable on every worker.
    """
    width = 2 if load_encoding(rank_file).n_vocab <= 1 << 16 else 4

    def tokenize(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for ids_and_texts in tables:
            rows: dict[str, list] = {"row": [], "piece": [], "start": [], "length": [], "tokens": []}
            for row, text in enumerate(ids_and_texts.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.append(ids, end_id).astype(f"<u{width}")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    for name, value in zip(rows, (row, piece, start, end - start, ids[start:end].tobytes())):
                        rows[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [
                    ids_and_texts.column(0).take(pa.array(rows["row"], pa.int64())),
                    pa.array(rows["piece"], pa.int32()),
                    pa.array(rows["start"], pa.int64()),
                    pa.array(rows["length"], pa.int64()),
                    pa.array(rows["tokens"], pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "tokens"],
            )

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    packed = (
        f"doc_id {dict(source.dtypes)['doc_id']}, piece int, start bigint, length bigint, tokens binary, "
        "sequence_id bigint, offset bigint, slack bigint"
    )
    placed = cut_lineage(source.mapInArrow(lambda tables: _pack(tokenize(tables), capacity, 0), packed))
    loose = placed.where("slack > 0").drop("sequence_id", "offset", "slack")
    blocks = 1 + (loose.agg(F.sum("length")).first()[0] or 0) // BLOCK_TOKENS
    repacked = (
        loose.repartition(blocks)
        .sortWithinPartitions("length", "doc_id", "piece")
        .mapInArrow(lambda tables: _pack(tables, capacity, 1), packed)
    )
    return placed.where("slack = 0").union(repacked).drop("slack")
