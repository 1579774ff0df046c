"""Phrases whose words occur together far more often than by chance, counted with word indexes."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.storage import cut_lineage

# Words in one index, and bytes of a text that are split into words at a time.
SHARD_WORDS = 4_000_000
TEXT_BYTES = 8_000_000
# Different words that a task counts before it passes them on, and phrases that it passes on at a time.
WORDS_HELD = 500_000
PHRASES_AT_ONCE = 50_000
# Words in all texts for each group of hashes that is added up in one task.
GROUP_WORDS = 1_000_000
# Bits of a filter for each phrase in it, and at most (2 to the power).
BITS_PER_PHRASE = 16
MOST_BITS = 27
UNKNOWN = "und"

_LETTERS = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
# Lower case; tabs are spaces, and marks that end a piece of text are full stops.
_PLAIN = _LETTERS.translate(bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" ........."))
_STOP = 0
# Bits and multiplier of the hash of a phrase.
HASH_BITS = 62
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(langs: list[str], words: list[bytes]) -> np.ndarray:
    """64 bits that stand for each word of a language; equal ones let a filter pass more, and do no harm besides."""
    seeds = {lang: xxhash.xxh64_intdigest(lang.encode()) for lang in set(langs)}
    return np.fromiter((xxhash.xxh64_intdigest(word, seeds[lang]) for lang, word in zip(langs, words)), np.uint64, len(words))


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """``HASH_BITS`` bits that stand for each phrase, from the hashes of its words (one row a phrase)."""
    mixed = np.zeros(len(words), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


class PhraseFilter:
    """A bitmap of bounded size that has the bit of every frequent phrase of one length, and few others."""

    def __init__(self, bitmap: np.ndarray, bits: int):
        self.bitmap, self.bits = bitmap, bits

    def __call__(self, words: np.ndarray) -> np.ndarray:
        places = phrase_hashes(words) >> (HASH_BITS - self.bits)
        return (self.bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0

    @classmethod
    def of(cls, hashes: DataFrame) -> PhraseFilter:
        """From the hashes of phrases (column ``hash``), of which the driver gets the bitmap only."""
        bits = min(MOST_BITS, max(15, (BITS_PER_PHRASE * hashes.count()).bit_length()))
        # Spark numbers buckets of bits from 1 and keeps bits 1 to 32768 of the first in 4096 bytes.
        place = F.shiftright("hash", HASH_BITS - bits) + 1
        parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        bitmap = np.zeros(1 << (bits - 3), np.uint8)
        for part in parts.collect():
            bitmap[(part.bucket - 1) << 12 : part.bucket << 12] = np.frombuffer(part.bits, np.uint8)
        return cls(bitmap, bits)


def _order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a sequence sorted by the ``depth`` codes that start there; it is read as a ring."""
    rank, size, covered = codes.astype(np.int64), int(codes.max()) + 1, 1
    while covered < depth:
        if size >= 1 << 31:
            rank = np.unique(rank, return_inverse=True)[1]
            size = int(rank.max()) + 1
        # The codes of both places may overlap.
        ahead = min(covered, depth - covered)
        rank = rank * size + np.roll(rank, -ahead)
        size, covered = size * size, covered + ahead
    return np.argsort(rank)


class WordIndex:
    """A bidirectional FM-index of a sequence of word codes.

    Positions are sorted by the words that follow (``side`` 0) and, in a second
    order, by those that precede (1), each up to a fixed depth. A phrase is an
    interval in both. ``steps[0]`` leads from a place in the first order to the place
    of the position one word earlier, as the last-to-first mapping of a
    Burrows-Wheeler transform does, and ``steps[1]`` in the second order to one word later.
    ``counts`` has how often each code occurs.
    """

    def __init__(self, counts: np.ndarray, steps: tuple[np.ndarray, np.ndarray]):
        self.counts, self.steps = counts, steps
        self.starts = np.cumsum(counts) - counts
        self.first = np.repeat(np.arange(len(counts), dtype=np.int32), counts)

    @classmethod
    def of(cls, codes: np.ndarray, size: int, depth: int) -> WordIndex:
        steps = []
        for sequence in (codes, codes[::-1]):
            order = _order(sequence, depth)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            steps.append(place[order - 1])
        return cls(np.bincount(codes, minlength=size), (steps[0], steps[1]))

    def words(self, codes: np.ndarray) -> Phrases:
        return Phrases(codes[:, None], [self.starts[codes]] * 2, self.counts[codes])

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """Every phrase with each word that comes before it (``side`` 0) or after it (1)."""
        begins = np.cumsum(phrases.counts) - phrases.counts
        owner = np.repeat(np.arange(len(phrases.counts), dtype=np.int32), phrases.counts)
        place = self.steps[side][np.repeat((phrases.starts[side] - begins).astype(np.int32), phrases.counts) + np.arange(len(owner), dtype=np.int32)]
        # Places that continue one phrase with one word are neighbours, and no others are among them.
        owners = np.full(len(self.first), -1, np.int32)
        owners[place] = owner
        fresh = np.append(True, (owners[1:] != owners[:-1]) | (self.first[1:] != self.first[:-1]))
        start = np.flatnonzero(fresh)
        count = np.diff(np.append(start, len(owners)))
        start, count = start[owners[start] >= 0], count[owners[start] >= 0]
        start, count = (x[np.argsort(owners[start], kind="stable")] for x in (start, count))
        owner, word = owners[start], self.first[start]
        # In the other order, the same positions follow each other by the new word.
        before = np.cumsum(count) - count
        other = phrases.starts[1 - side][owner] + before - before[np.searchsorted(owner, owner)]
        both = [phrases.codes[owner], word[:, None]]
        return Phrases(np.hstack(both[::-1] if side == 0 else both), [start, other] if side == 0 else [other, start], count)


class Phrases:
    """Phrases of one length: word codes (one row each), first places in both orders, and how often they occur."""

    def __init__(self, codes: np.ndarray, starts: list[np.ndarray], counts: np.ndarray):
        self.codes, self.starts, self.counts = codes, starts, counts

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.codes[kept], [start[kept] for start in self.starts], self.counts[kept])


def phrases_in_shard(index: WordIndex, hashes: np.ndarray, filters: dict[int, PhraseFilter], longest: int) -> Iterator[Phrases]:
    """Phrases of 2, 3 ... ``longest`` words that pass the filter of their length, if there is one, as do all their parts.

    The index has frequent words only, so these need no filter.
    """
    phrases = index.words(np.arange(_STOP + 1, len(index.counts)))
    for length in range(2, longest + 1):
        side = length % 2
        phrases = index.extend(phrases, side)
        phrases = phrases.where(phrases.codes[:, 0 if side == 0 else -1] != _STOP)
        # The part without the new word passed before; the one without the word at the other end is new.
        if length - 1 in filters:
            phrases = phrases.where(filters[length - 1](hashes[phrases.codes[:, :-1] if side == 0 else phrases.codes[:, 1:]]))
        if length in filters:
            phrases = phrases.where(filters[length](hashes[phrases.codes]))
        yield phrases


def _packed(numbers: np.ndarray) -> np.ndarray:
    """The three lower bytes of numbers below 2^24; an index never has more words."""
    return numbers.astype("<i4").view("u1").reshape(-1, 4)[:, :3]


def _unpacked(values: pa.Buffer) -> np.ndarray:
    numbers = np.zeros((values.size // 3, 4), "u1")
    numbers[:, :3] = np.frombuffer(values, "u1").reshape(-1, 3)
    return numbers.view("<i4").ravel()


def _indexes(tables: Iterator[pa.RecordBatch]) -> Iterator[tuple[WordIndex, np.ndarray, pa.Array, pa.Array]]:
    """Stored indexes with the hashes, languages and texts of their words."""
    for table in tables:
        for row in range(len(table)):
            value = lambda column: table.column(column)[row]
            index = WordIndex(np.frombuffer(value("counts").as_buffer(), "<i4"), (_unpacked(value("earlier").as_buffer()), _unpacked(value("later").as_buffer())))
            yield index, np.frombuffer(value("hashes").as_buffer(), "<u8"), value("langs").values, value("words").values


class _Codes(dict):
    """Codes of one language's words, given out as they come up."""

    def __init__(self, lang: str, langs: list[str], words: list[bytes]):
        super().__init__({b".": _STOP})
        self.lang, self.langs, self.words = lang, langs, words

    def __missing__(self, word: bytes) -> int:
        self.langs.append(self.lang)
        self.words.append(word)
        self[word] = len(self.words) - 1
        return self[word]


class _Shard:
    """Texts being gathered into one index; every language has codes of its own."""

    def __init__(self):
        self.codes, self.size, self.known = [np.array([_STOP], np.int32)], 1, {}
        self.langs, self.words = [""], [b"."]

    def add(self, lang: str, text: bytes) -> None:
        if lang not in self.known:
            self.known[lang] = _Codes(lang, self.langs, self.words)
        found = (text.replace(b".", b" . ") + b" .").split()
        self.codes.append(np.fromiter(map(self.known[lang].__getitem__, found), np.int32, len(found)))
        self.size += len(found)

    def indexed(self, depth: int, frequent: PhraseFilter) -> pa.RecordBatch:
        """The index; words that don't pass part phrases as stops do, and a word between two stops is in no phrase."""
        hashes = word_hashes(self.langs, self.words)
        kept = frequent(hashes[:, None])
        kept[_STOP] = True
        codes = np.where(kept, np.cumsum(kept) - 1, _STOP).astype(np.int32)[np.concatenate(self.codes)]
        stop = codes == _STOP
        codes[1:-1][stop[:-2] & stop[2:]] = _STOP
        stop = codes == _STOP
        codes = codes[np.append(True, ~(stop[1:] & stop[:-1]))]
        kept = np.flatnonzero(kept)
        index = WordIndex.of(codes, len(kept), depth)
        binary = lambda values, kind: pa.array([values.astype(kind).tobytes()], pa.binary())
        columns = {
            "langs": pa.array([[self.langs[k] for k in kept]]), "words": pa.array([[self.words[k] for k in kept]]), "hashes": binary(hashes[kept], "<u8"),
            "counts": binary(index.counts, "<i4"), "earlier": binary(_packed(index.steps[0]), "u1"), "later": binary(_packed(index.steps[1]), "u1"),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _plain_texts(docs: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_column).cast("string").cast("binary").alias("text")
    )


def _parts(table: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Language and text in plain form, long texts in several parts that end at a stop."""
    for lang, text in zip(*table.columns):
        plain, start = (text.as_py() or b"").translate(_PLAIN), 0
        while start < len(plain):
            end = len(plain) if len(plain) - start <= TEXT_BYTES else plain.find(b".", start + TEXT_BYTES) + 1 or len(plain)
            yield lang.as_py(), plain[start:end]
            start = end


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in its language: lang, phrase and count; the phrase NULL counts all words."""

    def counted(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            for lang, count in counts.items():
                count[None] = count.total()
                columns = [pa.array([lang] * len(count), pa.string()), pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "count"])

        counts = defaultdict(Counter)
        for table in tables:
            for lang, text in _parts(table):
                counts[lang].update(text.replace(b".", b" ").split())
                if len(counts[lang]) >= WORDS_HELD:
                    yield from rows()
                    counts.clear()
        yield from rows()

    return _summed(texts.mapInArrow(counted, "lang string, phrase binary, count bigint"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count"))


def index_words(texts: DataFrame, depth: int, frequent: PhraseFilter) -> DataFrame:
    """Stored indexes of the frequent words of all texts, each of about ``SHARD_WORDS`` words that lie together."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def shards(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for table in tables:
            for lang, text in _parts(table):
                shard.add(lang, text)
                if shard.size >= SHARD_WORDS:
                    yield shard.indexed(depth, shared.value)
                    shard = _Shard()
        if shard.size > 1:
            yield shard.indexed(depth, shared.value)

    columns = "langs array<string>, words array<binary>, hashes binary, counts binary, earlier binary, later binary"
    return cut_lineage(texts.mapInArrow(shards, columns))


def promising_hashes(indexes: DataFrame, filters: dict[int, PhraseFilter], length: int, least: int, groups: int) -> DataFrame:
    """The hashes (column ``hash``) of all phrases of ``length`` words that occur ``least`` times or more, and few others.

    Each index hands on five bytes a phrase: most of a hash, and how often it occurs, but no
    more than ``least``. These are added up in ``groups`` ranges of hashes.
    """
    shared, kind = indexes.sparkSession.sparkContext.broadcast(filters), np.min_scalar_type(least)

    def counted(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, hashes, _, _ in _indexes(tables):
            *_, found = phrases_in_shard(index, hashes, shared.value, length)
            phrase = phrase_hashes(hashes[found.codes])
            order = np.argsort(phrase)
            phrase, count = phrase[order], np.minimum(found.counts[order], least).astype(kind)
            # A group's hashes have their first bits in common; the next 32 tell them apart.
            ends = np.searchsorted(phrase, np.arange(1, groups) << (HASH_BITS - groups.bit_length() + 1))
            within = (phrase >> (HASH_BITS - groups.bit_length() + 1 - 32)).astype("<u4")
            parts = [[part.tobytes() for part in np.split(values, ends)] for values in (within, count)]
            table = pa.RecordBatch.from_arrays([pa.array(range(groups), pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], names=["group", "hashes", "counts"])
            yield table.filter(pc.greater(pc.binary_length(table.column("hashes")), 0))

    def summed(table: pa.Table) -> pa.Table:
        joined = lambda column, kind: np.frombuffer(b"".join(table.column(column).to_pylist()), kind)
        hashes, place = np.unique(joined("hashes", "<u4"), return_inverse=True)
        frequent = hashes[np.bincount(place, joined("counts", kind), len(hashes)) >= least].astype(np.int64)
        first = np.int64(table.column("group")[0].as_py()) << 32
        return pa.table({"hash": (first + frequent) << (HASH_BITS - groups.bit_length() + 1 - 32)})

    return indexes.mapInArrow(counted, "group int, hashes binary, counts binary").groupBy("group").applyInArrow(summed, "hash bigint")


def count_phrases(indexes: DataFrame, filters: dict[int, PhraseFilter]) -> DataFrame:
    """How often each phrase that passes the filter of its length occurs in all: lang, phrase and count."""
    shared = indexes.sparkSession.sparkContext.broadcast(filters)

    def counted(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, hashes, langs, words in _indexes(tables):
            for found in phrases_in_shard(index, hashes, shared.value, max(shared.value)):
                for start in range(0, len(found.counts), PHRASES_AT_ONCE):
                    codes = found.codes[start : start + PHRASES_AT_ONCE].T
                    phrase = pc.binary_join_element_wise(*[words.take(pa.array(c)) for c in codes], pa.scalar(b" ", words.type))
                    columns = [langs.take(pa.array(codes[0])), phrase, pa.array(found.counts[start : start + PHRASES_AT_ONCE].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "count"])

    return _summed(indexes.mapInArrow(counted, "lang string, phrase binary, count bigint"))


def _hashed_words(words: DataFrame) -> DataFrame:
    def hashed(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            hashes = word_hashes(table.column("lang").to_pylist(), table.column("phrase").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(phrase_hashes(hashes[:, None]))], names=["hash"])

    return words.select("lang", F.col("phrase").cast("binary")).mapInArrow(hashed, "hash bigint")


def frequent_phrases(
    docs: DataFrame, longest: int = 5, least: int = 100, text_column: str = "text", lang_column: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``least`` times, and the number of words per language.

    The first table has ``lang``, ``words`` (their number), ``phrase`` and ``count``, the second ``lang`` and
    ``n``. Lengths are taken one by one: first, hashes of phrases are counted whose shorter
    parts are all frequent, and those that may be frequent make a filter. In the
    end the phrases that pass their filter are counted exactly.
    """
    texts = _plain_texts(docs, text_column, lang_column)
    counts = cut_lineage(count_words(texts).where(F.col("phrase").isNull() | (F.col("count") >= least)))
    totals = counts.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    words = counts.where(F.col("phrase").isNotNull() & (F.col("count") >= least)).select("lang", F.lit(1).alias("words"), "phrase", "count")
    if longest < 2 or words.isEmpty():
        return words, totals
    indexes = index_words(texts, longest, PhraseFilter.of(_hashed_words(words)))
    groups = 1 << int((totals.agg(F.sum("n")).first()[0] // GROUP_WORDS)).bit_length()
    filters: dict[int, PhraseFilter] = {}
    for length in range(2, longest + 1):
        hashes = cut_lineage(promising_hashes(indexes, filters, length, least, groups))
        filters[length] = PhraseFilter.of(hashes)
        if hashes.isEmpty():
            break
    longer = cut_lineage(count_phrases(indexes, filters).where(F.col("count") >= least))
    return words.union(longer.select("lang", F.size(F.split("phrase", " ")).alias("words"), "phrase", "count")), totals


def _floor_ratio(top, bottom):
    """Whole part of an exact quotient of whole decimals."""
    return ((top - top % bottom) / bottom).cast("decimal(38,0)")


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2_000, absorbed: float = 1.0,
    text_column: str = "text", lang_column: str = "lang",
) -> DataFrame:
    """The ``most`` phrases per language whose words keep together most strongly.

    Texts are lower-cased (A to Z) and split into pieces at ``.,;:!?`` and line ends,
    and these at spaces and tabs into words. A phrase lies within one piece. Returns
    ``lang``, ``rank`` (from 1), ``phrase`` (2 to ``longest`` words), ``a`` (how often it
    occurs, ``least`` times or more), ``n`` (words in the language), ``score``, and ``l`` and ``r``:
    how often the two parts occur into which the phrase is cut. The score is
    1000 * a * n / (l * r), rounded down, at the cut where that is lowest (of several,
    the first). Ties go to the more frequent phrase, then to the first by its UTF-8 bytes.

    A phrase is left out if a longer frequent phrase holds it and occurs at least
    ``absorbed`` times as often.

    A NULL language is ``und``; a NULL or empty text has no words. Repeated rows
    count again, and other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, longest, least, text_column, lang_column)
    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice("split", first, length), " ")
    longer = phrases.where("words > 1").withColumn("split", words)
    # If any longer phrase absorbs a phrase, so does one with a single word more.
    within = longer.select("lang", "count", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    extended = within.groupBy("lang", "phrase").agg(F.max("count").alias("extended"))
    kept = longer.join(extended, ["lang", "phrase"], "left").where(F.col("extended").isNull() | (F.col("extended") < F.col("count") * absorbed))
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest")
    )
    counts = lambda phrase, count: phrases.select("lang", F.col("phrase").alias(phrase), F.col("count").alias(count))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    scored = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    score = _floor_ratio((whole("a") * whole("n") * 1000).cast("decimal(38,0)"), (whole("l") * whole("r")).cast("decimal(38,0)"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.col("at.score").desc(), F.col("at.a").desc(), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "at.a", "at.l", "at.r", "at.n", F.col("at.score").cast("bigint").alias("score"))
