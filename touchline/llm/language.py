"""Language identification by cross-parsing with suffix automata."""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.samples import sample_short_texts

# Learned from this many texts a language, none longer than this if there are enough, and from this many characters in all.
SAMPLE_TEXTS = 60
SAMPLE_TEXT_CHARACTERS = 5_000
SAMPLE_CHARACTERS = 24_000
# Share of an automaton's table that holds steps. The fuller, the smaller and the slower to build.
FILLED = 0.7
# Texts are parsed in windows of this many characters, many at a time; a phrase ends with its window.
WINDOW = 1_024
CHARACTERS_AT_ONCE = 4_000_000
UNDETERMINED = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The suffix automaton of a sequence: for each state, where each code leads.

    State 0 is the start. A walk from it exists for every substring of the
    sequence and for nothing else.
    """
    moves, link, length = [{}], [-1], [0]
    last = 0
    for code in codes:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


class Automaton:
    """A suffix automaton's steps in one table, where the rows of all states lie across each other.

    The step of a state with a code is at the state's offset plus the code, if ``owners`` has the
    state there. ``restarts`` has where each code leads from the first state. So
    memory grows with the sequence, whatever the number of letters.
    """

    def __init__(self, codes: list[int], letters: int):
        moves = suffix_automaton(codes)
        size = max(int(sum(map(len, moves)) / FILLED), max(map(len, moves))) + 1
        # Codes beyond the end of the table go on at its start; those of one state must differ there.
        size = max(size, letters)
        self.offsets = np.zeros(len(moves), np.int32)
        self.owners = np.full(size, -1, np.int32)
        self.targets = np.zeros(size, np.int32)
        draw, taken = random.Random(1), bytearray(size)
        for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
            offset = draw.randrange(size)
            while any(taken[(offset + code) % size] for code in moves[state]):
                offset = draw.randrange(size)
            self.offsets[state] = offset
            for code, target in moves[state].items():
                place = (offset + code) % size
                taken[place], self.owners[place], self.targets[place] = 1, state, target
        self.restarts = np.zeros(letters, np.int32)
        self.restarts[list(moves[0])] = list(moves[0].values())

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and whether the phrase so far ends because no longer match exists."""
        places = self.offsets[states] + codes
        places -= (places >= len(self.owners)) * np.int32(len(self.owners))
        ends = self.owners[places] != states
        return np.where(ends, self.restarts[codes], self.targets[places]), ends


@dataclass(frozen=True)
class LanguageModel:
    """An automaton per language.

    ``letter_codes`` has a code for every letter of any sample, 1 for other letters and 0 for anything
    else. ``bits`` is the cost of a phrase, the log of the sample's length.
    """

    languages: list[str]
    letter_codes: np.ndarray
    automata: list[Automaton]
    bits: np.ndarray

    def encode(self, text: str) -> np.ndarray:
        """Letter codes of the lower-cased text; code 0 stands for each run of anything else."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        codes = self.letter_codes[points]
        return codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))] if len(codes) else codes

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases that each language needs for each encoded text."""
        windows = np.array([-(-len(text) // WINDOW) for text in texts])
        owner = np.repeat(np.arange(len(texts)), windows)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        sizes = np.minimum(WINDOW, np.array([len(text) for text in texts])[owner] - within * WINDOW)
        order = np.argsort(-sizes, kind="stable")
        grid = np.zeros((len(owner), WINDOW), np.int32)
        for row, at in enumerate(order):
            part = texts[owner[at]][within[at] * WINDOW :][:WINDOW]
            grid[row, : len(part)] = part
        grid = np.ascontiguousarray(grid.T)
        open_windows = np.searchsorted(-sizes[order], -np.arange(WINDOW), side="left")
        counts = np.ones((len(self.automata), len(owner)), np.int32)
        for automaton, count in zip(self.automata, counts):
            state = np.zeros(len(owner), np.int32)
            for column, many in zip(grid, open_windows):
                if not many:
                    break
                state[:many], ends = automaton.step(state[:many], column[:many])
                count[:many] += ends
        total = np.zeros((len(texts), len(self.automata)))
        np.add.at(total, owner[order], counts.T)
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language whose phrases cost the fewest bits a letter, and its share of the evidence."""
        encoded = [self.encode(text or "") for text in texts]
        sizes = np.array([max(1, len(codes)) for codes in encoded])
        cost = self.phrases(encoded) * self.bits / sizes[:, None]
        best = cost.argmin(1)
        share = 1 / np.exp2(8 * (cost.min(1)[:, None] - cost)).sum(1)
        known = np.array([bool(codes.any()) for codes in encoded], bool)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, share, 0.0)


def learn(samples: dict[str, str]) -> LanguageModel:
    """A model from a text per language."""
    known = sorted({letter for text in samples.values() for letter in text.lower() if letter.isalpha()})
    codes = np.zeros(0x110000, np.int32)
    codes[[point for point in range(0x110000) if chr(point).isalpha()]] = 1
    codes[list(map(ord, known))] = np.arange(2, len(known) + 2)
    encoder = LanguageModel(sorted(samples), codes, [], np.zeros(0))
    sequences = [encoder.encode(samples[language]).tolist() for language in encoder.languages]
    automata = [Automaton(sequence, len(known) + 2) for sequence in sequences]
    return LanguageModel(encoder.languages, codes, automata, np.log2([len(sequence) + 2 for sequence in sequences]))


def learn_languages(
    labelled: DataFrame, id_column: str = "doc_id", lang_column: str = "lang", text_column: str = "text"
) -> LanguageModel | None:
    """A model of every language named in ``labelled``; None if there is no usable row.

    Learns from a bounded sample: ``SAMPLE_TEXTS`` texts a language of at most
    ``SAMPLE_TEXT_CHARACTERS`` characters, until they have ``SAMPLE_CHARACTERS``
    characters together. A language with few texts that short is also learned from
    the first ``SAMPLE_CHARACTERS`` characters of its shortest longer ones.
    """
    named = labelled.select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).cast("string").alias("text")
    )
    # Texts without a letter teach nothing.
    sized = named.where(F.col("text").rlike(r"\p{L}")).withColumn("size", F.length("text"))
    sample = sample_short_texts(sized, "lang", SAMPLE_TEXTS, "id", "size", SAMPLE_TEXT_CHARACTERS)
    sample = sample.withColumn("text", F.left("text", F.lit(SAMPLE_CHARACTERS)))
    samples: dict[str, str] = {}
    for row in sample.orderBy("lang", F.xxhash64("id"), "text").collect():
        if len(samples.get(row.lang, "")) < SAMPLE_CHARACTERS and any(map(str.isalpha, row.text)):
            samples[row.lang] = samples.get(row.lang, "") + row.text + "\n"
    return learn(samples) if samples else None


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text.

    Each language's automaton splits the text into the longest phrases that occur
    in the language's sample. The fewer phrases, each weighed by the log of the
    sample's length, the closer the language.

    A NULL text or one without a letter is ``und`` with score 0, and so is every
    text if there is no model. Ties go to the first language by name. Repeated
    rows stay repeated, ids may be NULL, and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(ids: list, texts: list) -> pa.RecordBatch:
            found, scores = shared.value.predict(texts)
            return pa.RecordBatch.from_arrays([pa.array(ids, table.schema.types[0]), pa.array(found, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

        for table in tables:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(*table.columns):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= CHARACTERS_AT_ONCE:
                    yield answer(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield answer(ids, texts)

    return rows.mapInArrow(batches, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")
