import re
from collections import Counter

import numpy as np
import pytest

from touchline.llm import phrases
from touchline.llm.phrases import collocations

WORDS = "the old Harbour lamp keeps a slow green light over quiet water été ночь".split()


def brute_force(rows, longest, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: count for key, count in counts.items() if count >= least}
    absorbed = set()
    for (lang, words), count in frequent.items():
        for size in range(2, len(words)):
            absorbed |= {(lang, part) for i in range(len(words) - size + 1) if frequent[lang, part := words[i : i + size]] <= count}
    scored = []
    for (lang, words), a in frequent.items():
        if len(words) > 1 and (lang, words) not in absorbed:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for l, r, k in cuts)
            scored.append((lang, -score, -a, " ".join(words).encode(), l, r))
    answer, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= most:
            answer.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return answer


def texts():
    """Made-up prose with set phrases, and odd rows: NULLs, empty texts, stops alone, repeats, long texts."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(120):
        words = [WORDS[k] for k in rng.zipf(1.5, 60) % len(WORDS)]
        for at in range(0, 60, 9):
            words[at:at] = ["a", "set", "phrase", "of", "six", "words"] if i % 2 else ["New", "moon\t ", "rise"]
        words[5] += rng.choice([".", ",", "!?", "\n\n", "\x0b", ":"])
        rows.append((" ".join(words), ["en", "de", None][i % 3]))
    return rows + [(None, "en"), ("", "en"), (" . \t;", "fr"), ("a a a a a a a a a a a a a a", "aa"), ("one", "en"), rows[0], (" ".join(WORDS * 40), "long")]


@pytest.mark.parametrize("shard, text, least", [(phrases.SHARD_WORDS, phrases.TEXT_BYTES, 12), (300, 50, 12), (900, 400, 1)])
def test_against_counting_all_phrases(spark, monkeypatch, shard, text, least):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "TEXT_BYTES", text)
    monkeypatch.setattr(phrases, "GROUP_WORDS", shard)
    docs = spark.createDataFrame([(t, lang, 7) for t, lang in texts()], "text string, lang string, count int").repartition(3)
    found = collocations(docs, 5, least, 40)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(texts(), 5, least, 40))


def test_no_phrase_is_frequent(spark):
    assert collocations(spark.createDataFrame([("a b", "en")], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_a_full_filter_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(phrases.PhraseFilter, "__call__", lambda self, hashes: np.ones(len(hashes), bool))
    docs = spark.createDataFrame(texts(), "text string, lang string")
    assert sorted(map(tuple, collocations(docs, 4, 12, 40).collect())) == sorted(brute_force(texts(), 4, 12, 40))
