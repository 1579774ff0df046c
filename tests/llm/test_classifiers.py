import os
import random

import pytest
from pyspark.sql import functions as F

from touchline.llm import language, quality, queries


def test_automaton_holds_every_substring_and_no_other():
    draw = random.Random(3)
    sequence = [draw.randrange(3) for _ in range(60)]
    moves = language.suffix_automaton(sequence)
    inside = {tuple(sequence[i:j]) for i in range(60) for j in range(i, 61)}

    def accepted(word):
        state = 0
        for code in word:
            state = moves[state].get(code, -1)
            if state < 0:
                return False
        return True

    assert all(map(accepted, inside))
    words = {tuple(draw.randrange(3) for _ in range(draw.randint(1, 9))) for _ in range(500)}
    assert all(accepted(word) == (word in inside) for word in words)


def test_phrases_against_plain_parsing(monkeypatch):
    samples = {"a": "the cat sat on the mat and the dog ran", "b": "ein hund lief und die katze lag im gras"}
    model = language.learn(samples)
    texts = ["the cat ran and sat", "die katze und der hund", "zzz", "", "the " * 50]

    def plain(text, sample):
        codes, known = ("".join(map(chr, model.encode(t))) for t in (text, sample))
        count, begin = 0, 0
        for end in range(1, len(codes) + 1):
            if codes[begin:end] not in known:
                count, begin = count + 1, (end - 1 if codes[end - 1 : end] in known else end)
        return count + 1

    got = model.phrases([model.encode(t) for t in texts])
    for row, text in zip(got, texts):
        if text:
            assert row.tolist() == [plain(text, samples["a"]), plain(text, samples["b"])]


# Plain sentences written for this test: what is learned, and what is asked.
SCRIPTS = {
    "en": ("The children walk to school in the morning and come home in the afternoon. The weather is good today and we want to eat outside.", "We walk home in the good weather and eat in the afternoon."),
    "ru": ("Дети идут в школу утром и приходят домой днём. Сегодня хорошая погода, и мы хотим есть на улице.", "Мы идём домой днём, сегодня хорошая погода."),
    "el": ("Τα παιδιά πηγαίνουν στο σχολείο το πρωί και γυρίζουν σπίτι το μεσημέρι. Σήμερα ο καιρός είναι καλός.", "Το πρωί ο καιρός είναι καλός και τα παιδιά γυρίζουν σπίτι."),
    "zh": ("孩子们早上去学校，下午回家。今天天气很好，我们想在外面吃饭。他们喜欢看书，也喜欢和朋友一起玩。", "今天下午我们和朋友一起在外面看书。"),
    "ja": ("子供たちは朝学校に行き、午後家に帰ります。今日は天気がいいので、外で食べたいです。本を読むのが好きです。", "今日は午後に友達と外で本を読みます。"),
    "ko": ("아이들은 아침에 학교에 가고 오후에 집에 옵니다. 오늘은 날씨가 좋아서 밖에서 먹고 싶습니다.", "오늘은 오후에 밖에서 먹고 집에 옵니다."),
}


def test_languages_of_many_scripts():
    model = language.learn({lang: text for lang, (text, _) in SCRIPTS.items()})
    assert model.predict([text for _, text in SCRIPTS.values()])[0] == list(SCRIPTS)


def test_a_model_of_many_languages_stays_small():
    # Random texts of thousands of letters stand in for a full sample.
    draw = random.Random(7)
    texts = {str(k): "".join(chr(0x4E00 + int(draw.paretovariate(0.5)) % 5000) for _ in range(language.SAMPLE_CHARACTERS)) for k in range(2)}
    model = language.learn(texts)
    size = sum(part.nbytes for automaton in model.automata for part in vars(automaton).values())
    assert size / len(texts) * 176 < 200e6


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = queries.read(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([(1, "en", "the old house by the river"), (2, "de", "das alte haus am fluss"), (3, None, "x"), (4, "fr", None)], "doc_id int, lang string, text string")
    model = language.learn_languages(known)
    texts = [None, "", "123 !?", "das haus am fluss", "the river house", "das haus am fluss", "the river " * 30_000, "жук"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "das haus", 1.0)], "doc_id bigint, text string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert [got[i][0] for i in range(7)] == ["und", "und", "und", "de", "en", "de", "en"]
    assert got[7][0] in ("de", "en") and got[None][0] == "de"
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = language.learn_languages(known.where("lang = 'fr'"))
    assert nothing is None and language.identify_languages(docs, nothing).where("lang_pred = 'und'").count() == 9
    assert language.identify_languages(docs.limit(0), model).count() == 0


def test_labels_with_long_texts_only_are_learned(spark):
    fish, birds = "calm boats rest by the harbour wall ", "BUY $$$ NOW!!! "
    rows = [(i, f"{fish}{i}", "en", 1) for i in range(300)] + [(1000 + i, birds * 2_000, "xx", 0) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, quality int")
    assert language.learn_languages(docs).languages == ["en", "xx"]
    model = quality.learn_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    good, bad = model.score([fish, birds * 3])
    assert good > 0.5 > bad


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = queries.read(spark, folder, "labels").where("quality is not null")
    rows = queries.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == label] for label in (1, 0))
    assert sum(s >= 0.5 for s in good) / len(good) > 0.97
    assert sum(s < 0.5 for s in bad) / len(bad) > 0.7


def test_quality_of_odd_texts(spark):
    rows = [(f"a calm line about boats {i}", 1) for i in range(40)] + [(f"BUY!!! $$$ NOW!!! {i}", 0) for i in range(40)]
    rows = [(i, *row) for i, row in enumerate([*rows, (None, 1), ("x", None), ("y", 7)])]
    marked = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality.learn_quality(marked.drop("quality"), marked.drop("text"))
    texts = [None, "", "a calm line about water", "BUY $$$ NOW!!!", "boats " * 50_000, "a calm line about water"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    scored = quality.score_quality(F.col("text"), docs, model)
    got = [r.score for r in scored.orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in got) and got[2] == pytest.approx(got[5])
    assert got[2] > 0.5 > got[3]
    assert quality.learn_quality(marked.drop("quality"), marked.where("quality = 1")) is None
    assert quality.score_quality(F.col("text"), docs.limit(0), model).count() == 0
