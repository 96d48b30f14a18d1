"""The insults and their disguised spellings are made up for the tests."""

import random
import re
import zlib

import pytest

from strata.llm import toxicity
from tests.llm.texts import SCHEMA, documents

INSULTS = ["blorgan", "zumpfel", "krattik"]


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(9)
    words = [" ".join(draw.choice(["ta", "ve", "ri", "lo", "mun", "kes"]) for _ in range(2)).replace(" ", "")
             for _ in range(30)] + ["kettle", "organ", "blue"]
    rows, labels = documents(), []
    for i in range(1000, 2600):
        text, toxic = draw.choices(words, k=draw.randint(5, 60)), i % 5 == 0
        if toxic:
            for _ in range(draw.randint(1, 3)):
                text.insert(draw.randint(0, len(text)), draw.choice(INSULTS))
        rows.append((i, " ".join(text), "en", "a", 1, i, "k"))
        labels.append((i, int(toxic), "clash"))
    labels += [(None, 1, "clash"), (3, None, "clash")]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text string")


def test_held_out_accuracy_and_disguises(spark, corpus):
    docs, labels = corpus
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    truth = {r.doc_id: r.toxic for r in labels.collect() if r.toxic is not None and r.doc_id}
    held = [i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(held) > 200 and all((scores[i] >= 0.5) == truth[i] for i in held)
    assert all(0 <= s <= 1 for s in scores.values()) and scores[21] < 0.5
    for disguised in ["bl0rgan", "z u m p f e l", "krrrrattik", "BL0RG4N", "kr@tt1k", "z.u.m.p.f.e.l"]:
        assert model.score(f"tave rilo {disguised} munkes") >= 0.5, disguised
    assert model.score("tave 2026 rilo 100 munkes a b c d") < 0.5
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(s < 0.5 for s in [r.score for r in toxicity.score_toxicity(docs, model).collect()])


def test_without_labels(corpus):
    docs, labels = corpus
    model = toxicity.train(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.0}
    assert toxicity.train(docs.limit(0), labels).score("x") == 0.0


def test_short_insults_beside_one_letter_words(spark):
    draw = random.Random(4)
    plain = "what a day you see the dog and i like it so much we all go home for tea as they do letter summer".split()
    rows, labels = [], []
    for i in range(1500):
        text, toxic = draw.choices(plain, k=draw.randint(5, 40)), i % 4 == 0
        if toxic:
            text.insert(draw.randint(0, len(text)), draw.choice(["scum", "vuk"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"),
                           spark.createDataFrame(labels, "doc_id long, toxic int"))
    for disguised in ["what a s c u m", "y o u s c u m", "you $ c u m", "sc um", "s cum", "scuum", "s*c*u*m",
                      "you v u k", "a v.u.k", "vu k", "vuuk", "y o u v u k"]:
        assert model.score(f"we see {disguised}") >= 0.5, disguised
    for clean in ["what a day", "y o u s e e", "i see a dog as i do", "all summer a letter", "1 2 3 a b c"]:
        assert model.score(clean) < 0.5, clean
    assert model.channel.restore("so much! dog").split() == ["so", "much", "dog"]


def test_restoring_against_trying_all_readings():
    draw = random.Random(6)
    counts = toxicity.np.random.default_rng(2).integers(0, 50, toxicity.CLASSES ** 3) ** 3
    channel = toxicity.Channel.from_counts(counts)

    def likelihood(text):
        classes = [0, 0, *(int(toxicity._CLASS[ord(c)]) for c in text), 0]
        return sum(float(channel.logp[x, y, z]) for x, y, z in zip(classes, classes[1:], classes[2:]))
    changed = 0
    for n in range(1500):
        word = "".join(draw.choice("aabblsuo" if n % 2 else "aabls1$ .*!") * draw.choice([1, 1, 2, 3]) for _ in range(5))
        readings = {"": 0.0}
        for run in re.finditer(r"(.)\1*", word):
            options = toxicity._readings(word, run)
            longer = {}
            for text, cost in readings.items():
                for option, more in options:
                    longer[text + option] = max(longer.get(text + option, -1e9), cost + more)
            readings = longer
        best = max(likelihood(text) + cost for text, cost in readings.items())
        found = channel.restore(word)
        assert likelihood(found) + readings[found] == pytest.approx(best), word
        changed += found != word
    assert changed > 500


def test_looking_only_at_telling_words_changes_no_score():
    draw = random.Random(1)
    counts = toxicity.np.random.default_rng(2).integers(0, 50, toxicity.CLASSES ** 3) ** 3
    channel, telling = toxicity.Channel.from_counts(counts), 0
    for _ in range(1000):
        texts = ["".join(draw.choices("aabbllsuoéI…2_16$!* .-\n\t,%ªß€5", k=draw.randint(0, 40))) for _ in range(6)]
        traits = {t for x in texts[:2] for w in channel.words(x) for t in toxicity.traits(channel.restore(w))}
        model = toxicity.Model(channel, {t: draw.random() + 0.1 for t in draw.sample(sorted(traits), min(len(traits), 4))})
        for text in texts:
            values = sorted(map(model.word, channel.words(text)), reverse=True) + [0.0] * toxicity.TOP
            assert model.strongest(text) == values[:toxicity.TOP], text
            telling += values[0] > 0
    assert telling > 1000
