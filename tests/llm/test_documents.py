"""Operators that judge whole documents: brute force, held-out accuracy and odd rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexispark.llm import language, licenses, near_duplicates, quality, toxicity

SYLLABLES = {"xa": "an en the ing er on ha st re nd".split(), "xb": "ou que aux le es tion ç é ment ré".split(),
             "xc": "ung sch ein ber ß ö keit der ver ach".split()}


def prose(draw, language, words=80):
    """Invented words of an invented language."""
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(2, 4))) for _ in range(words)) + "."


def jaccard(a, b, size=5):
    a, b = ({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} for w in (a.lower().split(), b.lower().split()))
    return len(a & b) / len(a | b)


def test_near_duplicate_classes_equal_brute_force(docs_of, odd_texts):
    draw = random.Random(8)
    bases = [prose(draw, "xa", 120) for _ in range(40)]
    texts = list(bases)
    for base in bases[:10]:
        for _ in range(25):  # more copies than a small bucket holds
            words = base.split()
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = "edited" + str(draw.random())[2:8]
            texts.append(" ".join(words))
    texts += [bases[0].upper(), *odd_texts]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs_of(texts), damping=0.0).collect()}
    assert len(found) == len(texts)
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    n = 40 + 250 + 1
    for i in range(n):
        for j in range(i):
            if top(i) != top(j) and jaccard(texts[i], texts[j]) >= 0.8:
                root[max(top(i), top(j))] = min(top(i), top(j))
    assert [found[i] for i in range(n)] == [top(i) for i in range(n)]
    odd = {t: found[n + i] for i, t in enumerate(odd_texts)}
    assert odd[None] == odd[""] != odd[" "]
    assert found[n + odd_texts.index("Hello, world!") + 1] == odd["Hello, world!"]


def test_copies_of_edited_copies_are_one_class(docs_of):
    draw = random.Random(3)
    texts = [prose(draw, "xa", 150).split()]
    while len(texts) < 1500:  # each an edited copy of an earlier one, made up for the test
        words = list(draw.choice(texts[-300:]))
        for _ in range(draw.randint(1, 3)):
            words[draw.randrange(len(words))] = "edited" + str(draw.random())[2:8]
        texts.append(words)
    found = near_duplicates.near_duplicates(docs_of([" ".join(words) for words in texts])).collect()
    assert {r.class_id for r in found} == {0}


def test_repetition_does_not_hide_a_copy(docs_of):
    draw = random.Random(4)
    texts = [prose(draw, "xa", 200) for _ in range(30)]
    again = [" ".join([text] * draw.randint(2, 4)) for text in texts]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs_of(texts + again)).collect()}
    assert [found[i] for i in range(60)] == [*range(30), *range(30)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    roots = {r.id: r.root for r in near_duplicates.components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_rows_leave_one(spark, docs_of):
    docs = docs_of(["one two three four five six", "something else is written here", None])
    docs = docs.union(docs)
    kept = near_duplicates.keep_one_of_each(docs, near_duplicates.near_duplicates(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2] and kept.columns == docs.columns


def test_languages_are_told_and_strangers_rejected(docs_of):
    draw = random.Random(2)
    names = [draw.choice("xa xb xc".split()) for _ in range(300)]
    texts = [prose(draw, n, draw.choice([5, 60])) for n in names]
    docs = docs_of(texts, dict(enumerate(names)))
    model = language.fit(docs.filter("doc_id < 200"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    right = [found[i].lang_pred == names[i] and found[i].accepted for i in range(200, 300)]
    assert sum(right) >= 98
    odd = {r.doc_id: r for r in language.identify(docs_of([None, "", "12 !?", "字字字字字", "日本"]), model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and not any(r.accepted for r in odd.values())
    assert odd[3].lang_pred in names
    assert language.identify(docs.filter("doc_id < 0"), language.fit(docs.filter("doc_id < 0"))).count() == 0


@pytest.mark.parametrize("stranger", ["xa", "xb", "xc"])
def test_a_language_left_out_of_training_is_rejected(docs_of, stranger):
    draw = random.Random(7)
    names = [draw.choice("xa xb xc".split()) for _ in range(900)]
    docs = docs_of([prose(draw, n, draw.choice([20, 80])) for n in names], dict(enumerate(names)))
    model = language.fit(docs.filter(F.col("doc_id") < 600).filter(F.col("lang") != stranger))
    accepted = {r.doc_id: r.accepted for r in language.identify(docs, model).collect()}
    learned = [accepted[i] for i in range(600, 900) if names[i] != stranger]
    others = [accepted[i] for i in range(900) if names[i] == stranger]
    assert np.mean(learned) >= 0.98 and np.mean(others) <= 0.05


def spoil(draw, text):
    """Junk as crawls hold it: shouted, littered with signs, or one word over and over."""
    words = text.split()
    return draw.choice([" ".join(w.upper() + "!!" for w in words), " ".join(w + "###" for w in words),
                        " ".join(w for w in words[:4] for _ in range(20))])


def test_quality_rejects_junk_and_samples_by_weight(spark, docs_of, odd_texts):
    draw = random.Random(6)
    good = [draw.random() < 0.8 for _ in range(400)]
    texts = [t if g else spoil(draw, t) for g in good for t in [prose(draw, "xa")]]
    docs = docs_of(texts + odd_texts)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i < 250], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, labels)).cache()
    found = {r.doc_id: r.accepted for r in scored.collect()}
    assert [found[i] for i in range(400)] == good and len(found) == len(texts) + len(odd_texts)
    assert not found[400] and not found[401]
    drawn = quality.sample(scored, 0.25).collect()
    assert sum(r.sampled for r in drawn) == sum(found.values()) // 4 and all(r.accepted for r in drawn if r.sampled)
    nothing = docs.filter("doc_id < 0")
    assert quality.score(nothing, quality.fit(nothing, labels)).count() == 0


@pytest.mark.parametrize("times", [1, 10])
def test_wrong_labels_do_not_switch_the_quality_threshold_off(times):
    good = np.concatenate([np.linspace(1, 2, 1700 * times), np.full(50 * times, -3.0)])  # junk labelled good, made up for the test
    assert 0 < quality.best_threshold(good, np.linspace(-2, 0, 285)) < 1


def test_toxic_documents_are_found_disguised_or_not(spark, docs_of, odd_texts):
    draw = random.Random(9)
    insults = ["blockhead", "nitwit", "dunce"]  # mild words stand for abuse
    toxic = [draw.random() < 0.3 for _ in range(500)]
    texts = []
    for bad in toxic:
        words = prose(draw, "xa").split()
        for _ in range(draw.randint(2, 6) * bad):
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        texts.append(" ".join(words))
    docs = docs_of(texts + ["you are a n1tw1t and a bl0ckhead, you d u n c e", *odd_texts])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 350], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert sum(rows[i].predicted == toxic[i] for i in range(350, 500)) >= 148
    assert rows[500].predicted == 1 and rows[501].predicted == 0 and len(rows) == 501 + len(odd_texts)
    assert all(0 <= r.score <= 1 for r in rows.values())
    unlabelled = toxicity.fit(docs, labels.filter("doc_id < 0"))
    assert {r.score for r in toxicity.score(docs, unlabelled).collect()} == {0.0}


def test_license_notices_exact_and_with_errors(docs_of, odd_texts):
    texts = ["Released under the MIT License.", "Apache License, Version 2.0 and again: APACHE license -- version 2",
             "CC BY-NC 4.0 cc by nc", "xunder the mit license", "undr the MIT License, as is", "the GNU Generel Public Licence v3",
             "under the", "é under the mit license字", *odd_texts]
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs_of(texts)).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {(j, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()]
                  for j in range(len(words)) if words[j : j + len(p)] == p}
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert rows[i].first_word == min((j for j, _ in places), default=None)
        assert rows[i].last_word == max((j for j, _ in places), default=None)
        assert rows[i].base_labels == ",".join(sorted({x for _, x in places}))
    assert rows[4].base_labels == "" and rows[4].labels == "mit" and 0 < rows[4].score < 1
    assert rows[5].labels == "gpl" and rows[6].labels == ""
    span = rows[4].notices[0]
    assert texts[4].encode()[span.start : span.end].decode() == "undr the MIT License" and span.errors == 1


def changes(a, b):
    """Characters to change, add or drop to make one text the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_license_notices_where_they_stand():
    draw = random.Random(6)
    scanner = licenses.Scanner(licenses.PHRASES, licenses.NOTICES)
    for notice in scanner.notices:
        text, planted = "", []
        for _ in range(12):  # made-up typing errors, in the middle of words so that the ends are certain
            phrase = list(notice.phrase)
            for at in draw.sample([i for i in range(2, len(phrase) - 2) if " " not in phrase[i - 1 : i + 2]], draw.randint(0, notice.errors)):
                phrase[at] = draw.choice(["", "字", phrase[at] + "q", "é"])
            phrase = "".join(phrase).replace(" ", draw.choice([" ", " " * 80, ",\n\t# ", "-"]))
            text += draw.choice(["", "Word ", "é. ", "license "])
            planted.append((len(text.encode()), len((text + phrase).encode())))
            text += phrase + draw.choice([". ", " / "])
        found = [x for x in scanner.scan(pa.array(["", text, "mit"], pa.large_string()))[1][2] if x[0] == notice.label]
        spans = {(a, b): errors for _, a, b, errors in found}
        for a, b in planted:
            words = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode()[a:b].decode().lower()))
            assert spans[a, b] == changes(words, notice.phrase)


@pytest.mark.parametrize("text, label, count", [
    ("gnu general" + " " * 80 + "public license", "gpl", 1), ("All rights reserved. All rights reserved.", "all-rights-reserved", 2),
    ("undr the mit license under the mit license", "mit", 2), ("license " * 130_000, "gpl", 0)])
def test_license_notices_repeated_and_spread(text, label, count):
    scanner = licenses.Scanner(licenses.PHRASES, licenses.NOTICES)
    assert [x[0] for x in scanner.scan(pa.array([text], pa.large_string()))[0][2]].count(label) == count


def test_every_notice_is_found_with_its_allowed_errors():
    for notice in licenses.notices(licenses.NOTICES):
        assert len(notice.seeds) == notice.errors + 1 and min(map(len, notice.seeds)) >= 3


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_pipeline_packs_what_the_stages_keep(spark, folder, tokenizers_dir, request):
    data = request.getfixturevalue("small_dir" if folder == "sf0.001" else "mid_dir")
    packed = corpus_pipeline.run(spark, data)
    kept = packed.select("doc_id").distinct().count()
    total = spark.read.parquet(f"{data}/documents.parquet").count()
    assert 0.6 * total < kept < total
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert full <= 4096
    assert packed.filter("ids is null or length(ids) != 4 * length or crc32(ids) != ids_crc32").isEmpty()
