"""Languages, toxicity and page text: exact inference by brute force, held-out quality, odd rows."""

from itertools import product

import numpy as np
import pytest

from marketlens.llm import jobs, page_text, toxicity
from marketlens.llm.language import fit_languages, predict_languages

WORDS = {"xx": "abra kadab rabra dabra braka", "yy": "ziwo wizo zozi wowi oziw"}


@pytest.fixture(scope="module")
def tongues(make_documents):
    """Two made-up languages with sounds of their own."""
    rows = [(k, " ".join([WORDS[lang]] * (1 + k % 3)), lang, "s") for k, lang in enumerate(["xx", "yy"] * 10)]
    return fit_languages(make_documents(rows))


def test_language_of_odd_texts(make_documents, tongues):
    mostly = " ".join([WORDS["yy"]] * 8 + [WORDS["xx"]] * 3)
    rows = [(1, None, None, None), (2, "", None, None), (3, "12 + 34 = €46", None, None), (4, WORDS["xx"].upper(), None, None), (5, mostly, None, None), (5, mostly, None, None)]
    found = predict_languages(make_documents(rows), tongues, "doc_id", "text").orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "xx", "yy", "yy"]
    assert [r.score for r in found[:4]] == [0, 0, 0, 1]
    assert found[4].score == pytest.approx(8 / 11, abs=0.05)


def test_nothing_to_learn_languages_from(make_documents):
    documents = make_documents([(1, "some words", None, None)])
    assert [r.lang_pred for r in predict_languages(documents, fit_languages(documents), "doc_id").collect()] == ["und"]
    assert predict_languages(make_documents([]), fit_languages(documents), "doc_id").collect() == []


def test_languages_held_out(spark, sample):
    labels = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, sample).where("held_out").join(labels, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()


def test_chain_marginals_equal_all_paths_summed(monkeypatch):
    monkeypatch.setattr(toxicity, "SEGMENT_TOKENS", 3)
    random = np.random.default_rng(3)
    weight, follow = np.exp(random.normal(size=13)), np.exp(random.normal(size=(2, 2)))
    bounds = np.array([0, 8, 8, 9, 13])
    found = toxicity.marginals(weight, bounds, follow)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        total, toxic = 0.0, np.zeros(last - first)
        for states in product((0, 1), repeat=last - first):
            steps = [0, *states, 0] if states else []
            value = np.prod([follow[a, b] for a, b in zip(steps, steps[1:])]) * np.prod([weight[first + k] for k, s in enumerate(states) if s])
            total += value
            toxic += value * np.array(states)
        assert np.allclose(found[first:last], toxic / total)


def test_toxicity_held_out(spark, sample):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    held = jobs.document_toxicity(spark, sample).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in held if r.toxic == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    assert np.mean([s < 0.5 for s in clean]) > 0.95


def test_toxic_words_are_found_where_they_stand(spark, make_documents):
    # Made-up insults and made-up prose.
    insult = [("you absolute blorft today" if k % 2 else "you kind person today", k % 2) for k in range(60)]
    labelled = spark.createDataFrame([(k, f"{text} {k}", toxic) for k, (text, toxic) in enumerate(insult)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    rows = [(1, "é a blorft", None, None), (2, None, None, None), (3, "", None, None), (4, "kind person", None, None)]
    found = toxicity.score_toxicity(make_documents(rows), model, "doc_id").orderBy("doc_id").collect()
    assert [r.predicted for r in found] == [1, 0, 0, 0]
    assert found[0].toxic_offsets == [5]
    assert found[1].score == found[2].score


def test_toxicity_with_one_label_only(spark, make_documents):
    labelled = spark.createDataFrame([(1, "a", 0), (2, "b", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    assert toxicity.score_toxicity(make_documents([(1, "a", None, None)]), model, "doc_id").first().predicted == 0


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One<b> two
three<br><p>Four <a href=y>five</a><div class="ad">Buy</div><p>Six</p><section class="comments"><p>First!</p></section></article>
<footer>&copy; me</footer></body></html>"""


def test_main_text_of_odd_pages(spark):
    plain = PAGE.replace("article>", "div>")
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p <<>"), (5, "u", plain), (5, "u", plain)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = page_text.extract_main_text(pages, page_text.fit_page_model(pages)).orderBy("page_id").collect()
    assert found[0].text == "A & B\nOne two three\nFour five\nSix"
    assert [r.text for r in found[1:3]] == ["", ""]
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == 6
    assert page_text.extract_main_text(pages.limit(0), page_text.fit_page_model(pages.limit(0))).collect() == []


def test_tree_messages_equal_all_states_summed():
    page = page_text.parse("<div><p>a b</p><ul class=menu><li><a>c</a></li></ul></div><p>d</p>")
    tree = page_text.forest([page, page])
    model = page_text.fit(tree, np.zeros(len(tree.parents), bool))
    found = page_text.content_chances(model, tree)
    n = len(page.tags)
    own = np.array([[model.features[s, tree.buckets[tree.elements == k]].sum() for s in (0, 1)] for k in range(n)])
    total, content = 0.0, np.zeros(n)
    for states in product((0, 1), repeat=n):
        if states[0] == 0:
            value = np.exp(sum(own[k, s] + (model.follow[states[page.parents[k]], s] if k else 0) for k, s in enumerate(states)))
            total, content = total + value, content + value * np.array(states)
    assert np.allclose(found, np.tile(content / total, 2))
