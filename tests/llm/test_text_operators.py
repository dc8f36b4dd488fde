"""Operators on single texts: brute force, and rows that are easy to get wrong."""

import os
import re
from math import exp

import pytest
from pyspark.sql import functions as F

from valuecast.llm import personal_data
from valuecast.llm.decontamination import contaminated_documents, without_leaks
from valuecast.llm.lm_scoring import Lattice, piece_scores, score_texts
from valuecast.llm.mixing import mix_sources
from valuecast.llm.personal_data import all_spans, formed_spans, masked, named_values, personal_spans
from valuecast.llm.quality_classifier import quality_scores
from valuecast.llm.quality_rules import quality_verdicts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_quality_verdicts(spark, odd_documents):
    found = quality_verdicts(odd_documents, report=True)
    by_id = {row.doc_id: row for row in found.collect()}
    assert {i for i, row in by_id.items() if row.kept} == {1, 2, None}
    assert by_id[6].n_repeat_words == by_id[6].n_words == 30_000
    assert by_id[3].n_words == by_id[5].word_chars == 0
    text = "a b c d a b c\nx\nx\n \n \nb c d"  # made up for the test
    row = quality_verdicts(spark.createDataFrame([(1, text)], "doc_id long, text string"), True).first()
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (12, 1, 10)


def test_formed_spans_equal_plain_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for text in ("a@b.c_d@e.f", "x@y z@w.v.", "@a.b", "a@@b.c", "1.2.3.4.5.6.7.8", "0001.2.3.4", "1.2.3.256 7.7.7.7",
                 "é1.2.3.4@x.y", "a@b.c@d.e"):  # made up for the test
        want = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(patterns)
                      for m in re.finditer(pattern, text)
                      if not kind or all(int(part) < 256 for part in m[0].split(".")))
        assert [span for span in formed_spans(text) if span[1] < 2] == want


def test_names_before_known_values_reveal_unknown_ones(spark, odd_documents):
    # Made-up contacts: six known ones teach the name, the last has no known form.
    rows = [(i, f"contact: user{i}@mail.example ok") for i in range(6)] + [(6, "contact: jdoe77 ok")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert personal_spans(docs).where("doc_id = 6").first().spans == "other:9:15"
    assert masked(docs).where("doc_id = 6").first().text == "contact: [other] ok"
    assert personal_spans(odd_documents).where("spans = ''").count() == odd_documents.count()


def test_patterns_around_known_values_reveal_unknown_ones(spark):
    # Made-up contacts and secrets: eight known ones teach each pattern.
    keys = [f"{i}a" * 10 for i in range(1, 9)]
    rows = [(0, text) for i, key in enumerate(keys) for text in (
        f"well, my password is {key} for now", f'{{"password": "{key}"}}', f"phone: +1 (212) 555-010{i} ok",
        f"so user{i}@mail.example is my login",
        f"see the admin{i}@mail.example, the ending, the ending, the ending")]
    hidden = {"I think my password is hunter2.": "I think my password is [other].",
              '{"password": "correct horse"}': '{"password": "[other]"}',
              "phone: 555 123 4567 ok": "phone: [other] ok", "phone: (020) 7946 0123": "phone: [other]",
              "but jdoe77 is my login": "but [other] is my login", "this is my life": "this is my life",
              "here is my view": "here is my view", "that is my turn": "that is my turn",
              "in the ending": "in the ending"}
    docs = spark.createDataFrame(rows + [(1, text) for text in hidden], "doc_id long, text string")
    assert {row.text for row in masked(docs).where("doc_id = 1").collect()} == set(hidden.values())


def test_names_are_learned_through_long_chains(spark):
    # Made up for the test: each name needs the values it shares with the one before.
    rows = [(k, f"field-{'abcdefgh'[k]}: {value} ok") for k in range(8) for value in
            [f"user{k}.{i}@mail.example" for i in range(22)] + [f"secret{j}x{i}" for j in (k - 1, k) if j >= 0
                                                                for i in range(4)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert personal_spans(docs).where("spans = ''").count() == 0


def test_rare_names_are_learned_from_large_tables(spark, monkeypatch):
    # Made-up contacts, beside six million other named values.
    contacts = spark.createDataFrame([(i, f"contact: user{i}@mail.example ok") for i in range(5)]
                                     + [(5, "contact: jdoe77 ok")], "doc_id long, text string")
    few = sorted(masked(contacts).collect())
    assert few[-1].text == "contact: [other] ok"
    monkeypatch.setattr(personal_data, "BROADCAST_ROWS", 0)
    assert sorted(masked(contacts).collect()) == few
    graph = spark.range(6_000_001).selectExpr("if(id < 6, 'contact:', 'item:') as pattern", "id as value",
                                              "if(id < 5, 1D, 0D) as known", "1L as weight")
    monkeypatch.setattr(personal_data, "_graph", lambda documents: graph)
    assert [row.pattern for row in personal_data.learned_patterns(contacts).collect()] == ["contact:"]


def test_items_are_found_inside_long_documents(spark, odd_documents):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota."
    rows = [(1, "filler " * 20_000 + item.upper().replace(",", " -")), (2, "alpha beta gamma"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "gamma"), (9, ""), (None, "alpha")], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in contaminated_documents(docs, items).collect()}
    assert found == {(1, 7), (1, 8), (2, 8)}
    assert [row.doc_id for row in without_leaks(docs, items).collect()] == [3]
    assert without_leaks(odd_documents, items.limit(0)).count() == odd_documents.count()


def test_items_without_an_id_are_leaks_too(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (2, "gamma"), (3, "delta")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "alpha"), (5, "gamma"), (5, "gamma"), (6, "Gamma")], "item_id long, text string")
    assert [row.doc_id for row in without_leaks(docs, items).collect()] == [3]
    assert sorted((row.doc_id, row.item_id) for row in contaminated_documents(docs, items).collect()) == [(2, 5), (2, 6)]


def test_long_values_and_names_are_found_whole():
    # Made-up credentials: lengths that no fixed limit should cut.
    secret, key, name = "x9" * 4500, "a1" * 100, "field" * 20
    assert list(named_values(f"password: {secret} ok")) == [("password:", 10, 9010)]
    assert list(named_values(f'"{name}" = "{key}"')) == [(f"{name}:", len(name) + 6, len(name) + 206)]
    assert all_spans(f"see {key}.") == [(4, 4, 204)]
    many = " ".join(f"user{i}@mail.example key: {i}" for i in range(30_000))
    assert len(all_spans(many)) == 30_000


def test_mix_reaches_its_targets(spark, odd_documents):
    rows = [(i, "w " * (i % 40 + 1), "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = {row.source: row.words for row in mix_sources(docs).groupBy("source").agg(
        F.sum(F.size(F.split(F.trim("text"), " "))).alias("words")).collect()}
    total = 1.5 * sum(i % 40 + 1 for i in range(3000))
    for source, share in {"a": 3 / 6, "b": 1 / 6, "c": 2 / 6}.items():
        own = sum(i % 40 + 1 for i in range(3000) if "abc"[i % 3] == source)
        assert abs(words[source] - min(total * share, 2 * own)) <= total / 10
    first, again = (sorted(map(tuple, mix_sources(docs.repartition(n)).collect())) for n in (2, 5))
    assert first == again
    assert mix_sources(odd_documents).columns == odd_documents.columns
    assert mix_sources(odd_documents.limit(0)).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary file")
def test_lattice_sums_over_all_cuts(spark, odd_documents):
    scores = piece_scores(VOCABULARY)

    def all_cuts(text):
        return sum(exp(scores[text[:k]]) * all_cuts(text[k:])
                   for k in range(1, len(text) + 1) if text[:k] in scores) if text else 1.0
    lattice = Lattice(scores)
    for word in ("then", "there", "thesis", "x"):
        assert exp(lattice.log_marginal(word)) == pytest.approx(all_cuts("▁" + word))
    found = {row.doc_id: row for row in score_texts(odd_documents, F.col("doc_id") == 7, VOCABULARY).collect()}
    assert found[7].held_out and found[7].n_known == 1 and found[7].n_tokens == 3
    assert found[3].n_tokens == 1 and found[6].n_known == 30_001


def test_classifier_separates_held_out_texts(spark, odd_documents):
    rows = [(i, "Some plain words, as people write them." if i % 2 else "BUY!! NOW!! $$$ " * (i % 7 + 1))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    found = quality_scores(docs, labels, F.col("doc_id") % 3 == 1)
    assert found.where("held_out and predicted <> doc_id % 2").count() == 0
    assert quality_scores(odd_documents, labels.limit(0), F.lit(False)).where("score between 0 and 1").count() == 9
