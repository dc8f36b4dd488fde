"""Each corpus job on small tables, compared with plain Python."""

import base64
import hashlib
import os
import re
import tempfile
from collections import Counter, defaultdict
from itertools import combinations
from math import log10
from zlib import crc32

import pytest
from valuecast.llm import (jaccard_join, lm_scoring, mixing, personal_data,
                           quality_classifier, quality_rules, warc)

WORD = r"[^\x20\x09-\x0D]+"
PROSE = [" ".join(f"{stem}{i * 7 % 83}" for i in range(80)) for stem in ("oak", "elm", "fir")]

#: Made up for the test: nulls, blanks, repeats, near copies, junk and contacts.
DOCUMENTS = [
    (1, PROSE[0], "a"), (2, PROSE[0] + " end", "a"), (2, PROSE[0] + " end", "a"), (3, None, None), (4, "", "b"),
    (5, " \t\n\x0b ", "b"), (6, "Two words", "c"), (7, "two WORDS", None), (8, PROSE[1], "b"),
    (9, "again and again " * 40, "c"), (10, "x\nx\n\n \nx y\nx y #$|<>é\r\nx", "c"), (11, PROSE[2] + "   z", "d"),
    (12, "\U0001f600 write to jo.doe@mail.example, or 10.0.0.1 and 300.1.1.1; card 4111 1111-1111 1111, "
         "not 4111 1111 1111 1112; call +1 (212) 555-0100 or +12", "d"),
    (13, "a@b.c@d.e 1.2.3.4.5.6.7.8 +4420794601230000000 0000000000000", "a"), (None, PROSE[1] + " tail", "b")]


def table(spark, name, rows, schema):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def roots(spark):
    """Folders with the documents above, and with an empty table of them."""
    schema = "doc_id long, text string, source string"
    return table(spark, "documents", DOCUMENTS, schema), table(spark, "documents", [], schema)


def values(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


def words_of(text):
    return re.findall(WORD, text or "")


def folded(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words_of(text)]


def test_quality_measures(spark, roots):
    def measured(doc_id, text, _):
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated), failed)
    found = quality_rules.judge_documents(spark, roots[0])
    assert values(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                  "base_failed") == sorted((measured(*row) for row in DOCUMENTS), key=repr)
    assert found.where("base_failed and kept").count() == 0 < found.where("kept").count()
    assert quality_rules.judge_documents(spark, roots[1]).count() == 0


def test_source_targets(spark, roots):
    own = Counter()
    for _, text, source in DOCUMENTS:
        own[source] += len(words_of(text))
    names = sorted(own, key=lambda name: (name is None, name))
    rate = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    target, rest, left = {}, set(names), 1.5 * sum(own.values())
    while rest:  # those above their limit give the excess to the others
        share = left / sum(rate[name] for name in rest)
        full = {name for name in rest if rate[name] * share > 2 * own[name]}
        target |= {name: 2.0 * own[name] for name in full} or {name: rate[name] * share for name in rest}
        left -= sum(2 * own[name] for name in full)
        rest = rest - full if full else set()
    found = mixing.source_mix(spark, roots[0]).collect()
    taken, largest = Counter(), defaultdict(int)
    assert Counter((row.doc_id, row.size) for row in found) == Counter((i, len(words_of(text))) for i, text, _ in DOCUMENTS)
    source_of = {(i, len(words_of(text))): source for i, text, source in DOCUMENTS}
    for row in found:
        source = source_of[row.doc_id, row.size]
        assert row.source_size == own[source] and row.target == pytest.approx(target[source])
        assert 0 <= row.taken <= 2 * row.size
        taken[source] += row.taken
        largest[source] = max(largest[source], row.size)
    # Repeated rows are taken together, so a source may miss by one such pair.
    assert all(abs(taken[name] - target[name]) <= 2 * largest[name] for name in names)
    assert values(mixing.source_mix(spark, roots[0]), "*") == sorted(map(tuple, found), key=repr)
    assert mixing.source_mix(spark, roots[1]).count() == 0


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_of_known_form(spark, roots):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and passes_luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}

    def searched(doc_id, text, _):
        spans = sorted((m.start(), place, m.end()) for place, (pattern, holds) in enumerate(kinds.values())
                       for m in re.finditer(pattern, text or "") if holds(m[0]))
        joined = ",".join(f"{list(kinds)[place]}:{start}:{end}" for start, place, end in spans)
        times = Counter(place for _, place, _ in spans)
        return doc_id, *(times[place] for place in range(4)), hashlib.sha256(joined.encode()).hexdigest()
    found = personal_data.find_personal_data(spark, roots[0])
    assert values(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(
        (searched(*row) for row in DOCUMENTS), key=repr)
    assert personal_data.find_personal_data(spark, roots[1]).count() == 0


def test_archived_pages(spark):
    # Made-up pages: equal, empty and missing payloads, a repeated row, and a long one.
    pages = [(4, "same é"), (2, "same é"), (2, "same é"), (9, None), (8, ""), (7, "alone"), (5, "long \r\n\r\n" * 90_000)]
    first = {}
    for page_id, html in sorted(pages, key=lambda page: page[0]):
        first.setdefault(html or "", page_id)

    def archived(page_id, html):
        payload, origin = (html or "").encode(), first[html or ""]
        return (page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *(("response", None) if origin == page_id else ("revisit", origin)))
    schema = "page_id long, url string, html string"
    root = table(spark, "pages", [(i, f"http://a.example/{i}", html) for i, html in pages], schema)
    assert values(warc.archived_pages(spark, root), "page_id", "payload_bytes", "payload_digest", "record_type",
                  "refers_to") == sorted((archived(*page) for page in pages), key=repr)
    assert warc.archived_pages(spark, table(spark, "pages", [], schema)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_document_likelihoods(spark, roots):
    held_out = {i: i is not None and crc32(str(i).encode()) % 7 == 2 for i, _, _ in DOCUMENTS}
    end = object()
    tokens = [(i, [*folded(text), end]) for i, text, _ in DOCUMENTS]
    times = Counter(token for i, found in tokens if not held_out[i] for token in found)
    total = sum(times.values())
    want = sorted(((i, held_out[i], len(found), sum(times[token] > 0 for token in found), total,
                    sum(log10((times[token] + 1) / (total + len(times) + 1)) for token in found))
                   for i, found in tokens), key=repr)
    found = lm_scoring.document_likelihoods(spark, roots[0])
    rows = values(found, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    assert [row[:5] for row in rows] == [row[:5] for row in want]
    assert [row[5] for row in rows] == pytest.approx([row[5] for row in want])
    assert found.where("score < 0 and mixed_score < 0").count() == len(DOCUMENTS) and any(held_out.values())
    assert lm_scoring.document_likelihoods(spark, roots[1]).count() == 0


def test_document_quality(spark):
    # Made-up texts: even ids shout.
    docs = [(i, "Plain words, as people write them." if i % 2 else "BUY!! NOW!! $$$ " * (i % 5 + 1)) for i in range(300)]
    root = table(spark, "documents", [*docs, (300, None), (None, "x")], "doc_id long, text string")
    spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    found = quality_classifier.document_quality(spark, root)
    assert values(found, "doc_id", "held_out") == sorted(
        [(i, crc32(str(i).encode()) % 3 == 1) for i in range(301)] + [(None, False)], key=repr)
    assert found.where("doc_id < 300 and predicted <> doc_id % 2").count() == 0
    assert found.where("score between 0 and 1 and predicted = if(score >= 0.5, 1, 0)").count() == 302


def test_document_groups(spark, roots):
    def shingles(text):
        words = folded(text)
        width = min(3, len(words))
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    sets = [shingles(text) for _, text, _ in DOCUMENTS]
    group = list(range(len(sets)))
    for i, j in combinations(group[:], 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
            group = [group[i] if place == group[j] else place for place in group]
    ids = [row[0] for row in DOCUMENTS]
    smallest = {place: min((i for i, other in zip(ids, group, strict=True) if other == place and i is not None),
                           default=None) for place in group}
    want = sorted(((i, len(found), smallest[place] if found else i)
                   for i, found, place in zip(ids, sets, group, strict=True)), key=repr)
    assert values(jaccard_join.document_groups(spark, roots[0]), "doc_id", "n_shingles", "component_id") == want
    assert jaccard_join.document_groups(spark, roots[1]).count() == 0
