"""Credentials, all made up for the test, against plain expressions and planted ones."""

import random
import re
from hashlib import sha256

from valuecast.llm.secrets import Automaton, find_secrets, secret_spans

SCHEMA = "doc_id long, text string, spans string"


def _plain(text):
    """The announced spans by the definition's own expressions, without shortcuts."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def test_unannounced_credentials_are_found_by_their_format(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 14))) for _ in range(900)]
    key = lambda: "sk-" + "".join(pick.choices("ABCDEFGHJKMNPQRSTVWXYZ23456789", k=20))
    rows, planted = [], {}
    for i in range(400):
        text = " ".join(pick.choices(words, k=60)) + f" +1 555 {pick.randint(10**6, 10**7)} 2024-05-{i % 30:02} "
        if i % 4 == 0:
            text += f'api_key: "{key()}"'
        elif i % 40 == 1:
            planted[i] = (len(text) + 1, len(text) + 24)
            text += f"({key()})"
        rows.append((i, text, "mine"))
    odd = [None, "", "token=token: abcdefgh", "tokén = abcdefgh", "toKen=abcdefgh", "PASSWORD' : 'hunter2hunter2", "AKIA" * 5 + "é",
           "AKIA0123", "secret=abc password=abcdef" + "0" * 30, "apikey=" + "a1" * 60_000, "e" * 200_000, "token " * 30_000 + "= abcdef"]
    rows += [(1000 + i, text, None) for i, text in enumerate(odd)] + [(1002, odd[2], None), (None, odd[5], None)]
    found = secret_spans(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    texts = {row[0]: row[1] or "" for row in rows}
    for row in found:
        base = _plain(texts[row.doc_id])
        assert row.base_sha256 == sha256(base.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(base.count(kind) for kind in ("assign", "access", "hex"))
        likely = [span for span in row.spans.split(",") if span.startswith("likely")]
        assert set(base.split(",")) | set(likely) == set(row.spans.split(",")) | set(base.split(","))
        if row.doc_id is not None and row.doc_id < 1000:
            assert likely == ([f"likely:{planted[row.doc_id][0]}:{planted[row.doc_id][1]}"] if row.doc_id in planted else [])


def test_states_merge_where_formats_repeat():
    pick = random.Random(1)
    table = Automaton(["id-" + "".join(pick.choices("01", k=pick.randint(1, 30))) for _ in range(3000)]).table()
    assert len(table) <= 8
    state = 0
    for character in "id-":
        likelihood, state = table[state][character]
        assert likelihood > -0.01
    assert table[state]["0"][0] > -1 and table[state]["x"][0] < -5


def test_tables_without_examples(spark, tmp_path):
    assert secret_spans(spark.createDataFrame([], SCHEMA)).count() == 0
    spark.createDataFrame([(1, "only words here, nothing else"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [row.spans for row in find_secrets(spark, str(tmp_path)).collect()] == ["", ""]
