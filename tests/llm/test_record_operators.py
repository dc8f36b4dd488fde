"""URL filters, archives and tool calls, on made-up records."""

import json
import tempfile

import pytest

from valuecast.llm.tool_calls import link_tool_calls
from valuecast.llm.url_filters import filter_urls
from valuecast.llm.warc import read_archives, write_archives


def test_block_decisions_reach_aliases_unless_one_is_allowed(spark):
    urls = ["http://a.net/es/1", "http://b.org/1", "http://c.org/1", "http://d.com/1", "http://e.org/1",
            "http://WWW.example.com/en/x?q", "no url", None]
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(urls)],
                                  "page_id long, url string, rule string")
    links = spark.createDataFrame([(urls[1], urls[0]), (urls[2], urls[1]), (urls[4], urls[3]),
                                   (urls[4], "http://f.net/fr/1"), (None, urls[0])], "from_url string, to_url string")
    found = {row.page_id: (row.rule, row.verdict) for row in filter_urls(pages, links).collect()}
    assert found == {0: ("net/es/", "block"), 1: (None, "block"), 2: (None, "block"), 3: ("com/", "allow"),
                     4: (None, "allow"), 5: ("www.example.com/en/", "allow"), 6: (None, "allow"), 7: (None, "allow")}
    assert filter_urls(pages, links.limit(0)).where("verdict = 'block'").count() == 1


def test_archives_round_trip(spark):
    tricky = "WARC/1.1\r\n\r\n\r\n\r\né\n"
    rows = [(3, "u", tricky), (1, "u\r\nX: y", tricky), (2, None, None), (5, "u", ""), (None, "u", tricky), (9, "u", "x")]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    found = {row.page_id: (row.record_type, row.refers_to, row.payload) for row in read_archives(spark, path).collect()}
    assert found == {1: ("response", None, tricky), 3: ("revisit", 1, None), None: ("response", None, tricky),
                     2: ("response", None, ""), 5: ("revisit", 2, None), 9: ("response", None, "x")}


def test_archives_are_read_in_parts(spark):
    # Made-up pages that end, or look, like the start of a record.
    ends = ["\r\n", "\r\n\r\n", "\r\n\r\nWARC/1.1\r\n", "WARC-Warcinfo-ID: <urn:uuid:1>\r\n", "WARC-", "é"]
    pages = {i: f"{i} " * (i * 7 % 90) + ends[i % len(ends)] for i in range(300)} | {300: "long " * 400_000}
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    rows = spark.createDataFrame([(i, "u", html) for i, html in pages.items()], "page_id long, url string, html string")
    write_archives(rows.coalesce(1), path, "2024-01-01T00:00:00Z")
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    try:
        for size in ("9973", "65536"):
            spark.conf.set(setting, size)
            found = read_archives(spark, path)
            assert found.rdd.getNumPartitions() > 1
            originals = {row.page_id: row.payload for row in found.collect() if row.record_type == "response"}
            assert originals == {i: html for i, html in pages.items() if i in originals}
            assert len(set(pages.values())) == len(originals) and found.count() == len(pages)
    finally:
        spark.conf.set(setting, usual)
    damaged = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/damaged"
    spark.read.text(path, lineSep="\n").selectExpr("replace(value, '7 7 7', '7 8 7')").write.text(damaged)
    with pytest.raises(Exception, match="match its digest"):
        read_archives(spark, damaged).select("payload_bytes").collect()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    rows = [("c", 5, "call", "z", "y", "add", '{"b": 2, "a": {"d": 1, "c": [1, 2]}}'),
            ("c", 1, "call", "x", None, "add", '{"b": "two"}'), ("c", 2, "result", "x", None, None, "3"),
            ("c", 3, "call", "y", "x", "none", "{}"), ("c", 9, "result", "lost", None, None, "?"),
            ("d", 1, "call", "p", "q", "add", "not json"), ("d", 2, "call", "q", "p", "add", '{"a":{},"b":1}')]
    messages = spark.createDataFrame(rows, "conv_id string, turn long, role string, call_id string, parent_id string, "
                                           "name string, content string")
    found = {row.call_id: row for row in link_tool_calls(
        messages, {"add": {"a": "object", "b": "integer"}}).collect()}
    assert [found[i].step for i in "xyzpq"] == [0, 1, 2, None, None]
    assert found["x"].problems == ["missing a", "b is no integer"] and found["y"].problems == ["unknown tool none"]
    assert found["lost"].problems == ["no call"] and found["p"].problems == ["arguments are no JSON object"]
    assert found["z"].problems == [] and json.loads(found["x"].json)["result"] == "3"
    assert found["z"].json == '{"arguments":{"a":{"c":[1,2],"d":1},"b":2},"id":"z","name":"add"}'
    assert link_tool_calls(messages.limit(0), {}).count() == 0


def test_calls_that_cannot_be_linked_stay_apart(spark):
    # Made up for the test: equal identifiers without a conversation, and none at all.
    rows = [(None, 2, "call", "x", "add", "{}"), (None, 2, "call", "x", "add", "{}"), (None, 3, "result", "x", None, "5"),
            ("c", 2, "call", None, "add", "{}"), ("c", None, "call", "turn 2", "add", "{}"), ("c", 4, "note", None, None, None)]
    messages = spark.createDataFrame([(*row[:4], None, *row[4:]) for row in rows],
                                     "conv_id string, turn long, role string, call_id string, parent_id string, "
                                     "name string, content string")
    found = sorted((row.conv_id or "", row.call_id or "", row.turn, row.step, *row.problems)
                   for row in link_tool_calls(messages, {"add": {}}).collect())
    assert found == [("", "x", 2, None, "no conversation"), ("", "x", 2, None, "no conversation"),
                     ("", "x", 3, None, "no conversation"), ("c", "", 2, None, "no identifier"), ("c", "turn 2", -1, 0)]
