"""Personal data and secrets in texts.

Addresses, numbers and keys with a form of their own are found by that form.
They also serve as seeds for those without.  What surrounds them makes patterns:
names before a colon or equals sign (``phone:``, ``"password":``) and up to three
words before or after a value (``my password is _``, ``_ is my login``).  A name is
scored by how many of its values are known, words by how often a known value stands
beside them.  Patterns that score high make their other values known, which can
confirm further patterns, until no more are found.  What they announce is then
personal data too, whatever its form.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, chain

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm.storage import BROADCAST_ROWS, small_side, stored

KINDS = ("email", "ip", "card", "phone", "other")
#: A pattern's values must be known this often, in this many different cases.
CONFIDENCE, SUPPORT = 0.8, 5
#: Words before or after a value that make a pattern.
REACH = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Access keys, and long hexadecimal strings with both letters and digits.
_KEY = re.compile(r"\bAKIA[0-9A-Z]{16}\b|\b(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{16,}+\b")
#: A quoted value may hold any words, a number groups of digits.
_QUOTED = r"""\"((?:[^"\\\n]|\\.){4,}+)\"|'((?:[^'\\\n]|\\.){4,}+)'"""
_NUMBER = r"""["']?(\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){3,18})(?![^\s"',;.)\]}>])"""
_GROUPED = re.compile(f"{_QUOTED}|{_NUMBER}")
#: Other values follow opening marks and end at a space, quote, comma or semicolon.
_OPENING = re.compile(r"""["'(\[{<]*+""")
_RUN = re.compile(r"""[^\s"',;]*+""")
_SIGN = re.compile(r"[=:][ \t]*+(?![=:\s])")
_CHUNK = re.compile(r"\S+")
_EDGE = ".,;:!?=|*#\"'()[]{}<>"


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from the @ outwards, which takes time in proportion to the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def formed_spans(text: str) -> list[tuple[int, int, int]]:
    """Emails, IP addresses, card and phone numbers as (start, kind, end), in
    order; kinds are places in ``KINDS``."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() > 11:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


class _Values:
    """Finds the values of a text.  Places asked for in order take time in
    proportion to the text, even if it is one long word."""

    def __init__(self, text: str):
        self.text, self.first, self.end, self.last = text, 0, 0, 0

    def at(self, place: int) -> tuple[int, int, bool] | None:
        """Start and end of the value at ``place``, and whether it is a number."""
        if grouped := _GROUPED.match(self.text, place):
            return *grouped.span(grouped.lastindex), grouped.lastindex == 3
        start = _OPENING.match(self.text, place).end()
        if not self.first <= start < self.end:
            self.first, self.end = _RUN.match(self.text, start).span()
            self.last = self.first + len(self.text[self.first:self.end].rstrip(".)]}>"))
        return (start, self.last, False) if self.last - start > 2 else None


def _name_before(text: str, end: int) -> str:
    """The name that ends at ``end``, perhaps with a quote and a space after it."""
    end -= text[end - 1:end] == " "
    end -= text[end - 1:end] in ("'", '"')
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_-"):
        start -= 1
    return text[start:end].lstrip("0123456789_-").lower()


def named_values(text: str) -> Iterator[tuple[str, int, int]]:
    """Names before a colon or equals sign, with the place of the value after it."""
    values = _Values(text)
    for sign in _SIGN.finditer(text):
        if len(name := _name_before(text, sign.start())) > 1 and (value := values.at(sign.end())):
            yield f"{name}:", *value[:2]


def _words(text: str) -> list[str]:
    return [word.strip(_EDGE) for word in text.lower().split()]


def _around(words: list[str], first: int, after: int) -> Iterator[str]:
    """Patterns of the value that starts at word ``first`` and ends before ``after``."""
    if first and words[first - 1]:
        for n in range(1, min(REACH, first) + 1):
            yield " ".join(words[first - n:first]) + " _"
    if after < len(words) and words[after]:
        for n in range(1, min(REACH, len(words) - after) + 1):
            yield "_ " + " ".join(words[after:after + n])


def edges(patterns: Iterable[str]) -> frozenset[str]:
    """The words that stand next to the value in ``patterns``."""
    return frozenset(p.split(" ")[1 if p.startswith("_ ") else -2] for p in patterns if " " in p)


def worded_values(text: str, near: frozenset[str] = frozenset(),
                  places: Iterable[int] = ()) -> Iterator[tuple[str, int, int]]:
    """Patterns of words around values, with the values' places: at least those next
    to a word of ``near``, and those in whose first word one of ``places`` lies."""
    words = _words(text)
    beside = [] if near.isdisjoint(words) else [i for i, word in enumerate(words) if word in near]
    if not beside and not places:
        return
    chunks = [match.span() for match in _CHUNK.finditer(text)]
    starts = [start for start, _ in chunks]
    firsts = {bisect_right(starts, place) - 1 for place in places}
    if beside:
        firsts.update(i + 1 for i in beside if i + 1 < len(chunks))
        firsts.update(i - 1 for i in beside if i)
        firsts.update(i for i, start in enumerate(starts) if text[start] in "\"'(+0123456789")
    values, done = _Values(text), 0
    for first in sorted(firsts):
        if starts[first] >= done and (value := values.at(starts[first])):
            start, end, number = value
            if number:
                done = end
            for pattern in _around(words, first, bisect_left(starts, end)):
                yield pattern, start, end


def all_spans(text: str, places: Iterable[tuple[int, int]] = ()) -> list[tuple[int, int, int]]:
    """:func:`formed_spans`, keys, and ``places`` (in order) of other values that
    don't overlap another span."""
    found = formed_spans(text)
    for others in ([match.span() for match in _KEY.finditer(text)], places):
        starts, ends = [span[0] for span in found], list(accumulate((span[2] for span in found), max))
        free, last = [], 0
        for start, end in others:
            before = bisect_left(starts, end)
            if start >= last and (not before or ends[before - 1] <= start):
                free.append((start, 4, end))
                last = end
        found = sorted(found + free)
    return found


class _Cover:
    """What part of a text ``spans`` (in order) cover."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.starts, self.ends, self.lengths = [], [], [0]
        for start, _, end in spans:
            start = max(start, self.ends[-1] if self.ends else 0)
            if start < end:
                self.starts.append(start)
                self.ends.append(end)
                self.lengths.append(self.lengths[-1] + end - start)

    def _until(self, place: int) -> int:
        before = bisect_left(self.starts, place)
        return self.lengths[before] - (max(0, self.ends[before - 1] - place) if before else 0)

    def holds(self, start: int, end: int) -> bool:
        """Whether at least half of a value is covered."""
        return 2 * (self._until(end) - self._until(start)) >= end - start


def _identity(text: str, start: int, end: int) -> str:
    """A value, or the ends and the length of a long one: many can overlap."""
    return text[start:end] if end - start <= 200 else f"{text[start:start + 90]} {end - start} {text[end - 90:end]}"


_PAIRS = "pattern string, value string, known double, times long"


def _counted(rows: Counter) -> pd.DataFrame:
    return pd.DataFrame([(*row, times) for row, times in rows.items()], columns=["pattern", "value", "known", "times"])


def _distinct(pairs: DataFrame) -> DataFrame:
    """One row per pattern and value.  A value's ``weight`` is 1 after a name, and
    its occurrences beside words."""
    return pairs.groupBy("pattern", F.xxhash64("value").alias("value")).agg(
        F.max("known").alias("known"),
        F.when(F.col("pattern").contains(" "), F.sum("times")).otherwise(1).alias("weight"))


def _graph(documents: DataFrame) -> DataFrame:
    """``pattern``, ``value``, whether it is ``known`` by its form, and ``weight``:
    all values of names, and the known ones beside words."""
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = Counter()
            for text in batch["text"].dropna():
                known = all_spans(text)
                cover = _Cover(known)
                rows.update((pattern, _identity(text, start, end), float(cover.holds(start, end)))
                            for pattern, start, end in named_values(text))
                rows.update((pattern, _identity(text, start, end), 1.0)
                            for pattern, start, end in worded_values(text, places=[span[0] for span in known])
                            if cover.holds(start, end))
            yield _counted(rows)

    return stored(_distinct(documents.select("text").mapInPandas(seeds, _PAIRS)), "pairs")


def _revealed(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """Values of no known form that ``patterns`` announce, with all words around them.

    What stands before a value and what stands after it vouch for each other:
    words count the value as ``known`` if a pattern on its other side announces it.
    Longer patterns can't vouch for the everyday words they hold."""
    rows, shared = _searched(documents.select("text"), patterns)

    def reveal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = Counter()
            for text, places in zip(batch["text"], batch["places"]):
                if found := _places_of(text, places, shared):
                    cover = _Cover(all_spans(text))
                    sides = {place for place in found if not cover.holds(*place[:2])}
                    new = {place[:2] for place in sides}
                    rows.update((pattern, _identity(text, start, end),
                                 float((start, end, int(not pattern.startswith("_ "))) in sides))
                                for pattern, start, end in worded_values(text, places=[start for start, _ in new])
                                if (start, end) in new)
            yield _counted(rows)

    return rows.select("row.text", "places").mapInPandas(reveal, _PAIRS)


def _occurrences(documents: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of ``contexts``, one to three words, occurs: ``context``, ``total``."""
    wanted = None
    if contexts.count() <= BROADCAST_ROWS:
        wanted = documents.sparkSession.sparkContext.broadcast(
            frozenset(tuple(row["context"].split(" ")) for row in contexts.collect()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals = Counter()
            for text in batch["text"].dropna():
                words = _words(text)
                for n in range(1, REACH + 1):
                    runs = zip(*(words[i:] for i in range(n)))
                    totals.update(filter(wanted.value.__contains__, runs) if wanted else runs)
            yield pd.DataFrame([(" ".join(run), total) for run, total in totals.items()], columns=["context", "total"])

    totals = documents.select("text").mapInPandas(count, "context string, total long")
    if not wanted:
        totals = totals.join(contexts, "context", "left_semi")
    return totals.groupBy("context").agg(F.sum("total").alias("total"))


def _weighed(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` of names, and of words beside enough known values.  These get one more
    row without a value, which weighs as much as all their other occurrences."""
    worded = F.col("pattern").contains(" ")
    context = F.regexp_replace("pattern", "^_ | _$", "").alias("context")
    likely = stored(pairs.where(worded).groupBy("pattern").agg(
        F.sum("known").alias("n"), F.sum("weight").alias("seen")).where(F.col("n") >= SUPPORT)
        .select("pattern", "seen", context), "likely")
    if likely.isEmpty():
        return pairs.where(~worded)
    totals = stored(_occurrences(documents, likely.select("context").distinct()), "totals")
    # Words with too many other occurrences are left out: they can't be trusted.
    others = stored(likely.join(totals, "context").where(F.col("seen") >= CONFIDENCE * F.col("total")).select(
        "pattern", F.lit(None).cast("long").alias("value"), F.lit(0.0).alias("known"),
        F.greatest(F.col("total") - F.col("seen"), F.lit(0)).alias("weight")), "others")
    return stored(pairs.where(~worded).union(
        pairs.where(worded).join(small_side(others.select("pattern")), "pattern", "left_semi")
        .select(*pairs.columns)).union(others), "graph")


def _shared(spark: SparkSession, patterns: DataFrame) -> Broadcast | None:
    """``patterns`` and their :func:`edges` for every task, or None if they are
    too many for that."""
    if patterns.count() > BROADCAST_ROWS:
        return None
    known = frozenset(row["pattern"] for row in patterns.select("pattern").collect())
    return spark.sparkContext.broadcast((known, edges(known)))


def _matches(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """Every value of ``patterns``, however many these are: ``text_key``, ``start``,
    ``end`` and ``after``, 1 if the pattern stands after the value."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(key, *match) for key, text in zip(batch["text_key"], batch["text"]) for match in chain(
                named_values(text), worded_values(text, places=[chunk.start() for chunk in _CHUNK.finditer(text)]))],
                columns=["text_key", "pattern", "start", "end"])

    return (documents.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
            .mapInPandas(find, "text_key long, pattern string, start long, end long")
            .join(patterns.select("pattern"), "pattern", "left_semi")
            .select("text_key", "start", "end", F.col("pattern").startswith("_ ").cast("long").alias("after")))


def _spread(graph: DataFrame) -> DataFrame:
    """The patterns of ``graph`` to ``trust``.  A name scores the mean of its values,
    and a value that is not known by its form the best of its trusted patterns.
    Words are scored by known values alone."""
    trusted, last = None, None
    while True:
        scored = graph.withColumn("score", F.col("known"))
        if trusted is not None:
            shared = stored(graph.where("known = 0").join(small_side(trusted), "pattern")
                            .groupBy("value").agg(F.max("trust").alias("shared")), "shared")
            scored = graph.join(small_side(shared), "value", "left").withColumn(
                "score", F.when(F.col("pattern").contains(" "), F.col("known"))
                .otherwise(F.greatest("known", F.coalesce("shared", F.lit(0.0)))))
        # Trust only rises, and in steps of a hundredth, so this comes to an end.
        share = F.sum(F.col("score") * F.col("weight")) / F.sum("weight")
        trusted = stored(scored.groupBy("pattern").agg(
            (F.floor(100 * share + 1e-9) / 100).alias("trust"), F.count("value").alias("values"))
            .where((F.col("trust") >= CONFIDENCE) & (F.col("values") >= SUPPORT)).drop("values"), "trusted")
        now = trusted.agg(F.count("*"), F.sum(F.round(100 * F.col("trust")).cast("long"))).first()
        if now == last or not now[0]:
            return trusted
        last = now


def learned_patterns(documents: DataFrame) -> DataFrame:
    """Patterns that announce personal data, learned from all of ``documents``.

    Each turn scores all patterns, then takes the values that trusted ones announce
    as known beside the words on their other side, until no more are trusted."""
    seeds = _graph(documents)
    pairs, before = seeds, 0
    while True:
        trusted = _spread(_weighed(documents, pairs))
        if (now := trusted.count()) <= before:
            return trusted
        before = now
        pairs = stored(seeds.union(_distinct(_revealed(documents, trusted))).groupBy("pattern", "value").agg(
            F.max("known").alias("known"),
            F.when(F.col("pattern").contains(" "), F.sum("weight")).otherwise(1).alias("weight")), "pairs")


def _searched(documents: DataFrame, patterns: DataFrame) -> tuple[DataFrame, Broadcast | None]:
    """``documents``, each as a ``row`` with the ``places`` of the values of
    ``patterns``, or without places and with the patterns to search for."""
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    if shared := _shared(documents.sparkSession, patterns):
        return rows.select("row", F.lit(None).cast("array<array<long>>").alias("places")), shared
    places = _matches(documents, patterns).groupBy("text_key").agg(
        F.collect_set(F.array("start", "end", "after")).alias("places"))
    return rows.join(places, "text_key", "left").select("row", "places"), None


def _places_of(text: str | None, places: Iterable | None, shared: Broadcast | None) -> list[tuple[int, int, int]]:
    """Start and end of the patterns' values in a row of :func:`_searched`, in order,
    and 1 if the pattern stands after the value."""
    if shared:
        patterns, near = shared.value
        return sorted({(start, end, int(pattern.startswith("_ "))) for pattern, start, end in chain(
            named_values(text), worded_values(text, near)) if pattern in patterns}) if text and patterns else []
    return [] if places is None else sorted(tuple(map(int, place)) for place in places)


def _spans_of(text: str | None, places: Iterable | None, shared: Broadcast | None) -> list[tuple[int, int, int]]:
    """:func:`all_spans` of a row of :func:`_searched`."""
    return all_spans(text or "", [place[:2] for place in _places_of(text, places, shared)])


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_spans(documents: DataFrame) -> DataFrame:
    """Find personal data in every row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, the numbers of spans with a form of their own (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` of those spans and
    ``spans``, all of them, as ``kind:start:end`` in characters, joined by commas
    in order.  A null text is empty and has none.  Repeated rows give equal rows.
    """
    rows, shared = _searched(documents.select("doc_id", "text"), learned_patterns(documents))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"], batch["places"]):
                spans = _spans_of(text, places, shared)
                base = [span for span in spans if span[1] < 4]
                rows.append((*(sum(span[1] == kind for span in base) for kind in range(4)),
                             sha256(_written(base).encode()).hexdigest(), _written(spans)))
            found = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone",
                                                "base_sha256", "spans"])
            yield found.assign(doc_id=batch["doc_id"].to_numpy())

    # Ids travel as text: pandas would turn a column with nulls into floats.
    return (rows.select(F.col("row.doc_id").cast("string").alias("doc_id"), "row.text", "places").mapInPandas(
        find, "doc_id string, n_email long, n_ip long, n_card long, n_phone long, "
        "base_sha256 string, spans string").withColumn("doc_id", F.col("doc_id").cast("long")))


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its
    kind, as in ``[email]``.  Other columns stay; a null text stays null."""
    rows, shared = _searched(documents, learned_patterns(documents))

    @F.pandas_udf("string")
    def mask(texts: pd.Series, places: pd.Series) -> pd.Series:
        def one(text: str | None, places: Iterable | None) -> str | None:
            end_of_last, parts = 0, []
            for start, kind, end in _spans_of(text, places, shared):
                if start >= end_of_last:
                    parts += [text[end_of_last:start], f"[{KINDS[kind]}]"]
                end_of_last = max(end_of_last, end)
            return "".join([*parts, text[end_of_last:]]) if parts else text
        return pd.Series(map(one, texts, places), dtype=object)

    return rows.select(*((mask("row.text", "places") if name == "text" else F.col("row")[name]).alias(name)
                         for name in documents.columns))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_spans(spark.read.parquet(f"{root}/documents.parquet"))
