"""Credentials in texts: passwords, tokens and keys.

Some are announced (``token = "..."``) or have a known form.  They serve as examples: a
tree of their prefixes is built, and states whose continuations could come from the same
distribution are merged, which leaves a small probabilistic automaton of what credentials
look like.  Every other word-like run of characters in every text is then scored: is it
likelier to come from that automaton than from the ordinary words of the corpus?
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm.storage import stored

KINDS = ("assign", "access", "hex", "likely")
#: The automaton is learned from about this many characters of examples, or all if there
#: are fewer.  Longer examples than ``LONGEST`` are left out: one could outweigh the rest.
FIT, LONGEST = 2**18, 256
#: States merge unless their continuations differ at this level of significance.
ALPHA = 0.01
#: A run counts as a credential if that explains it ten to this power times better.
EVIDENCE = 9
#: Characters seen less often than this say little about what follows them in words.
RARE = 1000

_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_RUN = re.compile(r"(?<![\w+/.=-])[A-Za-z0-9+/_.=-]{8,}+(?!\w)")
#: What follows the last character of a run, and precedes the first.
_END = ""


def announced_spans(text: str) -> list[tuple[int, int, int]]:
    """Credentials after a name or with a known form, as (start, kind, end) in order;
    kinds are places in ``KINDS``.  Different kinds may overlap."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(match.start(), 0, match.end()) for match in _ASSIGN.finditer(text) if len(match[1]) >= 6]
    found += [(match.start(), 1, match.end()) for match in _ACCESS.finditer(text)]
    found += [(match.start(), 2, match.end()) for match in _HEX.finditer(text)]
    return sorted(found)


def _other_runs(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Runs of characters that credentials are made of, outside ``spans``."""
    parts, done = [], 0
    for start, _, end in spans:
        if end > done:
            parts += [text[done:start], " " * (end - max(start, done))]
            done = end
    return _RUN.finditer("".join([*parts, text[done:]]) if parts else text)


# --- the automaton --------------------------------------------------------

class Automaton:
    """States with counts of the characters that follow, and where these lead.  State 0
    is the start; ``_END`` counts the strings that end in a state."""

    def __init__(self, examples: Iterable[str]) -> None:
        """The prefix tree of ``examples``, merged."""
        self.counts: list[Counter] = [Counter()]
        self.moves: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for character in example:
                self.counts[state][character] += 1
                if character not in self.moves[state]:
                    self.moves[state][character] = len(self.moves)
                    self.counts.append(Counter())
                    self.moves.append({})
                state = self.moves[state][character]
            self.counts[state][_END] += 1
        self._merge_all()

    def _merge_all(self) -> None:
        """From the start on, frequent states first: merge each with the first settled
        state that it could equal, or settle it."""
        settled, waiting = [0], []

        def reach(state: int) -> None:
            for character, target in self.moves[state].items():
                heappush(waiting, (-self.counts[state][character], state, character, target))

        reach(0)
        while waiting:
            _, source, character, state = heappop(waiting)
            if self.moves[source].get(character) != state or state in settled:
                continue
            match = next((other for other in settled if self._alike(other, state)), None)
            if match is None:
                settled.append(state)
                reach(state)
            else:
                self.moves[source][character] = match
                for changed in self._fold(match, state) & set(settled):
                    reach(changed)

    def _alike(self, first: int, second: int) -> bool:
        """Whether two states, and those after them, could have equal distributions, by
        Hoeffding's bound on the difference of each frequency."""
        pairs = [(first, second)]
        while pairs:
            a, b = pairs.pop()
            all_a, all_b = self.counts[a].total(), self.counts[b].total()
            bound = sqrt(log(2 / ALPHA) / 2) * (1 / sqrt(all_a) + 1 / sqrt(all_b))
            if bound >= 1:
                continue
            if any(abs(self.counts[a][c] / all_a - self.counts[b][c] / all_b) > bound
                   for c in self.counts[a].keys() | self.counts[b].keys()):
                return False
            pairs += [(self.moves[a][c], self.moves[b][c]) for c in self.moves[a].keys() & self.moves[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> set[int]:
        """Add a state, and the tree below it, to another; returns the states that grew."""
        pairs, grown = [(into, state)], set()
        while pairs:
            a, b = pairs.pop()
            self.counts[a].update(self.counts[b])
            grown.add(a)
            for character, target in self.moves[b].items():
                if character in self.moves[a]:
                    pairs.append((self.moves[a][character], target))
                else:
                    self.moves[a][character] = target
        return grown

    def table(self) -> list[dict[str, tuple[float, int]]]:
        """For each state in use, every character's log probability and next state.  One
        more observation is spread over all characters; unseen ones lead to the start."""
        used, places = [0], {0: 0}
        for state in used:
            for target in self.moves[state].values():
                if target not in places:
                    places[target] = len(used)
                    used.append(target)
        symbols = [*_CHARACTERS, _END]
        return [{c: (log((self.counts[s][c] + 1 / len(symbols)) / (self.counts[s].total() + 1)), places[self.moves[s].get(c, 0)])
                 for c in symbols} for s in used]


def _ordinary(pairs: dict[tuple[str, str], int]) -> dict[str, dict[str, float]]:
    """Log probability of each character after each other one, from counts of pairs.
    After a rare character, its successors' own frequencies count: else the few
    credentials among ordinary runs would make themselves ordinary."""
    symbols, totals, own = [*_CHARACTERS, _END], Counter(), Counter()
    for (before, after), n in pairs.items():
        totals[before] += n
        own[after] += n
    size = own.total() + 1
    return {a: {b: log((pairs.get((a, b), 0) + RARE * (own[b] + 1 / len(symbols)) / size) / (totals[a] + RARE))
                for b in symbols} for a in symbols}


def evidence(automaton: list[dict[str, tuple[float, int]]], ordinary: dict[str, dict[str, float]]) -> Callable[[str], float]:
    """How many times likelier a run is as a credential than as a word, as a decimal log."""
    def score(run: str) -> float:
        total, state, before = 0.0, 0, _END
        for character in (*run, _END):
            likelihood, state = automaton[state][character]
            total += likelihood - ordinary[before][character]
            before = character
        return total / log(10)
    return score


# --- over all documents ---------------------------------------------------

def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Announced values, and counts of character pairs in all other runs."""
    values, runs, pairs = set(), Counter(), Counter()

    def count_pairs() -> None:
        for run, n in runs.items():
            for pair in zip((_END, *run), (*run, _END)):
                pairs[pair] += n
        runs.clear()

    def rows() -> pa.RecordBatch:
        found = [(value, None, None, 1) for value in values] + [(None, *pair, n) for pair, n in pairs.items()]
        values.clear()
        pairs.clear()
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            list(zip(*found)) or [()] * 4, (pa.string(), pa.string(), pa.string(), pa.int64()))], ["value", "before", "after", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            spans = announced_spans(text)
            for start, kind, end in spans:
                values.add(_ASSIGN.match(text, start)[1] if kind == 0 else text[start:end])
            runs.update(match[0] for match in _other_runs(text, spans))
            if len(runs) > 100_000:
                count_pairs()
        if len(values) > 100_000:
            count_pairs()
            yield rows()
    count_pairs()
    yield rows()


def learn(documents: DataFrame) -> Callable[[str], float] | None:
    """Learn from all of ``documents`` how to score a run; None without any example.

    Examples are distinct values.  A share of them, chosen by their hash, keeps to ``FIT``
    characters; ordinary runs are counted in full."""
    found = stored(documents.where("text is not null").select("text").mapInArrow(
        _examples, "value string, before string, after string, n long"), "examples")
    values = found.where(F.length("value") <= LONGEST).select("value").distinct()
    size = values.agg(F.sum(F.length("value"))).first()[0]
    if not size:
        return None
    parts = 1_000_000
    chosen = values.where(F.pmod(F.xxhash64("value"), F.lit(parts)) < F.lit(parts * FIT / size)).collect()
    pairs = found.where("value is null").groupBy("before", "after").agg(F.sum("n").alias("n")).collect()
    return evidence(Automaton(sorted(row["value"] for row in chosen)).table(),
                    _ordinary({(row["before"], row["after"]): row["n"] for row in pairs}))


def _written(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(documents: DataFrame) -> DataFrame:
    """Find credentials in every row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, the numbers of announced spans (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` of those and ``spans``, all of them, as ``kind:start:end``
    in characters, in order, joined by commas.  A null text is empty and has none.
    Repeated rows give equal rows; other columns are left out."""
    score = learn(documents)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bool] = {}
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans, more = announced_spans(text or ""), []
                for match in _other_runs(text or "", spans) if score else ():
                    if match[0] not in known:
                        known[match[0]] = score(match[0]) >= EVIDENCE
                    if known[match[0]]:
                        more.append((match.start(), 3, match.end()))
                if len(known) > 1_000_000:
                    known.clear()
                kinds = Counter(kind for _, kind, _ in spans)
                rows.append((kinds[0], kinds[1], kinds[2], sha256(_written(spans).encode()).hexdigest(), _written(sorted(spans + more))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column) for column in zip(*rows))],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]) if rows else batch.slice(0, 0)

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secret_spans(spark.read.parquet(f"{root}/documents.parquet"))
