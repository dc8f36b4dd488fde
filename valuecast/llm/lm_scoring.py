"""Document likelihood under a subword lattice.

The pieces of an existing tokenizer vocabulary and their scores give every way to
cut a word into pieces a probability; a forward recursion sums over all of them.
No piece crosses a word's edge, so the marginal probability of a document is the
product over its words, and each distinct word needs the recursion only once.

The training documents adjust the scores: a piece counts as often as the lattice
expects it in their words, and the vocabulary's own scores are the prior.  After
each word the text ends with the share that ends have among all tokens.

A second score mixes in whole words: a word's probability is its count plus its
lattice probability times the number of words seen once (which is how often new
words turn up), over the sum of both.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import exp, log, log10
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from valuecast.llm.storage import stored
from valuecast.llm.words import folded_words

#: Words with at least one in this many of all tokens are looked up in tasks'
#: memory, which bounds their number; the others are joined.
MOST_COMMON = 1_000_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Pieces that the vocabulary's own scores count for beside those of the corpus.
PRIOR_PIECES = 1000
_START = "▁"


def piece_scores(vocabulary: str) -> dict[str, float]:
    """Natural log probabilities of the pieces in a SentencePiece vocabulary.

    Its scores are ranks by frequency, which Zipf's law turns into
    probabilities.  The pieces for single bytes, which spell unknown characters,
    get the lowest."""
    model = SentencePieceProcessor(model_file=vocabulary)
    size = model.get_piece_size()
    ranks = {model.id_to_piece(i): size if model.is_byte(i) else 1 - model.get_score(i)
             for i in range(size) if not (model.is_control(i) or model.is_unknown(i))}
    total = sum(1 / (rank + 2.7) for rank in ranks.values())
    return {piece: -log((rank + 2.7) * total) for piece, rank in ranks.items()}


class Lattice:
    """The forward recursion over words in sorted order.

    What a word shares with the one before it is computed once.  ``reached`` holds
    the log of the summed probability of all ways to cut each beginning of the
    current word.  When ``fitting``, each word's weight flows back along the ways
    that led to it when it is left, which gives ``times``, the pieces expected in
    all words so far; otherwise the ways aren't kept."""

    def __init__(self, scores: dict[str, float], fitting: bool = False):
        self.scores, self.longest, self.fitting = scores, max(map(len, scores)), fitting
        self.text, self.reached, self.ways, self.weight = "", [0.0], [[]], [0.0]
        self.times: defaultdict[str, float] = defaultdict(float)

    def _step(self, text: str, end: int) -> None:
        scores, reached = self.scores, self.reached
        ways = [(start, piece, reached[start] + scores[piece])
                for start in range(max(0, end - self.longest), end)
                if (piece := text[start:end]) in scores]
        if (character := text[end - 1]) not in scores:  # spelled in bytes
            ways.append((end - 1, "", reached[end - 1] + sum(
                scores[f"<0x{byte:02X}>"] for byte in character.encode("utf-8", "replace"))))
        best = max(way[2] for way in ways)
        reached.append(best + log(sum([exp(way[2] - best) for way in ways])))
        if self.fitting:
            self.ways.append(ways)
            self.weight.append(0.0)

    def leave(self, length: int = 0) -> None:
        """Go back to the first ``length`` characters."""
        if not self.fitting:
            del self.reached[length + 1:]
        while len(self.reached) > length + 1:
            total, ways, weight = self.reached.pop(), self.ways.pop(), self.weight.pop()
            if weight:
                for start, piece, score in ways:
                    share = weight * exp(score - total)
                    self.times[piece] += share
                    self.weight[start] += share

    def log_marginal(self, word: str, weight: float = 0.0) -> float:
        """Natural log of the summed probability of all ways to cut ``word``."""
        text = _START + word
        self.leave(len(commonprefix((self.text, text))))
        for end in range(len(self.reached), len(text) + 1):
            self._step(text, end)
        self.text = text
        if self.fitting:
            self.weight[-1] += weight
        return self.reached[-1]


def _adapted(words: DataFrame, scores: dict[str, float]) -> dict[str, float]:
    """Scores that fit the training words, with the vocabulary's own as prior: the
    pieces expected in those words, counted on all of them."""
    shared = words.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(shared.value, fitting=True)
        for batch in batches:
            for word, times in zip(batch["word"], batch["times"], strict=True):
                lattice.log_marginal(word, float(times))
        lattice.leave()
        yield pd.DataFrame(lattice.times.items(), columns=["piece", "times"])

    counts = (words.where("times > 0").mapInPandas(count, "piece string, times double")
              .groupBy("piece").agg(F.sum("times").alias("times")).collect())
    found = {row["piece"]: row["times"] for row in counts if row["piece"]}
    total = sum(found.values()) + PRIOR_PIECES
    return {piece: log((found.get(piece, 0.0) + PRIOR_PIECES * exp(score)) / total)
            for piece, score in scores.items()}


def _word_counts(documents: DataFrame) -> DataFrame:
    """All distinct words with the times they occur in training documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def passed_on() -> pd.DataFrame:
            rows = [(word.decode(), times) for word, times in seen.items()]
            return pd.DataFrame(rows, columns=["word", "times"])
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"], strict=True):
                words = folded_words(text)
                if held_out:
                    seen.update(dict.fromkeys(words, 0))
                else:
                    seen.update(words)
                if len(seen) > COUNTED:
                    yield passed_on()
                    seen.clear()
        yield passed_on()

    return (documents.select("text", "held_out").mapInPandas(count, "word string, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


def _with_lattice(words: DataFrame, scores: dict[str, float]) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(scores)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(shared.value)
        for batch in batches:
            yield batch.assign(lattice=[lattice.log_marginal(word) for word in batch["word"]])

    return words.mapInPandas(score, "word string, times long, lattice double")


def score_texts(documents: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Score every text in ``documents`` (``doc_id``, ``text``), learning from the
    rows that ``held_out`` doesn't mark.

    Tokens are the words, with A-Z lower-cased, and one end.  Returns per row
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts
    plus one), ``score`` (log10 probability under the lattice) and ``mixed_score``
    (by the lattice and the counts of whole words).  A null text is empty: just the
    end.  Repeated rows count, and are scored, each.  A null
    ``held_out`` counts as false.
    """
    docs = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(_word_counts(docs).sortWithinPartitions("word"), "counts")
    words = stored(_with_lattice(counts, _adapted(counts, piece_scores(vocabulary))), "words")
    ends = docs.where("not held_out").count()
    total, distinct, once = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0),
                                      F.count_if(F.col("times") == 1)).first()
    total, distinct, new = total + ends, distinct + (ends > 0), max(1, once)
    stop = (ends + 1) / (total + 2)
    base = F.log10((F.col("times") + 1) / F.lit(float(total + distinct + 1)))
    cuts = F.col("lattice") / log(10) + log10(1 - stop)
    known = F.log10((F.col("times") + F.exp("lattice") * new) / F.lit(float(total + new)))
    unseen = (F.col("lattice") + log(new / (total + new))) / log(10)
    words = words.select("word", F.least("times", F.lit(1)).cast("int").alias("known"), base.alias("base"),
                         cuts.alias("cuts"), F.when(F.col("times") > 0, known).otherwise(unseen).alias("mixed"), "times")
    common = F.col("times") >= max(1.0, total / MOST_COMMON)
    table = words.where(common).select("word", "base", "cuts", "mixed").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        ({word.encode(): place for place, word in enumerate(table["word"])},
         table[["base", "cuts", "mixed"]].to_numpy(float)))
    end = (log10((ends + 1) / (total + distinct + 1)), log10(stop), log10((ends + 1) / (total + new + 1)))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, scores = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = folded_words(text)
                found = [known[word] for word in words if word in known]
                sums = scores[np.array(found, int)].sum(axis=0) + end
                rest = Counter(word for word in words if word not in known) if len(found) < len(words) else {}
                rows.append((len(words) + 1, len(found) + (ends > 0), *sums,
                             [word.decode() for word in rest], list(rest.values())))
            sums = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "cuts", "mixed", "rest", "times"])
            yield sums.assign(doc_id=batch["doc_id"].to_numpy(), held_out=batch["held_out"].to_numpy())

    # Ids travel as text: pandas would turn a column with nulls into floats.
    parts = stored(docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        add, "doc_id string, held_out boolean, n_tokens long, n_known long, base double, "
        "cuts double, mixed double, rest array<string>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "parts")
    times = F.col("r.times")
    rest = (parts.select("row", F.explode(F.arrays_zip(F.col("rest").alias("word"), "times")).alias("r"))
            .select("row", F.col("r.word").alias("word"), times.alias("n"))
            .join(words.where(~common).drop("times"), "word")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("known")).alias("more_known"),
                                F.sum(F.col("n") * F.col("base")).alias("more_base"),
                                F.sum(F.col("n") * F.col("cuts")).alias("more_cuts"),
                                F.sum(F.col("n") * F.col("mixed")).alias("more_mixed")))
    plus = lambda part: F.col(part) + F.coalesce(f"more_{part.removeprefix('n_')}", F.lit(0))
    return (parts.drop("rest", "times").join(rest, "row", "left")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "n_tokens",
                    plus("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    plus("base").alias("base_score"), plus("cuts").alias("score"), plus("mixed").alias("mixed_score")))


def document_likelihoods(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document; a seventh of them, chosen by id, is
    held out from training.  ``vocabulary`` defaults to the 32k-piece model in the
    folder that the environment variable TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), held_out, vocabulary)
