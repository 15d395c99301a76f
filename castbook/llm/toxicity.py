"""Toxicity scores from a weighted lexicon.

Text is folded first: lower case, look-alike letters of other scripts and digit
substitutions to Latin letters, everything that is not part of a word to
spaces. An Aho-Corasick automaton then finds all lexicon entries in one pass;
entries are whole words or beginnings of words. Matches inside exception
phrases don't count. The sum of the weights is divided by the square root of
the number of words, so one insult weighs less in a long text, but isn't lost.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import column_type, table

#: Insults that count before any label is seen.
SEED_WORDS = ("idiot", "moron", "scum", "stupid", "pathetic", "worthless", "disgusting", "loser")
#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "class clown", "clown fish", "sore loser")
#: Letters of other scripts that look like Latin ones, and the latter.
LOOK_ALIKES = ("авеікмнорсстухзԁѕјαβεικνορτυχ", "abeikmhopcctyx3dsjabeikvoptux")
#: Digits and signs used for letters, and the latter.
SUBSTITUTES = ("0134578@$", "oieastbas")
#: A beginning of a word counts as an entry at these lengths.
STEMS = (4, 5, 6, 7, 8)
DENSITY = "__density"


def folding() -> dict[int, int]:
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= dict(zip(map(ord, LOOK_ALIKES[0]), LOOK_ALIKES[1], strict=True))
    table |= dict(zip(map(ord, SUBSTITUTES[0]), SUBSTITUTES[1], strict=True))
    return table


def fold(text: str, table: dict[int, int]) -> str:
    """Words in folded letters with one space before and after each."""
    return f" {' '.join(text.lower().translate(table).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Entries are `` word `` or `` beginning``; ``middle`` is the length-normalised
    weight at which the score is 0.7."""

    weights: dict[str, float]
    middle: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self):
        """Exceptions carry the weights they contain, negated."""
        found = ahocorasick.Automaton()
        plain = lambda text: sum(w for entry, w in self.weights.items() if entry in text)
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        for phrase in self.exceptions:
            if weight := plain(f" {phrase} "):
                found.add_word(f" {phrase} ", found.get(f" {phrase} ", 0) - weight)
        found.make_automaton()
        return found


def density(folded: str, automaton) -> float:
    total = sum(weight for _, weight in automaton.iter(folded))
    return max(0.0, total) / math.sqrt(folded.count(" ") or 1)


def entries_of(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n}


def seed_lexicon() -> Lexicon:
    return Lexicon({f" {w} ": 4.0 for w in SEED_WORDS}, 0.1)


def learn_lexicon(examples: DataFrame, text_col: str = "text", label_col: str = "toxic",
                  least_share: float = 0.02, least_weight: float = 3.0) -> Lexicon:
    """A lexicon from a bounded number of texts labelled 1 (toxic) or 0.

    Equal texts count once. An entry must be in ``least_share`` of the toxic
    ones (3 at least) and its log odds be ``least_weight`` or more. Null texts
    and labels are left out; without toxic or without clean texts the seed words
    alone are returned.
    """
    sample = examples.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).dropna()
    sample = sample.dropDuplicates(["text"])
    parts = examples.sparkSession.sparkContext.defaultParallelism
    sample = sample.repartition(parts).checkpoint()
    letters = folding()

    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[int(toxic == 1)].update(entries_of(fold(text, letters)))
        entries = list(seen[1])  # what no toxic text has can't become an entry
        if entries:
            yield pa.RecordBatch.from_pydict({"entry": entries, "bad": [seen[1][e] for e in entries]})

    def clean(batches):
        for batch in batches:
            found = Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if toxic != 1:
                    found.update(frequent & entries_of(fold(text, letters)))
            yield pa.RecordBatch.from_pydict({"entry": pa.array(found.keys(), pa.string()), "good": pa.array(found.values(), pa.int64())})

    n = {bool(r.bad): r.n for r in sample.groupBy((F.col("toxic") == 1).alias("bad")).agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return seed_lexicon()
    # At most (entries of a text) / least_share entries can be this frequent, whatever the number of texts.
    bad = {r.entry: r.bad for r in sample.mapInArrow(count, "entry string, bad long").groupBy("entry").agg(F.sum("bad").alias("bad"))
           .where(F.col("bad") >= max(3, least_share * n[True])).collect()}
    frequent = frozenset(bad)
    good = {r.entry: r.good for r in sample.mapInArrow(clean, "entry string, good long").groupBy("entry").agg(F.sum("good").alias("good")).collect()}
    weights = {}
    for entry, k in bad.items():
        weight = math.log((k + 0.5) / (n[True] + 1)) - math.log((good.get(entry, 0) + 0.5) / (n[False] + 1))
        if weight >= least_weight:
            weights[entry] = weight
    weights = {f" {w} ": 4.0 for w in SEED_WORDS if f" {w} " not in frequent} | weights
    # Of entries that begin alike, the shortest counts for all.
    weights = {e: w for e, w in weights.items() if not any(e[:k] in weights for k in range(2, len(e)))}
    lexicon = Lexicon(weights, 0.1)
    scored = sorted((r[0], r.toxic == 1) for r in with_density(sample, lexicon, "text").select(DENSITY, "toxic").collect())
    return Lexicon(weights, best_middle(scored))


def best_middle(scored: list[tuple[float, bool]]) -> float:
    """The value with the fewest examples on its wrong side: halfway between neighbours."""
    wrong = sum(not toxic for _, toxic in scored)
    best = (wrong, scored[0][0] / 2 if scored[0][0] > 0 else 1e-6)
    for i, (x, toxic) in enumerate(scored):
        wrong += 1 if toxic else -1
        after = scored[i + 1][0] if i + 1 < len(scored) else x + 1
        if after > x and wrong < best[0]:
            best = (wrong, (x + after) / 2)
    return best[1]


def with_density(docs: DataFrame, lexicon: Lexicon, text_col: str) -> DataFrame:
    """``docs`` with DENSITY, the length-normalised weight; null reads as empty."""
    docs = docs.drop(DENSITY)
    at, letters = docs.columns.index(text_col), folding()

    def score(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            found = [density(fold(t or "", letters), automaton) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, DENSITY])

    schema = ", ".join(f"`{n}` {column_type(docs, n)}" for n in docs.columns)
    return docs.mapInArrow(score, f"{schema}, {DENSITY} double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 (no match) towards 1; 0.7 is where the
    examples part. It replaces an input column of that name. Null and empty
    texts score 0."""
    scored = with_density(docs.drop("score"), lexicon, text_col)
    return scored.withColumn("score", F.col(DENSITY) / (F.col(DENSITY) + F.lit(lexicon.middle * 3 / 7))).drop(DENSITY)


def labelled(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """(text, toxic) of at most ``most`` documents that may be learned from, chosen
    by a hash of their ids; the documents in :func:`held_out` are for testing."""
    chosen = labels.select("doc_id", "toxic").dropna().where(~held_out("doc_id")).orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def held_out(id_col: str):
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) of every
    document, with a lexicon learned from the labels that aren't held out."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(labelled(docs, table(spark, sf_dir, "labels")))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
