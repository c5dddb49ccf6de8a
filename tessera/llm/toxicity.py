"""Toxic clauses, found by a weighted finite-state grammar.

Words are read as a few symbols: insult, threat, target, negation, reporting verb or other.  Small transducers each
handle one construction: reported speech and negation weaken what follows them, an address to someone strengthens it,
and a threat counts only with a target.  Their composition is one machine that scores a clause in a single pass.
Which words are insults, and how strong, is learned from labelled documents, as whole words and as word beginnings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import TABLE_LIMIT
from tessera.session import checkpoint
from tessera.sources.tables import read_table

#: Toxic documents that the lexicon and the scale are fitted on, with three times as many others, and the longest text
#: among them.
SAMPLE, SAMPLE_CHARS = 1_500, 50_000
#: Lengths of word beginnings that may be learned.
STEMS = (4, 5, 6)
#: Share of a term's uses that must be in toxic documents.
PURITY = 0.9

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITGNRO"

#: Function words of the grammar, in English, German, French and Spanish.
WORDS = {
    THREAT: "kill hurt destroy beat shoot töten umbringen schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your yourself they them du dich dir ihr euch sie tu toi vous te vos tú ti usted ustedes vosotros",
    NEGATION: "not no never neither nicht nie kein keine keinen pas jamais aucun aucune nunca jamás ningún ninguna",
    REPORT: "said says wrote writes called reported quoted sagte schrieb nannte berichtete écrit disait appelé dijo "
            "escribió llamó",
}

#: A transducer: (state, symbol read) -> (next state, symbol written, factor).  Missing pairs stay and copy.
Machine = dict[tuple[int, str], tuple[int, str, float]]
REPORTED: Machine = {(0, REPORT): (1, OTHER, 1.0), (1, INSULT): (1, INSULT, 0.5), (1, THREAT): (1, THREAT, 0.5)}
#: A negation reaches over two more words.
NEGATED: Machine = {
    **{(s, NEGATION): (1, OTHER, 1.0) for s in range(3)},
    **{(s, x): (0, x, 0.4) for s in (1, 2) for x in (INSULT, THREAT)},
    **{(s, x): ((s + 1) % 3, x, 1.0) for s in (1, 2) for x in (TARGET, OTHER)},
}
#: Writes a threat as an insult once someone is addressed, and as nothing before.
ADDRESSED: Machine = {
    (0, TARGET): (1, OTHER, 1.0), (0, THREAT): (2, OTHER, 1.0), (2, TARGET): (1, INSULT, 1.0),
    (1, INSULT): (1, INSULT, 1.5), (1, THREAT): (1, INSULT, 1.0),
}

_TOKEN = re.compile(r"\w+|[.!?;:\n]")


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that feeds what ``first`` writes to ``second``; states are numbered pairs."""
    width = 1 + max(s for s, _ in second)
    joined = {}
    for a in range(1 + max(s for s, _ in first)):
        for b in range(width):
            for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER):
                a_next, between, weight = first.get((a, symbol), (a, symbol, 1.0))
                b_next, written, more = second.get((b, between), (b, between, 1.0))
                joined[a * width + b, symbol] = a_next * width + b_next, written, weight * more
    return joined


GRAMMAR = compose(compose(REPORTED, NEGATED), ADDRESSED)


def clause_score(symbols: list[tuple[str, float]]) -> float:
    """The weight of one clause, given each word's symbol and strength."""
    state, total = 0, 0.0
    for symbol, strength in symbols:
        state, written, factor = GRAMMAR[state, symbol]
        if written == INSULT:
            total += strength * factor
    return total


class Symbols(dict):
    """Each word's symbol and strength, looked up once per process and word."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.fixed = {w: (symbol, 1.0) for symbol, found in WORDS.items() for w in found.split()}
        self.fixed |= {x: None for x in ".!?;:\n"}

    def __missing__(self, word: str) -> tuple[str, float] | None:
        if len(self) >= TABLE_LIMIT:
            self.clear()
        strength = max(self.insults.get(t, 0.0) for t in (word, *(word[:n] + "*" for n in STEMS if len(word) > n)))
        self[word] = found = (INSULT, strength) if strength else self.fixed.get(word, (OTHER, 0.0))
        return found

    def text_score(self, text: str | None) -> float:
        """The sum over the clauses of ``text``."""
        symbols = list(map(self.__getitem__, _TOKEN.findall((text or "").lower())))
        if not any(x and x[0] in (INSULT, THREAT) for x in set(symbols)):
            return 0.0
        total, clause = 0.0, []
        for x in [*symbols, None]:
            if x is None:
                total += clause_score(clause)
                clause = []
            else:
                clause.append(x)
        return total


def _score(shared):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults, slope, shift = shared.value
        symbols = Symbols(insults)
        for part in parts:
            weight = np.array([symbols.text_score(t) for t in part["text"].to_pylist()], float)
            chance = 1 / (1 + np.exp(-(slope * np.log1p(weight) + shift)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(weight), pa.array(chance)],
                                             names=["doc_id", "weight", "score"])
    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a one-variable logistic regression with a small ridge, by Newton's method."""
    a, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def fit_grammar(docs: DataFrame, labels: DataFrame, learn: Column) -> tuple[dict[str, float], float, float]:
    """Insults with their strengths, and the scale from a text's weight to a probability.

    Learns from the rows of ``labels(doc_id, toxic)`` that ``learn`` holds for, with their texts in ``docs(doc_id,
    text)``, picked by a hash of the id.  A term's uses are counted by the different words ahead of it, so that copies
    of one text count once.  With one label only, every text gets that label, and without any none is toxic.  It is an insult if so many uses in toxic documents are too unlikely to be chance, given
    how many terms there are.
    """
    by_hash = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labels.where(learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
              .withColumn("n", F.row_number().over(by_hash))
              .where(F.col("n") <= F.when(F.col("toxic") == 1, SAMPLE).otherwise(3 * SAMPLE)).drop("n"))
    sample = checkpoint(docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
                        .join(F.broadcast(picked), "doc_id"))
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))
    found = sample.select("toxic", found.alias("words")).select("toxic", F.explode(F.arrays_zip(
        F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("ahead"))).alias("use"))
    found = found.where("use.word is not null").select("toxic", "use.*").distinct()
    terms = F.array(F.col("word"), *(F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*")))
                                     for n in STEMS))
    uses = checkpoint(found.select("toxic", "ahead", F.explode(terms).alias("term")).where("term is not null").distinct()
                      .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("n")))
    toxic, n, count = uses.agg(F.sum("toxic"), F.sum("n"), F.count("n")).first()
    insults = {}
    if toxic and toxic < n:
        surprise = (F.col("toxic") * F.log(F.col("toxic") / F.col("n") * (n / toxic))
                    + F.when(F.col("toxic") < F.col("n"), (F.col("n") - F.col("toxic"))
                             * F.log((F.col("n") - F.col("toxic")) / F.col("n") * (n / (n - toxic)))).otherwise(0))
        insults = {r["term"]: math.log((r["toxic"] + 0.5) / (r["n"] - r["toxic"] + 0.5))
                   for r in uses.where((F.col("toxic") >= PURITY * F.col("n")) & (F.col("toxic") > 0))
                   .where(surprise >= math.log(count)).collect()}
    weights = score_texts(sample, (insults, 1.0, 0.0)).join(F.broadcast(picked), "doc_id").select("weight", "toxic")
    rows = np.array([tuple(r) for r in weights.collect()], float).reshape(-1, 2)
    if len(set(rows[:, 1])) < 2:
        return insults, 0.0, 5.0 if rows[:, 1].any() else -5.0
    return insults, *_logistic(np.log1p(rows[:, 0]), rows[:, 1])


def score_texts(docs: DataFrame, grammar: tuple[dict[str, float], float, float]) -> DataFrame:
    """``doc_id, weight, score`` for each row of ``docs(doc_id, text)``.

    ``weight`` adds up all clauses, and ``score`` is the probability that the text is toxic.  Null, empty and
    wordless texts have weight 0.  Other columns are ignored and repeated rows kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, weight double, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = score_texts(docs, fit_grammar(docs, read_table(spark, data_dir, "labels"), ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
