"""Toxic documents, scored clause by clause with a weighted pattern grammar.

Four small machines read a text's clauses side by side: one waits for someone who is
addressed, one for a negation, one for reported speech, and one for insults and threats.  Composed,
they say of every insult or threat in which kind of clause it stands.  Labelled documents
teach which word stems are insults and how much each kind of match counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import bound_batches, new_stage_root, stage

# Words that steer the grammar, in English, German, French and Spanish.
ADDRESSED = "you your yours yourself u du dich dir dein ihr euch tu toi te vous votre tú ti usted ustedes vosotros".split()
NEGATIONS = "not no never none nor cannot nicht kein keine nie niemals pas jamais aucun nunca jamás ningún tampoco".split()
REPORTING = "said says wrote writes called quoted claimed sagte schrieb behauptet dit écrit affirme dijo escribió afirma".split()
THREATS = "kill hurt destroy beat murder töten umbringen verprügeln tuer frapper détruire matar golpear destruir".split()

TOKEN = re.compile(r"[^\W\d_]+|[.,;:!?\n\"]")
CLAUSE_END = frozenset(".,;:!?\n\"")
# Symbols that the machines read.
END, TARGET, NEGATION, REPORT, THREAT, INSULT = range(1, 7)
# Labelled documents to learn from at most: those whose hashes come first.
TRAINING_DOCS = 8_000
# Letters that stems may have, besides whole words, and toxic documents that a stem must explain.
STEM_LETTERS = range(4, 9)
LEAST_DOCS = 3
REMEMBERED = 100_000


def switch(on: int) -> dict[tuple[int, int], int]:
    """A machine with two states: its symbol switches it on, the end of a clause off."""
    return {(0, on): 1, (1, on): 1, (0, END): 0, (1, END): 0}


def compose(*machines: dict[tuple[int, int], int]) -> list[list[int]]:
    """The machine that runs all of ``machines`` at once, as next[state][symbol]."""
    states = list(product((0, 1), repeat=len(machines)))
    number = {s: n for n, s in enumerate(states)}
    return [[number[tuple(m.get((own, symbol), own) for m, own in zip(machines, state))]
             for symbol in range(INSULT + 1)] for state in states]


NEXT = compose(switch(TARGET), switch(NEGATION), switch(REPORT))
# What a match counts before any label is seen: more at someone, less if negated or reported; threats likewise.
PRIOR = np.array([(3.0 + at_someone) * (0.6 if negated else 1.0) * (0.6 if reported else 1.0)
                  for _ in (THREAT, INSULT) for at_someone, negated, reported in product((0, 1), repeat=3)]
                 ) * np.repeat([0.1, 1.0], 8)
BASE = -2.0


class Grammar:
    """The composed machines over one lexicon of insults (stems and whole words)."""

    def __init__(self, stems: list[str], weights: np.ndarray | None = None):
        self.stems = frozenset(stems)
        self.weights = np.concatenate([[BASE], PRIOR]) if weights is None else weights
        self.symbols: dict[str, int] = {}
        self.fixed = dict.fromkeys(CLAUSE_END, END)
        for words, symbol in ((ADDRESSED, TARGET), (NEGATIONS, NEGATION), (REPORTING, REPORT), (THREATS, THREAT)):
            self.fixed.update(dict.fromkeys(words, symbol))

        starts = sorted(s[:-1] for s in self.stems if s[-1] == "*")
        words = sorted({s for s in self.stems if s[-1] != "*"} | set(THREATS))
        either = "|".join(filter(None, ["|".join(starts), rf"(?:{'|'.join(words)})(?![^\W\d_])"]))
        self.trigger = re.compile(rf"(?<![^\W\d_])(?:{either})")

    def symbol(self, token: str) -> int:
        if token in self.stems or any(f"{token[:n]}*" in self.stems for n in STEM_LETTERS):
            return INSULT
        return self.fixed.get(token, 0)

    def matches(self, text: str | None) -> list[int]:
        """Insults and threats by the state of their clause: threats first, 8 counts each."""
        text = (text or "").lower()
        if not self.trigger.search(text):
            return [0] * 16
        tokens = TOKEN.findall(text)
        if len(self.symbols) > REMEMBERED:
            self.symbols = {}
        known = self.symbols
        for token in set(tokens):
            if token not in known:
                known[token] = self.symbol(token)
        counts, clause, state = [0] * 16, [], 0
        for symbol in [*filter(None, map(known.__getitem__, tokens)), END]:
            if symbol >= THREAT:
                clause.append(symbol)
            elif symbol == END:  # the whole clause counts, whatever the order of its words
                for found in clause:
                    counts[state + 8 * (found == INSULT)] += 1
                clause = []
            state = NEXT[state][symbol]
        return counts

    def scores(self, matches: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(matches) @ self.weights, -30, 30)))


def stems_of(word: str) -> set[str]:
    """The word itself and its beginnings; a star marks those."""
    return {f"{word[:n]}*" for n in STEM_LETTERS if len(word) >= n} | {word}


def features(matches: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(matches), 1)), np.log2(1 + matches)], axis=1)


def fit_weights(matches: np.ndarray, toxic: np.ndarray, pull: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression whose weights are pulled towards what the grammar assumes."""
    x, prior = features(matches), np.concatenate([[BASE], PRIOR])
    weights = prior.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (weights - prior)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + pull * np.eye(x.shape[1])
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def choose_stems(seen: pd.DataFrame, least: int = LEAST_DOCS) -> list[str]:
    """Stems that explain the toxic documents, best first, until none explains ``least`` more.

    ``seen`` has stem, toxic (the toxic documents with it) and clean (how many others have it).
    Counting only documents that no chosen stem explains keeps out words that copies share by chance.
    """
    docs_with = {stem: set(docs) for stem, docs in zip(seen["stem"], seen["toxic"])}
    clean = dict(zip(seen["stem"], seen["clean"]))
    explained: set[int] = set()
    # What a stem adds only falls as others are chosen: the best is known once its figure is fresh.
    queue = [(10 * clean[stem] - len(docs), -len(stem), stem) for stem, docs in docs_with.items()]
    heapify(queue)
    chosen = []
    while queue and -queue[0][0] >= least:
        _, length, stem = heappop(queue)
        now = 10 * clean[stem] - len(docs_with[stem] - explained)
        if queue and (now, length, stem) > queue[0]:
            heappush(queue, (now, length, stem))
        elif -now >= least:
            chosen.append(stem)
            explained |= docs_with[stem]
    return chosen


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> Grammar:
    """Learn insults and weights from at most ``most`` labelled documents that aren't held out."""
    bound_batches(docs.sparkSession)
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    sample = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    taught = stage(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").distinct()  # at most ``most`` ids
                   .repartition(docs.sparkSession.sparkContext.defaultParallelism), f"{new_stage_root(docs.sparkSession)}/taught")

    def holders(known: frozenset[str] | None):
        """Documents with each stem (of ``known``, if given) and their number, batch by batch."""
        def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                held = defaultdict(list)
                for doc, text in zip(batch["doc_id"], batch["text"]):
                    words = set(TOKEN.findall((text or "").lower())) - CLAUSE_END
                    stems = set().union(*map(stems_of, words))
                    for stem in stems if known is None else stems & known:
                        held[stem].append(doc)
                if held:
                    yield pd.DataFrame({"stem": [*held], "docs": [*held.values()]})

        return hold

    schema = "stem string, docs array<long>"
    toxic = (taught.filter("toxic = 1").mapInPandas(holders(None), schema).groupBy("stem")
             .agg(F.flatten(F.collect_list("docs")).alias("toxic")).filter(F.size("toxic") >= LEAST_DOCS).toPandas())
    clean = (taught.filter("toxic <> 1").mapInPandas(holders(frozenset(toxic["stem"])), schema).groupBy("stem")
             .agg(F.sum(F.size("docs")).alias("clean")).toPandas())
    seen = toxic.merge(clean, on="stem", how="left").fillna({"clean": 0}).sort_values("stem")
    grammar = Grammar(choose_stems(seen))
    learned = matched(taught, grammar).toPandas()
    if len(learned):
        grammar.weights = fit_weights(np.stack(learned["matches"]), learned["toxic"].to_numpy(dtype=float))
    return grammar


def matched(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Toxic and matches (16 counts) of labelled documents."""
    stems = sorted(grammar.stems)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Grammar(stems)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "matches": [own.matches(t) for t in batch["text"]]})

    return docs.select("toxic", "text").mapInPandas(match, "toxic long, matches array<long>")


def scorer(grammar: Grammar):
    """A function of a text column that gives scores; the other columns of its table stay where they are."""
    stems, weights = sorted(grammar.stems), grammar.weights

    @F.pandas_udf("double")
    def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Grammar(stems, weights)
        for texts in batches:
            yield pd.Series(own.scores(np.array([own.matches(t) for t in texts]).reshape(-1, 16)))

    return score_texts


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Doc_id, held_out, score (0 to 1, higher is more toxic) and predicted of every document.

    A null text is scored like an empty one.  Null labels teach nothing; without any labels the
    grammar's own weights hold and only threats count.  Repeated rows each get the same score.
    """
    scored = docs.select("doc_id", scorer(train(docs, labels))("text").alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't scored as toxic, with all their columns."""
    return docs.filter(scorer(train(docs, labels))("text") < 0.5)
