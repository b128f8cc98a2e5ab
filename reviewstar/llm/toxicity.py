"""Toxicity: insults found despite misspelling, weighed by the words around them.

Labelled texts teach which stems mark toxic texts; these form a trie. A
Levenshtein automaton runs over the trie, so each word of a text is compared
with all stems at once and one wrong, missing or extra letter is forgiven. What a
match means depends on its window: words and quotation marks that surround
insults in harmless texts speak for a quotation, those in toxic texts for abuse.
A logistic model turns a text's evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.stages import drawn, store
from reviewstar.session import ship_package

TOKEN = re.compile(r"\w[\w*@$]*|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
QUOTED = "quoted"
QUOTED_ODDS = -1.0  # what quotation marks on both sides count before any are seen
SHORTEST, LONGEST = 4, 12
FORGIVING = 5  # letters a stem needs before an error is forgiven
WINDOW = 4
WEAK = 1.0  # log odds up to which a match is no evidence, however often it comes


class StemAutomaton:
    """A trie of stems walked by all their Levenshtein automata together.

    A state is a set of trie nodes with the errors made on the way. States and
    steps are worked out when a word first needs them and then remembered. The
    first letter must be right, as it nearly always is in misspelled words.
    """

    def __init__(self, stems: list[str], max_errors: int = 1):
        self.stems, self.max_errors = stems, max_errors
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for number, stem in enumerate(stems):
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = number
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[int, int, int] | None] = []
        self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a state given by its nodes' errors, after letters the word may lack are added."""
        waiting = list(nodes)
        while waiting:
            node = waiting.pop()
            errors = nodes[node] + 1
            if node and errors <= self.max_errors:
                for child in self.children[node].values():
                    if errors < nodes.get(child, self.max_errors + 1):
                        nodes[child] = errors
                        waiting.append(child)
        key = frozenset(nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
            ended = [(errors, -len(self.stems[self.ends[n]]), self.ends[n]) for n, errors in nodes.items() if n in self.ends]
            self.found.append(min((e for e in ended if not e[0] or -e[1] >= FORGIVING), default=None))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, errors in self.states[state].items():
            if letter in self.children[node]:
                child = self.children[node][letter]
                after[child] = min(errors, after.get(child, errors))
            if node and errors < self.max_errors:
                for other in (node, *self.children[node].values()):  # an extra letter, or a wrong one
                    after[other] = min(errors + 1, after.get(other, errors + 1))
        self.steps[state][letter] = number = self._state(after) if after else -1
        return number

    def match(self, word: str) -> tuple[int, int] | None:
        """``(stem number, errors)`` of the stem the word begins with: fewest errors, then the longest."""
        state, best = 0, None
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                break
            here = self.found[state]
            if here is not None and (best is None or here < best):
                best = here
        return best and (best[2], best[0])


class _Seen(dict):
    """What every word met so far matches (0 for nothing), so that the automaton reads a word once."""

    def __init__(self, automaton: StemAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        match = self.automaton.match(word)
        self[word] = found = 0 if match is None else 1 + match[0] * 2 + min(match[1], 1)
        return found


class ToxicityModel:
    """Stems with the weight of exact and of misspelled matches, weights of window words, and the logistic model."""

    def __init__(self, stems: list[str], max_seen: int = 500_000):
        self.automaton = StemAutomaton(stems)
        self.max_seen = max_seen
        self.match_odds = np.zeros(1 + 2 * len(stems))
        self.window_odds: dict[str, float] = {}
        self.weights = np.zeros(3)
        self.seen = _Seen(self.automaton)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "seen"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.seen = _Seen(self.automaton)

    def matches(self, text: str | None) -> Iterator[tuple[int, set[str]]]:
        """Each match's code, and the distinct tokens of its window (``QUOTED`` between quotation marks)."""
        if len(self.seen) > self.max_seen:
            self.seen = _Seen(self.automaton)
        tokens = TOKEN.findall((text or "").lower())
        codes = np.fromiter(map(self.seen.__getitem__, tokens), np.int64, len(tokens))
        for i in np.flatnonzero(codes).tolist():
            before, behind = tokens[max(0, i - WINDOW):i], tokens[i + 1:i + 1 + WINDOW]
            window = {t for t in before + behind if t not in QUOTES and not self.seen[t]}
            if not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(behind):
                window.add(QUOTED)
            yield int(codes[i]), window

    def features(self, text: str | None) -> tuple[float, float, float]:
        """1, the strongest match, and how much all but weak matches add up to."""
        strongest = total = 0.0
        for code, window in self.matches(text):
            odds = self.match_odds[code] + sum(self.window_odds.get(t, 0.0) for t in window)
            if odds > WEAK:
                strongest, total = max(strongest, odds), total + odds
        return 1.0, strongest, math.log1p(total)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-float(np.clip(np.dot(self.weights, self.features(text)), -30, 30))))


def stems_of(text: str) -> set[str]:
    """All beginnings of the text's words, of ``SHORTEST`` to ``LONGEST`` letters."""
    return {w[:n] for w in set(TOKEN.findall(text.lower())) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _counts(texts: DataFrame, items: Callable[[str], Iterable[str]]) -> DataFrame:
    """``item, toxic, clean``: in how many toxic and clean texts an item occurs, or how often if it is repeated."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found[int(label)].update(items(text))
            if len(found[0]) + len(found[1]) > 1_000_000:
                yield told()
                for kind in found:
                    kind.clear()

        def told() -> pd.DataFrame:
            names = list(found[0].keys() | found[1].keys())
            return pd.DataFrame({"item": pd.Series(names, dtype=object), "toxic": [found[1][n] for n in names], "clean": [found[0][n] for n in names]})

        yield told()

    return texts.select("text", "label").mapInPandas(counted, "item string, toxic long, clean long").groupBy("item").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling(stems: dict[str, tuple[int, int]], toxic: int, clean: int) -> list[str]:
    """Of stems that say the same, one: the longest with equal counts, and none whose beginning is as telling."""
    covered = {s[:-1] for s, n in stems.items() if stems.get(s[:-1]) == n}
    share = {s: (a / toxic) / (a / toxic + b / clean) for s, (a, b) in stems.items()}
    kept: set[str] = set()
    for stem in sorted(stems.keys() - covered, key=lambda s: (len(s), s)):
        if not any(stem[:n] in kept and share[stem[:n]] >= share[stem] - 0.02 for n in range(SHORTEST, len(stem))):
            kept.add(stem)
    return sorted(kept)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model by Newton's method; the intercept, in the first column, is not held back."""
    held = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + held, x.T @ (weight * (y - p)) - held @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    texts_per_label: int = 10_000, min_gain: float = 25.0,
) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` that ``labels`` marks 1 (toxic) or 0.

    It reads about ``texts_per_label`` texts of each label, those with the
    smallest hash of their id. Stems are kept if labels explain their
    occurrence better than chance by ``min_gain`` (a likelihood ratio). Without
    texts of both labels the model knows no stem and scores every text alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    supply = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    chosen = drawn(marked, "label", "id", texts_per_label)  # at most about 2 * texts_per_label short rows
    texts = store(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), "id").select("text", "label"))
    size = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        model = ToxicityModel([])
        model.weights[0] = math.log((toxic + 0.5) / (clean + 0.5))
        return model

    every = toxic + clean
    gain = F.expr(
        f"2 * (toxic * ln(toxic * {every}D / ((toxic + clean) * {toxic}D))"
        f" + if(clean > 0, clean * ln(clean * {every}D / ((toxic + clean) * {clean}D)), 0))"
    )
    telling = _counts(texts, stems_of).where(f"toxic * {clean}D > clean * {toxic}D").where(gain >= min_gain)
    model = ToxicityModel(_telling({r["item"]: (r["toxic"], r["clean"]) for r in telling.collect()}, toxic, clean))

    shared = spark.sparkContext.broadcast(model)

    def evidence(text: str) -> Iterator[str]:
        codes = set()
        for code, window in shared.value.matches(text):
            codes.add(code)
            yield from window
            yield " any"
        yield from (f" {code}" for code in codes)

    # Only what is near matches is counted, so this is bounded by the sample.
    found = {r["item"]: (r["toxic"], r["clean"]) for r in _counts(texts, evidence).where("toxic + clean >= 5 or item like ' %'").collect()}
    matched = {int(k[1:]): n for k, n in found.items() if k.startswith(" ") and k != " any"}
    for errors in (0, 1):
        # A match seldom seen with so many errors counts like all such matches.
        alike = [matched.get(code, (0, 0)) for code in range(1 + errors, len(model.match_odds), 2)]
        a, b = (sum(n[i] for n in alike) / total for i, total in enumerate((toxic, clean)))
        usual = (a + 1 / toxic) / (a + b + 1 / toxic + 1 / clean)
        for i, (a, b) in enumerate(alike):
            model.match_odds[1 + errors + 2 * i] = math.log((a + 2 * usual) / toxic) - math.log((b + 2 * (1 - usual)) / clean)
    a, b = found.get(" any", (0, 0))
    usual = (a + 1) / (a + b + 2)
    model.window_odds = {
        token: math.log((a + 5 * usual) / (b + 5 * (1 - usual)) / usual * (1 - usual)) + (QUOTED_ODDS if token == QUOTED else 0.0)
        for token, (a, b) in ({QUOTED: (0, 0)} | found).items() if not token.startswith(" ")
    }

    fitted = spark.sparkContext.broadcast(model)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([fitted.value.features(t)[1:] for t in batch["text"]], columns=["strongest", "total"]).assign(label=batch["label"].to_numpy())

    rows = texts.mapInPandas(measured, "strongest double, total double, label int").toPandas()
    label = rows["label"].to_numpy(dtype=float)
    # Each label counts with its share of all labelled texts, not of the sample.
    weight = np.where(label == 1, supply[1] / toxic, supply[0] / clean)
    model.weights = _logistic(np.column_stack([np.ones(len(rows)), rows[["strongest", "total"]]]), label, weight)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``score``, the probability that the whole text is toxic.

    NULL counts as an empty text, which gets the score of texts without any
    match. Equal texts get equal scores. Other columns are not read. An empty
    table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [shared.value.score(t) for t in batch["text"]]})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return store(source.mapInPandas(scored, f"id {id_type}, score double")).withColumnRenamed("id", id_col)
