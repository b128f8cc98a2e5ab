"""Language identification: whole words first, character n-grams for unseen words.

A word the model knows is scored by its log frequency in each language. A word
it has never seen is scored by its longest character n-grams that occur in
training words, trying shorter ones only while none is known. A text gets the
language with the highest sum over all its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.stages import drawn, store
from reviewstar.session import ship_package

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between boundary marks."""
    marked = f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def _gram_counts(words: list[tuple[str, int]], size: int) -> Counter:
    counts: Counter = Counter()
    for word, n in words:
        for gram in grams(word, size):
            counts[gram] += n
    return counts


def _frequencies(counts: list[Counter]) -> tuple[dict[str, int], np.ndarray]:
    """Row of every item, and its log frequency per language; half a count stands for none."""
    place = {item: i for i, item in enumerate(sorted(set().union(*counts)))}
    table = np.full((len(place), len(counts)), 0.5)
    for column, items in enumerate(counts):
        table[[place[item] for item in items], column] += np.fromiter(items.values(), dtype=float, count=len(items))
    return place, np.log(table / table.sum(axis=0)) if len(place) else table


class LanguageModel:
    """Log frequencies of words and n-grams per language, looked up word by word."""

    def __init__(self, counts: pd.DataFrame, max_seen: int = 400_000):
        """``counts`` has ``lang, word, n``."""
        self.languages = sorted(counts["lang"].unique())
        self.max_seen = max_seen
        by_language = [list(zip(c["word"], c["n"])) for _, c in counts.groupby("lang", sort=True)]
        self.words = _frequencies([Counter(dict(words)) for words in by_language])
        self.grams = {size: _frequencies([_gram_counts(words, size) for words in by_language]) for size in range(LONGEST, 0, -1)}
        self.seen = _SeenWords(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "seen"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.seen = _SeenWords(self)

    def word_scores(self, word: str) -> np.ndarray:
        """Log score of one lower-case word in every language."""
        place, scores = self.words
        if word in place:
            return scores[place[word]]
        for size, (place, scores) in self.grams.items():
            known = [place[g] for g in grams(word, size) if g in place]
            if known:
                return scores[known].sum(axis=0) / len(known)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability, tempered by text length."""
        words = WORD.findall((text or "").lower())
        # Words can hold signs such as "½", which are no letters.
        if not self.languages or not any(letter.isalpha() for word in words for letter in word):
            return UNKNOWN, 0.0
        if len(self.seen) > self.max_seen:
            self.seen = _SeenWords(self)
        rows = list(map(self.seen.__getitem__, words))
        total = self.seen.scores[rows].sum(axis=0)
        # Sums grow with the text; over the root of its length a doubtful long text keeps a doubtful score.
        odds = np.exp((total - total.max()) / math.sqrt(len(words)))
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


class _SeenWords(dict):
    """Row in ``scores`` of every word met so far, so that a word is scored once."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1 << 14, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.word_scores(word)
        self[word] = row
        return row


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on labelled texts.

    It reads about ``docs_per_language`` documents of each language, those with
    the smallest hashes of their id, and learns all their words. Rows whose
    text or language is NULL are left out.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where("text is not null")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()  # of the bounded sample's share in this task
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words.update((lang, w) for w in WORD.findall(text.lower()))
        yield pd.DataFrame([(lang, w, n) for (lang, w), n in words.items()], columns=["lang", "word", "n"])

    words = (
        drawn(labelled, "lang", "id", docs_per_language).select("lang", "text")
        .mapInPandas(counted, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    return LanguageModel(store(words).toPandas().sort_values(["lang", "word"]))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``lang_pred`` and ``score`` (0 to 1).

    Whole texts are read. A text that is NULL or has no letter gets ``und`` with
    score 0, and so does every text when the model has learnt no language. Equal
    sums go to the language first in the alphabet. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return store(source.mapInPandas(predicted, f"id {id_type}, lang_pred string, score double")).withColumnRenamed("id", id_col)
