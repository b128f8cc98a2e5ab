"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model sees, because
tokens run across section borders. Here a text is encoded once, the tokens'
character spans are joined with the sections' spans, and a token that crosses
a border goes to one section by a stated rule, so counts add up to the total.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reviewstar.llm.tokens import PIECE, UNSURE
from reviewstar.session import ship_package

RULES = ("start", "end", "most")


def paragraphs(text: str) -> np.ndarray:
    """Where the text's lines begin: a section is a line with its line break."""
    at = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == 10) + 1
    return np.concatenate(([0], at[at < len(text)])).astype(np.int64)


class SpanEncoder:
    """Character spans of a text's tokens; spans within repeated pieces are remembered."""

    def __init__(self, tokenizer_json: str, max_pieces: int = 400_000):
        self.tokenizer, self.max_pieces = Tokenizer.from_str(tokenizer_json), max_pieces
        self.seen: dict[str, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).offsets, dtype=np.int32).tobytes()

    def spans(self, text: str) -> np.ndarray:
        """First and last-plus-one character of every token, two columns."""
        pieces = [text] if UNSURE.search(text) else PIECE.findall(text)
        if len(self.seen) > self.max_pieces:
            self.seen.clear()
        found = []
        for piece in pieces:
            spans = self.seen.get(piece)
            if spans is None:
                spans = self._encode(piece)
                if len(piece) <= 40:
                    self.seen[piece] = spans
            found.append(spans)
        inside = np.frombuffer(b"".join(found), dtype=np.int32).reshape(-1, 2).astype(np.int64)
        first = np.concatenate(([0], np.cumsum([len(p) for p in pieces])[:-1])) if pieces else []
        return inside + np.repeat(first, [len(s) // 8 for s in found]).astype(np.int64)[:, None]


def allocate(spans: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. ``start`` and ``end`` go by a token's first or last character;
    ``most`` gives it to the section with most of its characters, the earlier one on a tie."""
    first = np.searchsorted(starts, spans[:, 0], side="right") - 1
    last = np.searchsorted(starts, np.maximum(spans[:, 1] - 1, spans[:, 0]), side="right") - 1
    owner = {"start": first, "end": last}.get(rule)
    if owner is None:
        owner = first.copy()
        for i in np.flatnonzero(first != last):
            edges = np.clip(starts[first[i]:last[i] + 2], *spans[i])
            edges = np.append(edges, spans[i, 1]) if len(edges) < last[i] - first[i] + 2 else edges
            owner[i] = first[i] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(starts))


def section_tokens(
    docs: DataFrame, tokenizer: str, sections: Callable[[str], np.ndarray] = paragraphs, rule: str = "most",
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per section: id, ``section`` (from 0), ``start``, ``n_chars``, ``n_tokens``, ``doc_tokens``.

    ``sections`` gives the sorted places where a text's sections begin, 0
    first. NULL and empty texts have one empty section without tokens. Rows
    repeating an id are counted one by one. Other columns are not read. An
    empty table gives no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = SpanEncoder(content.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for doc, text in zip(part.iloc[:, 0], part.iloc[:, 1]):
                    text = text or ""
                    starts = sections(text)
                    counts = allocate(encoder.spans(text), starts, rule)
                    lengths = np.diff(np.append(starts, len(text)))
                    total = int(counts.sum())
                    rows += [(doc, i, s, n, c, total) for i, (s, n, c) in enumerate(zip(starts.tolist(), lengths.tolist(), counts.tolist()))]
                yield pd.DataFrame(rows, columns=[id_col, "section", "start", "n_chars", "n_tokens", "doc_tokens"])

    source = docs.select(id_col, text_col)
    id_type = source.schema[0].dataType.simpleString()
    return source.mapInPandas(
        counted, f"`{id_col}` {id_type}, section int, start long, n_chars long, n_tokens long, doc_tokens long"
    )
