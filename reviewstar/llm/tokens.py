"""Encoding of whole texts with a byte-level BPE file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Byte-level BPE never merges across the start of a run of white space or
# between a letter and the full stop, comma or mark behind it, so a text's ids
# are the ids of these pieces in order, and repeated pieces need encoding once.
PIECE = re.compile(r"\s*[^\W\d_]+(?=[.,;:!?\s]|$)|\s*\S+|\s+")
# The same cuts for Arrow, which finds them in a whole batch at once.
CUT = "\x1c"
SPACES = r"([\t-\r\x{85}\pZ]+)"
# Where no white space lies beside a space, every space begins a run, and a plain search finds it.
LONG_SPACES = r"[\t-\r\x{85}\pZ] | [\t-\r\x{85}\pZ]"
MARKED = r"([A-Za-z])([.,;:!?])"
# Characters that Arrow and the tokenizer may class differently as white space, and the one that cuts.
UNSURE = re.compile("[\x1c-\x1f\x85\u180e\ufeff]")
# A word of Latin letters, which byte-level BPE merges as one, and how it writes bytes outside the visible ones.
WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(HIDDEN)}


def pieces_of(texts: list[str]) -> pa.Array:
    """A list of pieces for every text; joined, they are the text."""
    whole = pa.array(texts, pa.large_string())
    if pc.any(pc.match_substring_regex(whole, LONG_SPACES)).as_py():
        cut = pc.replace_substring_regex(whole, SPACES, CUT + r"\1")
    else:
        cut = pc.replace_substring(whole, " ", CUT + " ")
    return pc.split_pattern(pc.replace_substring_regex(cut, MARKED, r"\1" + CUT + r"\2"), CUT)


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the pieces it has seen.

    The memory is bounded: after ``max_pieces`` distinct pieces it starts afresh.
    Broadcast an encoder to use it in tasks: a worker then has one for all its
    tasks, and Spark drops it there when the worker turns to another job.
    """

    def __init__(self, tokenizer_json: str, max_pieces: int = 600_000):
        self.content = tokenizer_json
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.max_pieces = max_pieces
        self.seen: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return _worker_encoder, (self.content, self.max_pieces)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, word: str) -> bytes:
        """Ids of one word: the model alone takes a third of the time of the library's whole way."""
        letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        others = []
        for piece in pieces:
            if WORD.fullmatch(piece):
                self.seen[piece] = self._word_ids(piece)
            else:
                others.append(piece)
        self.seen.update(zip(others, self._ids(others)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every whole text, exactly as the library gives them for it alone."""
        if len(self.seen) > self.max_pieces:
            self.seen.clear()
        unsure = [i for i, text in enumerate(texts) if UNSURE.search(text)]
        sure = list(texts)
        for i in unsure:
            sure[i] = ""
        pieces = pieces_of(sure)
        places = pieces.flatten().dictionary_encode()
        kinds = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.seen.get, kinds))
        new = [i for i, known in enumerate(ids) if known is None]
        self._learn([kinds[i] for i in new])
        for i in new:
            # Long pieces hardly ever come again.
            ids[i] = self.seen[kinds[i]] if len(kinds[i]) <= 40 else self.seen.pop(kinds[i])
        ends = np.cumsum([0, *map(len, ids)]) // 4
        found = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<u4")).take(places.indices)
        starts, values = found.offsets.to_numpy()[pieces.offsets.to_numpy()], found.values.to_numpy()
        out = [values[start:end] for start, end in zip(starts, starts[1:])]
        for i, whole in zip(unsure, self._ids([texts[i] for i in unsure])):
            out[i] = np.frombuffer(whole, "<u4")
        return out


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's content (about 2 MB), read once and sent to the tasks with their code.

    ``folder`` defaults to the one the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _worker_encoder(content: str, max_pieces: int) -> PieceEncoder:
    """An encoder on one thread: Spark gives a task one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(content, max_pieces)
