"""Archive validation and line splitting on made-up byte streams."""

from __future__ import annotations

import gzip
import random

from reviewstar.sources.archives import _chunks_of, archive_error, inflate, line_chunks, split_lines


def _reference_lines(data: bytes) -> list[str]:
    parts = data.split(b"\n")
    if parts[-1] == b"":
        parts.pop()
    return [p.decode("utf-8", errors="replace") for p in parts]


def test_line_splitting_at_any_block_boundary():
    # Made-up text with multi-byte letters, emoji, CR, empty lines and an invalid byte.
    text = "café ü 😀\r\n\nplain\n" * 50 + "tail \xff".encode("latin-1").decode("latin-1")
    data = text.encode("utf-8") + b"\xc3\n\xe2\x82" + b"\nend"
    rng = random.Random(1)
    for _ in range(50):
        cuts = sorted(rng.sample(range(1, len(data)), 7))
        blocks = [data[a:b] for a, b in zip([0] + cuts, cuts + [len(data)])]
        assert [x for c in line_chunks(blocks) for x in c] == _reference_lines(data)
    assert list(split_lines([b"a\n"])) == ["a"]
    assert list(split_lines([b"\n"])) == [""]
    assert list(split_lines([b"a\n\n"])) == ["a", ""]
    assert list(split_lines([])) == []


def test_archive_errors():
    # Made-up archives: complete, truncated, padded with junk, and deliberately damaged.
    good = gzip.compress(b"x\ny\n") + gzip.compress(b"z")
    assert archive_error(_chunks_of(good)) is None
    assert list(split_lines(inflate(_chunks_of(good)))) == ["x", "y", "z"]
    assert archive_error(_chunks_of(b"")) == "empty"
    assert archive_error(_chunks_of(b"just text")) == "not_gzip"
    assert archive_error(_chunks_of(good[:-4])) == "corrupt"
    assert archive_error(_chunks_of(good + b"junk")) == "corrupt"
    damaged = bytearray(gzip.compress(b"hello " * 500))
    damaged[30] ^= 0xFF
    assert archive_error(_chunks_of(bytes(damaged))) == "corrupt"
