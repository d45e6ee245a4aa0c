"""Exact token counts of whole documents, however long.

A tokenizer needs memory in proportion to its input, so a huge document is encoded in
overlapping chunks.  Two neighbours are spliced where both have a token boundary between a
printing character and white space: tokens never reach over such a place and nothing left
of it changes what follows.  If the overlap has no such place, it is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Texts longer than this are encoded in chunks; others fall into pieces that need encoding only once.
HUGE_CHARS = 65_536
CHUNK_CHARS = 8_192
OVERLAP_CHARS = 256
# White space that all tokenizer files treat as such, and the pieces of a text that begin with it.
WHITE = " \t\n\r\x0b\x0c"
PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# Pieces whose counts a worker remembers; at the limit it starts afresh.
REMEMBERED = 1_500_000


class TokenCounter:
    """Counts the tokens of texts with one tokenizer file, without added special tokens."""

    def __init__(self, definition: str, huge: int = HUGE_CHARS, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.huge, self.chunk, self.overlap, self.known = huge, chunk, overlap, {}
        # If a tokenizer drops white space, words count alike whatever stands before them.
        self.drops_white = not self.tokenizer.encode(WHITE, add_special_tokens=False).ids

    def pieces(self, text: str) -> list[str]:
        if not self.drops_white:
            return PIECE.findall(text)
        for white in WHITE[1:]:
            text = text.replace(white, " ")
        return text.split(" ")

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces and remember their counts."""
        for at in range(0, len(pieces), 10_000):
            some = pieces[at:at + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, map(len, encoded)))

    def counts(self, texts: list[str]) -> list[int]:
        split = [self.pieces(t) if len(t) <= self.huge else None for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = {p for found in split if found for p in found if p not in self.known}
        # Full stops and commas after a letter or digit are tokens of their own, so the word before them is looked up.
        ended = {p: (word, p[len(word):]) for p in new if (word := p.rstrip(".,")) != p and word[-1:].isalnum()}
        parts = {part for both in ended.values() for part in both if part not in self.known}
        self.learn(list(parts | (new - ended.keys())))
        self.known.update({p: self.known[word] + self.known[end] for p, (word, end) in ended.items()})
        return [sum(map(self.known.__getitem__, found)) if found is not None else self.spliced(text)
                for text, found in zip(texts, split)]

    def _encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, ...]:
        """Where the tokens of text[start:end] start and end in the whole text."""
        spans = self.tokenizer.encode(text[start:end], add_special_tokens=False).offsets
        return tuple(np.array(spans, dtype=np.int64).reshape(-1, 2).T + start)

    def spliced(self, text: str) -> int:
        """Tokens of a text that is encoded chunk by chunk."""
        total, done, end = 0, 0, min(len(text), self.chunk)
        left = self._encode(text, done, end)
        while end < len(text):
            overlap, place, after = self.overlap, None, min(len(text), end + self.chunk)
            while place is None and end - overlap > done:
                right = self._encode(text, end - overlap, after)
                place = common_boundary(text, end - overlap, end, left, right)
                overlap *= 2
            if place is None:  # nowhere to splice since the last place: go on from there with a longer chunk
                left, end = self._encode(text, done, after), after
            else:
                total += int(np.sum((left[0] >= done) & (left[0] < place)))
                left, done, end = right, place, after
        return total + int(np.sum(left[0] >= done))


def common_boundary(text: str, start: int, end: int, left: tuple, right: tuple) -> int | None:
    """The last place in text[start:end] that both encodings break at and that later text can't move.

    The right encoding may begin inside a word, so the place must follow white space in it.
    """
    first_white = next((i for i in range(start, end) if text[i] in WHITE), end)
    for place in range(end - 1, first_white, -1):
        if text[place] in WHITE and text[place - 1] not in WHITE and not any(
                np.any((starts < place) & (ends > place)) for starts, ends in (left, right)):
            return place
    return None


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) per document.

    ``tokenizer_file`` is a .json file of the tokenizers library; the session that plans the job
    reads it and sends it to the tasks.  Strings of special tokens inside a text are handled as
    that library does by default.  A null text is empty; repeated rows are counted each.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(definition)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": part["n_bytes"],
                                    "n_tokens": counter.counts([t or "" for t in part["text"]])})

    narrow = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return (narrow.mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
