"""Packing tokenized documents into sequences of a fixed length.

Each task packs its share of the pieces by bounded-space online best fit: a fixed number of
open sequences, found through a bit set keyed by their free space.  A piece goes where the
least space would be left; if it fits nowhere, a new sequence is opened, and the fullest is
closed when there are too many.  A task's share is about a hundred thousand pieces, so the few
sequences left part-filled at its end don't count.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from capflow.llm.storage import written

# How the vocabulary's byte-pair merges see a text: contractions, words, numbers, signs, space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES_A_TASK = 100_000
# White space is everything that \s is in the split pattern; in Python it has four more characters.
BLANK = r"[^\S\x1c-\x1f]"
LONG_BLANK = 50_000


@lru_cache(maxsize=4)
def load_encoding(ranks_file: str, split: str = SPLIT) -> tiktoken.Encoding:
    """A byte-pair encoding from a file of base64 tokens and their ranks.

    The tokens added to the vocabulary, such as an end-of-text mark, are in the JSON file of
    the same name beside it, if there is one.
    """
    added, described = {}, os.path.splitext(ranks_file)[0] + ".json"
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The text's ids.  Very long runs of white space, which the split pattern can't take, are merged apart.

    The pattern leaves the last blank of a run to the word behind it, if there is one.
    """
    encoding = load_encoding(ranks_file)
    if len(text) < LONG_BLANK:
        return encoding.encode_to_numpy(text, allowed_special="all")
    ends = "|".join([r"\Z", *map(re.escape, sorted(encoding.special_tokens_set))])
    parts, end = [], 0
    for run in re.finditer(f"{BLANK}{{{LONG_BLANK},}}(?={ends}|{BLANK})", text):
        parts += [encoding.encode_to_numpy(text[end : run.start()], allowed_special="all"), load_encoding(ranks_file, "(?s:.+)").encode_to_numpy(run[0])]
        end = run.end()
    return np.concatenate([*parts, encoding.encode_to_numpy(text[end:], allowed_special="all")])


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all are full but the first, which has the rest."""
    first = total % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


class OpenSequences:
    """Best fit over at most ``most_open`` sequences with room for ``capacity`` tokens each."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.by_space: dict[int, list[int]] = {}
        self.spaces = 0  # bit s is set while an open sequence has s tokens free
        self.open = self.started = 0

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens, 1 to ``capacity``."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            sequence, space = self.started, self.capacity
            self.started += 1
        if left := space - length:
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def _tokenize(batches: Iterator[pd.DataFrame], ranks_file: str, capacity: int, end_id: int, with_ids: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.append(token_ids(text or "", ranks_file), end_id).astype("<u4")
            for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                part = ids[start : start + length].tobytes()
                rows.append((doc_id, piece, start, length, zlib.crc32(part), *[part] * with_ids))
        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])


def _pack(batches: Iterator[pd.DataFrame], capacity: int, most_open: int) -> Iterator[pd.DataFrame]:
    sequences, first = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
    for batch in batches:
        places = [sequences.place(n) for n in batch["length"].tolist()]
        yield batch.assign(sequence_id=[first + s for s, _ in places], offset=[o for _, o in places])


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = 2048, most_open: int = 4096, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its token ids and then ``end_id``; a null or empty text is ``end_id``
    alone.  Only documents longer than ``capacity`` are cut.  ``ranks_file`` holds the
    vocabulary, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.
    ``with_ids`` adds each piece's ids (little-endian, 4 bytes each).  Repeated rows are
    packed again each time; an empty table gives an empty result.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = PIECES + ", ids binary" * with_ids
    pieces = written(docs.select("doc_id", "text").mapInPandas(lambda rows: _tokenize(rows, ranks_file, capacity, end_id, with_ids), schema), "pieces")
    tasks = -(-pieces.count() // PIECES_A_TASK)
    packed = schema + ", sequence_id long, offset long"
    return pieces.coalesce(max(1, tasks)).mapInPandas(lambda rows: _pack(rows, capacity, most_open), packed)
