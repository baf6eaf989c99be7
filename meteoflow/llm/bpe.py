"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a pre-token has exactly one last token in its BPE encoding. It is found
among the vocabulary entries that end there, which a suffix automaton lists: it is the one
that may follow the last token of the prefix before it. Following these tokens back from the
end gives the encoding, in time linear in the length even for texts without any spaces.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meteoflow.llm.arrow import map_texts

# How byte-level vocabularies split texts before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Unicode white space; pre-tokens never run from another character into it.
SPACE = " \t\n\x0b\x0c\r\x85\xa0  -     　"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Words a worker holds before it starts over, and the length from which they aren't held.
CACHED = 700_000
LONG = 100


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from 256 upwards, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in model["merges"]]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {merge: rank for rank, merge in enumerate(merges)}
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.characters = byte_characters()
        self.made_by = {left + right: ((left, right), rank) for (left, right), rank in reversed(self.ranks.items())}
        self.edges: tuple[dict, dict] = ({}, {})
        self.id_bytes = {token: number.to_bytes(4, "little") for token, number in self.ids.items()}
        # What this worker has found out: tokens that may follow a token, and ids of words.
        self.fits: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.pre_tokens: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Lists, for every position of a string, the tokens that end there."""
        automaton = ahocorasick.Automaton()
        for token in self.ids.keys() - self.special.keys():
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def special_pattern(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes that each token id stands for, by id."""
        values = {character: byte for byte, character in enumerate(self.characters)}
        plain = {number: bytes(values[c] for c in token) for token, number in self.ids.items() if token not in self.special}
        plain |= {number: token.encode() for token, number in self.special.items()}
        return [plain.get(number, b"") for number in range(max(plain) + 1)]

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end of ``token`` while its merges run, with the rank that ends it.

        ``side`` is 0 for the left end and 1 for the right. The token itself comes first and
        is never merged away.
        """
        known = self.edges[side].get(token)
        if known is None:
            known, part = [(token, len(self.ranks))], token
            while len(part) > 1:
                halves, rank = self.made_by[part]
                part = halves[side]
                known.append((part, rank))
            self.edges[side][token] = known
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether BPE leaves ``right`` a token of its own after ``left``.

        It does unless some merge across their border would run before the merges that build
        the two tokens use up its parts. Equal merges run from left to right.
        """
        never = len(self.ranks)
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in self.edge(right, 0):
                rank = self.ranks.get((a, b), never)
                if rank < a_ends and rank <= b_ends:
                    return False
        return True

    def encode_pre_token(self, pre_token: str) -> bytes:
        """Ids of one pre-token, as little-endian 32-bit integers."""
        characters = "".join(map(self.characters.__getitem__, pre_token.encode()))
        last = [""] * (len(characters) + 1)
        for end, token in self.automaton.iter(characters, 0):
            if last[end + 1]:
                continue
            before = last[end + 1 - len(token)]
            if before:
                fits = self.fits[before]
                if token not in fits:
                    fits[token] = self.compatible(before, token)
                if not fits[token]:
                    continue
            last[end + 1] = token
        found, end = [], len(characters)
        while end:
            token = last[end]
            found.append(self.id_bytes[token])
            end -= len(token)
        return b"".join(reversed(found))

    def encode_word(self, word: str) -> bytes:
        """Ids of a word with the white space before it."""
        found = []
        for pre_token in PRE_TOKEN.findall(word):
            ids = self.pre_tokens.get(pre_token)
            if ids is None:
                ids = self.encode_pre_token(pre_token)
                if len(pre_token) < LONG:
                    self.pre_tokens[pre_token] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers; special strings get their own ids."""
        for cache in (self.words, self.pre_tokens):
            if len(cache) > CACHED:
                cache.clear()
        found = []
        for part in self.special_pattern.split(text) if self.special else [text]:
            if part in self.special:
                found.append(self.special[part].to_bytes(4, "little"))
                continue
            for word in WORD.findall(part):
                ids = self.words.get(word)
                if ids is None:
                    ids = self.encode_word(word)
                    if len(word) < LONG:
                        self.words[word] = ids
                found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """Text of ids as :meth:`encode` gives them; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """doc_id and ids (little-endian 32-bit integers in one binary) of every whole text.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file, readable on every worker.
    A NULL text counts as empty and has no ids. With ``decode`` the ids are read back as well
    and their text is returned as ``decoded``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Vocabulary(vocabulary)
        for batch in batches:
            ids = [coder.encode(text or "") for text in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(coder.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return map_texts(documents.select("doc_id", "text"), encode, "doc_id long, ids binary" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and text of documents encoded as (doc_id, ids). NULL ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Vocabulary(vocabulary)
        for batch in batches:
            texts = [coder.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_texts(encoded.select("doc_id", "ids"), decode, "doc_id long, text string", text="ids")
