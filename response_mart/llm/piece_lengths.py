"""Token counts by a linear longest-match automaton.

Greedy word pieces always take the longest vocabulary entry ahead. The automaton
is the vocabulary's trie with failure links: where no entry goes on, a link drops
the pieces that are already decided and leads to the state for what is left. Each
link carries how many pieces it drops, so a word's count is a sum over its
symbols; no piece is built and no symbol is read twice.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import regex
from pyspark.sql import DataFrame, SparkSession

from response_mart.llm.common import map_rows, table, tokenizer_path
from response_mart.llm.pieces import byte_symbols

ROOT, NONE = 0, -1
#: How the vocabulary's tokenizer splits lower-cased text into words; white space goes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
#: The same for text of ASCII and the Latin letters C0-24F.
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+").findall
BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\x7fÀ-ɏ]").search


def read_entries(tokenizer_json: str, word_end: str = "</w>") -> list[tuple[int, ...]]:
    """Vocabulary entries as symbols: bytes, and bytes + 256 for a word's last byte."""
    with open(tokenizer_json, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    symbols, entries = byte_symbols(), []
    for entry in vocabulary:
        body = entry.removesuffix(word_end)
        coded = [symbols[character] for character in body]
        if len(body) < len(entry):
            coded[-1] += 256
        entries.append(tuple(coded))
    return entries


class LongestMatch:
    """Counts the pieces of greedy longest-match splitting in time linear in the word.

    Every symbol that occurs must be an entry itself, as in byte-level
    vocabularies.
    """

    def __init__(self, entries: list[tuple[int, ...]]):
        self.child: dict[int, int] = {}
        parent, symbol, depth, is_entry = array("i", [NONE]), array("i", [0]), array("i", [0]), bytearray(1)
        for entry in entries:
            node = ROOT
            for part in entry:
                key = node << 9 | part
                if key not in self.child:
                    self.child[key] = len(parent)
                    parent.append(node)
                    symbol.append(part)
                    depth.append(depth[node] + 1)
                    is_entry.append(0)
                node = self.child[key]
            is_entry[node] = 1
        #: Where a node's failure link leads, and how many pieces it drops on the way.
        self.link, self.dropped = array("i", [NONE]) * len(parent), array("i", [0]) * len(parent)
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            if is_entry[node]:
                self.link[node], self.dropped[node] = ROOT, 1
                continue
            there, dropped = self.link[parent[node]], self.dropped[parent[node]]
            while there != NONE and there << 9 | symbol[node] not in self.child:
                dropped += self.dropped[there]
                there = self.link[there]
            if there != NONE:
                self.link[node], self.dropped[node] = self.child[there << 9 | symbol[node]], dropped

    def count(self, word: bytes) -> int:
        """Pieces of one word; 0 for an empty one."""
        node, pieces = ROOT, 0
        for symbol in (*word[:-1], *(byte + 256 for byte in word[-1:])):
            while (there := self.child.get(node << 9 | symbol)) is None:
                pieces += self.dropped[node]
                node = self.link[node]
            node = there
        while node != ROOT:
            pieces += self.dropped[node]
            node = self.link[node]
        return pieces


class WordCounts(dict):
    """Remembers words' piece counts, up to ``most`` words."""

    def __init__(self, count, most: int = 500_000):
        super().__init__()
        self.count = count
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        pieces = self[word] = self.count(word.encode())
        return pieces


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Words and greedy word pieces of every whole text: doc_id, n_words, n_tokens.

    Text is put into NFC and lower case first. A NULL text has neither words nor
    pieces; repeated rows are counted each; other columns are not used.
    """
    entries = docs.sparkSession.sparkContext.broadcast(read_entries(tokenizer_json))

    def start():
        counts = WordCounts(LongestMatch(entries.value).count)

        def row(doc_id, text):
            text = unicodedata.normalize("NFC", text or "").lower()
            words = WORDS(text) if BEYOND_LATIN(text) else LATIN_WORDS(text)
            return doc_id, len(words), sum(map(counts.__getitem__, words))

        return row

    return map_rows(docs.select("doc_id", "text"), "doc_id bigint, n_words bigint, n_tokens bigint", start)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece length of every document."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
