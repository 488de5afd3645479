"""Byte-level BPE by a finite-state transducer that is determinised on demand.

A token sequence is what the merges would produce exactly when every two
neighbouring tokens, merged on their own, stay two tokens. So the merge table
compiles into a transducer whose state is the token written last: it reads the
longest vocabulary entry ahead and writes the longest prefix of it that is stable
after the last token. Which tokens are stable after which is worked out when first
met and kept. If no token can follow, the last one is taken back, so a token is
final after a bounded lookahead.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from response_mart.llm.common import map_rows, table, tokenizer_path
from response_mart.llm.pieces import split_pieces

ROOT = 0
END = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeTransducer:
    """Encodes byte strings as BPE with the given ranks does.

    ``most_moves`` bounds the memory for known moves; when it is reached they
    are forgotten and worked out anew.
    """

    def __init__(self, ranks: dict[bytes, int], most_moves: int = 500_000):
        self.ranks = ranks
        self.most_moves = most_moves
        self.bytes_of = dict(zip(ranks.values(), ranks))
        #: The vocabulary's trie: child by node and byte, and the longest token on the way to each node.
        self.child: dict[int, int] = {}
        self.longest = [-1]
        #: Next shorter token that a token starts with.
        self.shorter: dict[int, int] = {}
        for token in sorted(ranks):
            node, known = ROOT, -1
            for byte in token:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.longest)
                    self.longest.append(known)
                node = self.child[key]
                known = self.longest[node]
            self.shorter[ranks[token]] = known
            self.longest[node] = ranks[token]
        self.spines: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.moves: dict[int, int] = {}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.most_bytes = max(self.length.values())

    def merges(self, data: bytes) -> Iterator[list[bytes]]:
        """BPE by definition: merge the lowest-ranked neighbouring pair, leftmost first, until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while True:
            yield parts
            rank, at = min(((self.ranks.get(a + b, END), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))),
                           default=(END, 0))
            if rank == END:
                return
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]

    def _spine(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Parts that lie at one end of a token while it is merged, each with the rank that consumes it.

        ``side`` is 0 for the left end and -1 for the right one. A token that
        merging cannot build has no parts.
        """
        if (token, side) not in self.spines:
            seen = [parts[side] for parts in self.merges(self.bytes_of[token])]
            parts = list(dict.fromkeys(seen))
            self.spines[token, side] = [
                (part, self.ranks[after] if after else END) for part, after in zip(parts, [*parts[1:], b""])
            ] if parts[-1] == self.bytes_of[token] else []
        return self.spines[token, side]

    def _follows(self, last: int, token: int) -> bool:
        """Whether ``last`` (-1: the start) and ``token``, merged on their own, stay two tokens.

        Ranks grow while merging, so parts on both sides of the border merge if
        their pair's rank comes before the ranks that consume them; at equal
        ranks the pair further left goes first.
        """
        right = self._spine(token, 0)
        left = self._spine(last, -1) if last >= 0 else []
        if not right or last >= 0 and not left:
            return False
        for a, a_ends in left:
            for b, b_ends in right:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _move(self, last: int, match: int) -> int:
        """The longest token that ``match`` starts with and that is stable after ``last``; -1 if there is none."""
        if len(self.moves) >= self.most_moves:
            self.moves.clear()
        token = match
        while token >= 0 and not self._follows(last, token):
            token = self.shorter[token]
        self.moves[last << 32 | match] = token
        return token

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece. A piece that is itself a token gives that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        child, longest, moves, length = self.child, self.longest, self.moves, self.length
        out, dead, last, at, size = [], set(), -1, 0, len(piece)
        while at < size:
            node = ROOT
            for byte in piece[at:at + self.most_bytes]:
                key = node << 8 | byte
                if key not in child:
                    break
                node = child[key]
            match = longest[node]
            while True:
                key = last << 32 | match
                token = moves[key] if key in moves else self._move(last, match)
                if token < 0:  # nothing can follow: take the last token back and try the next shorter one
                    dead.add(at)
                    at -= length[last]
                    match, last = self.shorter[out.pop()], out[-1] if out else -1
                elif dead and at + length[token] in dead:
                    match = self.shorter[token]
                else:
                    break
            out.append(token)
            last = token
            at += length[token]
        return out


class PackedPieces(dict):
    """Remembers pieces' ids as little-endian unsigned 32-bit integers, up to ``most`` pieces."""

    def __init__(self, encode, most: int = 500_000):
        super().__init__()
        self.encode = encode
        self.most = most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.encode(piece.encode())
        packed = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class Utf8Stream:
    """Turns byte chunks into text as soon as characters are whole.

    The state is the bytes of an unfinished character. Bytes that cannot become
    a character decode to U+FFFD.
    """

    def __init__(self):
        self.open = b""

    def feed(self, data: bytes) -> str:
        data = self.open + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:
                needed = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                cut -= back if back < needed else 0
                break
            if byte < 0x80:
                break
        self.open = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        data, self.open = self.open, b""
        return data.decode("utf-8", "replace")


def decode_stream(ids: Iterable[int], bytes_of, chunk: int = 8192) -> Iterator[str]:
    """Text of a token stream, a chunk of tokens at a time."""
    stream = Utf8Stream()
    ids = np.asarray(ids)
    for at in range(0, len(ids), chunk):
        yield stream.feed(b"".join(map(bytes_of, ids[at:at + chunk].tolist())))
    yield stream.close()


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Ids of every document's whole text, and the text decoded from them.

    Returns doc_id, ids (binary, little-endian unsigned 32-bit), n_tokens and
    decoded. A NULL text counts as empty and has no ids. Other columns of
    ``docs`` are not used; repeated rows are encoded each. The vocabulary is
    read once and sent to the executors.
    """
    return _map_encoded(docs, ranks_path, "doc_id bigint, ids binary, n_tokens bigint, decoded string",
                        lambda ids, text: (ids, len(ids) // 4, text))


def digest_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests in place of ids and decoded text."""
    return _map_encoded(
        docs, ranks_path, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))


def _map_encoded(docs: DataFrame, ranks_path: str, schema: str, result) -> DataFrame:
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        transducer = MergeTransducer(ranks.value)
        packed = PackedPieces(transducer.encode)
        bytes_of = transducer.bytes_of.__getitem__

        def row(doc_id, text):
            ids = b"".join(map(packed.__getitem__, split_pieces(text or "")))
            return doc_id, *result(ids, "".join(decode_stream(np.frombuffer(ids, "<u4"), bytes_of)))

        return row

    return map_rows(docs.select("doc_id", "text"), schema, start)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return digest_documents(table(spark, folder, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
