"""Byte-pair encoding and decoding as streaming transducers with bounded memory.

Encoding reads a text piece by piece and emits a token once nothing that
follows can change it.  How far that looks ahead depends on the merge list
alone and is computed from it.  Decoding feeds token bytes to an incremental
UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysignal.llm.tables import add_from_text, documents

VOCABULARY = "byte_bpe_50k.json"
# Encoded pieces a task remembers; it starts afresh when the memory is full.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 40  # characters
LONG_TEXT = 1 << 20  # characters; beyond it pieces are encoded in portions
PIECES_AT_ONCE = 100_000
TOKENS_AT_ONCE = 1 << 16
UNKNOWN = 1 << 40
SPACE_SYMBOL = "\u0120"  # stands for the space byte
# A piece of letters up to this one is a single word, and one of these signs behind it another.
LAST_LATIN = "\u024f"
PLAIN_ENDS = {".", ",", ";", ":", "!", "?"}

SPACE_RUN = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S)(?= )")


def pieces(text: str) -> Iterator[str]:
    """``text`` cut before every space that follows another character than white space."""
    start = 0
    for cut in CUT.finditer(text):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and that byte.

    Printable Latin-1 characters stand for themselves; the others, in order,
    for the characters from U+0100 on.
    """
    itself = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(itself)]
    return {chr(b): b for b in itself} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols behind a token after which no continuation can change it.

    Whether merge k joins (u, v) depends on v staying whole until its turn.  An
    earlier merge could take away v, or a token that v ends with before v is
    complete, and join it to what follows; that merge in turn looks ahead.  One
    pass in rank order gives every merge its reach: the length of v plus the
    longest reach of the merges that could interfere.
    """
    made = {u + v: (k, v) for k, (u, v) in reversed(list(enumerate(merges)))}
    ranks: dict[str, list[int]] = {}  # by left part: ranks of its merges, and their longest reach so far
    reach: dict[str, list[int]] = {}
    furthest = 1
    for k, (u, v) in enumerate(merges):
        longest, part, before = 0, v, k
        while True:
            at = bisect_left(ranks.get(part, []), before)
            if at:
                longest = max(longest, reach[part][at - 1])
            if part not in made:
                break
            before, part = made[part]
        own = len(v) + longest
        ranks.setdefault(u, []).append(k)
        reach.setdefault(u, []).append(max(own, *reach[u][-1:]) if reach.get(u) else own)
        furthest = max(furthest, own)
    return furthest


class Borders(dict):
    """Whether two tokens can stand side by side: no merge joins the end of one to the start of the other.

    While the left token is built up, the parts at its right end each live from
    the merge that makes them to the one that takes them in; so do the parts at
    the left end of the right token.  A merge of two parts that live at its turn
    crosses the border.  Equal merges run from the left, so one that crosses
    comes after its like in the left token and before its like in the right one.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self.rank = {pair: k for k, pair in reversed(list(enumerate(merges)))}
        self.halves = {u + v: (k, u, v) for (u, v), k in self.rank.items()}
        self.ends: dict[tuple[str, int], list[tuple[int, str]]] = {}

    def parts(self, token: str, side: int) -> list[tuple[int, str]]:
        """The parts at one end of a token (1: left, 2: right), each with the rank of the merge that takes it in."""
        known = self.ends.get((token, side))
        if known is None:
            known, taken, part = [], UNKNOWN, token
            while True:
                known.append((taken, part))
                if part not in self.halves:
                    break
                taken, part = self.halves[part][0], self.halves[part][side]
            self.ends[token, side] = known
        return known

    def __missing__(self, pair: tuple[str, str]) -> bool:
        rank, right_parts = self.rank, self.parts(pair[1], 1)
        stands = not any(
            (at := rank.get((left, right), UNKNOWN)) < left_taken and at <= right_taken
            for left_taken, left in self.parts(pair[0], 2)
            for right_taken, right in right_parts
        )
        if len(self) >= REMEMBERED:
            self.clear()
        self[intern(pair[0]), intern(pair[1])] = stands  # one string for all pairs of a token
        return stands


class Codec(dict):
    """Encoder and decoder of one byte-level vocabulary file.

    As a dict it maps a piece of text that follows a space to the bytes of its
    ids (little-endian, 32 bits each), and works out missing ones.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        parsed = json.loads(vocabulary)
        self.splitter = Tokenizer.from_str(vocabulary).pre_tokenizer
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in parsed["model"]["merges"]]
        vocab = parsed["model"]["vocab"]
        self.id_bytes = {token: i.to_bytes(4, "little") for token, i in vocab.items()}
        alphabet = byte_alphabet()
        added = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.special = {text: i.to_bytes(4, "little") for text, i in added.items()}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.token_bytes = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(alphabet[c] for c in token)
        for text, i in added.items():
            self.token_bytes[i] = text.encode()
        self.symbols = {b: c for c, b in alphabet.items()}
        self.longest: dict[str, int] = {}  # token length by its first three symbols
        for token in vocab:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.borders = Borders(merges)
        self.lookahead = sufficient_lookahead(merges)

    def __missing__(self, piece: str) -> bytes:
        word = piece[:-1] if piece[-1:] in PLAIN_ENDS else piece
        if word.isalpha() and (word.isascii() or max(word) <= LAST_LATIN):
            if word is not piece:
                return self[word] + self.id_bytes[piece[-1]]
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.symbols)
            ids = b"".join(map(self.id_bytes.__getitem__, self.tokens(SPACE_SYMBOL + word)))
        else:
            ids = self._encode_piece(" " + piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        words = self.splitter.pre_tokenize_str(piece)
        return b"".join(self.id_bytes[token] for word, _ in words for token in self.tokens(word))

    def tokens(self, word: str) -> Iterable[str]:
        """Tokens of one word, given in byte symbols."""
        return self._tokens_of_window(word) if len(word) <= 2 * self.lookahead else self._tokens_of_long(word)

    def _tokens_of_long(self, word: str) -> Iterator[str]:
        """Tokens of one word, given in byte symbols.

        The window holds the lookahead and as much again; tokens that end before
        the lookahead are final, and the next window starts behind the last of them.
        """
        start, window = 0, 2 * self.lookahead
        while len(word) - start > window:
            end = start
            for token in self._tokens_of_window(word[start : start + window]):
                if end + len(token) > start + window - self.lookahead:
                    break
                end += len(token)
                yield token
            start = end
        yield from self._tokens_of_window(word[start:])

    def _tokens_of_window(self, word: str) -> list[str]:
        """The one way to cut ``word`` into tokens at borders that no merge crosses.

        Tries the longest token first and steps back from dead ends.  A prefix has
        only one valid cut, so an end that failed once needs no second look.
        """
        vocab, borders, longest = self.id_bytes, self.borders, self.longest
        if word in vocab:
            return [word]
        found, failed, start, size = [], set(), 0, len(word)
        length = longest.get(word[:3], 2)
        while start < size:
            token = word[start : start + length]
            if token in vocab and start + length not in failed and (not found or borders[found[-1], token]):
                found.append(token)
                start += len(token)
                length = longest.get(word[start : start + 3], 2)
                continue
            length = min(length, len(token)) - 1
            while not length:
                failed.add(start)
                length = len(found[-1]) - 1
                start -= len(found.pop())
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text in order, as chunks of little-endian 32-bit integers."""
        for k, part in enumerate(self.special_cut.split(text) if self.special_cut else [text]):
            if k % 2:
                yield self.special[part]
            elif part:
                yield from self._encode_plain(part)

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        """No token reaches over a space that follows another character than white space; pieces are cut before it."""
        if SPACE_RUN.search(text) or len(text) > LONG_TEXT:
            held = []
            for piece in pieces(text):
                held.append(self[piece[1:]] if piece[0] == " " else self._encode_piece(piece))
                if len(held) >= PIECES_AT_ONCE:
                    yield b"".join(held)
                    held = []
            yield b"".join(held)
        else:
            head, *rest = text.split(" ")
            yield self._encode_piece(head) if head else b""
            yield b"".join(map(self.__getitem__, rest))

    def decode(self, chunks: Iterator[bytes]) -> Iterator[str]:
        """The text of ids given in chunks; a character split between tokens waits for its last byte."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            ids = np.frombuffer(chunk, "<u4")
            for at in range(0, len(ids), TOKENS_AT_ONCE):
                yield machine.decode(b"".join(map(self.token_bytes.__getitem__, ids[at : at + TOKENS_AT_ONCE].tolist())))
        yield machine.decode(b"", True)


@lru_cache(maxsize=1)
def codec(vocabulary: str) -> Codec:
    """One codec per Python worker, kept between its tasks."""
    return Codec(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``: the ids of each text, packed as little-endian 32-bit integers.

    A null text is encoded as an empty one: no tokens.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: list[str]) -> list[pa.Array]:
        own = codec(shipped.value)
        return [pa.array([b"".join(own.encode(t)) for t in texts], pa.binary())]

    return add_from_text(docs, text, "tokens binary", encode)


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``tokens`` as :func:`encode_texts` packs them and ``decoded``, the text these tokens decode to."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def there_and_back(texts: list[str]) -> list[pa.Array]:
        own = codec(shipped.value)
        tokens = [b"".join(own.encode(t)) for t in texts]
        return [pa.array(tokens, pa.binary()), pa.array(["".join(own.decode([t])) for t in tokens], pa.string())]

    return add_from_text(docs, text, "tokens binary, decoded string", there_and_back, keep)


def decode_tokens(encoded: DataFrame, vocabulary: str, tokens: str = "tokens") -> DataFrame:
    """``encoded`` with ``decoded``: the text of its packed ``tokens``; null tokens decode to an empty text."""
    shipped = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(packed: list[bytes]) -> list[pa.Array]:
        own = codec(shipped.value)
        return [pa.array(["".join(own.decode([p or b""])) for p in packed], pa.string())]

    return add_from_text(encoded, tokens, "decoded string", decode)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text they decode to."""
    coded = round_trip(documents(spark, tables_dir), read_vocabulary(), keep=["doc_id"])
    return coded.select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
