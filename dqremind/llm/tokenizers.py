"""Token ids of many texts at once, with the public tokenizer libraries.

A tokenizer never joins characters across certain places in a text, such as most blanks.
Texts are cut there and each different piece is encoded once: the ids of a text are those of
its pieces in a row. A Python worker remembers the pieces it has seen, up to a bound.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECES_REMEMBERED = 1_000_000
# Texts encoded together; more of them share more pieces.
TEXT_BYTES = 4 << 20
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file, to be sent to the tasks; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def words_and_marks(texts: pa.Array) -> pa.Array:
    """Each text cut for a tokenizer that drops white space: there, and between a letter and a final mark."""
    spaced = pc.replace_substring_regex(texts, r"(\pL)([.,;:!?]\s)", r"\1 \2")
    return pc.ascii_split_whitespace(spaced)


def between_blanks(texts: pa.Array) -> pa.Array:
    """Each text cut at every single blank between two characters that aren't white space; these blanks are left out."""
    return pa.array(map(_SINGLE_BLANK.split, texts.to_pylist()), pa.large_list(pa.large_string()))


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for, and lists new ones."""

    def __init__(self) -> None:
        self.fresh: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.fresh.append(piece)
        number = self[piece] = len(self)
        return number


@dataclass
class Ragged:
    """Rows of different lengths: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(rows: list) -> Ragged:
        bounds = np.zeros(len(rows) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)), out=bounds[1:])
        return Ragged(np.fromiter(itertools.chain.from_iterable(rows), np.int32, bounds[-1]), bounds)

    def take(self, rows: np.ndarray) -> Ragged:
        """The rows with these numbers, in this order."""
        sizes = np.diff(self.bounds)[rows]
        bounds = np.zeros(len(rows) + 1, np.int64)
        np.cumsum(sizes, out=bounds[1:])
        places = np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return Ragged(self.values[places], bounds)

    def extended(self, other: Ragged) -> Ragged:
        return Ragged(np.concatenate([self.values, other.values]), np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]]))


class PieceEncoder:
    """Encodes texts piece by piece, with one or more tokenizers.

    ``cut`` turns an array of texts into lists of pieces; each of ``encoders`` turns a list of
    pieces into rows of ids. The ids of piece i are row i of that encoder's table.
    """

    def __init__(self, cut: Callable[[pa.Array], pa.Array], *encoders: Callable[[list[str]], Ragged]) -> None:
        self._cut = cut
        self._encoders = encoders
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self.tables = [Ragged(np.empty(0, np.int32), np.zeros(1, np.int64)) for _ in self._encoders]

    def pieces_of(self, texts: pa.Array) -> tuple[Ragged, list[str]]:
        """For each text its pieces' row numbers in ``tables``, valid until the next call, and the pieces that are new in them."""
        if len(self._numbers) > PIECES_REMEMBERED:
            self._forget()
        cut = self._cut(texts)
        found = cut.flatten().dictionary_encode()
        pieces = found.dictionary.to_pylist()
        rows = np.fromiter(map(self._numbers.__getitem__, pieces), np.int64, len(pieces))
        fresh, self._numbers.fresh = self._numbers.fresh, []
        if fresh:
            self.tables = [table.extended(encode(fresh)) for table, encode in zip(self.tables, self._encoders)]
        bounds = cut.offsets.to_numpy().astype(np.int64)
        return Ragged(rows[found.indices.to_numpy()], bounds - bounds[0]), fresh

    def encode(self, texts: pa.Array) -> list[Ragged]:
        """The ids of each text, by each encoder."""
        found, _ = self.pieces_of(texts)
        out = []
        for table in self.tables:
            ids = table.take(found.values)
            out.append(Ragged(ids.values, ids.bounds[found.bounds]))
        return out


def json_tokenizer(content: bytes):
    """A tokenizer file in JSON."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content.decode("utf-8"))


def json_encoder(content: bytes, before: str = "", plain: bool = False) -> Callable[[list[str]], Ragged]:
    """Encodes with a tokenizer file in JSON; ``plain`` reads the names of special tokens as ordinary text."""
    tokenizer = json_tokenizer(content)
    tokenizer.encode_special_tokens = plain

    def encode(pieces: list[str]) -> Ragged:
        found = tokenizer.encode_batch_fast([before + piece for piece in pieces] if before else pieces, add_special_tokens=False)
        return Ragged.of([encoding.ids for encoding in found])

    return encode


def byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: as the character of this number if that is printable, else from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def word_model_encoder(content: bytes, letters: str, before: str = "", plain: bool = False, lower: bool = False) -> Callable[[list[str]], Ragged]:
    """Encodes like :func:`json_encoder`, for a byte-level tokenizer that keeps runs of letters together.

    Words of the Latin ``letters`` go straight to its model, as the steps before it change only
    their case (with ``lower``) and how their bytes are written; those take most of the time.
    """
    one_by_one, model, written = json_encoder(content, before, plain), json_tokenizer(content).model, byte_characters()
    plain_word, first = re.compile(f"[{letters}]+").fullmatch, before.translate(written)

    def encode(pieces: list[str]) -> Ragged:
        is_plain = np.fromiter((plain_word(piece) is not None for piece in pieces), bool, len(pieces))
        others = list(itertools.compress(pieces, ~is_plain))
        words = itertools.compress(pieces, is_plain)
        words = (word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(written) for word in (map(str.lower, words) if lower else words))
        found = one_by_one(others).extended(Ragged.of([[token.id for token in model.tokenize(first + word)] for word in words]))
        return found.take(np.where(is_plain, len(others) + np.cumsum(is_plain) - 1, np.cumsum(~is_plain) - 1))

    return encode


@functools.lru_cache(maxsize=1)
def word_encoder(content: bytes) -> PieceEncoder:
    """This worker's encoder for a tokenizer that drops white space."""
    return PieceEncoder(words_and_marks, word_model_encoder(content, "A-Za-zÀ-ÖØ-öø-ÿ", lower=True))


def piece_model(content: bytes):
    """A sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content)


def piece_bytes(model) -> list[bytes]:
    """The bytes that each id of a sentencepiece model stands for."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode("utf-8") for i, name in enumerate(names)]


def byte_level_bytes(content: bytes) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for."""
    byte_of = {character: byte for byte, character in byte_characters().items()}
    tokenizer = json_tokenizer(content)
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode("utf-8") for name in names]
