"""Where the tokens of two tokenizers begin and end in the same text, in bytes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np

SPACE_SIGN = "▁"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ends(starts: np.ndarray, ends: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Exact ends of tokens from their reported spans and the number of bytes that each decodes to.

    Tokens that share a character of several bytes report the whole character
    or nothing.  A span as long as its token's bytes is right as it is; any
    other token follows the one before it by its own bytes.
    """
    laid = np.cumsum(widths)
    right = np.flatnonzero(ends - starts == widths)
    shift = np.concatenate([[0], ends[right] - laid[right]])
    return laid + shift[np.searchsorted(right, np.arange(len(widths)), side="right")]


@dataclass
class TokenSpans:
    """Tokens of one text: ids and byte ends; ``exact`` tells whether their bytes are those of the text."""

    ids: np.ndarray
    ends: np.ndarray
    exact: bool


class ByteLevelTokens:
    """A byte-level BPE of the ``tokenizers`` library; special tokens in a text are plain text."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        self.outputs = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.outputs[i] = bytes(alphabet.get(c, 0) for c in token)
        self.widths = np.array([len(x) for x in self.outputs])

    def spans(self, text: bytes) -> TokenSpans:
        found = self.tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
        ids = np.array(found.ids, dtype=np.int64)
        offsets = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        first_bytes = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        exact = b"".join(map(self.outputs.__getitem__, found.ids)) == text
        if exact and not first_bytes.all():
            offsets = np.append(np.flatnonzero(first_bytes), len(text))[offsets]
        return TokenSpans(ids, byte_ends(offsets[:, 0], offsets[:, 1], self.widths[ids]), exact)


class PieceTokens:
    """A SentencePiece model with byte fallback that puts a space before each text."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = model = SentencePieceProcessor(model_file=file)
        self.outputs = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.outputs.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.outputs.append(b"")
            else:
                self.outputs.append(piece.replace(SPACE_SIGN, " ").encode())
        self.widths = np.array([len(x) for x in self.outputs])

    def spans(self, text: bytes) -> TokenSpans:
        """Tokens of ``text``, whose first byte is the space that the model itself puts there."""
        pieces = self.processor.encode(text[1:].decode(errors="replace"), return_type="proto").pieces
        found = np.array([(p.id, p.begin, p.end) for p in pieces], dtype=np.int64).reshape(-1, 3)
        ids = found[:, 0]
        exact = b"".join(map(self.outputs.__getitem__, ids.tolist())) == text
        return TokenSpans(ids, byte_ends(found[:, 1] + 1, found[:, 2] + 1, self.widths[ids]), exact)
