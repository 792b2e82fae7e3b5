"""Token ids of whole texts, through a ``tokenizers`` vocabulary file.

Meant for vocabularies that drop white space and never join characters across it, so a text's ids
are those of its white-space separated chunks in order.  Each Python worker keeps the chunks it has
encoded: natural text repeats most of them, and only new ones reach the tokenizer.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from unicodedata import is_normalized

#: Chunks that one worker remembers, about 200 MB; beyond it the memory starts afresh.
REMEMBERED = 1_000_000


class _LetterForms(dict):
    """The form in which a tokenizer's model sees each letter, by code point."""

    def __init__(self, pre_tokenizer):
        super().__init__()
        self._pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = form = "".join(piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(chr(code)))
        return form


def _composed(chunk: bytes) -> bool:
    """Whether no letter of ``chunk`` merges with a mark behind it."""
    return chunk.isascii() or is_normalized("NFC", chunk.decode())


class ChunkIds(dict):
    """Ids of each chunk (UTF-8 bytes without ASCII white space) as little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._lower_cases = self._tokenizer.encode("A", add_special_tokens=False).ids == self._tokenizer.encode(
            "a", add_special_tokens=False
        ).ids

        # Where a run of letters is one word to the tokenizer, its model can take the word directly.
        splitter = self._tokenizer.pre_tokenizer
        self._letters = _LetterForms(splitter) if splitter and len(splitter.pre_tokenize_str("abcxyz")) == 1 else None

    def _plain(self, text: str) -> bool:
        """Whether normalising leaves ``text`` as it is and splitting leaves it in one piece."""
        return self._letters is not None and text.isalpha() and text == text.lower() and is_normalized("NFC", text)

    def __missing__(self, chunk: bytes) -> bytes:
        if chunk[-1:] in b".," and chunk[-2:-1].isalnum():  # a letter or digit never joins the mark behind it
            ids = self[chunk[:-1]] + self[chunk[-1:]]
        elif (
            self._lower_cases
            and chunk != (lower := chunk.lower())
            and b"<|" not in chunk  # special tokens are case-sensitive
            and _composed(chunk)
            and _composed(lower)  # some marks merge with the small letter only
        ):
            ids = self[lower]
        elif self._plain(text := chunk.decode()):
            pieces = self._tokenizer.model.tokenize(text.translate(self._letters))
            ids = array("I", [piece.id for piece in pieces]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text; none for a null or blank one."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=1)
def chunk_ids(tokenizer_file: str) -> ChunkIds:
    """The worker's encoder for a vocabulary file, which every machine holds under the same path."""
    return ChunkIds(tokenizer_file)
