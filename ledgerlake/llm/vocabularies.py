"""Token ids of texts, found once per distinct word.

Where a tokenizer never joins characters across white space, a text's ids are
its words' ids in a row. Natural text repeats its words, so each task encodes
a word when it first meets it and afterwards only copies its ids.
"""

from __future__ import annotations

from array import array

#: Distinct words a task remembers; it starts afresh beyond, so memory is bounded.
REMEMBERED_WORDS = 600_000

#: Trailing marks that the word tokenizer always splits from the letters or
#: digits before them, and that are in none of its special tokens.
_TAIL = b".,;:!?%&$*#"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the letters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Ids of white-space-separated words under a ``tokenizers`` file, as bytes.

    Words are lower-cased, except those with ``<|``, which may hold a special token.
    Holds for tokenizers that lower-case the text, drop white space and split
    letters from punctuation, as the word-level BPE vocabularies do.
    """

    def __init__(self, path: str, code: str):
        """``code``: the ids' type as the ``array`` module writes it, H or I."""
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.code = Tokenizer.from_file(path), code
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters: nothing to normalise or split
            ids = [t.id for t in self.tokenizer.model.tokenize(word.decode())]
        elif word[-1] in _TAIL and (stem := word.rstrip(_TAIL))[-1:].isalnum():
            # Only after an ASCII letter or digit is the border certain from the bytes alone.
            self[word] = found = self[stem] + self[word[len(stem) :]]
            return found
        else:
            ids = self._ids(word.decode())
        self[word] = found = array(self.code, ids).tobytes()
        return found

    def _ids(self, word: str) -> list[int]:
        # Lower-case Latin letters pass the normaliser and the splitter unchanged.
        if word.isalpha() and max(word) < "\u0180" and word.lower() == word:
            spelled = word.encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; none for a null text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if not text:
            return b""
        if "<|" in text:  # special tokens are matched as they are written, before lower-casing
            words = [w if b"<|" in w else w.lower() for w in text.encode().split()]
        else:
            words = text.encode().lower().split()
        return b"".join(map(self.__getitem__, words))
