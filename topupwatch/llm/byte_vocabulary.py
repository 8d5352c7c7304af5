"""A byte-level BPE vocabulary: how it splits a text, and what every prefix costs.

The file is the JSON form of the ``tokenizers`` library.  A text is split into
words before merging, so the tokens of a word never depend on its neighbours
and each distinct word is worked out once per task.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable
from functools import cache
from operator import sub

import numpy as np
from tokenizers import Tokenizer

# Distinct words whose results a task remembers, and the longest of them.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64

# Endings that the splitting rule cuts off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACES = r"\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLANK = re.compile(f"[{SPACES}]*")
HIGH = re.compile("[\U00010000-\U0010ffff]")


class Memory(dict):
    """Results of ``work`` by word; long words are worked out each time."""

    def __init__(self, work: Callable[[str], bytes]):
        super().__init__()
        self.work = work

    def __missing__(self, word: str) -> bytes:
        result = self.work(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = result
        return result


def _written_bytes() -> dict[str, int]:
    """The character that stands for each byte in the file: printable bytes
    stand for themselves, the others follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _ranges(codes: np.ndarray) -> str:
    """The inside of a character class that holds the given code points."""
    cuts = np.flatnonzero(np.diff(codes) > 1)
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}"
                   for a, b in zip(codes[[0, *(cuts + 1)]], codes[[*cuts, -1]]))


class ByteVocabulary:
    """Splitting and exact prefix costs of a byte-level BPE vocabulary."""

    def __init__(self, file: bytes):
        stated = json.loads(file)
        byte_of = _written_bytes()
        self.ids = {bytes(map(byte_of.__getitem__, token)): i for token, i in stated["model"]["vocab"].items()}
        self.tokens = dict(zip(self.ids.values(), self.ids))
        merges = [m if isinstance(m, list) else m.split(" ") for m in stated["model"]["merges"]]
        pairs = [tuple(self.ids[bytes(map(byte_of.__getitem__, part))] for part in m) for m in merges]
        self.order = {pair: n for n, pair in enumerate(pairs)}
        merged = [self.ids[self.tokens[a] + self.tokens[b]] for a, b in pairs]
        if len(set(merged)) < len(merged):
            raise ValueError("a token of this vocabulary can be merged in two ways")
        # When and from what each token is merged; single bytes come before all.
        self.made = dict.fromkeys(self.ids.values(), -1) | {t: n for n, t in enumerate(merged)}
        self.parts = dict(zip(merged, pairs))
        # The token of every end of a token, -1 for none: beyond an end that is missing here, no longer one is a token.
        self.tails = {t[i:]: -1 for t in self.ids for i in range(1, len(t))} | self.ids
        self.apart: dict[tuple[int, int], bool] = {}
        self.specials = [t["content"] for t in stated["added_tokens"]]
        self.plain = Tokenizer.from_str(file.decode())
        self.plain.encode_special_tokens = True       # special strings are ordinary text
        self._read_splitting()
        self.steps = Memory(self._steps)
        self.encoded = Memory(self._encoded)

    def _read_splitting(self) -> None:
        """Letters and numbers as this library's version of Unicode has them."""
        every = range(0x40000)       # neither lies in the planes above
        kinds = "".join(unicodedata.category(chr(c))[0] for c in every)
        found = []
        for kind, sample in (("L", "x"), ("N", "1")):
            codes = np.array([m.start() for m in re.finditer(kind, kinds)])
            text = sample + sample.join(map(chr, codes))
            split = [a for _, (a, _) in self.plain.pre_tokenizer.pre_tokenize_str(text)]
            found.append(np.delete(codes, [a // 2 for a in split if a % 2]))
        # Python matches classes below U+10000 much faster, so most texts get patterns without the rest.
        self.words, self.with_specials = zip(*(self._patterns(*(_ranges(c[c <= last]) for c in found))
                                               for last in (0xFFFF, sys.maxunicode)))

    def _patterns(self, letters: str, numbers: str) -> tuple[re.Pattern, re.Pattern]:
        """White space and the word after it, such that no prefix of the text
        splits differently before it; and the same with special strings."""
        endings, special = "|".join(ENDINGS), "|".join(map(re.escape, self.specials)) or "(?!)"
        word = (f"[{SPACES}]*+(?:(?<! )'(?:{endings})|[{letters}]+|[{numbers}]+"
                f"|[^{SPACES}{letters}{numbers}]+)|[{SPACES}]+")
        return re.compile(word), re.compile(f"[{SPACES}]*[^{SPACES}{letters}{numbers}]*?(?:{special})|{word}")

    def _split(self, text: str, special: bool) -> list[str]:
        patterns = self.with_specials if special and any(s in text for s in self.specials) else self.words
        return patterns[bool(HIGH.search(text))].findall(text)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE keeps these tokens when they meet.

        Undo the merges beside the border, latest first.  At each stage the two
        pieces at the border must not merge before the merge just undone; of
        equal merges the left one comes first.
        """
        limit = len(self.order)
        while True:
            if self.order.get((left, right), limit) < limit:
                return False
            if self.made[left] > self.made[right]:
                limit, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                limit, right = self.made[right] + 1, self.parts[right][0]
            else:
                return True

    def prefixes(self, piece: bytes) -> list[int]:
        """Token count of every prefix of a piece that is merged as a whole.

        A row of tokens is the encoding exactly if all neighbours stay apart,
        so the last token of a prefix is the one tail that stays apart from the
        last token of the prefix before it.
        """
        counts, last = [0], [-1]
        tail_token, apart = self.tails.get, self.apart
        for end in range(1, len(piece) + 1):
            start = end - 1
            while (token := tail_token(piece[start:end])) is not None:
                if token >= 0:
                    if not start:
                        break
                    pair = last[start], token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(*pair)
                    if fits:
                        break
                start -= 1
            counts.append(counts[start] + 1)
            last.append(token)
        return counts

    def _costs(self, piece: str) -> list[int]:
        """Token count of every prefix of a piece, by characters."""
        counts = self.prefixes(piece.encode())
        if len(counts) == len(piece) + 1:
            return counts
        ends = np.cumsum([0, *(len(c.encode()) for c in piece)])
        return [counts[i] for i in ends]

    def _pieces(self, word: str) -> list[str]:
        """The parts of a word of the splitting that are merged each on its own: white
        space but its last character, then that one, which goes with the word if it
        is a space."""
        blanks = BLANK.match(word).end()
        if blanks == len(word) or not blanks or (blanks == 1 and word[0] == " "):
            return [word]
        at = blanks - (word[blanks - 1] == " ")
        return [p for p in (word[:blanks - 1], word[blanks - 1:at], word[at:]) if p]

    def _word_costs(self, word: str) -> list[int]:
        special = next((s for s in self.specials if word.endswith(s)), None)
        if special:
            before = sum(self._word_costs(w)[-1] for w in self._split(word[:-len(special)], False))
            return [*self.count_prefixes(word[:-1], special=False), before + 1]
        *blank, piece = self._pieces(word)
        costs = self._costs(piece)
        if piece[0] == "'" and len(piece) == 3 and piece[1:] in ENDINGS and not word.endswith(" " + piece):
            costs[2] = 2              # cut short, it is an apostrophe and a letter
        if not blank:
            return costs
        spaces = BLANK.match(word).group()       # at a text's end, they are one piece
        before = sum(self._costs(p)[-1] for p in blank)
        return self._costs(spaces) + [before + c for c in costs[len(spaces) + len(piece) - len(word) + 1:]]

    def _steps(self, word: str) -> bytes:
        costs = self._word_costs(word)
        return array("h", map(sub, costs[1:], costs)).tobytes()

    def _encoded(self, word: str) -> bytes:
        return array("i", self.plain.encode(word, add_special_tokens=False).ids).tobytes()

    def prefix_steps(self, text: str, special: bool = True) -> bytes:
        """By how much each further character changes the text's token count (16 bits each)."""
        return b"".join(map(self.steps.__getitem__, self._split(text, special)))

    def count_prefixes(self, text: str, special: bool = True) -> list[int]:
        """Token count of every prefix of ``text``, from the empty one on."""
        return [0, *np.cumsum(np.frombuffer(self.prefix_steps(text, special), "i2"), dtype=np.int64).tolist()]

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` (32 bits each); special strings are ordinary text."""
        return b"".join(map(self.encoded.__getitem__, self._split(text, False)))


@cache
def vocabulary(file: bytes) -> ByteVocabulary:
    """The vocabulary of a file, built once per worker process."""
    return ByteVocabulary(file)
