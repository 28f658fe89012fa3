"""Token ids of texts by a given tokenizer file, with the pieces of texts remembered.

Tokenizers cut a text before a space that follows a word, so the text's ids are
those of its pieces in turn. Every distinct piece goes through the tokenizers
library once per task; repeated ones are looked up.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Bytes of pieces and ids that each Python worker remembers before it starts afresh, and what
# Python needs for one of them besides its characters.
REMEMBERED = 200_000_000
PER_PIECE = 170
# New pieces that go through the tokenizer as one text, which costs far less than
# one text each. Marks stand between them: one of these characters, with an id of its own.
TOGETHER = 200
MARKS = "¤§¶†|~^"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    ``spaced`` says that a piece keeps the space before it (byte-level
    vocabularies); otherwise white space only separates.
    """

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_file(file)
        # A special token written out in a text gets its own id, as the library gives it. It may
        # also change how its neighbours are cut, so such texts are encoded whole.
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None
        ids = [self._ids(t) for t in ("a", "b", "a b")]
        self.spaced = ids[0] + ids[1] != ids[2]
        # A mark's id may differ at the start of a text, where no space precedes it.
        self.mark, self.mark_id, self.first_mark_id = next(
            ((m, inside[1], first[0]) for m in MARKS
             if len(inside := self._ids(f"a {m} a")) == 3 and len(first := self._ids(f"{m} a")) == 2
             and inside[1] != inside[0]), (None, None, None))
        self.first: dict[str, bytes] = {}
        self.later = {} if self.spaced else self.first
        self.size = 0

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _together(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that follow a space, several of them in one text."""
        groups = [pieces[k:k + TOGETHER] for k in range(0, len(pieces), TOGETHER)]
        texts = [f"{self.mark} " + f" {self.mark} ".join(g) for g in groups]
        out = []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False),
                                strict=True):
            ids = np.array(found.ids, "<u4")
            marks = np.flatnonzero(ids[1:] == self.mark_id) + 1
            if ids[0] == self.first_mark_id and len(marks) == len(group) - 1:
                data, ends = ids.tobytes(), [*(4 * marks).tolist(), 4 * len(ids)]
                out += [data[a + 4:b] for a, b in zip([0, *ends], ends)]
            else:  # a piece holds the mark itself
                out += self._whole([" " + p if self.spaced else p for p in group])
        return out

    def _learn(self, known: dict[str, bytes], pieces: set[str]) -> None:
        # A piece that is empty or has white space at its ends is not a place
        # where every tokenizer cuts; it is left out, and its text encoded whole.
        new = [p for p in pieces.difference(known) if p == p.strip() != ""]
        for k in range(0, len(new), 50_000):
            part = new[k:k + 50_000]
            encode = self._together if known is self.later and self.mark else self._whole
            ids = encode(part)
            known.update(zip(part, ids, strict=True))
            self.size += sum(map(len, part)) + sum(map(len, ids)) + PER_PIECE * len(part)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as bytes; a null text has none."""
        return [ids for k in range(0, len(texts), 500) for ids in self._encode(texts[k:k + 500])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        if self.size > REMEMBERED:
            self.first.clear()
            self.later.clear()
            self.size = 0
        # A text with a special token gets an empty piece, which is never remembered.
        cut = [[""] if t and self.special and self.special.search(t) else (t or "").split(" ")
               for t in texts]
        self._learn(self.first, {pieces[0] for pieces in cut})
        self._learn(self.later, set().union(*[pieces[1:] for pieces in cut]))
        later, out = self.later.__getitem__, []
        for text, pieces in zip(texts, cut, strict=True):
            try:
                out.append(self.first[pieces[0]] + b"".join(map(later, pieces[1:])))
            except KeyError:
                out.append(self._whole([text])[0] if text else b"")
        return out


@lru_cache(maxsize=2)
def encoder(file: str) -> TextEncoder:
    """One encoder per file and worker process, kept between batches and tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(file)
