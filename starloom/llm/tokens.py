"""Encoding whole texts with a tokenizer file, one distinct word at a time.

Words repeat a lot, and merging the letters of one takes microseconds.  All
supported tokenizers cut a text at white space before they merge anything, so
the ids of a text are the ids of its segments, one after the other.  A
``SegmentCache`` therefore encodes each distinct segment once and joins the
stored ids; ``WordIds`` does so where white space has no tokens.  The result is
the same as encoding the whole text in one call.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from itertools import islice
from string import punctuation

import numpy as np

# Where white space meets white space, a pre-tokenizer may keep the run together.
_SPACE_RUN = re.compile(r"\s\s")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")

# Latin letters that lower-casing maps one to one, and signs after them.
_LATIN_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(punctuation)}]*)")

LONG_SEGMENT = 64
_JOINED = 2_000


def default_vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def space_segments(text: str) -> list[str]:
    """Cut a text before spaces and around line ends, where no token can span the cut."""
    if "\0" in text or _SPACE_RUN.search(text):
        return _SAFE_CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class SegmentCache:
    """Encodes texts to little-endian unsigned 32-bit ids; subclasses encode segments.

    Memory stays bounded: when the store is full, the segments met first stay,
    which are mostly the frequent ones.
    """

    most_segments = 600_000
    lasting_segments = 200_000

    def __init__(self, segments):
        self.segments = segments
        self.stored: dict[str, bytes] = {"": b""}

    def encode_segments(self, segments: list[str]) -> None:
        """Put the ids of new segments into ``stored``."""
        raise NotImplementedError

    def _learn(self, new: set[str]) -> None:
        """Encode new segments; signs at the end, after a letter, have tokens of their own."""
        missing, ended = set(), []
        for s in new:
            if s[-1] in punctuation:
                base = s.rstrip(punctuation)
                if base[-1:].isalpha() and base[-1].lower().isalpha():
                    signs = s[len(base) :]
                    ended.append((s, base, signs))
                    missing.add(base)
                    missing.add(signs)
                    continue
            missing.add(s)
        stored = self.stored
        self.encode_segments([s for s in missing if s not in stored])
        for s, base, signs in ended:
            stored[s] = stored[base] + stored[signs]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a missing or empty text."""
        out: list[bytes] = []
        for at in range(0, len(texts), 256):
            cut = [self.segments(t) if t else () for t in texts[at : at + 256]]
            if len(self.stored) > self.most_segments:
                self.stored = dict(islice(self.stored.items(), self.lasting_segments))
            new = set().union(*cut).difference(self.stored)
            if new:
                self._learn(new)
            get = self.stored.__getitem__
            out.extend(b"".join(map(get, segments)) for segments in cut)
            for s in new:
                if len(s) > LONG_SEGMENT:
                    del self.stored[s]
        return out


class WordIds(dict):
    """Ids of words, for tokenizers that lower-case texts and drop white space.

    A word is encoded when it is first asked for.  Only its lower-case form
    without signs at the end is stored, since those signs have tokens of their
    own.  Letters go straight to the model; any other word takes the whole way
    through the tokenizer.
    """

    most = 500_000
    lasting = 200_000

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.merged = tokenizer.model.tokenize
        # The model knows letters beyond ASCII by the signs that stand for their bytes.
        spelled = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): "".join(s for s, _ in spelled(c)) for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}

    def __missing__(self, word: str) -> bytes:
        latin = _LATIN_WORD.fullmatch(word)
        if latin:
            letters, signs = latin.groups()
            lower = letters.lower()
            if signs or lower != letters:
                return self[lower] + self[signs]
            tokens = self.merged(word if word.isascii() else word.translate(self.spelling))
            ids = array("I", [token.id for token in tokens])
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids)
        found = ids.tobytes()
        if len(word) <= LONG_SEGMENT:
            self[word] = found
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a missing or empty text."""
        out = []
        for text in texts:
            if len(self) > self.most:
                kept = list(islice(self.items(), self.lasting))
                self.clear()
                self.update(kept)
            out.append(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b"")
        return out


class SegmentEncoder(SegmentCache):
    """Encodes with a ``tokenizers`` file.

    Special-token strings inside a text are ordinary text, and no special
    tokens are added.  Byte-level tokenizers attach a space to the word after
    it; the others drop white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        vocabulary = described["model"]["vocab"]
        super().__init__(space_segments)
        self.words = WordIds(self.tokenizer) if described["normalizer"] else None
        if self.words is not None:
            return
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # The byte-level alphabet writes a space and a line end as these letters.
        spaced = [i for piece, i in vocabulary.items() if piece[0] == "Ġ"]
        self.joints = [
            (re.compile(r" \S+"), "", self._marks(spaced), 0),
            (re.compile(r"\S+"), "\n", self._marks([vocabulary["Ċ"]]), 1),
        ]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a missing or empty text."""
        return super().encode(texts) if self.words is None else self.words.encode(texts)

    def _marks(self, ids: list[int]) -> np.ndarray:
        marks = np.zeros(self.size, dtype=bool)
        marks[ids] = True
        return marks

    def _encode_one(self, segment: str) -> None:
        ids = self.tokenizer.encode(segment, add_special_tokens=False).ids
        self.stored[segment] = np.array(ids, dtype="<u4").tobytes()

    def encode_segments(self, segments: list[str]) -> None:
        """Encode many segments in one call, joined so that their first tokens show."""
        rest = segments
        for form, glue, marks, skipped in self.joints:
            fitting, others = [], []
            for s in rest:
                (fitting if len(s) <= LONG_SEGMENT and form.fullmatch(s) else others).append(s)
            rest = others
            for at in range(0, len(fitting), _JOINED):
                part = fitting[at : at + _JOINED]
                (found,) = self.tokenizer.encode_batch_fast([glue + glue.join(part)], add_special_tokens=False)
                ids = np.array(found.ids, dtype="<u4")
                begins = np.flatnonzero(marks[ids])
                if len(begins) != len(part):
                    rest += part
                    continue
                ends = np.append(begins[1:], len(ids)) * 4
                data = ids.tobytes()
                for s, a, b in zip(part, ((begins + skipped) * 4).tolist(), ends.tolist()):
                    self.stored[s] = data[a:b]
        for s in rest:
            self._encode_one(s)


@functools.lru_cache(maxsize=2)
def segment_encoder(path: str) -> SegmentEncoder:
    """One encoder for each vocabulary file and Python worker."""
    return SegmentEncoder(path)
