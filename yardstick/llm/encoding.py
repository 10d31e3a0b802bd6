"""Text to token ids inside Spark tasks, with a public tokenizer file."""

import os
import string
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words whose ids a worker remembers at most; about 200 bytes each.
REMEMBERED_WORDS = 800_000
# So many unseen words are encoded as one text.
WORDS_IN_A_RUN = 100
MARKS = string.punctuation.encode()
#: Spark keeps all cores busy with tasks, so that a tokenizer's own threads would only cost memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
PROBE = "It's a test,\n with 3 kinds of\tgaps. (And marks!)\n\nEnd of ÉTÉ 12 34"


class TextEncoder:
    """Encodes texts with one tokenizer, remembering the ids of words it has met.

    A tokenizer that drops white space and the case of letters encodes each word for itself. Otherwise a text is cut at its
    spaces and each further word keeps the space before it: byte-level BPE tokenizers never join text across such a cut, unless
    several spaces follow each other or end the text. Texts that can't be cut so, and all texts of a tokenizer that fails the
    probe, are encoded whole. Words are kept in UTF-8.

    Unseen words are encoded many at a time and cut apart again where the ids show that a word begins or ends.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]
        self.folds = self._whole(["Ab\n CD  e. "]) == self._whole(["ab cd e."])
        self.marked = np.array([name.endswith("</w>") if self.folds else name.startswith("Ġ") for name in names])
        self.by_word = self._joined([PROBE]) == self._whole([PROBE])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, without special tokens."""
        cut = [self.by_word and self._splits(text) for text in texts]
        known = iter(self._joined([text for text, by_word in zip(texts, cut) if by_word]))
        whole = iter(self._whole([text for text, by_word in zip(texts, cut) if not by_word]))
        return [next(known if by_word else whole) for by_word in cut]

    def _splits(self, text: str) -> bool:
        """Whether a text may be cut into words."""
        if self.folds:
            small = text.lower()
            return not any(token in small for token in self.special)
        return "  " not in text and not text.endswith(" ")

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that are cut into words; each different word is looked up once."""
        if not texts:
            return []
        texts = pa.array(texts, pa.large_string())
        # Only A-Z become small here, so that no letter turns into several.
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts)) if self.folds else pc.split_pattern(texts, " ")
        coded = words.values.dictionary_encode()
        # No word has a space in it; one joined text comes to Python much faster than its words.
        different = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        joined = pc.binary_join(different, pa.scalar(" ", pa.large_string()))[0].as_buffer()
        ids, places = self._known(bytes(joined).split(b" ")), coded.indices.to_numpy()
        if not self.folds:
            # The first word of a text has no space before it.
            firsts = words.offsets[:-1]
            places = places.copy()
            places[firsts.to_numpy()] = len(ids) + np.arange(len(texts))
            ids += self._whole(words.values.take(firsts).to_pylist())
        _, ends, data = pa.array(ids, pa.large_binary()).take(pa.array(places)).buffers()
        ends, data = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist(), bytes(data or b"")
        return [data[start:end] for start, end in zip(ends, ends[1:])]

    def _known(self, words: list[bytes]) -> list[bytes]:
        """The ids of words that follow a space."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        self.words[b""] = b""
        # Letters and the marks after them never share an id, so a word is kept once for all marks that may end it.
        found = list(map(self.words.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        stems = [word.rstrip(MARKS) for word in new]
        stems = [stem if stem.decode().lower().isalpha() else word for word, stem in zip(new, stems)]
        ends = [word[len(stem):] for word, stem in zip(new, stems)]
        self.words.update(self._learned([stem.decode() for stem in set(stems).difference(self.words)]))
        marks = list(set(ends))
        marks = dict(zip(marks, self._whole([end.decode() for end in marks])))
        new = iter([self.words[stem] + marks[end] for stem, end in zip(stems, ends)])
        return [next(new) if ids is None else ids for ids in found]

    def _learned(self, words: list[str]) -> dict[bytes, bytes]:
        """The ids of unseen words. A run with more marked ids than words is encoded word by word."""
        before, alone, found = "" if self.folds else " ", [], {}
        if self.folds:
            alone, words = [word for word in words if not word.isalpha()], [word for word in words if word.isalpha()]
        runs = [words[at:at + WORDS_IN_A_RUN] for at in range(0, len(words), WORDS_IN_A_RUN)]
        for run, ids in zip(runs, self._whole([before + " ".join(run) for run in runs])):
            places = 4 * np.flatnonzero(self.marked[np.frombuffer(ids, "<u4")])
            if len(places) != len(run):
                alone += run
                continue
            cuts = [0, *(places + 4).tolist()] if self.folds else [*places.tolist(), len(ids)]
            found.update((word.encode(), ids[start:stop]) for word, start, stop in zip(run, cuts, cuts[1:]))
        return found | dict(zip(map(str.encode, alone), self._whole([before + word for word in alone])))


@lru_cache(maxsize=2)
def _loaded(path: str) -> TextEncoder:
    return TextEncoder(path)


def encoder(path: str) -> TextEncoder:
    """An encoder for one task. Workers live on and keep the tokenizer, but leave the memory of its words to later tasks."""
    own = copy(_loaded(path))
    own.words = {}
    return own


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)
