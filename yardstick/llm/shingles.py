"""Sets of word shingles as sorted arrays of 64-bit hashes."""

import numpy as np

SHINGLE_WORDS = 5
WORDS_AT_ONCE = 1 << 15

#: A number per byte: none for white space, the same for A-Z and a-z.
_BYTES = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BYTES[_SPACES] = 0
#: An odd number has an inverse among 64-bit integers, which takes a word's place out of its hash again.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and its hash; words are runs without ASCII white space, and A-Z count as a-z."""
    data = np.frombuffer(b" " + text, np.uint8)
    space = _SPACES[data]
    starts = np.flatnonzero(space[:-1] > space[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORDS_AT_ONCE):
        own = starts[i:i + WORDS_AT_ONCE]
        end = starts[i + WORDS_AT_ONCE] if i + WORDS_AT_ONCE < len(starts) else len(data)
        values, places = _BYTES[data[own[0]:end]], own - own[0]
        forth, back = _TABLES if len(values) <= len(_TABLES[0]) else (_powers(_STEP, len(values)), _powers(_BACK, len(values)))
        values *= forth[:len(values)]
        hashes[i:i + len(own)] = np.add.reduceat(values, places) * back[places]
    return starts - 1, mix(hashes)


_TABLES = _powers(_STEP, 16 * WORDS_AT_ONCE), _powers(_BACK, 16 * WORDS_AT_ONCE)


def word_hashes(text: str) -> np.ndarray:
    """A hash per word of the text."""
    return hashed_words(text.encode("utf-8", "surrogatepass"))[1]


def shingle_set(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; all words as one run where there are fewer; nothing without words."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    runs = np.full(n, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return np.unique(runs)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))
