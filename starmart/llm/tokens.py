"""Token ids of whole texts, each distinct word encoded once.

For a tokenizer that drops white space and case, the words between spaces are
encoded independently of each other, and so is punctuation after a letter.  A
worker keeps the ids of the words it has seen and joins them; the words that are new
to it are encoded together.  Workers outlive tasks, and so does what they keep.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of words that a worker remembers before it starts anew, and bytes of text whose words are looked up together.
CHARACTERS_KEPT, LOOKED_UP = 16 << 20, 4 << 20
_CLOSING = "!#$%&*,.:;?"
#: A letter that becomes two characters in lower case, and Korean letters, which Arrow doesn't put together.
_UNUSUAL = "[\u0130\u1100-\u11ff]"
#: Byte-level models spell a word in one character for each byte: the visible ones as they are, the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLED = {byte: chr(256 + n) for n, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, checked for independence of words."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    apart = plain_tokenizer(definition)
    ids = lambda text: apart.encode(text, add_special_tokens=False).ids
    if json.loads(definition)["pre_tokenizer"]["pretokenizers"][-1]["type"] != "ByteLevel":
        raise ValueError(f"{path}: the model doesn't spell words in bytes")
    if ids(" It's a\n TEST,* 12") != [i for word in ("it's", "a", "test", ",*", "12") for i in ids(word)]:
        raise ValueError(f"{path}: words can't be encoded one by one, in lower case and without their punctuation")
    return definition


def plain_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``encode_words`` does so for single words: it returns all their ids and how many each has.
    """

    def __init__(self, encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([""])
        self._ids, self._lengths = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the distinct ``words`` stand among the known ones, which learn those that are new."""
        places = pc.fill_null(pc.index_in(words, self._known), -1).to_numpy().copy()
        missing = places < 0
        new = words.filter(pa.array(missing))
        ids, lengths = self._encode_words(new)
        places[missing] = np.arange(len(self._known), len(self._known) + len(new))
        self._known = pa.concat_arrays([self._known, new])
        self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, lengths])
        return places

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null is empty."""
        if self._known.nbytes > CHARACTERS_KEPT:
            self._forget()
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        stems = pc.ascii_rtrim(distinct, _CLOSING)
        trimmed = pc.subtract(pc.binary_length(distinct), pc.binary_length(stems))
        normal, letters = _small_letters(stems)
        letters = pc.and_(letters, pc.less(trimmed, 2))
        # A punctuation mark is apart from a letter before it, but not from an accent that can't be joined to its letter.
        parted = pc.or_(letters, pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1)))
        closings = pc.if_else(pc.and_(parted, pc.equal(trimmed, 1)), pc.utf8_slice_codeunits(distinct, -1), "")
        stems = pc.if_else(letters, normal, pc.if_else(pc.and_(parted, pc.equal(trimmed, 1)), stems, distinct))
        # A stem and its closing follow each other, so that both are joined for each distinct word.
        parts = pa.concat_arrays([stems, closings]).dictionary_encode()
        places = self._places(parts.dictionary)[parts.indices.to_numpy()].reshape(2, -1).T.ravel()
        ids, ends = _joined(self._ids, self._lengths, places)
        lengths = np.diff(ends[::2])
        ids, ends = _joined(ids, lengths, words.indices.to_numpy())
        cuts = (4 * ends[split.offsets.to_numpy() - split.offsets[0].as_py()]).tolist()
        raw = ids.tobytes()
        return [raw[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]


def _small_letters(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words in composed small letters, and which of them are nothing but letters that this is right for."""
    composed = pc.utf8_normalize(words, "NFC")
    small = pc.utf8_lower(composed)
    return small, pc.and_(pc.utf8_is_alpha(small), pc.invert(pc.match_substring_regex(composed, _UNUSUAL)))


def _joined(ids: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the ``chosen`` words one after another, and where each word begins, with the end of the last."""
    starts, taken = np.cumsum(lengths) - lengths, lengths[chosen]
    begins = np.concatenate([[0], np.cumsum(taken)])
    return ids[np.repeat(starts[chosen] - begins[:-1], taken) + np.arange(begins[-1])], begins


@functools.lru_cache(2)
def text_encoder(definition: str) -> TextEncoder:
    """An encoder that takes the ids of words from the tokenizers library.

    Words of small letters alone need no normalising or splitting and go to the model directly.  All others
    are encoded in one call, where each token's place in the text shows to which word it belongs.
    """
    tokenizer = plain_tokenizer(definition)
    tokenize = tokenizer.model.tokenize

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normal, letters = _small_letters(words)
        letters = pc.and_(letters, pc.equal(words, normal))
        plain, counts = [], []
        for word in "\n".join(words.filter(letters).to_pylist()).encode().decode("latin-1").translate(_SPELLED).split(_SPELLED[10]):
            known = len(plain)
            plain += [token.id for token in tokenize(word)]
            counts.append(len(plain) - known)
        others = words.filter(pc.invert(letters))
        together = tokenizer.encode(" ".join(others.to_pylist()), add_special_tokens=False)
        begins = np.cumsum(np.concatenate([[0], pc.utf8_length(others).to_numpy() + 1]))
        at = np.fromiter(itertools.chain.from_iterable(together.offsets), np.int64, 2 * len(together))[::2]
        letters = letters.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), np.int64)
        lengths[letters] = counts[:letters.sum()]
        lengths[~letters] = np.diff(np.searchsorted(at, begins))
        found, of_letters = np.zeros(lengths.sum(), "<u4"), np.repeat(letters, lengths)
        found[of_letters] = plain
        found[~of_letters] = together.ids
        return found, lengths

    return TextEncoder(encode_words)


def lay_out(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words' ids one after another, and how many each word has."""
    return np.concatenate([np.zeros(0, "<u4"), *ids]), np.array([len(i) for i in ids], np.int64)
