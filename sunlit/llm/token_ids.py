"""Token ids of whole texts, with every distinct word encoded once per Python worker."""

from __future__ import annotations

import itertools
import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by one Python worker before it starts afresh (about 150 bytes each).
MAX_WORDS = 600_000

#: Text that is encoded together: the more, the fewer words are looked up twice.
GROUP_BYTES = 2 << 20
#: Letters of one or two bytes that most texts of Latin script are made of.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
#: Words that show whether such letters reach the tokenizer's model one by one.
LETTER_PROBES = ("the", "quick", "unforeseeableness", "zzxqj", "s", "re", "été", "Éçoleß", "àâñøþÿ", "ªºµ", "Ångström")


_IS_LETTER = np.isin(np.arange(256), np.frombuffer(string.ascii_lowercase.encode(), np.uint8))
_IS_MARK = np.isin(np.arange(256), np.frombuffer(string.punctuation.replace("'", "").encode(), np.uint8))


class _Words(dict):
    """Numbers for words in order of first sight; the new ones wait in ``fresh``."""

    def __init__(self):
        super().__init__()
        self.fresh = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.fresh.append(word)
        return number


def marks_apart(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """The texts with a space before each mark that follows a lower-case or Latin-1 letter.

    A word and the marks after it are then words of their own, so there are far fewer distinct ones.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    letter = _IS_LETTER[text]
    second = (text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7)  # all but the signs for times and divided
    letter[1:] |= second
    at = np.flatnonzero(letter[:-1] & _IS_MARK[text[1:]]) + 1
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets + np.searchsorted(at, offsets)), pa.py_buffer(np.insert(text, at, ord(" "))))


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``flat[start:start + length]``."""
    ends = np.cumsum(lengths)
    index = np.arange(int(ends[-1]) if len(ends) else 0)
    index += np.repeat(starts - (ends - lengths), lengths)
    return flat[index]


class TextEncoder:
    """Encodes texts with a tokenizer file, without special tokens.

    Where the tokenizer ignores case, drops white space and treats each word
    by itself, a text's ids are its words' ids in a row, so each distinct word
    is encoded once.  Other tokenizers encode the whole text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        probe = "Ab c'd\t12é, \n.x yz!? B| é-1_$$ d.E"
        parts = ["ab", "c'd", "12é", ",", ".x", "yz", "!?", "b", "|", "é", "-1_$$", "d", ".e"]
        self.by_word = self._whole(probe) == [i for w in parts for i in self._whole(w)]
        ending = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_sentence[[i for t, i in vocabulary.items()
                            if not (t.removesuffix(ending or "") or "x").strip(".!?")]] = True
        self.letters = str.maketrans({c: self._before_model(c) for c in LETTERS})
        self.of_letters = re.compile(f"[{LETTERS}]+").fullmatch
        if any(self._letter_ids([w])[0] != self._whole(w) for w in LETTER_PROBES):
            self.of_letters = re.compile("(?!)").fullmatch
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _before_model(self, letter: str) -> str:
        """What the tokenizer's model gets for a letter."""
        if self.tokenizer.normalizer:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter) if self.tokenizer.pre_tokenizer else [(letter, None)]
        return "".join(piece for piece, _ in pieces)

    def _letter_ids(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Ids of words of Latin letters in a row, and their numbers.

        They come straight from the model: the steps before it take longer than the model itself.
        """
        tokenize, ids, lengths = self.tokenizer.model.tokenize, [], []
        for word in " ".join(words).translate(self.letters).split(" "):
            tokens = tokenize(word)
            ids += [t.id for t in tokens]
            lengths.append(len(tokens))
        return ids, lengths

    def _forget(self) -> None:
        self.words = _Words()
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Encode the fresh words, those of Latin letters first."""
        fresh, self.words.fresh = self.words.fresh, []
        if not fresh:
            return
        simple = np.fromiter((self.of_letters(w) is not None for w in fresh), bool, len(fresh))
        order = np.argsort(~simple, kind="stable")
        fresh, n = [fresh[i] for i in order.tolist()], int(simple.sum())
        ids, lengths = self._letter_ids(fresh[:n]) if n else ([], [])
        for word in self.tokenizer.encode_batch_fast(fresh[n:], add_special_tokens=False):
            ids += word.ids
            lengths.append(len(word.ids))
        lengths = np.array(lengths, np.int64)
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        back = np.argsort(order)
        self.starts = np.concatenate([self.starts, starts[back]])
        self.lengths = np.concatenate([self.lengths, lengths[back]])
        self.flat = np.concatenate([self.flat, np.array(ids, np.uint32)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One uint32 array per text; a null text has no ids."""
        if len(self.words) > MAX_WORDS:
            self._forget()
        whole = [bool(t) and (not self.by_word or any(s in t for s in self.special)) for t in texts]
        by_word = pa.array(["" if w else t or "" for w, t in zip(whole, texts, strict=True)], pa.large_string())
        words = pc.ascii_split_whitespace(marks_apart(pc.ascii_lower(by_word)))
        # Arrow finds the distinct words of these texts, so that only they are looked up one by one.
        distinct = words.flatten().dictionary_encode()
        known = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.words.__getitem__, known), np.int64, len(known))[distinct.indices.to_numpy()]
        self._learn()
        lengths = self.lengths[numbers]
        ids = take_runs(self.flat, self.starts[numbers], lengths)
        ends = np.append(0, np.cumsum(lengths))[words.offsets.to_numpy()].tolist()
        return [np.array(self._whole(t), np.uint32) if w else ids[a:b]
                for w, t, (a, b) in zip(whole, texts, itertools.pairwise(ends), strict=True)]

    def encode_each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The same for a column, text after text; as many are encoded together as make up ``GROUP_BYTES``."""
        ends = np.cumsum([0, *pc.fill_null(pc.binary_length(texts), 0).to_pylist()])
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + GROUP_BYTES, side="right")) - 1)
            yield from self.encode(texts[at:stop].to_pylist())
            at = stop


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; later tasks of the worker reuse its words."""
    return TextEncoder(path)
