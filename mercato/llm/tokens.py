"""Token ids of many texts, tokenizing each distinct word once."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Places in a text where a new token always starts: a space or line break after something
#: else than white space, and ASCII punctuation, apostrophes aside, after a letter or digit.
STARTS = [r"([^\s\pZ\x{85}\x0b\x1c-\x1f])([ \n])", r"([\pL\pN])([!-&(-/:-@\[-`{-~])"]


class WordCachingEncoder:
    """Ids of texts under a tokenizer file whose tokens never span one of ``STARTS``.

    Byte-level and word-end BPE both split a text there, so the ids of a text are those of
    its pieces in turn.  Distinct pieces are few beside all words; each is tokenized once and
    then looked up.  Past ``max_words`` pieces the table starts anew, which bounds its memory.
    """

    def __init__(self, path: str, end_id: int, max_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.end_id, self.max_words = end_id, max_words
        self._clear()

    def _clear(self) -> None:
        self.index = {}
        self.ids, self.ends = array("I", [self.end_id]), array("q", [0, 1])  # entry 0: the end of a text

    def _learn(self, pieces: list[str]) -> None:
        new = [piece for piece in pieces if piece not in self.index]
        for k in range(0, len(new), 10_000):
            found = self.tokenizer.encode_batch_fast(new[k:k + 10_000], add_special_tokens=False)
            for piece, encoding in zip(new[k:k + 10_000], found):
                self.index[piece] = len(self.ends) - 1
                self.ids.extend(encoding.ids)
                self.ends.append(len(self.ids))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same without splitting, for texts that leave no character free to split at."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [np.array([*encoding.ids, self.end_id], np.uint32) for encoding in found]
        return np.concatenate(ids), np.array([len(i) for i in ids], np.int64)

    def encode(self, texts: list[str | None] | pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, each text followed by the end id, and each text's count."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.index) > self.max_words:
            self._clear()
        whole = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        whole = pa.chunked_array([whole]) if isinstance(whole, pa.Array) else whole
        whole = whole.cast(pa.large_string()).combine_chunks().fill_null("")
        mark = next((c for c in map(chr, range(0xE000, 0xF900))  # a private character no text holds
                    if not pc.any(pc.match_substring(whole, c)).as_py()), None)
        if mark is None:
            return self._encode_whole(whole.to_pylist())
        for start in STARTS:
            whole = pc.replace_substring_regex(whole, start, rf"\1{mark}\2")
        split = pc.split_pattern(whole, mark)
        pieces = split.flatten().dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(words)
        entries = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        lasts = split.offsets.to_numpy()[1:] - split.offsets.to_numpy()[0]
        at = np.insert(entries[pieces.indices.to_numpy()], lasts, 0)
        ends = np.array(self.ends, np.int64)
        starts, counts = ends[at], ends[at + 1] - ends[at]
        before = np.cumsum(counts) - counts
        source = np.arange(int(counts.sum())) + np.repeat(starts - before, counts)
        firsts = np.r_[0, lasts[:-1] + np.arange(1, len(lasts))]
        return np.array(self.ids, np.uint32)[source], np.add.reduceat(counts, firsts)


@lru_cache(maxsize=2)
def shared_encoder(path: str, end_id: int) -> WordCachingEncoder:
    """One encoder per worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCachingEncoder(path, end_id)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
