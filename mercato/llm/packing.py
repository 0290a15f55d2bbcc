"""Packing documents into training sequences without changing their order."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tokens import shared_encoder

#: Penalties, in tokens of padding, for ending a sequence after a sentence or elsewhere
#: inside a document; its end costs nothing.
SENTENCE, ANYWHERE = 8, 32

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long, padded_length long, ids binary")


@lru_cache(maxsize=2)
def sentence_ends(path: str, end_id: int) -> np.ndarray:
    """For each id of a tokenizer, whether a sentence or line ends with it."""
    tokenizer = shared_encoder(path, end_id).tokenizer
    texts = tokenizer.decode_batch([[k] for k in range(tokenizer.get_vocab_size())])
    return np.array([t.rstrip(" ").endswith((".", "!", "?", "\n")) for t in texts])


def best_cuts(places: list[int], penalties: list[int], window: int) -> list[int]:
    """The places, first and last included, that cut a stream into windows of at most
    ``window`` tokens with the least padding plus penalties.

    ``places`` ascend with gaps of at most ``window``.  The cost up to a place is the least
    cost plus position over the places one window back, and a monotone queue holds the
    candidates for it, so every place enters and leaves once.
    """
    came_from, queue, key = [0] * len(places), deque(), 0
    key = places[0]
    for j in range(1, len(places)):
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j - 1))
        place = places[j]
        while places[queue[0][1]] < place - window:
            queue.popleft()
        best, came_from[j] = queue[0]
        key = best + window + penalties[j]  # the cost up to here plus this place
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = came_from[j]
        cuts.append(places[j])
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, window: int) -> tuple[list, list]:
    """Places where the stream may be cut, with their penalties: document and sentence ends,
    and every eighth of a window so that text without sentences can be cut too."""
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[::max(1, window // 8)] = ANYWHERE
    cost[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE
    cost[doc_ends] = 0
    cost[0] = 0
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def padded_length(length: np.ndarray, window: int) -> np.ndarray:
    """A power of two stays as it is, any other length is padded to the window."""
    return np.where(length & (length - 1) == 0, length, window)


def pack(documents: DataFrame, tokenizer: str, end_id: int, window: int = 2048,
         docs_at_once: int = 512) -> DataFrame:
    """Pack whole texts, each followed by ``end_id``, into sequences of at most ``window`` ids.

    Documents keep the order in which they are read, and every id lies in one piece.  Returns
    a row per piece: doc_id, start (its document's ids before it), length, doc_tokens,
    sequence_id, offset in the sequence, the sequence's length and padded length, and ids
    (little-endian uint32).  Each task packs its own stream, so only its last sequence may
    stay short, and no text moves between tasks.  Null texts are empty and give one piece,
    the end id; rows that repeat an id are packed one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends_sentence = shared_encoder(tokenizer, end_id), sentence_ends(tokenizer, end_id)
        sequence = TaskContext.get().partitionId() << 40
        # The open sequence: its ids, and doc_id, first id's place and size of its documents.
        ids, docs = np.zeros(0, np.uint32), np.zeros((3, 0), np.int64)
        lengths, known = np.zeros(0, np.int64), np.zeros(0, bool)

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal ids, docs, lengths, known, sequence
            doc_ends = np.cumsum(lengths)
            cuts = best_cuts(*cut_places(ids, doc_ends, ends_sentence, window), window)
            if not last:
                cuts.pop()
            cuts = np.array(cuts)
            end = int(cuts[-1])
            starts = np.union1d(np.r_[0, doc_ends], cuts)
            starts = starts[starts < end]
            size = np.diff(np.r_[starts, end])
            doc = np.searchsorted(doc_ends, starts, "right")
            turn = np.searchsorted(cuts, starts, "right") - 1
            full = np.diff(cuts)[turn]
            inside = starts - (doc_ends - lengths)[doc]
            offsets = pa.py_buffer(np.r_[starts * 4, end * 4].astype(np.int32).tobytes())
            out = pa.RecordBatch.from_arrays(
                [pa.array(docs[0][doc], mask=~known[doc]), pa.array(docs[1][doc] + inside), pa.array(size),
                 pa.array(docs[2][doc]), pa.array(sequence + turn), pa.array(starts - cuts[turn]), pa.array(full),
                 pa.array(padded_length(full, window)),
                 pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(ids[:end].astype("<u4").tobytes())])],
                [f.split()[0] for f in PIECES.split(", ")])
            sequence += len(cuts) - 1
            first = int(np.searchsorted(doc_ends, end, "right"))
            used = end - int((doc_ends - lengths)[first]) if first < len(lengths) else 0
            ids, docs, lengths, known = ids[end:], docs[:, first:].copy(), lengths[first:].copy(), known[first:]
            if len(lengths):
                docs[1][0] += used
                lengths[0] -= used
            return out

        for batch in batches:
            for k in range(0, batch.num_rows, docs_at_once):
                part = batch.slice(k, docs_at_once)
                new, counts = encoder.encode(part.column(1))
                names = part.column(0).fill_null(0).to_numpy(zero_copy_only=False)
                ids, lengths = np.r_[ids, new], np.r_[lengths, counts]
                docs = np.c_[docs, np.stack([names, np.zeros(len(counts), np.int64), counts])]
                known = np.r_[known, part.column(0).is_valid().to_numpy(zero_copy_only=False)]
                if len(ids) > window:
                    yield packed(last=False)
        if len(ids):
            yield packed(last=True)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
