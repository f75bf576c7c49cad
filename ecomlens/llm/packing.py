"""Packing tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that one Python worker remembers the token ids of; beyond them, only those of the latest texts stay.
REMEMBERED_WORDS = 600_000
# Unknown words that go to the tokenizer at once; it needs far more memory for a text than the text's size.
LEARNT_WORDS = 10_000
# Examples from which the next one for a sequence is chosen.
POOL = 2048
# Characters tokenised at once.
SLICE_CHARS = 1 << 22

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts for a vocabulary that tokenises words one by one.

    Works for a tokenizer file whose tokens never cross white space. The ids of each word are
    remembered, so texts cost one look-up per distinct word; unknown words go to the tokenizer
    together, parted by a control character that is a token of its own.
    """

    MARK = b"\x01"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.mark = self._whole(self.MARK.decode())
        # After a Latin letter, a full stop or comma at a word's end is a token of its own.
        self.ends = {c: self._whole(c.decode()) for c in (b".", b",")}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        ended = {w for w in words if w[-1:] in self.ends and w[-2:-1].isalpha()}
        stems = {w[:-1] for w in ended}.union(words - ended)
        stems = [w for w in stems if w not in self.known]
        for k in range(0, len(stems), LEARNT_WORDS):
            some = stems[k:k + LEARNT_WORDS]
            ids = self._whole((b" " + self.MARK + b" ").join(some).decode())
            cuts = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.mark, "<u4")[0])).tolist()
            self.known.update((word, ids[a:b]) for word, a, b in zip(some, [0, *[c + 4 for c in cuts]], [*cuts, len(ids)]))
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.ends[word[-1:]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        plain, whole = [], {}
        for k, text in enumerate(texts):
            data = text.encode("utf-8", "replace")
            if self.MARK in data or b"<|" in data:  # parting marks or special tokens in the text itself
                whole[k] = self._whole(text)
                data = b""
            # Lower-casing first is safe unless an accent that stands alone could join its letter.
            plain.append(data if b"\xcc" in data else data.lower())
        words = pc.ascii_split_whitespace(pa.array(plain, pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        found = [self.known.get(w) for w in distinct]
        missing = [k for k, ids in enumerate(found) if ids is None]
        if missing:
            self._learn({distinct[k] for k in missing})
            for k in missing:
                found[k] = self.known[distinct[k]]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(zip(distinct, found))
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        # The ids of all words lie one after another; each text is a stretch of them.
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])[words.offsets.to_numpy()].tolist()
        joined = ids.buffers()[2].to_pybytes() if ends[-1] else b""
        return [whole[k] if k in whole else joined[a:b] for k, (a, b) in enumerate(zip(ends, ends[1:]))]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


class Packer:
    """Fills one sequence after another from a pool of examples.

    An example and the room left in the sequence are vectors of shares of the limits. Of the
    examples that fit, the one with the largest dot product with the room is placed next: it
    uses most of what is still plentiful.
    """

    def __init__(self, limits: tuple[int, ...]):
        self.limits = np.array(limits, np.int64)
        self.needs = np.empty((0, len(limits)), np.int64)
        self.items: list = []

    def add(self, items: list, needs: list[tuple[int, ...]]) -> None:
        if items:
            self.items += items
            self.needs = np.concatenate([self.needs, np.array(needs, np.int64)])

    def sequences(self, keep: int) -> Iterator[list]:
        """Full sequences until no more than ``keep`` examples are left in the pool."""
        shares = self.needs / self.limits
        open_ = np.ones(len(self.items), bool)
        left = len(self.items)
        while left > keep:
            room, placed = self.limits.copy(), []
            while True:
                fits = np.flatnonzero(open_ & (self.needs <= room).all(1))
                if not len(fits):
                    break
                best = int(fits[np.argmax(shares[fits] @ (room / self.limits))])
                open_[best] = False
                room -= self.needs[best]
                placed.append(self.items[best])
            left -= len(placed)
            yield placed
        rest = np.flatnonzero(open_)
        self.items, self.needs = [self.items[i] for i in rest], self.needs[rest]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, max_tokens: int = 4096, max_segments: int = 256,
                   max_loss_tokens: int | None = None) -> DataFrame:
    """Pack every document, tokenised and closed with ``end_id``, into token sequences.

    Documents of ``max_tokens`` or more are cut into full sequences and a rest. The rests are
    packed whole under three limits: tokens, segments, and tokens that bear loss (by default
    as many as tokens). Loss-bearing are all tokens, or, if ``docs`` has an integer column
    ``prompt_tokens`` (instruction data), those after that many first ones.

    ``docs`` needs doc_id and text. Returns one row per piece: doc_id, start (the document's
    tokens before it), length, ids (little-endian 32-bit token ids), doc_tokens, sequence_id
    and offset in the sequence. Each task packs the rows it reads, so nothing is shuffled and
    only its last sequences are partly filled. A null or empty text is its end token alone.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    if min(limits) < 1:
        raise ValueError("limits must be positive")
    end = np.array([end_id], "<u4").tobytes()

    def pieces(doc_id: int | None, ids: bytes, prompt: int) -> Iterator[tuple[tuple, tuple[int, int, int]]]:
        n = len(ids) // 4
        start = 0
        while start < n:
            # A piece ends where the first of the limits is reached.
            stop = min(start + limits[0], max(start, prompt) + limits[2], n)
            yield (doc_id, start, stop - start, ids[4 * start:4 * stop], n), (stop - start, 1, max(0, stop - max(start, prompt)))
            start = stop

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = word_tokenizer(tokenizer_path), Packer(limits)
        number = TaskContext.get().partitionId() << 33

        def written(sequences) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    rows.append((*piece, number, offset))
                    offset += piece[2]
                number += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            row = 0
            while row < batch.num_rows:
                texts, chars = [], 0
                while row + len(texts) < batch.num_rows and chars < SLICE_CHARS:
                    texts.append(batch.column(1)[row + len(texts)].as_py() or "")
                    chars += len(texts[-1])
                full, items, needs = [], [], []
                for k, ids in enumerate(tokenizer.encode(texts)):
                    for piece, need in pieces(batch.column(0)[row + k].as_py(), ids + end, batch.column(2)[row + k].as_py()):
                        if need[0] == max_tokens:
                            full.append([piece])
                        else:
                            items.append(piece)
                            needs.append(need)
                packer.add(items, needs)
                yield from written(full)
                yield from written(packer.sequences(POOL))
                row += len(texts)
        yield from written(packer.sequences(0))

    prompt = F.greatest(F.coalesce(F.col("prompt_tokens"), F.lit(0)), F.lit(0)) if "prompt_tokens" in docs.columns else F.lit(0)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", prompt.cast("long").alias("prompt")).mapInArrow(run, PIECES)
