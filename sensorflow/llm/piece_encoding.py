"""Encoding text as the ids of a SentencePiece BPE vocabulary, and decoding it, as a stream.

For every position of a text there is exactly one piece that can end the encoding of the text up to it:
the piece that forms a valid pair with the piece before it.  So a Viterbi pass over the positions keeps
one backpointer for each, in a window as long as the longest piece.  Once the paths from all positions of
the window run through one common boundary, the ids before it can't change any more and are committed;
memory follows the window, not the text.  The ids equal those of merging pieces by rank.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sensorflow.llm.tables import map_batches
from sensorflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Words and pairs of pieces that a worker remembers, and texts encoded per result batch.
CACHED_WORDS = 300_000
CACHED_PAIRS = 400_000
TEXTS_PER_BATCH = 500


class PieceEncoder:
    """Encoder and decoder for the pieces, scores and normalisation in a serialised model.

    A character that no piece holds gets the negative id ``-1 - code point`` until its bytes are written.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        every = range(self.model.get_piece_size())
        self.pieces = {i: self.model.id_to_piece(i) for i in every
                       if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))}
        self.scores = {p: self.model.get_score(i) for i, p in self.pieces.items()}
        self.longest = max(map(len, self.pieces.values()))
        self.bytes = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in every if self.model.is_byte(i)}
        self.byte_values = ({i: p.replace(SPACE, " ").encode() for i, p in self.pieces.items()}
                            | {i: bytes([b]) for b, i in self.bytes.items()})
        self.finder = ahocorasick.Automaton()
        for i, p in self.pieces.items():
            self.finder.add_word(p, (len(p), i))
        self.finder.make_automaton()
        self.valid_pair = lru_cache(CACHED_PAIRS)(self._valid_pair)
        self.known = _KnownWords(self)

    @cached_property
    def words(self) -> re.Pattern:
        """Runs of text that no piece crosses, so that each can be encoded on its own."""
        pieces = self.pieces.values()
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            return re.compile(r".+", re.S)
        alone = "".join(c for c in "\n\t\r" if not any(c in p and len(p) > 1 for p in pieces))
        return re.compile((f"[{alone}]|" if alone else "") + f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+")

    def _valid_pair(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces by rank ends in these two pieces."""
        if left < 0 or right < 0:
            return True
        wanted = [self.pieces[left], self.pieces[right]]
        parts = list("".join(wanted))
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -math.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -math.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts == wanted

    def stream(self, chunks: Iterable[str]) -> Iterator[int]:
        """Ids of a normalised text that comes in chunks, each as soon as it is certain."""
        # Position i of the window is reached by the piece ids[i] of lengths[i] characters.
        lengths, ids = [0], [None]
        valid, found, read, start, most = self.valid_pair, None, 0, 0, 4 * self.longest
        for chunk in chunks:
            if found is None:
                found = self.finder.iter(chunk)
            else:
                found.set(chunk)
            for end, (length, piece) in found:
                position = end + 1 - start
                if position < len(ids):
                    continue        # its one valid piece is known
                while len(ids) < position:
                    lengths.append(1)
                    ids.append(-1 - ord(chunk[start + len(ids) - 1 - read]))
                before = ids[position - length]
                if before is None or valid(before, piece):
                    lengths.append(length)
                    ids.append(piece)
                    if position >= most:
                        if sure := self._converged(lengths):
                            yield from self._path(lengths, ids, sure)
                            lengths, ids, start = [0, *lengths[sure + 1:]], ids[sure:], start + sure
                        most = len(ids) + 4 * self.longest
            read += len(chunk)
            while start + len(ids) - 1 < read:
                lengths.append(1)
                ids.append(-1 - ord(chunk[start + len(ids) - 1 - read]))
        yield from self._path(lengths, ids, len(ids) - 1)

    def _converged(self, lengths: list[int]) -> int:
        """The last boundary shared by the paths from all positions at which a later piece may start."""
        ends = set(range(len(lengths) - self.longest, len(lengths)))
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - lengths[last])
        return ends.pop()

    def _path(self, lengths: list[int], ids: list[int], end: int) -> list[int]:
        path: list[int] = []
        while end:
            piece = ids[end]
            if piece >= 0:
                path.append(piece)
            else:
                path += [self.bytes[b] for b in reversed(chr(-1 - piece).encode())]
            end -= lengths[end]
        path.reverse()
        return path

    def encode(self, text: str) -> list[int]:
        return self.encode_exactly(text)[0]

    def encode_exactly(self, text: str) -> tuple[list[int], bool]:
        """The ids of ``text``, and whether decoding them gives it again.

        Every word's ids were decoded when the word was first met, so only the normalised text is compared here.
        """
        normal = self.model.normalize(text)
        ids = list(chain.from_iterable(map(self.known.__getitem__, self.words.findall(normal))))
        return ids, normal.replace(SPACE, " ").removeprefix(" ") == text

    def checked_ids(self, word: str) -> tuple[int, ...]:
        """The ids of one word; they must decode to it."""
        ids = tuple(self.stream([word]))
        if b"".join(map(self.byte_values.__getitem__, ids)) != word.replace(SPACE, " ").encode():
            raise ValueError(f"the ids of {word[:100]!r} decode to something else")
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        text = b"".join(map(self.byte_values.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class _KnownWords(dict):
    """The ids of the words met so far; very long ones are not kept, and a full table begins anew."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encoder.checked_ids(word)
        if len(word) <= 4 * self.encoder.longest:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file's bytes, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id``, ``text``): ``doc_id, ids, n_ids, exact``.

    ``exact`` says whether decoding the ids gives the text again; it is false for texts with the
    character U+2581, which the vocabulary uses for spaces.  Null and empty texts have no ids and are
    exact.  Repeated rows are encoded each; other columns are ignored; no rows give no rows.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(held.value)
        for start in range(0, batch.num_rows, TEXTS_PER_BATCH):
            part = batch.slice(start, TEXTS_PER_BATCH)
            texts = [t or "" for t in part.column(1).to_pylist()]
            found = [encoder.encode_exactly(t) for t in texts]
            ids, exact = [pa.array(i, pa.int32()) for i, _ in found], [e for _, e in found]
            offsets = pa.array([0, *map(len, ids)]).to_numpy().cumsum()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(ids)),
                 pa.array([len(i) for i in ids], pa.int32()), pa.array(exact)], names=["doc_id", "ids", "n_ids", "exact"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode,
                       "doc_id long, ids array<int>, n_ids int, exact boolean")


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so that its remembered words serve all tasks."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(read_table(spark, folder, "documents", ["doc_id", "text"]), read_model())
