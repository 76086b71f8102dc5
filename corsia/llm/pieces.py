"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from corsia.llm.texts import slices, utf8

MARK = "▁"  # stands for a space in pieces
#: Pieces never reach over a line feed, nor from a letter to a mark, so these parts are encoded alone.
_PARTS = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
CACHED_PARTS = 200_000


class Normaliser:
    """The model's text normalisation, with the source position of every byte it writes.

    At each position the longest entry of the compiled character map replaces what it matches;
    without one a character stays.  Spaces become marks.
    """

    def __init__(self, spec) -> None:
        self.spec, blob = spec, spec.precompiled_charsmap
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.texts = blob[4 + size:]

    def _step(self, text: bytes, at: int) -> tuple[bytes, int]:
        """What stands for the text at ``at``, and how many bytes it replaces."""
        found, units = None, self.units
        if units:
            node = (units[0] >> 10) << ((units[0] & 512) >> 6)
            for i in range(at, len(text)):
                node ^= text[i]
                if node >= len(units) or units[node] & 0x800000FF != text[i]:
                    break
                unit = units[node]
                node ^= (unit >> 10) << ((unit & 512) >> 6)
                if unit >> 8 & 1:
                    found = (units[node] & 0x7FFFFFFF, i + 1 - at)
        if found:
            return self.texts[found[0]:self.texts.index(b"\0", found[0])], found[1]
        lead = text[at]
        size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return text[at:at + size], size

    def __call__(self, text: bytes) -> tuple[bytes, list[int]]:
        """The normalised text and, for each of its bytes and its end, the position in ``text``."""
        mark, strip, at = MARK.encode(), self.spec.remove_extra_whitespaces, 0
        if strip:
            while at < len(text) and (step := self._step(text, at))[0] == b" ":
                at += step[1]
        if at == len(text):
            return b"", [at]
        out, source = bytearray(), []
        if self.spec.add_dummy_prefix:
            out += mark
            source += [at] * 3
        after_space = strip
        while at < len(text):
            new, size = self._step(text, at)
            if after_space:
                new = new.lstrip(b" ")
            if new:
                shown = new.replace(b" ", mark)
                out += shown
                source += range(at, at + size) if shown == text[at:at + size] else [at] * len(shown)
                after_space = strip and new.endswith(b" ")
            at += size
        while strip and out.endswith(mark):
            at = source[-3]
            del out[-3:], source[-3:]
        return bytes(out), [*source, at]


class Encoder:
    """Encodes texts as the library does, and knows where each piece ends in the text."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalise = Normaliser(proto.normalizer_spec)
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        # The bytes of text that each piece takes if its marks are spaces.
        self.spans = self.lengths - 2 * np.array([p.piece.count(MARK) for p in proto.pieces], np.int32)
        spec = proto.normalizer_spec
        self.identity = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.add_dummy_prefix
        self.apart = self.identity and proto.trainer_spec.byte_fallback and not any(
            p.type in (p.NORMAL, p.USER_DEFINED) and ("\n" in p.piece or MARK in p.piece.lstrip(MARK)) for p in proto.pieces)
        self.recent: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def _learn(self, parts: set[str]) -> None:
        """Have the pieces of ``parts`` in ``recent``; what two generations of parts did not use is forgotten."""
        if len(self.recent) > CACHED_PARTS:
            self.recent, self.older = {}, self.recent
        missing = parts.difference(self.recent)
        new = list(missing.difference(self.older))
        self.recent.update((p, self.older[p]) for p in missing if p in self.older)
        # The line feed keeps the library from putting a mark before the part.
        self.recent.update(zip(new, (ids[2:] for ids in self.library.encode(["\n" + p for p in new], num_threads=1))))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the piece ids, and the position in the UTF-8 text where each piece's span ends.

        The spans follow one another from position 0; a piece of only the leading mark is empty.
        """
        cut = {i: _PARTS.findall(MARK + t.replace(" ", MARK)) for i, t in enumerate(texts) if t and self.apart and MARK not in t}
        self._learn(set().union(*cut.values()))
        pieces, coded = self.recent.__getitem__, []
        for i, text in enumerate(texts):
            if i in cut:
                ids = np.fromiter(chain.from_iterable(map(pieces, cut[i])), np.int32)
                coded.append((ids, np.cumsum(self.spans[ids], dtype=np.int32) - 1))
            elif text:
                ids = np.array(self.library.encode(text), np.int32)
                _, source = self.normalise(text.encode())
                coded.append((ids, np.array(source, np.int32)[np.cumsum(self.lengths[ids])]))
            else:
                coded.append((np.zeros(0, np.int32), np.zeros(0, np.int32)))
        return coded


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids, ends and decoded for every whole text of ``docs``.

    ``ids`` equal the library's encoding without begin or end ids; piece k covers the bytes from
    ends[k-1] (0 at first) to ends[k] of the UTF-8 text; ``decoded`` is the library's decoding of the
    ids.  A null text is an empty one: no pieces.  ``model_file`` is read where the job is
    started and sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in slices(batches, "text", 2_000_000):
            coded = own.encode([t.decode("utf-8", "replace") for t in utf8(batch.column("text"))])
            offsets = np.cumsum([0, *(len(ids) for ids, _ in coded)]).astype(np.int32)
            ids, ends = (np.concatenate(c) for c in zip(*coded))
            decoded = own.library.decode([ids.tolist() for ids, _ in coded], num_threads=1)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(offsets, ends),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "ids", "ends", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, ends array<int>, decoded string")
