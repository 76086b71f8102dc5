"""Token counts of whole texts under a SentencePiece model, mostly without running the model.

Most words of a text are entries of the vocabulary.  Which entries also *encode* as one token is
proved once, by encoding every entry alone.  A text then only has to be cut where no token can reach across:
parts that are proved entries count as one, and the library merges what is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from corsia.llm.texts import slices, utf8

MARK = "▁"  # the library's stand-in for a space
#: No token goes past a line feed, nor from another character to a mark.
_PARTS = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")


def _merged(library: sentencepiece.SentencePieceProcessor, parts: list[str]) -> list[int]:
    """Tokens of each part by itself: a line feed before it keeps the mark that starts every text away."""
    return [len(ids) - 2 for ids in library.encode(["\n" + p for p in parts], num_threads=1)]


def whole_tokens(model: bytes) -> frozenset[str] | None:
    """The vocabulary entries that are one token when they stand alone as a part of a text.

    None if the model may change texts or has tokens that reach from one part to the next, so that parts prove nothing.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, kinds = proto.normalizer_spec, (sentencepiece_model_pb2.ModelProto.SentencePiece.NORMAL,
                                          sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED)
    entries = [p.piece for p in proto.pieces if p.type in kinds]
    if (spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
            or not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix
            or not proto.trainer_spec.byte_fallback or not all(_PARTS.fullmatch(e) for e in entries)):
        return None
    return frozenset(e for e, n in zip(entries, _merged(sentencepiece.SentencePieceProcessor(model_proto=model), entries)) if n == 1)


class TokenCounter:
    """Counts tokens as the library of ``model`` does; ``whole`` is what :func:`whole_tokens` proved.

    Parts that had to be merged are remembered, up to about ``memory`` bytes of them.
    """

    def __init__(self, model: bytes, whole: frozenset[str] | None, memory: int = 60_000_000) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole, self.memory = whole, memory
        self.merged: dict[str, int] = {}
        self.held = 0

    def __call__(self, texts: list[str]) -> list[int]:
        if self.whole is None:
            return [len(ids) for ids in self.library.encode(texts, num_threads=1)]
        counts, rest = [], []
        for text in texts:
            parts = _PARTS.findall(MARK + text.replace(" ", MARK)) if text else []
            unproved = list(filterfalse(self.whole.__contains__, parts))
            counts.append(len(parts) - len(unproved))
            rest.append(unproved)
        if self.held > self.memory:
            self.merged, self.held = {}, 0
        new = list(set().union(*rest).difference(self.merged))
        self.merged.update(zip(new, _merged(self.library, new)))
        self.held += sum(map(len, new)) + 120 * len(new)
        return [n + sum(map(self.merged.__getitem__, unproved)) for n, unproved in zip(counts, rest)]


@lru_cache(maxsize=1)
def _counter(model: bytes, whole: frozenset[str] | None) -> TokenCounter:
    return TokenCounter(model, whole)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text of ``docs``, one row per row.

    ``n_tokens`` is the length of the library's encoding without begin or end ids; control strings in a text
    are ordinary text.  A null or empty text has no bytes and no tokens; rows that repeat, also under one id,
    are counted one by one.  Other columns are not read.  ``model_file`` is read where the job is started.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    whole = whole_tokens(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model, whole)
        for batch in slices(batches, "text"):
            texts = utf8(batch.column("text"))
            tokens = counter([t.decode("utf-8", "replace") for t in texts])
            yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
