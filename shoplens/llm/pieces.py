"""SentencePiece encoding and decoding with a table of prefixes.

In an encoding by merges, every prefix of a text has one last token, and a
sequence of tokens is the encoding exactly when each neighbouring pair encodes to
itself. So the table of last tokens is filled from left to right: an automaton
names the tokens that end at a position, and the one compatible with the last
token of what precedes it is stored. The ids are then read off backwards.

No token has a space after another character, so texts are cut before spaces and
each different part is encoded once while it stays in a worker's memory. Short parts
are merged pair by pair, which is faster for them than the table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.corpus import documents, slices

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Different text parts that a worker remembers, and the longest such part.
MEMORY, LONGEST = 200_000, 48


class PieceTable(dict):
    """Maps a part of a text to its ids as int32 bytes, encoding it when new."""

    def __init__(self, model: bytes):
        super().__init__()
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.end = sp.eos_id()
        ordinary = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.id = {sp.id_to_piece(i): i for i in ordinary}
        self.score = {sp.id_to_piece(i): sp.get_score(i) for i in ordinary}
        self.byte = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}  # <0x41>
        self.text = [b"" if sp.is_control(i) or sp.is_unknown(i) else sp.id_to_piece(i).replace(SPACE, " ").encode()
                     for i in ids]
        for value, i in self.byte.items():
            self.text[i] = bytes([value])
        self.pairs: dict[tuple[str, str], bool] = {}
        self.ending = ahocorasick.Automaton()
        for piece in self.id:
            self.ending.add_word(piece, piece)
        self.ending.make_automaton()
        # A character that is in no piece stays alone, so texts can be cut there.
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.id))
        self.parts = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if alone
                                else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """The encoding of a short text by merging the best pair again and again."""
        parts, score, none = list(text), self.score.get, float("-inf")
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        key = (left, right)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= MEMORY:
                self.pairs.clear()
            known = self.pairs[key] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def pieces(self, part: str) -> list[str]:
        last = [""] * (len(part) + 1)
        ending: list[list[str]] = [[] for _ in part]
        for at, piece in self.ending.iter(part):
            ending[at].append(piece)
        for at, found in enumerate(ending):
            for piece in found:
                before = at + 1 - len(piece)
                if (last[before] or not before) and self.compatible(last[before], piece):
                    last[at + 1] = piece
                    break
            else:
                last[at + 1] = part[at]  # not in the vocabulary
        out, at = [], len(part)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def __missing__(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.merged(part) if len(part) <= LONGEST else self.pieces(part):
            if piece in self.id:
                ids.append(self.id[piece])
            else:
                ids += [self.byte[b] for b in piece.encode()]
        packed = np.array(ids, np.int32).tobytes()
        if len(part) <= LONGEST:
            if len(self) >= MEMORY:
                self.clear()
            self[part] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """All ids with an end id, as int32 bytes; a null text counts as empty."""
        whole = SPACE + text.replace(" ", SPACE) if text else ""
        return b"".join(map(self.__getitem__, self.parts.findall(whole))) + np.int32(self.end).tobytes()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


_tables: dict[int, PieceTable] = {}


def table(model: bytes) -> PieceTable:
    """The worker's table for a model; it stays for the worker's next tasks."""
    key = hash(model)
    if key not in _tables:
        _tables.clear()
        _tables[key] = PieceTable(model)
    return _tables[key]


def read_model(folder: str | None = None) -> bytes:
    """The model file's bytes; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text``, with an end id. Null and empty texts have
    the end id alone. Other columns stay; an older column named ``ids`` is replaced."""
    kept = [c for c in docs.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = table(model)
        for batch in slices(batches):
            found = [pieces.encode(t) for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            flat = pa.array(np.frombuffer(b"".join(found), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends), flat)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, ids])

    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(run, schema)


def decoded(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids stands for; null ids give null."""
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = table(model)
        for batch in slices(batches):
            texts = pa.array([None if x is None else pieces.decode(x) for x in
                              (row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else None
                               for row in batch.column(ids))], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, text])

    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(text, T.StringType())])
    return docs.mapInArrow(run, schema)


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    model = read_model()
    both = decoded(encoded(documents(spark, base).select("doc_id", "text"), model).drop("text"), model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
