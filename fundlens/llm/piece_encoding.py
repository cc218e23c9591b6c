"""SentencePiece encoding that keeps the place of every piece in the original text.

The normaliser replaces the longest prefix that the model's compiled character map knows, again and
again, and records for each byte it writes which source byte it came from.  Piece lengths, added up
over the normalised text, then give each piece its span of original bytes.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import read_table, text_blocks, tokenizer_file

SPACE_MARK = "▁".encode()


class CharacterMap:
    """The model's character map: a double-array trie of prefixes and their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.units = struct.unpack(f"<{size // 4}I", blob[4:4 + size])
        self.replacements = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        units, found = self.units, None
        if not units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & (1 << 9)) >> 6)
        node = step(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


class PieceEncoder:
    """Encodes texts with one model and finds the source bytes of each piece."""

    def __init__(self, model_file: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        self.rules = proto.normalizer_spec
        self.characters = CharacterMap(self.rules.precompiled_charsmap)
        self.widths = np.array([1 if p.type == p.BYTE else 0 if p.type == p.CONTROL else len(p.piece.encode()) for p in proto.pieces])
        self.is_byte = np.array([p.type == p.BYTE for p in proto.pieces])
        if not self.is_byte.any():
            raise ValueError("spans need a model with byte pieces, so that every id has a known width")

    def align(self, text: bytes) -> np.ndarray:
        """For each byte of the normalised text, and for its end, the source byte it came from."""
        if not text:
            return np.zeros(1, np.int64)
        if not self.characters.units and not self.rules.remove_extra_whitespaces:
            source = np.arange(len(text))
            source = np.repeat(source, np.where(np.frombuffer(text, np.uint8) == 32, len(SPACE_MARK), 1))
            return np.concatenate([np.zeros(len(SPACE_MARK) * self.rules.add_dummy_prefix, np.int64), source, [len(text)]])
        parts, at = [], 0
        while at < len(text):
            known = self.characters.longest(text, at)
            width = known[0] if known else 1 + sum(text[at] >= x for x in (0xC0, 0xE0, 0xF0))
            parts.append((at, at + width, known[1] if known else text[at:at + width]))
            at += width
        squeeze = self.rules.remove_extra_whitespaces
        source, last_space, end = [0] * (len(SPACE_MARK) * self.rules.add_dummy_prefix), squeeze, len(text)
        if squeeze:
            while parts and not parts[0][2].strip(b" "):
                parts.pop(0)
            while parts and not parts[-1][2].strip(b" "):
                end = parts.pop()[0]
            source = [parts[0][0]] * len(source) if parts else []
        for start, _, put in parts:
            while squeeze and last_space and put.startswith(b" "):
                put = put[1:]
            for byte in put:
                source += [start] * (len(SPACE_MARK) if byte == 32 else 1)
            if put:
                last_space = put.endswith(b" ")
        return np.array([*source, end])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end marks, and the first and past-the-last source byte of each.

        Of the byte pieces that spell one character, the last holds its span and the others are empty.
        """
        ids = np.array(self.model.encode(text, add_bos=True, add_eos=True), np.int32)
        source = self.align(text.encode())
        ends = np.minimum(np.cumsum(self.widths[ids]), len(source) - 1)
        starts = np.concatenate([[0], ends[:-1]])
        begin, end = source[starts], source[ends]
        spelled = np.flatnonzero(self.is_byte[ids])
        if len(spelled):
            raw = text.encode()
            same = begin[spelled]
            if not self.characters.units:  # a character starts at its lead byte
                data = np.frombuffer(raw, np.uint8)
                lead = np.maximum.accumulate(np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0))
                same = lead[begin[spelled]]
                last = np.concatenate([same[1:] != same[:-1], [True]])
            else:
                last = np.concatenate([(same[1:] != same[:-1]) | (np.diff(spelled) > 1), [True]])
            begin[spelled], end[spelled] = same, np.where(last, end[spelled], same)
        return ids, begin, end


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text with the original bytes of each piece.

    Returns ``doc_id``, ``ids``, ``starts`` and ``ends``: arrays of equal length; piece i covers the bytes from
    ``starts[i]`` up to ``ends[i]`` of the UTF-8 text.  A null text counts as empty and gives the two marks
    alone.  Repeated rows and null ids pass through; other columns play no part.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [encoder(model_file).encode(t) for t in block.column(1).to_pylist()]
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([r[k] for r in rows]).astype(np.int32))) for k in range(3)]
            yield pa.RecordBatch.from_arrays([block.column(0), *lists], ["doc_id", "ids", "starts", "ends"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>, starts array<int>, ends array<int>")


def encoding_digests(encoded: DataFrame, model_file: str) -> DataFrame:
    """Number of ids, and digests of the ids (little-endian, 32 bits each) and of the text they decode to."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            ids, at = column.values.to_numpy(zero_copy_only=False).astype("<u4"), column.offsets.to_numpy()
            rows = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
            decode = encoder(model_file).model.decode
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(r) for r in rows], pa.int64()),
                pa.array([hashlib.sha256(r.tobytes()).hexdigest() for r in rows], pa.string()),
                pa.array([hashlib.sha256(decode(r.tolist()).encode()).hexdigest() for r in rows], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    return encoding_digests(encode_documents(read_table(spark, base_dir, "documents"), model_file), model_file)
