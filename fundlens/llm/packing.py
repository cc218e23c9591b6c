"""Pack tokenised documents into training sequences of a fixed length.

The number of different lengths is bounded by the sequence length, so the packing is planned on a
histogram of lengths and stays small however many documents there are.  The plan follows the linear
grouping scheme: lengths above a threshold are sorted and cut into groups of equal cardinality, each
length is rounded up to the largest of its group, and a linear program over the few rounded sizes
chooses how often to use each combination that fits a sequence.  Actual documents then take the places
of their group, and the short ones fill the gaps by best fit.

Every place in the plan is a run: "documents number r to r+n of length L go to sequences q to q+n at
offset o".  Documents find their run by their rank among those of the same length.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.common import Scratch, read_table, shuffle_partitions, text_blocks, tokenizer_file
from fundlens.llm.shingles import HASHED_BYTES, RunningHash, mixed

# Lengths above this share of a sequence are planned by the linear program.
LARGE_SHARE = 1 / 3
# Rounded sizes in the linear program.
GROUPS = 128
# Token lengths are counted in units of this size when combinations are searched.
UNIT = 16
# Id that ends every document.
END_ID = 1
# Parts of words that an encoder remembers before it starts afresh.
CACHE_PARTS = 1 << 19
# Texts of these characters alone are split here, all others by the tokenizer: Latin letters that keep their length in lower case.
PLAIN = re.compile(r"[\t-\r -\u012f\u0131-\u024f]*")
SPACE, LETTER, NUMBER, OTHER = range(4)
LATIN = [chr(c) for c in range(0x250)]
KINDS = np.array([SPACE if c.isspace() else {"L": LETTER, "N": NUMBER}.get(unicodedata.category(c)[0], OTHER) for c in LATIN], np.uint8)
LOWER_CASE = np.array([ord(c.lower()[0]) for c in LATIN], np.uint64)
LETTER_VALUES = mixed(LOWER_CASE + np.uint64(1)) | np.uint64(1)


def word_parts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts that the tokenizer encodes one by one.

    These are runs of letters, single digits, runs of other signs, and the endings 's 't 're 've 'm 'll 'd.  The last three
    characters must be white space.
    """
    kind = KINDS[codes]
    first = kind != SPACE
    first[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    quote = np.flatnonzero(first & (codes == ord("'")))
    one, two = LOWER_CASE[codes[quote + 1]], LOWER_CASE[codes[quote + 2]]
    is_in = lambda x, letters: np.isin(x, [ord(c) for c in letters])
    size = np.where(is_in(one, "stmd"), 2, np.where((is_in(one, "rv") & is_in(two, "e")) | (is_in(one, "l") & is_in(two, "l")), 3, 0))
    quote, size = quote[size > 0], size[size > 0]
    first[quote + 1] = False
    first[quote + size] = kind[quote + size] != SPACE
    last = (kind[:-1] != SPACE) & (first[1:] | (kind[1:] == SPACE))
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class WordEncoder:
    """Encodes many texts at once; every different part of a word goes through the tokenizer's model only once."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.model = Tokenizer.from_file(tokenizer_path), Tokenizer.from_file(tokenizer_path)
        self.model.normalizer = None
        self.model.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends_part = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_part[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """The known parts: the row of each by its hash, and where the ids of each row begin."""
        self.rows: dict[int, int] = {}
        self.ids, self.begins = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _learn(self, parts: list[str], hashes: list[int]) -> None:
        ids = np.array(self.model.encode_batch_fast([" ".join(parts).lower()], add_special_tokens=False)[0].ids, "<u4")
        self.rows.update(zip(hashes, range(len(self.rows), len(self.rows) + len(hashes))))
        self.begins = np.concatenate([self.begins, len(self.ids) + 1 + np.flatnonzero(self.ends_part[ids])])
        self.ids = np.concatenate([self.ids, ids])

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        joined = "\n".join([*texts, "", "", ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        starts, ends = word_parts(codes)
        different = pa.array(RunningHash(codes, LETTER_VALUES)(starts, ends).view(np.int64)).dictionary_encode()
        hashes, which = different.dictionary.to_pylist(), different.indices.to_numpy()
        if len(self.rows) > CACHE_PARTS:
            self._forget()
        new = [i for i, h in enumerate(hashes) if h not in self.rows]
        if new:
            example = np.zeros(len(hashes), np.int64)
            example[which] = np.arange(len(which))
            at = example[new]
            self._learn([joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], [hashes[i] for i in new])
        row = np.fromiter(map(self.rows.__getitem__, hashes), np.int64, len(hashes))[which]
        sizes = self.begins[row + 1] - self.begins[row]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.begins[row] - total[:-1], sizes)].tobytes()
        bounds = 4 * total[np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        plain = [bool(PLAIN.fullmatch(t)) and not any(s in t for s in self.specials) for t in texts]
        quick = iter(self._encode_plain([t for t, p in zip(texts, plain) if p]))
        return [next(quick) if p else np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t, p in zip(texts, plain)]


def word_encoder(tokenizer_path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core already
    return WordEncoder(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token sequence of every document, its end id included, cut only where it exceeds ``capacity``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None  # made for this task alone, because Python workers live on and would keep its memory
        for block in text_blocks(batches, most_bytes=HASHED_BYTES):
            encoder, rows = encoder or word_encoder(tokenizer_path), []
            for doc, ids in zip(block.column(0).to_pylist(), encoder.encode(block.column(1).to_pylist())):
                ids += np.array([END_ID], "<u4").tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which combination of sizes, to meet the demand with the fewest sequences.

    Solves the linear program by column generation and rounds its counts down.
    """
    n, room = len(sizes), capacity // UNIT
    width = -(-sizes // UNIT)
    basis = np.diag(np.maximum(room // width, 1)).astype(float)
    usage = demand / np.diag(basis)
    for _ in range(50 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        best, choice = np.zeros(room + 1), np.full(room + 1, -1)
        useful = np.flatnonzero((price > 0) & (width <= room))
        for c in range(1, room + 1):
            best[c] = best[c - 1]
            fits = useful[width[useful] <= c]
            if len(fits):
                value = best[c - width[fits]] + price[fits]
                k = value.argmax()
                if value[k] > best[c] + 1e-12:
                    best[c], choice[c] = value[k], fits[k]
        if best[room] <= 1 + 1e-7:
            break
        column, c = np.zeros(n), room
        while c > 0:
            if choice[c] < 0:
                c -= 1
            else:
                column[choice[c]] += 1
                c -= width[choice[c]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, usage / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        usage = np.maximum(usage - ratio[out] * change, 0)
        usage[out], basis[:, out] = ratio[out], column
    return [(basis[:, k].astype(int), int(usage[k] + 1e-6)) for k in range(n) if usage[k] >= 1 - 1e-6]


class Plan:
    """Runs of places, and the room that is left in runs of sequences."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.capacity = counts.copy(), capacity
        self.ranks = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int]] = []
        self.gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.open = np.zeros(capacity + 1, bool)

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.places.append((length, int(self.ranks[length]), sequence, offset))
        self.ranks[length] += n
        self.left[length] -= n

    def leave(self, room: int, sequence: int, n: int) -> None:
        if n and room:
            self.gaps[room].append((sequence, n))
            self.open[room] = True

    def best_fit(self, length: int) -> None:
        while n := int(self.left[length]):
            room = length + int(self.open[length:].argmax())
            if not self.open[room]:
                new = -(-n // (self.capacity // length))
                self.leave(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            sequence, count = self.gaps[room].pop()
            self.open[room] = bool(self.gaps[room])
            used = min(n, count)
            self.place(length, used, sequence, self.capacity - room)
            self.leave(room, sequence + used, count - used)
            self.leave(room - length, sequence, used)


def plan_packing(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Places for ``counts[L]`` documents of each length L, and the number of sequences used.

    A place is a row (length, first rank, first sequence, offset); it holds until the next rank of that length.
    """
    plan = Plan(counts, capacity)
    lengths = np.arange(capacity, int(capacity * LARGE_SHARE), -1)
    large = counts[lengths]
    total = int(large.sum())
    if total:
        # Runs (length, number) of each group, longest first, and the size it is rounded up to.
        edges = np.unique(np.linspace(0, total, min(GROUPS, total) + 1).astype(np.int64))
        ends = np.cumsum(large)
        groups = []
        for a, b in zip(edges[:-1], edges[1:]):
            runs = np.minimum(ends, b) - np.maximum(ends - large, a)
            groups.append([[int(lengths[i]), int(runs[i])] for i in np.flatnonzero(runs > 0)])
        sizes = np.array([g[0][0] for g in groups])
        for combination, times in best_combinations(sizes, np.diff(edges).astype(float), capacity):
            slots, todo = np.repeat(np.arange(len(groups)), combination), times
            if not todo:
                continue
            while todo:
                # The longest run of sequences in which every slot takes one length.
                need = {g: int(k) for g, k in zip(*np.unique(slots, return_counts=True))}
                if any(not groups[g] or sum(n for _, n in groups[g]) < k for g, k in need.items()):
                    break
                taken = []
                run = todo
                for g, k in need.items():
                    if groups[g][0][1] >= k:
                        run = min(run, groups[g][0][1] // k)
                    else:
                        run = 1
                for g, k in need.items():
                    for _ in range(k):
                        while not groups[g][0][1]:
                            groups[g].pop(0)
                        take = min(run, groups[g][0][1])
                        taken.append(groups[g][0][0])
                        groups[g][0][1] -= take
                    while groups[g] and not groups[g][0][1]:
                        groups[g].pop(0)
                offset = 0
                for length in taken:
                    plan.place(length, run, plan.sequences, offset)
                    offset += length
                plan.leave(capacity - offset, plan.sequences, run)
                plan.sequences += run
                todo -= run
    for length in range(capacity, 0, -1):
        plan.best_fit(length)
    places = np.array(plan.places, np.int64).reshape(-1, 4)
    return places[np.lexsort((places[:, 1], places[:, 0]))], plan.sequences


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece``, ``length`` and ``ids_crc32``.

    ``pieces`` must be a stored table, as it is read twice.  No sequence exceeds ``capacity``, and the pieces
    of a sequence follow each other without gaps.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length, so at most `capacity` rows
        counts[row["length"]] = row["count"]
    places, _ = plan_packing(counts, capacity)
    keys = (places[:, 0] << 44) + places[:, 1]

    # Ranks within a length: a hot length is dealt over many salts, whose sizes are added up first.
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shuffle_partitions(pieces.sparkSession))))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (salted.groupBy("length", "salt").count()
                    .select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("row", F.row_number().over(own)).join(firsts, ["length", "salt"])
                    .select(*pieces.columns, (F.col("first") + F.col("row") - 1).alias("rank")))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(places[at, 2] + rank - places[at, 1]), pa.array(places[at, 3])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(seat, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Pack every whole document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.
    A null or empty text is a piece of one token, the end id.  Repeated rows are packed as often as they
    occur; an empty table gives an empty result.  Other columns play no part.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    return pack_pieces(scratch.store(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
