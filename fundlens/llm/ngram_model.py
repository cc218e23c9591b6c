"""Score texts with a Katz backoff language model learnt from the corpus.

Every word and every pair of neighbouring words of the training texts is counted.  Words and pairs seen up to five
times are discounted by the Good-Turing estimate.  The share this frees, and half an observation more, goes to the
unseen followers of a word, by their own frequency; its backoff weight makes each word's followers add up to exactly
one.  All words that training lacks count as one.

Texts are cut into blocks.  A block asks for each of its words and pairs once, however often they occur in it, so
a common one costs no single task more.  The tasks that add up a range of words or pairs answer with the counts
over all blocks.  Backoff weights are joined by word, again with one row per block at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import Scratch, read_table, remainder, shuffle_partitions, text_blocks
from fundlens.llm.shingles import STEP, mixed, word_hashes

# Tokens of a block at least (its last text may exceed them), and tokens for each range of words or pairs.
BLOCK_TOKENS, RANGE_TOKENS = 1 << 20, 1 << 20
# Counts above this are taken as they are.
MOST_DISCOUNTED = 5
# Stand for the end and the start of a text among the word hashes.
END, START = np.uint64(0x1D8E4E27C47D124F), np.uint64(0x6A09E667F3BCC909)
WORDS, PAIRS = 0, 1


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by the end token, and where each text begins."""
    words, starts = word_hashes(texts)
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def discounts(frequencies: np.ndarray) -> np.ndarray:
    """Good-Turing discount of the counts 0 to ``MOST_DISCOUNTED``; ``frequencies[r]`` things were seen r times.

    Where the estimate is undefined or not a discount, a count keeps its full weight.
    """
    out = np.ones(MOST_DISCOUNTED + 1)
    k, n = MOST_DISCOUNTED, frequencies.astype(float)
    if n[1] > 0 and (tail := (k + 1) * n[k + 1] / n[1]) < 1:
        for r in range(1, k + 1):
            if n[r] > 0 and 0 < (d := ((r + 1) * n[r + 1] / n[r] / r - tail) / (1 - tail)) < 1:
                out[r] = d
    return out


def discounted(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= MOST_DISCOUNTED, weight[np.minimum(counts, MOST_DISCOUNTED)], 1.0)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers in few bytes: the bytes of equal rank lie together, compressed."""
    ranks = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(ranks.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    ranks = np.frombuffer(pa.decompress(data[8:], size * 8, "zstd", asbytes=True), np.uint8)
    return ranks.reshape(8, size).T.copy().view(np.int64).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes, as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data).view(np.uint64), dtype=np.uint64)


def word_pairs(words: np.ndarray, own: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token with the one before, and that one's place in ``words``, or -1 at the start of a text."""
    before = np.concatenate([[-1], own[:-1]])
    before[starts] = -1
    return mixed(np.append(words, START)[before] * STEP + words[own]), before


def added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Total count of each distinct key, and the answers to all askers in one array: twice the total, plus 1 for the first that counted the key."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    given = np.concatenate(counts)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, given)
    answers, counted = 2 * total[place], np.flatnonzero(given)
    first = np.full(len(distinct), -1)
    first[place[counted][::-1]] = counted[::-1]
    answers[first[first >= 0]] += 1
    return total, answers


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows that ``is_training`` marks and score all: one row per input row.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (additively smoothed single words) and ``score``, both log10 probabilities of the whole text.  A null
    text is its end token alone.  Repeated rows count as often as they occur.  Without training rows every score is 0.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngrams")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                        F.coalesce(is_training, F.lit(False)).alias("training"))

    def as_block(parts: list[tuple]) -> pa.RecordBatch:
        ids, training, tokens, lengths = zip(*parts)
        words, own = np.unique(np.concatenate(tokens), return_inverse=True)
        return pa.RecordBatch.from_pylist([{"doc_ids": [i for x in ids for i in x], "training": packed(np.concatenate(training)), "lengths": packed(np.concatenate(lengths)),
                                            "words": packed_keys(words), "tokens": packed(own), "n_tokens": len(own), "n_training": int(np.concatenate(training).sum())}],
                                          pa.schema([("doc_ids", pa.list_(pa.int64())), *[(c, pa.binary()) for c in ("training", "lengths", "words", "tokens")], ("n_tokens", pa.int64()), ("n_training", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for some in text_blocks(batches):
            tokens, starts = token_hashes(some.column(1).to_pylist())
            parts.append((some.column(0).to_pylist(), some.column(2).to_numpy(zero_copy_only=False).astype(np.int64), tokens, np.diff(starts)))
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield as_block(parts)
                parts, size = [], 0
        if parts:
            yield as_block(parts)

    blocks = scratch.store(texts.mapInArrow(cut, "doc_ids array<bigint>, training binary, lengths binary, words binary, tokens binary, n_tokens bigint, n_training bigint")
                                .withColumn("block", F.monotonically_increasing_id()), "blocks")
    size = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("n_training"), F.lit(0)).alias("training")).first()
    ranges = max(shuffle_partitions(spark), size["tokens"] // RANGE_TOKENS)
    edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words and pairs of each block, with their counts in its training texts, by range."""
        for batch in batches:
            for block, words, tokens, lengths, training in zip(*[c.to_pylist() for c in batch.columns]):
                words, own, lengths = unpacked_keys(words), unpacked(tokens), unpacked(lengths)
                taught = np.repeat(unpacked(training), lengths)
                pairs, place = np.unique(word_pairs(words, own, np.cumsum(lengths) - lengths)[0], return_inverse=True)
                for kind, keys, at in ((WORDS, words, own), (PAIRS, pairs, place)):
                    counts = np.bincount(at, taught, len(keys)).astype(np.int64)
                    bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
                    full = np.flatnonzero(np.diff(bounds))
                    cuts = [slice(bounds[i], bounds[i + 1]) for i in full]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(full), block)), pa.array(np.full(len(full), kind, np.int32)), pa.array(full.astype(np.int32)),
                        pa.array([packed_keys(keys[c]) for c in cuts], pa.binary()), pa.array([packed(counts[c]) for c in cuts], pa.binary())],
                        ["block", "kind", "range", "keys", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        """Counts over all blocks, for every block that asked; the first row also tells how many keys have which count."""
        keys = [unpacked_keys(k) for k in asked["keys"].to_pylist()]
        total, answers = added_up(keys, [unpacked(c) for c in asked["counts"].to_pylist()])
        parts = np.split(answers, np.cumsum([len(k) for k in keys])[:-1])
        frequencies = np.bincount(np.minimum(total[total > 0], MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)
        return pa.table({"block": asked["block"], "kind": asked["kind"], "range": asked["range"], "counts": pa.array([packed(p) for p in parts], pa.binary()),
                         "total": pa.array([int(total.sum())] + [0] * (len(keys) - 1), pa.int64()),
                         "frequencies": pa.array([frequencies.tolist()] + [None] * (len(keys) - 1), pa.list_(pa.int64()))})

    asked = blocks.select("block", "words", "tokens", "lengths", "training").mapInArrow(ask, "block bigint, kind int, range int, keys binary, counts binary")
    answers = scratch.store(asked.groupBy("kind", "range").applyInArrow(
        answer, "block bigint, kind int, range int, counts binary, total bigint, frequencies array<bigint>"), "counts")
    sums = {r["kind"]: r for r in answers.groupBy("kind").agg(F.sum("total").alias("total"), F.array(
        *[F.coalesce(F.sum(F.col("frequencies")[r]), F.lit(0)) for r in range(MOST_DISCOUNTED + 3)]).alias("frequencies")).collect()}
    frequencies = [np.array(sums[k]["frequencies"] if k in sums else [0] * (MOST_DISCOUNTED + 3)) for k in (WORDS, PAIRS)]
    word_weight, pair_weight = map(discounts, frequencies)
    n_tokens, n_texts = sums[WORDS]["total"] if sums else 0, size["training"]
    floor = n_tokens + 0.5 * (int(frequencies[WORDS].sum()) + 1)
    seen_rarely = np.arange(1, MOST_DISCOUNTED + 1) * frequencies[WORDS][1:MOST_DISCOUNTED + 1]
    unknown = float((seen_rarely * (1 - word_weight[1:])).sum() + 0.5) / (n_tokens + 0.5)

    def settle(block: pa.Table, counts: pa.Table) -> pa.Table:
        """One row per text with all but the backoff weights; what the block's pairs add to these weights; and the texts that need them."""
        row = block.to_pylist()[0]
        words, own, lengths = unpacked_keys(row["words"]), unpacked(row["tokens"]), unpacked(row["lengths"])
        starts = np.cumsum(lengths) - lengths
        hashes, before = word_pairs(words, own, starts)
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        counts = counts.sort_by([("kind", "ascending"), ("range", "ascending")]).select(["kind", "counts"]).to_pylist()
        of_words, of_pairs = (np.concatenate([unpacked(c["counts"]) for c in counts if c["kind"] == k]) for k in (WORDS, PAIRS))
        seen, pairs = of_words >> 1, of_pairs >> 1
        chance = np.where(seen > 0, discounted(seen, word_weight) / (n_tokens + 0.5), unknown)
        leading = np.append(seen, n_texts)  # how often each word, or the start, has a follower
        history, follower = before[first], own[first]
        kept = discounted(pairs, pair_weight)
        score = np.log10(np.where(pairs > 0, kept, chance[follower]) / np.where((pairs > 0) | (leading[history] > 0), leading[history] + 0.5, 1.0))
        add = lambda x: np.add.reduceat(x, starts)

        counted = np.flatnonzero(of_pairs & 1)
        per_word = lambda x: np.bincount(history[counted] % len(leading), x[counted], len(leading))
        freed, covered = per_word(pairs - kept), per_word(chance[follower])
        led = np.flatnonzero(covered)
        names = np.append(words, START).view(np.int64)

        open_ = np.flatnonzero(((pairs == 0) & (leading[history] > 0))[place])
        open_ = open_[np.argsort(before[open_], kind="stable")]
        needed, at = np.unique(before[open_], return_index=True)
        in_text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[open_]
        n, parts = len(lengths), []
        parts.append({"text": pa.array(np.arange(n, dtype=np.int32)), "doc_id": pa.array(row["doc_ids"], pa.int64()), "training": pa.array(unpacked(row["training"]) > 0),
                      "n_tokens": pa.array(lengths), "n_known": pa.array(add((seen > 0).astype(np.int64)[own])),
                      "base_score": pa.array(add(np.log10((seen + 0.5) / floor)[own])), "score": pa.array(add(score[place]))})
        parts.append({"word": pa.array(names[led]), "freed": pa.array(freed[led]), "covered": pa.array(covered[led])})
        parts.append({"word": pa.array(names[needed]), "texts": pa.ListArray.from_arrays(pa.array(np.append(at, len(open_)).astype(np.int32)), pa.array(in_text))})
        tables = [pa.table({f.name: p.get(f.name, pa.nulls(len(next(iter(p.values()))), f.type)) for f in fields}, schema=fields) for p in parts]
        out = pa.concat_tables(tables)
        return out.add_column(0, "block", pa.array(np.full(len(out), row["block"])))

    fields = pa.schema([("text", pa.int32()), ("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                        ("score", pa.float64()), ("word", pa.int64()), ("freed", pa.float64()), ("covered", pa.float64()), ("texts", pa.list_(pa.int32()))])
    settled = scratch.store(blocks.groupBy("block").cogroup(answers.select("block", "kind", "range", "counts").groupBy("block")).applyInArrow(
        settle, "block bigint, text int, doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double, "
                "word bigint, freed double, covered double, texts array<int>"), "settled")
    # The unseen followers' own chances add up to the unknown words' at least; rounding must not take them lower.
    weights = settled.filter("freed is not null").groupBy("word").agg(
        F.log10((F.sum("freed") + 0.5) / F.greatest(1 - F.sum("covered"), F.lit(unknown))).alias("weight"))
    backoff = (settled.filter("texts is not null").select("block", "word", "texts").join(weights, "word")
                      .select("block", F.explode("texts").alias("text"), "weight").groupBy("block", "text").agg(F.sum("weight").alias("weight")))
    return settled.filter("text is not null").drop("word", "freed", "covered", "texts").join(backoff, ["block", "text"], "left").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from the four fifths that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    scored = score_texts(docs, remainder(F.col("doc_id"), 5) != 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
