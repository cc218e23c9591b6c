"""Language identification with unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary.  Each language has a probability for every piece,
learnt by expectation maximisation.  A word's probability is the sum over all ways to cut it into
pieces, which a forward pass gives without listing them.  Pieces never span white space, so a text's
probability is the product over its words, and each different word is scored once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import read_table, remainder, text_blocks, tokenizer_file
from fundlens.llm.words import LETTERS, WordTable, flat, letter_words, numbered_words

# Result for texts without a letter.
UNDETERMINED = "und"
# Letters that one scoring step takes; longer words are scored in parts.
PART = 31
# Words whose segmentations are held in memory at once while learning.
FIT_WORDS = 1 << 13
# Probability of a letter that no training text of a language has.
UNSEEN = 1e-8
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
# Bits of a hash that tell at once that most strings are no pieces.
SIEVE_BITS = 20


def letter_matrix(words: list[str]) -> np.ndarray:
    """Code points of the words, each after a word-start mark; rows are padded with zeros."""
    return np.array(["▁" + w for w in words], f"U{PART + 1}").view(np.uint32).reshape(len(words), PART + 1).astype(np.uint64)


def parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words cut into parts of at most ``PART`` letters, and where each word's parts begin."""
    if max(map(len, words), default=0) <= PART:
        return words, np.arange(len(words) + 1)
    return flat([w[i:i + PART] for i in range(0, len(w), PART)] for w in words)


class LanguageModel:
    """Piece probabilities of several languages."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.longest = max(map(len, pieces))
        keys = np.array([self._hash(p) for p in pieces], np.uint64)
        self.keys = np.unique(keys)
        self.chances = np.full((len(self.keys) + 1, len(languages)), 1 / len(self.keys))
        self.single = np.zeros(len(self.keys), bool)
        self.single[np.searchsorted(self.keys, keys[[len(p) == 1 for p in pieces]])] = True
        self.chances[-1] = 0
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[self._sieve_place(self.keys)] = True

    @staticmethod
    def _sieve_place(hashes: np.ndarray) -> np.ndarray:
        return (hashes * HASH_STEP >> np.uint64(64 - SIEVE_BITS)).view(np.int64)

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for ch in piece:
            h = (h * int(HASH_STEP) + ord(ch) + 1) % (1 << 64)
        return h

    def _steps(self, letters: np.ndarray, widths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, length, rows, piece) for each start and length at which some word has a known piece."""
        order = np.argsort(-widths, kind="stable")  # the words that are long enough for a piece come first
        columns = np.ascontiguousarray(letters[order].T) + np.uint64(1)
        longest = int(widths.max(initial=0))
        enough = np.searchsorted(-widths[order], -np.arange(longest + 1), "right")
        for i in range(longest):
            h = np.zeros(enough[i + 1], np.uint64)
            for n in range(1, min(self.longest, longest - i) + 1):
                h = h[:enough[i + n]] * HASH_STEP + columns[i + n - 1, :enough[i + n]]
                rows = np.arange(len(h)) if n == 1 else np.flatnonzero(self.sieve[self._sieve_place(h)])
                at = np.minimum(np.searchsorted(self.keys, h[rows]), len(self.keys) - 1)
                known = self.keys[at] == h[rows]
                if n == 1:
                    yield i, n, order[rows], np.where(known, at, len(self.keys))
                elif known.any():
                    yield i, n, order[rows[known]], at[known]

    def _chance(self, piece: np.ndarray, length: int) -> np.ndarray:
        return np.maximum(self.chances[piece], UNSEEN) if length == 1 else self.chances[piece]

    def forward(self, letters: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Probability of the first i letters of each word, summed over all segmentations, per language."""
        total = np.zeros((letters.shape[1] + 1, len(letters), len(self.languages)))
        total[0] = 1
        for i, n, rows, piece in self._steps(letters, widths):
            total[i + n, rows] += total[i, rows] * self._chance(piece, n)
        return total

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = 4) -> None:
        """Learn from words and how often each language has them."""
        for _ in range(rounds):
            used = np.zeros_like(self.chances)
            for at in range(0, len(words), FIT_WORDS):
                self._count_pieces(words[at:at + FIT_WORDS], counts[at:at + FIT_WORDS], used)
            used[-1] = 0
            used[:-1] += 0.01
            self.chances = used / used.sum(0)

    def _count_pieces(self, words: list[str], counts: np.ndarray, used: np.ndarray) -> None:
        """Add to ``used`` how often each piece is expected in the words, over all their segmentations."""
        letters = letter_matrix(words)
        widths = (letters != 0).sum(1)
        row = np.arange(len(words))
        steps = list(self._steps(letters, widths))
        before = np.zeros((letters.shape[1] + 1, len(words), len(self.languages)))
        before[0] = 1
        for i, n, rows, piece in steps:
            before[i + n, rows] += before[i, rows] * self._chance(piece, n)
        after = np.zeros_like(before)
        after[widths, row] = 1
        whole = counts / before[widths, row]
        for i, n, rows, piece in reversed(steps):
            ahead = self._chance(piece, n) * after[i + n, rows]
            after[i, rows] += ahead
            share = before[i, rows] * ahead * whole[rows]
            for k in range(len(self.languages)):
                used[:, k] += np.bincount(piece, share[:, k], len(used))

    def score(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, per language."""
        cut, starts = parts(words)
        letters = letter_matrix(cut)
        widths = (letters != 0).sum(1)
        total = self.forward(letters, widths)[widths, np.arange(len(cut))]
        return np.add.reduceat(np.log(np.maximum(total, 1e-300)), starts[:-1]).astype(np.float32)


def vocabulary(model_file: str) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model, and every letter that they hold."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.vocab_size())}
    pieces = {p for p in pieces if LETTERS.fullmatch(p.removeprefix("▁") or "a")}
    return sorted(pieces | {ch for p in pieces for ch in p} | {"▁"})


def fit_languages(docs: DataFrame, model_file: str, sample_size: int = 400) -> LanguageModel | None:
    """Learn every language of ``docs`` (``doc_id``, ``text``, ``lang``) from about ``sample_size`` documents of each.

    The sample is chosen by a hash of the id and is the only part that reaches the driver.  Rows without a text or
    a language are left out; without any, there is no model.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_size / n))])
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    languages = sorted(sizes)
    counts = {k: Counter() for k in languages}
    for r in drawn.select("lang", "text").toLocalIterator():
        counts[r["lang"]].update(letter_words(r["text"]))
    cut = {k: Counter() for k in languages}
    for k, seen in counts.items():
        for w, n in seen.items():
            for i in range(0, len(w), PART):
                cut[k][w[i:i + PART]] += n
    words = sorted(set().union(*cut.values()))
    if not words:
        return None
    model = LanguageModel(vocabulary(model_file), languages)
    model.fit(words, np.array([[cut[k][w] for k in languages] for w in words], float))
    return model


def identify(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most likely language of each row of log-probabilities, and its posterior with equal priors."""
    chance = np.exp(scores - scores.max(1, keepdims=True))
    best = chance.argmax(1)
    return best, chance[np.arange(len(best)), best] / chance.sum(1)


def sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the rows of each text; a text without rows gives zeros."""
    total = np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, 0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    A null text, or one without a letter, is undetermined with score 0, as is every text when there is no model.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.score, len(model.languages)) if model else None
        for block in text_blocks(batches):
            words, numbers, starts = numbered_words(block.column(1).to_pylist() if model else [None] * len(block))
            empty = starts[1:] == starts[:-1]
            names, sure = np.full(len(empty), UNDETERMINED, object), np.zeros(len(empty))
            if words:
                best, chance = identify(sums(table.look_up(words)[numbers], starts))
                names = np.where(empty, UNDETERMINED, np.array(model.languages, object)[best])
                sure = np.where(empty, 0.0, chance)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(names, pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the four fifths that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = fit_languages(docs.filter(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
