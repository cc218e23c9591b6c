"""Toxicity scores from a small convolutional text classifier.

A word is the sum of two hashed embeddings: its own and that of its first letters.  Filters of several
widths slide over the words, and the maximum of each over the whole text feeds one logistic output.
The network learns from every labelled document: in each round, copies of it go through one block of
documents each, and their weights are averaged.  Its threshold is calibrated over all of them for each
language, which a language model recognises from the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fundlens.llm.common import Scratch, free_name, read_table, remainder, text_blocks, tokenizer_file
from fundlens.llm.language import LanguageModel, fit_languages, identify, sums
from fundlens.llm.words import WordTable, numbered_words

BUCKETS = 1 << 15
PREFIX = 4
DIMENSIONS = 16
FILTERS = 8
WIDTHS = (1, 2, 3)
# A hash bucket counts only if so many labelled documents have it; rarer words look all alike.
LEAST_DOCUMENTS = 5
# Labelled documents that one copy of the network learns from in a round.
BLOCK_DOCUMENTS = 1 << 13
# Bytes of text that are scored at once; every word of them takes some 500 bytes meanwhile.
SCORED_BYTES = 1 << 18
# Thresholds are chosen among raw scores rounded to this part of one.
SCORE_STEPS = 1000


def word_buckets(words: list[str]) -> np.ndarray:
    """Two bucket numbers for each word: of the word and of its first letters."""
    hashes = [[zlib.crc32(w.encode()) for w in words], [zlib.crc32(b"^" + w[:PREFIX].encode()) for w in words]]
    return (1 + np.array(hashes, np.int64).T % (BUCKETS - 1)).astype(np.int32)


def word_table(languages: LanguageModel | None, most_words: int = 1 << 18) -> WordTable:
    """Remembers the two buckets of each word, followed by its score in each language."""
    if not languages:
        return WordTable(word_buckets, 2, most_words)
    return WordTable(lambda words: np.concatenate([word_buckets(words), languages.score(words)], 1), 2 + len(languages.languages), most_words)


def spoken(rows: np.ndarray, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of the language of each text, from the rows of a ``word_table``; 0 if that knows no languages."""
    if rows.shape[1] == 2:
        return np.zeros(len(starts) - 1, np.int64)
    return identify(sums(rows[:, 2:][numbers], starts))[0]


class ToxicityModel:
    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.output = rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.useful = np.zeros(BUCKETS, bool)
        self.thresholds: np.ndarray = np.zeros(1)
        self.languages: LanguageModel | None = None

    def responses(self, buckets: np.ndarray) -> np.ndarray:
        """What each word, given by its buckets, adds to each filter at each place of its window."""
        vectors = (self.embedding[buckets] * self.useful[buckets][..., None]).sum(1)
        return np.concatenate([vectors @ f[j] for f in self.filters for j in range(len(f))], 1)

    def pooled(self, responses: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Largest response of each filter over each text; windows run on into empty places after its end."""
        n, pad = len(responses), WIDTHS[-1]
        lengths = np.diff(starts)
        spaced = np.zeros((n + pad * len(lengths), responses.shape[1]), responses.dtype)
        first = starts[:-1] + pad * np.arange(len(lengths))
        spaced[np.arange(n) + pad * np.repeat(np.arange(len(lengths)), lengths)] = responses
        pools, column = [], 0
        for width in WIDTHS:
            total = np.zeros((len(spaced), FILTERS), responses.dtype)
            for j in range(width):
                total[:len(spaced) - j] += spaced[j:, column:column + FILTERS]
                column += FILTERS
            ends = first + lengths + 1
            bounds = np.stack([first, ends], 1).ravel()  # the odd intervals lie between texts
            pools.append(np.maximum.reduceat(total, bounds)[::2])
        return np.maximum(np.concatenate(pools, 1) + self.bias, 0)

    def logits(self, responses: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.pooled(responses, starts) @ self.output + self.offset[0]

    def values(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.output, self.offset]

    def rows(self) -> np.ndarray:
        """All weights as rows of ``DIMENSIONS`` numbers, those of the embedding first."""
        rest = np.concatenate([v.ravel() for v in self.values()[1:]])
        return np.concatenate([self.embedding, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def set_rows(self, rows: np.ndarray) -> None:
        self.embedding[:] = rows[:BUCKETS]
        rest, at = rows[BUCKETS:].ravel(), 0
        for v in self.values()[1:]:
            v[...] = rest[at:at + v.size].reshape(v.shape)
            at += v.size

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, class_weights: np.ndarray, seed: int, passes: int = 1,
              batch: int = 64, rate: float = 0.01) -> None:
        """Go through texts, given by their words' buckets, with Adam; each step follows the window that gave a filter its maximum."""
        pad = np.zeros((WIDTHS[-1], 2), np.uint16)
        buckets = [np.concatenate([np.where(self.useful[b], b, 0), pad]) for b in texts]
        weight = class_weights[labels].astype(np.float32)
        values = self.values()
        memory = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        rng, step = np.random.default_rng(seed), 0
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                rows = np.concatenate([buckets[i] for i in chosen])
                starts = np.cumsum([0, *[len(buckets[i]) for i in chosen]])
                vectors = self.embedding[rows].sum(1)
                peaks, places = [], []
                for width, f in zip(WIDTHS, self.filters):
                    total = sum(np.pad(vectors[j:] @ f[j], ((0, j), (0, 0))) for j in range(width))
                    place = np.stack([a + total[a:b - WIDTHS[-1] + 1].argmax(0) for a, b in zip(starts[:-1], starts[1:])])
                    places.append(place)
                    peaks.append(np.take_along_axis(total, place, 0))
                hidden = np.concatenate(peaks, 1) + self.bias
                active = np.maximum(hidden, 0)
                error = (1 / (1 + np.exp(-(active @ self.output + self.offset[0]))) - labels[chosen]) * weight[chosen] / len(chosen)
                back = error[:, None] * self.output * (hidden > 0)
                grads = [np.zeros_like(v) for v in values]
                grads[-3], grads[-2], grads[-1] = back.sum(0), active.T @ error, np.array([error.sum()])
                for k, (width, f, place) in enumerate(zip(WIDTHS, self.filters, places)):
                    g = back[:, k * FILTERS:(k + 1) * FILTERS]
                    for j in range(width):
                        grads[1 + k][j] = np.einsum("df,dfe->ef", g, vectors[place + j])
                        to_words = (g[..., None] * f[j].T).reshape(-1, DIMENSIONS)
                        for side in (0, 1):
                            np.add.at(grads[0], rows[(place + j).ravel(), side], to_words)
                grads[0][0] = 0
                step += 1
                for value, grad, (mean, square) in zip(values, grads, memory):
                    mean += 0.1 * (grad - mean)
                    square += 0.001 * (grad * grad - square)
                    value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray, language: np.ndarray) -> None:
        """Threshold of each language, between the scores that best part its toxic and clean documents.

        Each entry stands for ``clean`` and ``toxic`` documents of one language with the same score.
        """
        def best(own: np.ndarray) -> float:
            x, at = np.unique(logits[own], return_inverse=True)
            no, yes = np.bincount(at, clean[own]), np.bincount(at, toxic[own])
            right = np.cumsum(no) / no.sum() - np.cumsum(yes) / yes.sum()
            ties = np.flatnonzero(right[:-1] >= right[:-1].max(initial=-1) - 1e-12)
            return float((x[ties[0]] + x[ties[-1] + 1]) / 2) if len(ties) else float(x[0])

        overall = best(np.ones(len(logits), bool))
        self.thresholds = np.full(len(self.languages.languages) if self.languages else 1, overall)
        for k in range(len(self.thresholds)):
            own = language == k
            if min(toxic[own].sum(), clean[own].sum()) >= 20:
                self.thresholds[k] = best(own)

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """Scores texts; remembers the buckets and language scores of their words."""

    def __init__(self, model: ToxicityModel):
        self.model, self.table = model, word_table(model.languages)

    def logits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Raw score and number of the language of each text."""
        words, numbers, starts = numbered_words(texts)
        rows = self.table.look_up(words)
        responses = self.model.responses(rows[:, :2].astype(np.int32))
        return self.model.logits(responses[numbers], starts), spoken(rows, numbers, starts)

    def score(self, texts: list[str | None]) -> np.ndarray:
        logits, language = self.logits(texts)
        return 1 / (1 + np.exp(np.clip(self.model.thresholds[language] - logits, -60, 60)))


def labelled_examples(docs: DataFrame, marks: DataFrame, blocks: int, languages: LanguageModel | None) -> DataFrame:
    """Every document with a label: its block, label, recognised language and the buckets of all its words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(languages)
        for block in text_blocks(batches, 1, SCORED_BYTES):
            words, numbers, starts = numbered_words(block.column(1).to_pylist())
            rows = table.look_up(words)
            buckets = rows[:, :2].astype(np.uint16)[numbers]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array([buckets[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
                                              block.column(2), block.column(3), pa.array(spoken(rows, numbers, starts).astype(np.int32))],
                                             ["doc_id", "words", "toxic", "block", "language"])

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    return docs.select("doc_id", "text").join(marks, "doc_id").select(
        F.col("doc_id").cast("bigint"), "text", F.col("toxic").cast("int"), block.alias("block")).mapInArrow(
        encode, "doc_id bigint, words binary, toxic int, block int, language int")


def unpacked(words: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The buckets of each example, which stay in the memory of the column."""
    return [np.frombuffer(w.as_buffer(), np.uint16).reshape(-1, 2) for w in words]


def document_counts(examples: DataFrame) -> np.ndarray:
    """How many examples have each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for w in unpacked(batch.column(0)):
                seen[np.unique(w)] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["bucket", "n"])

    found = examples.select("words").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def learn_round(examples: DataFrame, model: ToxicityModel, class_weights: np.ndarray, seed: int, passes: int) -> None:
    """Let a copy of the network learn from each block, and average each weight over the copies that used it."""
    start = model.rows(), model.useful

    def learn(table: pa.Table) -> pa.Table:
        order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
        copy = ToxicityModel()
        copy.set_rows(start[0])
        copy.useful = start[1]
        texts = unpacked(table["words"])
        texts = [texts[i] for i in order]
        copy.learn(texts, table["toxic"].to_numpy()[order], class_weights, seed, passes)
        rows = copy.rows()
        uses = np.full(len(rows), len(texts), np.float64)
        uses[:BUCKETS] = sum(np.bincount(w.ravel(), minlength=BUCKETS) for w in texts)
        used = np.flatnonzero(uses)
        return pa.table([used, uses[used], *rows[used].T.astype(np.float64)], names=["row", "uses", *columns])

    columns = [f"v{i}" for i in range(DIMENSIONS)]
    schema = "row bigint, uses double, " + ", ".join(f"{c} double" for c in columns)
    found = examples.groupBy("block").applyInArrow(learn, schema).groupBy("row").agg(
        *[(F.sum(F.col(c) * F.col("uses")) / F.sum("uses")).alias(c) for c in columns]).toArrow()
    rows = start[0].copy()
    rows[found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], 1)
    model.set_rows(rows)


def score_counts(examples: DataFrame, model: ToxicityModel) -> pa.Table:
    """Clean and toxic examples of each language and rounded raw score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                texts = unpacked(part.column(0))
                logits = model.logits(model.responses(np.concatenate(texts)), np.cumsum([0, *map(len, texts)]))
                steps = np.rint(np.clip(logits, -60, 60) * SCORE_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), pa.array(steps)], ["toxic", "language", "step"])

    return examples.select("words", "toxic", "language").mapInArrow(score, "toxic int, language int, step bigint").groupBy(
        "language", "step").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).toArrow()


def fit_toxicity(docs: DataFrame, labels: DataFrame, model_file: str, visits: int = 60_000) -> ToxicityModel | None:
    """Learn from every document of ``docs`` that has a label.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out.  There is no model unless both labels occur.
    Few documents are gone through up to 12 times, until the network has seen about ``visits``; many, at least twice.
    """
    marks = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    model, scratch = ToxicityModel(), Scratch(docs.sparkSession, "toxicity")
    model.languages = fit_languages(docs, model_file)
    blocks = -(-sum(sizes.values()) // BLOCK_DOCUMENTS)
    examples = scratch.store(labelled_examples(docs, marks, blocks, model.languages), "examples")
    found = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(found) == 2:
        total = sum(found.values())
        model.useful = document_counts(examples) >= min(LEAST_DOCUMENTS, max(2, total // 100))
        model.embedding[0] = 0
        passes = min(12, max(2, -(-visits // total)))
        weights = total / (2 * np.array([found[0], found[1]]))
        if blocks == 1:
            learn_round(examples, model, weights, 1, passes)
        else:
            for k in range(passes):
                learn_round(examples, model, weights, k, 1)
        counts = score_counts(examples, model)
        model.calibrate(counts["step"].to_numpy() / SCORE_STEPS, *[counts[c].to_numpy() for c in ("clean", "toxic", "language")])
    scratch.drop("examples")
    return model if len(found) == 2 else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, score_col: str = "score") -> DataFrame:
    """Add to every row of ``docs`` the toxicity of its whole ``text``, from 0 to 1, as ``score_col``.

    A null or empty text is scored like one without words.  Without a model every score is 0.
    """
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer() if model else None
        for block in text_blocks(batches, at, SCORED_BYTES):
            scores = scorer.score(block.column(at).to_pylist()) if model else np.zeros(len(block))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores, pa.float64())], [*block.schema.names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


def without_toxic(docs: DataFrame, model: ToxicityModel | None, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``most``."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, score).filter(F.col(score) < most).drop(score)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of the four fifths that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = trained_model(spark, base_dir)
    scored = score_toxicity(docs, model).select("doc_id", "score")
    return scored.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def trained_model(spark: SparkSession, base_dir: str) -> ToxicityModel | None:
    """The model that the tables' labels give, but for the fifth of the documents that is held out."""
    seen = remainder(F.col("doc_id"), 5) != 0
    return fit_toxicity(read_table(spark, base_dir, "documents").filter(seen), read_table(spark, base_dir, "labels").filter(seen),
                        tokenizer_file("piece_bpe_32k.model"))
