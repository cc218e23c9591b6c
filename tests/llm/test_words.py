"""Words of texts, and the memory that scoring them takes."""

from __future__ import annotations

import numpy as np

from fundlens.llm import toxicity, words
from fundlens.llm.language import LanguageModel


def test_numbers_are_no_letters():
    assert words.letter_words("½ ² ① Ⅷ 42 _ ٣") == []
    assert words.letter_words("x²y Straße 東京3") == ["x", "y", "straße", "東京"]


def test_new_words_are_computed_in_blocks(monkeypatch):
    monkeypatch.setattr(words, "COMPUTED", 10)
    sizes = []

    def lengths(block: list[str]) -> np.ndarray:
        sizes.append(len(block))
        return np.array([[len(w)] for w in block], np.float32)

    table = words.WordTable(lengths, 1, most_words=30)
    for at in range(0, 5_000, 999):
        asked = ["a" * (i % 997) for i in range(at, at + 999)]
        assert table.look_up(asked)[:, 0].tolist() == [len(w) for w in asked]
    assert max(sizes) == 10


def test_long_pieces_count():
    letters = sorted("abcdefghijklmnopqrstuvwxyz▁")
    model = LanguageModel([*letters, "abcdefghijklmnopq"], ["x"])
    plain = LanguageModel([*letters, "zz"], ["x"])
    assert model.score(["abcdefghijklmnopq"])[0, 0] > plain.score(["abcdefghijklmnopq"])[0, 0] + 10


def test_letter_words_of_every_character():
    # Made-up text for the test: each character between letters, and all characters in a row.
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for text in (*("a" + "b".join(every[i:i + 5000]) + "c" for i in range(0, len(every), 5000)), "".join(every[:0x3000])):
        assert words.letter_words(text) == words.LETTERS.findall(text.lower())
    assert words.letter_words("Ab½cd x² ①") == ["ab", "cd", "x"]


def test_numbered_words_are_the_words_of_each_text():
    # Made-up texts for the test.
    plain = ["One two, one-two three!", " two  ONE\n"]
    for texts in (plain, [*plain, None, "", " ", "12 ½", "“Zwei” x²y\u00a0东京。東京 İstanbul ΟΔΟΣ", "end"], [None], []):
        listed, numbers, starts = words.numbered_words(texts)
        assert [[listed[i] for i in numbers[a:b]] for a, b in zip(starts[:-1], starts[1:])] == [words.letter_words(t) for t in texts]


def made_up_texts() -> list[str]:
    """Made-up words for the tests: 200,000 different ones in 20 texts."""
    letters = str.maketrans("0123456789", "abcdefghij")
    return [" ".join(str(i).translate(letters) for i in range(at, at + 10_000)) for at in range(0, 200_000, 10_000)]


def test_toxicity_remembers_words_in_little_memory():
    scorer = toxicity.ToxicityModel().scorer()
    for text in made_up_texts():
        scorer.score([text])
    assert scorer.table.rows.nbytes < 10 << 20


def test_toxicity_computes_each_word_once(monkeypatch):
    computed, buckets = [], toxicity.word_buckets
    monkeypatch.setattr(toxicity, "word_buckets", lambda part: computed.append(len(part)) or buckets(part))
    scorer = toxicity.ToxicityModel().scorer()
    first, again = ([scorer.score([t])[0] for t in made_up_texts()] for _ in range(2))
    assert first == again
    assert sum(computed) == 200_000
