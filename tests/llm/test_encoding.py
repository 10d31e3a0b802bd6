"""Ids of texts cut into words against those of whole texts, on texts made up for these tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

import numpy as np

from yardstick.llm.encoding import TextEncoder, encoder as task_encoder

PARTS = ["a", "bc", "The", "É", " ", " ", " ", "\n", "\t", ".", ",", "!", "'s", "'", "’", "12", "-", "_", "(", "é", "é", "İ", "ß", "中", "😀", "K",
         "<|endoftext|>", "<|ENDOFTEXT|>", "...", "\r\n", "\xa0", "\x1d", "\x85", "ſ", "²", "Σς", "İ", "don't"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_have_the_ids_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(9)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(20_000)]
    texts += [" ".join("".join(rng.choices("abcdeéñß", k=rng.randint(1, 9))) + rng.choice(["", "", ",", ".", "\n", "."]) for _ in range(60)) for _ in range(500)]
    encoder, plain = TextEncoder(path), Tokenizer.from_file(path)
    assert encoder.by_word and encoder.folds == name.startswith("word")
    for at in range(0, len(texts), 256):
        part = texts[at:at + 256]
        want = [np.array(own.ids, "<u4").tobytes() for own in plain.encode_batch(part, add_special_tokens=False)]
        assert encoder.encode(part) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_remembered_once_whatever_marks_end_it(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    before = set(encoder.words)
    encoder.encode(["so quixol, quixol. quixol!? quixol"])
    assert len(set(encoder.words) - before - {b"so"}) == 1


def test_words_are_forgotten_with_the_task_and_the_tokenizer_stays():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first = task_encoder(path)
    first.encode(["so quixol"])
    second = task_encoder(path)
    assert b"quixol" in first.words and b"quixol" not in second.words and second.tokenizer is first.tokenizer
