"""Token ids against the tokenizers library, on texts made up for these tests."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from atelier.llm import tokens
from atelier.llm.tokens import VOCABULARY, encoder


@pytest.mark.parametrize("text", [" " * 1_000_000, "\n" * 1_000_000, "a b" + "\n " * 300_000 + "c<|endoftext|> d", " " * 20_000 + " x"])
def test_long_white_space(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert np.frombuffer(encoder().ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_second_tokenizer_is_loaded_only_for_long_white_space(monkeypatch):
    loaded = []

    class Watched:
        @staticmethod
        def from_file(path):
            loaded.append(path)
            return Tokenizer.from_file(path)

    monkeypatch.setattr(tokens, "Tokenizer", Watched)
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    fresh = tokens.Encoder(path)
    assert fresh.ids("two words  and <|endoftext|>") and not loaded
    assert fresh.ids(" " * 20_000) and fresh.ids("\n" * 20_000)
    assert loaded == [path]


def test_texts_are_encoded_in_one_call(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    fresh, calls = tokens.Encoder(path), []

    class Watched:
        def __init__(self, bpe):
            self.bpe = bpe

        def encode_ordinary(self, text):
            calls.append(text)
            return self.bpe.encode_ordinary(text)

    monkeypatch.setattr(fresh, "_bpe", Watched(fresh._bpe))
    text = " ".join(f"word{i}  and\n {i}," for i in range(5000))
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(fresh.ids(text), "<u4").tolist() == expected
    assert calls == [text]
