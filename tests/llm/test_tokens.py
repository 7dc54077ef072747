"""Encoding by parts against the library's encoding of whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.tokens import PartEncoder, tokenizer_path


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_whole_texts(name):
    library = Tokenizer.from_file(tokenizer_path(name))
    encoder = PartEncoder(tokenizer_path(name))
    assert encoder._rule
    rng = random.Random(11)
    bits = [
        " ", " ", " ", "  ", "\n", "\t ", " \r\n", "\x0b", "\x1c", "\x1d ", "\x85", "\xa0", " ", "​", "　", "\x00",
        "'", "'s", "'ll ", "it's", "a", "B", "Word", "été", "é", "́", "ß", "İ", "ΣΑΣ ", "ς", "漢字", "한", "12", "3",
        "½", "!", "...", "—", "😀", "👩‍👩‍👧", "<|endoftext|>", "<|startoftext|>", "<|", "|>", "_", "x" * 60, "ﬁ", "ǅ", "﻿",
    ]
    texts = ["", " ", "  ", " a", "  a", "a ", "a  ", "a \n b", None]
    texts += ["".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(6000)]
    for text in texts:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, repr(text)
