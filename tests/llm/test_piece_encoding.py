"""Piece encoding against the sentencepiece library, on texts and on single rows of every odd kind."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import made_up_texts, no_documents, odd_documents
from weir.llm.piece_encoding import encode_pieces, load_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_texts_get_the_ids_of_the_library(spark, library):
    odd = ["<s>a</s><unk>", "a\0b", "▁x ▁", "\n\n  end \n", "ﬁ １２ 中文 😀é", "café " * 3, "1234.50%%%", "x" * 3000, "word, " * 50_000]
    documents, rows = odd_documents(spark, [*made_up_texts(), *odd])
    got = encode_pieces(documents, MODEL).collect()
    assert len(got) == len(rows) and all(r.agrees for r in got)
    texts = {i: text or "" for i, text, *_ in rows}
    for r in got:
        want = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.text == library.decode(want)
    assert encode_pieces(no_documents(spark)).count() == 0


def test_random_characters(library):
    rnd, pieces = random.Random(3), load_pieces(MODEL)
    pool = [*" aeinrst\n\t.,01-'▁", "  ", "é", "ß", "中", "ह", "‍", "́", "﻿", "　", "the", "ing", "\U0010ffff"]
    for _ in range(3000):
        text = "".join(rnd.choice(pool) if rnd.random() < 0.8 else chr(rnd.randrange(1, 0xD800)) for _ in range(rnd.randint(0, 25)))
        ids = pieces.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text)
        assert pieces.decode(ids) == library.decode(library.encode(text))
    pieces.check()
    assert not pieces.disputed


def test_the_best_pair_merges_first(library):
    pieces = load_pieces(MODEL)

    def merge_slowly(symbols):
        """Look at all pairs again after every merge."""
        while pairs := [(pieces.costs[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in pieces.costs]:
            i = min(pairs)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    for word in "▁internationalization ▁aaaaaaaaaaa ▁Geschwindigkeitsbegrenzung xyzzy".split():
        assert pieces.merge(word) == merge_slowly(list(word))


def test_a_segment_that_the_library_encodes_otherwise_is_noted():
    pieces = load_pieces.__wrapped__(MODEL)
    pieces.encode(["one two"])
    pieces["▁two"] = pieces["▁one"]
    pieces.check()
    assert pieces.disputed == {"▁two"}
