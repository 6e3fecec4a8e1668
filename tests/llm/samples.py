"""Small tables of made-up texts, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words long"


def made_up_texts(n: int = 60, seed: int = 1) -> list[str]:
    """Random texts of made-up words, then near and exact copies of some of them."""
    rnd = random.Random(seed)
    texts = [" ".join(rnd.choice("abcdefgh") * rnd.randint(1, 3) + str(rnd.randint(0, 99)) for _ in range(rnd.randint(1, 120))) for _ in range(n)]
    for text in texts[: n // 3]:
        words = text.split()
        for _ in range(rnd.randint(1, 4)):
            copy = list(words)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append(rnd.choice([" ", "\n", "\t "]).join(copy))
    return texts


def odd_documents(spark, texts=None):
    """The texts under rising ids, with a null, an empty, a blank, a repeated and an unnamed row, and a clashing column."""
    texts = made_up_texts() if texts is None else texts
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], -1) for i, t in enumerate(texts)]
    n = len(rows)
    rows += [(n, None, "en", "a", -1), (n + 1, "", None, "b", -1), (n + 2, " \n\t", "en", None, -1), rows[0], (None, "no id", "en", "a", -1)]
    return spark.createDataFrame(rows, SCHEMA), rows


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
