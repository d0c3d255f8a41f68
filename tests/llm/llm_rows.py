"""Document frames for the corpus tests; all texts are made up."""

import random

ODD = [(None, None), (1, None), (2, ""), (2, ""), (3, " \n\t "), (None, "one two"), (4, "Wort é 漢字 " * 3), (5, "x" * 200_000)]


def docs(spark, rows):
    """(doc_id, text) rows as documents, with columns named as results are."""
    return spark.createDataFrame([(i, t, "en", "src", 7, 8) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_words long, shard long")


def prose(seed: int, words: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(words)]
