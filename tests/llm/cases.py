"""Small document tables for the tests of the corpus operators. All texts, credentials and personal data are made up."""

import random

SCHEMA = "doc_id long, text string, kept string, size long, row long, id string, score string"


def words(seed: int, n: int) -> str:
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))


BASE = words(1, 120)
PASSAGE = words(2, 60)
TEXTS = [
    None, "", " ", BASE, BASE, BASE.replace(BASE.split()[60], "changed"), words(3, 80) + " " + PASSAGE + ". " + words(4, 90),
    PASSAGE + "\n\n" + words(5, 50), "one two three", "One TWO three", "é ü 日本語 🤷 " * 40, "x" * 5000, words(6, 9000),
    'token = "0123abcd0123abcd0123" mail a.b@mail.example.com from 10.0.0.7', "  a  b \n c\t\td <|endoftext|> e  ",
]


def documents(spark, texts=TEXTS):
    """Rows with columns whose names the operators use themselves; the last row is there twice."""
    rows = [(i, t, "kept", 1, 2, "id", "score") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(3)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
