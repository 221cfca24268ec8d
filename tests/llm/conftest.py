import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: shared passages, near copies, runs of one letter, symbols, none at all."""
    rng = random.Random(7)
    words = ["the", "The", "of,", "naïve", "a", "licence", "x|y", "###", "zebra", "über", "12.5", "and"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(40) for _ in range(3)]
    made = [prose(rng.randrange(1, 60)) + rng.choice([" ", "\n"]) + rng.choice([*shared, ""]) + prose(rng.randrange(5)) for _ in range(120)]
    return [*made, *made[:15], None, "", " \n\t", "a" * 49, "b" * 50, "b" * 120, "one two", "line one\nline one\n\nline one", prose(6000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, ["b", "a", None, "é"][i % 4], "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, score string")
