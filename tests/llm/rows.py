"""Small document tables made up for the tests, with odd rows among them."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, id string, fp long, digest string, document int, n long"


def odd_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents 0, 1, ... with these texts, and columns named like those that operators use inside."""
    return spark.createDataFrame([(i, t, None, i, "x", None, 1) for i, t in enumerate(texts)], SCHEMA)


def sentences(count: int, words: int, seed: int = 0) -> list[str]:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeéou") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    return [" ".join(draw.choice(vocabulary) for _ in range(words)) for _ in range(count)]
