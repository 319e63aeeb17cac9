"""Small document tables for the corpus tests. All texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = ["a", "b", "cc", "thé", "river", "stone", "under", "Light", "slow,", "green"]


def random_docs(seed: int, count: int = 40) -> list[tuple[int, str | None]]:
    """Texts of very different lengths over few words, so that passages repeat; some are null,
    empty, blank or exact copies, and ids are in no order."""
    rng = random.Random(seed)
    docs: dict[int, str | None] = {}
    for _ in range(count):
        words = WORDS[: rng.choice([1, 3, len(WORDS)])]
        size = rng.choice([0, 1, 4, 12, 40, 150])
        docs[rng.randrange(10**9)] = "".join(rng.choice(words) + rng.choice([" ", " ", "\n", " \t"]) for _ in range(size))
    texts = list(docs.values())
    docs |= {rng.randrange(10**9): rng.choice(texts) for _ in range(count // 4)}
    docs |= {7: None, -3: "", 11: " \n ", 12: None}
    return list(docs.items())


def doc_table(spark: SparkSession, rows: list[tuple[int, str | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """The same rows with extra columns named like those an operator works with."""
    return docs.selectExpr("*", *[f"'own' as {name}" for name in names])


def alike_texts() -> tuple[str, str]:
    """Two texts of 4,096 letters a and b that polynomial hashes modulo a power of two take for equal:
    the Thue-Morse sequence and its opposite."""
    ones = [i.bit_count() % 2 for i in range(4096)]
    return "".join("ab"[i] for i in ones), "".join("ba"[i] for i in ones)
