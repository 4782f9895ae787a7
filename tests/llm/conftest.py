import random

import pytest

# Extra columns use names that the operators give to their own.
SCHEMA = "doc_id long, text string, lang string, spans string, row long, ids string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: words of a few syllables, copies, near copies, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["ta", "ri", "no", "mel", "é", "su", "Ka"], k=rng.randint(1, 4)))
    rows = [(i, " ".join(word() for _ in range(rng.choice([3, 40, 120])))) for i in range(40)]
    rows += [(100 + i, rows[7][1]) for i in range(5)]
    base = [word() for _ in range(100)]
    rows += [(200 + i, " ".join([*base[: 10 * i], "changed", *base[10 * i + 1 :]])) for i in range(8)]
    odd = [None, "", " ", "one", "it's  'll\n\n x", "<|endoftext|> a", "日本語 テスト 👍🏽", "x" * 3000, "a b " * 2000]
    return rows + [(300 + i, t) for i, t in enumerate(odd)] + [(300, None), (3, rows[3][1]), (None, "no key here")]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 1, None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
