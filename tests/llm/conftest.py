import random

import pytest

DOCS = "doc_id long, text string, source string, kept int, count string"


@pytest.fixture(scope="session")
def invented(spark):
    """Made-up documents: copies, near copies, shared passages, and odd rows.  Two extra columns have names that
    operators use themselves."""
    r = random.Random(3)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "ré", "tu"]) for _ in range(r.randint(1, 4)))
    texts = [" ".join(word() for _ in range(r.randint(5, 300))) for _ in range(60)]
    passage = " ".join(word() for _ in range(40))
    texts += [texts[3], texts[3].replace(" ", "\n "), texts[4] + "\t", texts[5] + " " + word()]
    texts += [f"{word()} {passage} {word()}" for _ in range(5)]
    texts += ["ab " * 400, "ab " * 300, "a" * 90, "a" * 70, "", None, " \n", "x", "É x", "ß" * 30000]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, 1, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def nothing(spark):
    """The same columns without rows."""
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def unkeyed(spark):
    """Made-up rows that lack or repeat an id."""
    rows = [(None, "one two three four", "a", 1, ""), (None, None, None, 1, ""), (7, "one two three four", "a", 1, ""),
            (7, "one two three four", "a", 1, ""), (8, "other words here", None, 1, "")]
    return spark.createDataFrame(rows, DOCS)
