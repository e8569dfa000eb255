"""Small document tables, with every odd kind of row, that the tests build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up sentences of invented words."""
    draw = random.Random(seed)
    out = []
    while len(out) < words:
        sentence = [f"w{draw.randrange(vocabulary)}x{draw.randrange(9)}" for _ in range(draw.randint(4, 12))]
        out += [*sentence[:-1], sentence[-1] + "."]
    return " ".join(out[:words]).rstrip(".") + "."


def documents(spark, texts: list[str | None], first_id: int = 0):
    """A documents table with these texts, ids in a row, and columns that bear names the operators use."""
    rows = [(first_id + i, x, "en" if i % 3 else None, f"s{i % 4}", None if x is None else len(x))
            for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null and empty texts, a very long one, copies, a repeated row, a null id, and clashing extra columns."""
    texts = [prose(1, 80), prose(1, 80), None, "", "   \n", "one", prose(2, 30_000), "é ß 日本 <|endoftext|>!", prose(3, 60)]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 8")).union(documents(spark, [prose(4, 50)]).selectExpr(
        "CAST(NULL AS long) AS doc_id", "text", "lang", "source", "n_chars"))
    return docs.selectExpr("*", "'mine' AS shard", "1 AS score", "2 AS n", "3 AS key", "4 AS probability", "5 AS n_removed")


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
