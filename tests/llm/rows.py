"""Made-up documents for the tests, odd rows among them."""

import random

SCHEMA = "doc_id long, text string, size long, name string"


def documents(spark, texts):
    """Rows (id, text) with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, -1, "x") for i, t in texts], SCHEMA)


def invented(count=60, seed=5):
    """Texts with copies, near copies, repeated rows, blanks, nulls and one long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 90))] for _ in range(count)]
    rows = [(i, " ".join(w)) for i, w in enumerate(base)]
    for i in range(0, count, 4):
        near = list(base[i])
        near[-1] = "changed"
        rows += [(1000 + i, " ".join(base[i])), (2000 + i, " ".join(near))]
    rows += [(3000, None), (3001, ""), (3002, " \n\t"), (3003, " ".join(words * 30)), (None, "no id here"),
             (3004, "Ünï cödé 日本 |*#"), rows[0], rows[0]]
    return rows
