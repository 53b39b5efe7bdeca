import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = {
    "en": "the of and to in is was with that for river stone over house green".split(),
    "de": "der die und das ist mit von auf ein nicht fluss stein haus über grün".split(),
}


def sentence(rng, lang, length):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "a", "en", "s"]) for _ in range(length))


@pytest.fixture(scope="session")
def rows():
    """Invented documents with nulls, empty and long texts, copies and repeated rows."""
    rng = random.Random(7)
    texts = [(i, sentence(rng, ("en", "de")[i % 2], 15 + i), ("en", "de")[i % 2]) for i in range(60)]
    long = "\n".join(sentence(rng, "en", 30) for _ in range(200))
    texts += [
        (60, texts[14][1], "en"),
        (61, texts[5][1] + " Ende", None),
        (62, None, "en"),
        (63, "", None),
        (64, " \t\n", "de"),
        (65, "a " * 50, "en"),
        (66, long, "en"),
        (67, "x" * 3000, "en"),
        (67, "x" * 3000, "en"),
        (68, sentence(rng, "en", 10) + " " + " ".join(long.split()[100:160]), "en"),
        (None, "no id here", None),
    ]
    return [(i, text, lang, f"src{(i or 0) % 3}", len(text or "")) for i, text, lang in texts]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """``rows`` with columns whose names the operators might use themselves."""
    frame = spark.createDataFrame(rows, SCHEMA)
    extra = ("key", "hash", "version", "label", "row", "words", "shares", "n_removed", "first")
    return frame.selectExpr("*", *(f"'extra' as {name}" for name in extra)).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
