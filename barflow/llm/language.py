"""Tell the language of texts by how well known text of each language compresses them.

Each language has a zstandard raw-content dictionary made of sample texts. A
text is encoded with every dictionary in turn, and the smallest encoding names
its language. If the runner-up is nearly as small, the answer is not reliable.
"""

import re
from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from barflow.llm.samples import sample_labelled
from barflow.llm.words import read_documents

# The sample is bounded: this many texts per language, and this much of each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 1 << 18

# Texts are encoded in blocks, so that the dictionary counts as much at the end
# of a long text as at its start.
BLOCK_BYTES = 4_096
COMPRESSION_LEVEL = 3
MIN_MARGIN = 0.01
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str | None) -> bytes:
    """``text`` in lower case with everything but letters reduced to single spaces."""
    plain = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return plain.encode() if any(map(str.isalpha, plain)) else b""


def share_room(parts: list[bytes], room: int) -> list[bytes]:
    """``parts`` cut to ``room`` bytes together: each gets an equal share, and what short ones leave."""
    left, cut = room, [b""] * len(parts)
    for done, i in enumerate(sorted(range(len(parts)), key=lambda i: len(parts[i]))):
        cut[i] = parts[i][: left // (len(parts) - done)]
        left -= len(cut[i])
    return cut


def learn_dictionaries(
    labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, dictionary_bytes: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """A dictionary per value of ``lang``, from a bounded sample of ``labelled``.

    ``labelled`` has doc_id, text and lang; rows with a null in any of them are
    ignored. The sample is the texts whose hashed ids come first, and they
    share the dictionary's room.
    """
    texts: dict[str, list[bytes]] = {}
    chosen = sample_labelled(labelled, "lang", sample_texts).orderBy("doc_id", "label", "text")
    start = F.left("text", F.lit(SAMPLE_CHARS)).alias("text")
    for row in chosen.select("label", start).collect():
        texts.setdefault(row.label, []).append(letters_of(row.text))
    joined = {lang: b" ".join(share_room(parts, dictionary_bytes)) for lang, parts in texts.items()}
    return {lang: sample for lang, sample in sorted(joined.items()) if len(sample) >= 8}


def language_of(dictionaries: dict[str, bytes]) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang`` and ``score``.

    ``score`` is the share by which the runner-up's encoding is larger, from 0
    (a tie, which goes to the first name in order) to 1 (no other language is
    known). A text that is null or has no letter is ``und`` with score 0, as is
    every text when no language is known.
    """

    @pandas_udf("lang string, score double")
    def encode_with_each(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = {}
        for lang, sample in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=COMPRESSION_LEVEL)
            encoders[lang] = zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False
            ).compress

        def classify(text: str | None) -> tuple[str, float]:
            plain = letters_of(text)
            if not plain or not encoders:
                return UNKNOWN, 0.0
            blocks = [plain[i : i + BLOCK_BYTES] for i in range(0, len(plain), BLOCK_BYTES)]
            sizes = sorted(
                (sum(len(encode(block)) for block in blocks), lang)
                for lang, encode in encoders.items()
            )
            second = sizes[1][0] if len(sizes) > 1 else float("inf")
            return sizes[0][1], 1 - sizes[0][0] / second

        for batch in texts:
            yield pd.DataFrame([classify(text) for text in batch], columns=["lang", "score"])

    return encode_with_each


def keep_identified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """The rows of ``docs`` whose text is clearly in one of the known languages.

    Texts that are null or have no letter go. If no language is known, nothing can be judged and all rows stay.
    """
    if not dictionaries:
        return docs
    return docs.filter(language_of(dictionaries)(F.col("text"))["score"] >= min_margin)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from four fifths of the labelled ones.

    ``accepted`` is false where the margin is too narrow to rely on.
    """
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_of(learn_dictionaries(docs.filter(~held_out)))(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= MIN_MARGIN).alias("accepted"),
    )
