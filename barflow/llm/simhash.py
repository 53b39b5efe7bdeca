"""Find near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints are compared through the perfect Golay code, which splits all
23-bit words among 4096 code words. Any two words that differ in at most two
bits have a code word in common among those nearest to them and to their
one-bit neighbours, and no word has more than six such code words.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from barflow.llm.components import component_roots
from barflow.llm.words import lower_words, read_documents

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2

# The fingerprint's three segments: lowest bit and width.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Above this size a bucket's members are linked through shared neighbours.
PAIRED_BUCKET = 64

GOLAY_POLYNOMIAL = 0b110001110101


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 if it has no words."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word divided by the code's polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return rest


def _nearest_errors() -> np.ndarray:
    """For each remainder, the only error of at most three bits that leaves it."""
    flips = np.array([0, *(1 << np.arange(23))])
    errors = np.unique(flips[:, None, None] ^ flips[None, :, None] ^ flips[None, None, :])
    table = np.zeros(1 << 11, np.int64)
    table[_syndromes(errors)] = errors
    return table


def code_words(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """The code word numbers nearest to each word and to its 23 neighbours, one row each."""
    around = words[:, None] ^ np.array([0, *(1 << np.arange(23))])
    return (around ^ errors[_syndromes(around)]) >> 11


@pandas_udf(ArrayType(LongType()))
def bucket_keys(prints: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Keys of which fingerprints at most two bits apart share one at least.

    Two differing bits leave one of three segments the same. The key holds
    that segment whole and a code word near the segment after it.
    """
    errors = _nearest_errors()
    for batch in prints:
        values = batch.to_numpy(np.int64)
        parts = [(values >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
        keys = [
            (((parts[i] << 12)[:, None] | code_words(parts[(i + 1) % 3], errors)) << 2) | i
            for i in range(3)
        ]
        yield pd.Series([np.unique(row) for row in np.concatenate(keys, axis=1)])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) for each row of ``docs``."""

    @pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("print"))


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (print, node) at most ``max_bits`` (0 to 2) apart.

    Members of small buckets are compared in pairs. In large ones that would
    grow with the square, so each member names itself and its 64 one-bit
    neighbours instead. Two prints have a name in common exactly when they are
    at most two bits apart, and one link to the smallest node of a name will do.
    """
    keyed = prints.select("print", "node", F.explode(bucket_keys("print")).alias("key"))
    keyed = keyed.checkpoint()
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    small = keyed.join(sizes.filter(F.col("size") <= PAIRED_BUCKET), "key").drop("size")
    other = small.select("key", F.col("print").alias("other"), F.col("node").alias("b"))
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    pairs = small.join(other, "key").filter((F.col("node") < F.col("b")) & (apart <= max_bits))

    large = keyed.join(sizes.filter(F.col("size") > PAIRED_BUCKET), "key", "left_semi")
    large = large.select("print", "node").distinct()
    flips = F.expr("transform(sequence(-1, 63), bit -> if(bit < 0, 0L, shiftleft(1L, bit)))")
    named = large.select("node", "print", F.explode(flips).alias("flip")).select(
        "node", F.col("print").bitwiseXOR(F.col("flip")).alias("name")
    )
    if max_bits == 2:
        owners = named.groupBy("name").agg(F.min("node").alias("b"))
    else:
        owners = large.select(F.col("print").alias("name"), F.col("node").alias("b"))
        named = named if max_bits else named.limit(0)
    shared = named.join(owners, "name").filter("node <> b")
    return pairs.select("node", "b").union(shared.select("node", "b")).toDF("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each document's fingerprint and group, as (doc_id, fingerprint, component_id).

    Fingerprints at most ``max_bits`` apart are linked, and ``component_id`` is
    the smallest doc_id reachable over such links. Texts without a word, null
    ones included, have fingerprint zero and are linked like any other. Repeated
    rows come back as often as they are given. A row with a null doc_id takes
    its group from the others, or null if none of them has an id.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    roots = component_roots(linked_prints(nodes.dropna(), max_bits))
    groups = nodes.join(roots, "node", "left").select(
        "print", F.coalesce("root", "node").alias("component_id")
    )
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(groups, "print").select(
        "doc_id", hexadecimal.alias("fingerprint"), "component_id"
    )


def keep_first_of_each(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` without those that a near duplicate with a smaller doc_id stands for.

    Rows that repeat a doc_id are one document and share its fate.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    surplus = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word SimHashes differ in at most two bits."""
    return near_duplicates(read_documents(spark, tables_dir), shingle_words=3, max_bits=2)
