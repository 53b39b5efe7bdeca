"""I-Match fingerprints: hashes of the telling terms of a text.

Terms that occur in too many documents say little, and those found in only one
are mostly slips. What lies between is split at random into lexicons: into halves
and eighths, so that every such term counts, and small ones besides. A text's terms within one lexicon are sorted and hashed together; the hashes for
all lexicons make up its fingerprint. An edit changes the hashes of those
lexicons only that hold one of the changed terms.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.storage import stored
from barflow.llm.words import read_documents

# The band of inverse document frequencies, as documents that hold a term.
MIN_DOCUMENTS = 2
MAX_SHARE = 0.02

# Small lexicons by the share of terms that each holds: 12 of 1/128, 8 of 1/1024 and
# 12 of 1/8192. The longer a text, the smaller those that an edit leaves as they are.
SMALL_LEXICON = """
    case when hash & 127 < 12 then hash & 127
         when hash & 127 = 127 then 12 + (shiftright(hash, 7) & 7)
         when hash & 127 = 126 and shiftright(hash, 7) & 63 < 12 then 20 + (shiftright(hash, 7) & 63)
    end"""
# For each lexicon, those of a text's sorted ``terms`` that it holds.
LEXICON_TERMS = f"""
    concat(
        transform(sequence(0, 1), i -> filter(terms, hash -> shiftright(hash, 20) & 1 = i)),
        transform(sequence(0, 7), i -> filter(terms, hash -> shiftright(hash, 21) & 7 = i)),
        flatten(transform(
            array(filter(terms, hash -> ({SMALL_LEXICON}) is not null)),
            few -> transform(sequence(0, 31), i -> filter(few, hash -> ({SMALL_LEXICON}) = i)))))"""
EMPTY = "-"


def print_of(terms: str) -> str:
    """SQL for the hashes of all lexicons, null for those without a term, or null if ``terms`` is empty."""
    hashes = f"transform({LEXICON_TERMS}, own -> if(size(own) > 0, hash(own), null))"
    return f"get(transform(array(sort_array({terms})), terms -> if(size(terms) > 0, {hashes}, null)), 0)"


def with_next_text(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``, of the document with the next smaller doc_id.

    The last one is followed by the first. No text may be null. ``marks`` has an array ``mark``
    for some values of doc_id, which comes back as ``mark`` and ``next_mark``. Documents are
    split into ranges of doc_id, sorted each by itself; only each range's first row is passed
    on. Marks are sorted in among the documents, so that texts are shuffled once.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] or []
    bounds = sorted(set(bounds))
    split = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<bigint>")
    below = F.size(F.filter(split, lambda bound: bound < F.col("doc_id")))
    ranged = docs.select("doc_id", "text").unionByName(marks.select("doc_id", "mark"), allowMissingColumns=True)
    ranged = ranged.withColumn("range", F.greatest(below, F.lit(0)))
    within = Window.partitionBy("range").orderBy(F.desc_nulls_last("doc_id"), F.desc_nulls_first("text"))
    marked = F.when(F.col("text").isNull(), F.struct("doc_id", "mark"))
    own_mark = F.when(F.col("marked.doc_id").eqNullSafe(F.col("doc_id")), F.col("marked.mark"))
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ranged.withColumn("marked", F.last(marked, ignorenulls=True).over(so_far))
    rows = rows.filter("text is not null").withColumn("mark", own_mark).drop("marked")
    rows = rows.withColumn("next", F.lead(F.struct("text", "mark")).over(within))
    document = F.when(F.col("text").isNotNull(), F.struct("doc_id", "text"))
    tops = ranged.groupBy("range").agg(F.max(document).alias("top"), F.max(marked).alias("marked"))
    own_mark = F.when(F.col("marked.doc_id").eqNullSafe(F.col("top.doc_id")), F.col("marked.mark"))
    tops = tops.select("range", F.struct("top.text", own_mark.alias("mark")).alias("top"))
    around = Window.orderBy(F.desc("range"))
    last = tops.agg(F.max_by("top", "range").alias("first_of_all"))
    tops = tops.select("range", F.lead("top").over(around).alias("following")).crossJoin(last)
    rows = rows.join(tops, "range").withColumn("next", F.coalesce("next", "following", "first_of_all"))
    return rows.select(
        "doc_id", "text", "mark", F.col("next.text").alias("next_text"), F.col("next.mark").alias("next_mark")
    )


def text_terms(text: Column) -> Column:
    """The hashes of the different lower-case words of ``text``."""
    words = F.array_remove(F.split(F.lower(text), r"[ \t-\r]+"), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def most_documents(documents: int) -> float:
    return max(MIN_DOCUMENTS, MAX_SHARE * documents)


def imatch(texts: DataFrame, counted: DataFrame, documents: int) -> DataFrame:
    """The fingerprint of each text as (key, hashes); texts without any telling term are left out.

    ``texts`` has key and terms, ``counted`` the terms of all ``documents`` that
    make up the corpus. ``hashes`` has a null for each lexicon without a term.
    """
    telling = counted.select(F.explode("terms").alias("hash")).groupBy("hash").count()
    band = F.col("count").between(MIN_DOCUMENTS, most_documents(documents))
    held = texts.select("key", F.explode("terms").alias("hash"))
    held = held.join(telling.filter(band).select("hash"), "hash")
    held = held.groupBy("key").agg(F.collect_list("hash").alias("held"))
    return held.select("key", F.expr(print_of("held")).alias("hashes"))


def likeness(a: str, b: str) -> Column:
    """The share of equal hashes among the lexicons that either fingerprint has terms of."""
    equal = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), x.eqNullSafe(y)))
    used = F.size(F.array_compact(equal))
    return F.size(F.filter(equal, lambda same: same)) / F.nullif(used, F.lit(0))


def written(hashes: Column, text_hash: Column) -> Column:
    """A fingerprint as text: a part for each lexicon, or the whole text's hash if all are empty."""
    parts = F.transform(hashes, lambda h: F.hex(h.cast("bigint").bitwiseAND(0xFFFFFFFF)))
    return F.lower(F.coalesce(F.array_join(parts, ".", EMPTY), F.hex(text_hash)))


def count_terms(texts: DataFrame) -> DataFrame:
    """In how many of ``texts`` (doc_id, text) each term is; and the doc_id, if in one only."""
    terms = texts.select("doc_id", F.explode(text_terms(F.col("text"))).alias("hash"))
    counts = terms.groupBy("hash").agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
    return stored(counts.withColumn("doc_id", F.expr("if(count = 1, doc_id, null)")), "term-counts")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and of the same texts with their last third replaced.

    The replacement is as much from the start of the next document, in
    descending order of doc_id. ``near_edited`` and ``near_next`` compare a
    text's fingerprint with that of its edited form and of the next document.
    Null texts count as empty. Texts with no telling term are like equal texts
    only. Repeated rows come back as often as they are given; extra columns are
    ignored.

    Terms are not sent away to learn which of them tell something. The too
    frequent ones are few, at most 1 / MAX_SHARE times those of an average text,
    and known everywhere; a term found in one document only is sent to that
    document. What is left of a text are its telling terms. Just the words where
    an edited text was cut may be new. They are looked up last, so its
    fingerprint is made both with and without each of them.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts, most = count_terms(docs), most_documents(docs.count())
    frequent = [r.hash for r in counts.filter(F.col("count") > most).select("hash").collect()]
    rare = counts.filter(F.col("count") < MIN_DOCUMENTS).groupBy("doc_id").agg(F.collect_list("hash").alias("mark"))
    texts = with_next_text(docs, rare)
    third = F.floor(F.length("text") / 3).cast("int")
    start = F.expr("left(text, int(length(text) - floor(length(text) / 3)))")
    texts = texts.withColumn("edited", F.concat(start, F.left("next_text", third)))
    none = F.array().cast("array<bigint>")
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.unhex(F.sha2("edited", 256)).alias("edited_sha256"),
        F.xxhash64("text").alias("key"),
        F.xxhash64("edited").alias("edited_key"),
        F.xxhash64("next_text").alias("next_key"),
        *(F.coalesce(name, none).alias(name) for name in ("mark", "next_mark")),
        F.transform(
            F.array(*(text_terms(F.col(name)) for name in ("text", "next_text", "edited"))),
            lambda terms: F.filter(terms, lambda term: ~term.isin(frequent)),
        ).alias("terms"),
    )
    rows = rows.select("*", *(F.col("terms")[i].alias(name) for i, name in enumerate(["text", "next_text", "edited"])))
    rows = rows.withColumn("cut", F.expr("array_except(edited, concat(text, next_text))"))
    rows = rows.withColumn("known", F.expr("array_except(edited, concat(cut, mark, next_mark))"))
    rows = rows.withColumn("hashes", F.expr(print_of("array_except(text, mark)")))
    rows = rows.withColumn("next_hashes", F.expr(print_of("array_except(next_text, next_mark)")))
    # Bit i of ``found`` tells whether the i-th new word is a telling term.
    some = "filter(cut, (term, i) -> shiftright(found, i) & 1 = 1)"
    edited_hashes = F.expr(f"""
        transform(sequence(0, shiftleft(1, size(cut)) - 1), found -> {print_of(f"concat(known, {some})")})""")

    def near(name: str) -> Column:
        # Without a term on either side, only equal texts are alike.
        equal = F.col("key") == F.col(f"{name}_key")
        alike = F.coalesce(likeness("hashes", f"{name}_hashes"), equal.cast("double"))
        return F.when(equal, 1.0).otherwise(alike)

    rows = rows.select(
        *("row", "doc_id", "n_chars", "edited_sha256", "key", "edited_key", "hashes", "cut"),
        near("next").alias("near_next"),
        edited_hashes.alias("edited_hashes"),
    )
    rows = stored(rows, "fingerprints")
    band = counts.filter(F.col("count").between(MIN_DOCUMENTS, most)).select("hash")
    found = rows.select("row", F.posexplode("cut").alias("i", "hash")).join(band, "hash")
    found = found.groupBy("row").agg(F.sum(F.expr("shiftleft(1, i)")).cast("int").alias("found"))
    rows = rows.join(found, "row", "left")
    rows = rows.withColumn("edited_hashes", F.get("edited_hashes", F.coalesce("found", F.lit(0))))
    return rows.select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
        written(F.col("hashes"), F.col("key")).alias("fingerprint"),
        written(F.col("edited_hashes"), F.col("edited_key")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"),
        "near_next",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(read_documents(spark, tables_dir))
