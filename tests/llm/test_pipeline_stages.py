"""What the pipeline's filtering stages keep and drop, on invented rows."""

from collections import Counter

from pyspark.sql import functions as F

from barflow.llm import language, simhash


def test_sampled_texts_share_a_dictionary():
    parts = [b"a" * 100, b"b" * 5, b"c" * 1000]
    assert [len(part) for part in language.share_room(parts, 205)] == [100, 5, 100]
    assert language.share_room(parts, 5000) == parts


def test_texts_in_no_known_language_go(docs, rows):
    dictionaries = language.learn_dictionaries(docs)
    kept = Counter(r.doc_id for r in language.keep_identified(docs, dictionaries).collect())
    assert set(dictionaries) == {"de", "en"}
    assert not {62, 63, 64} & set(kept)
    assert sum(kept[i] for i in range(60)) >= 57


def test_without_language_labels_all_texts_stay(docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled, language.learn_dictionaries(unlabelled))
    assert kept.count() == len(rows) and kept.columns == docs.columns


def test_one_document_of_each_group_stays(docs):
    """A document is kept if it has the smallest id of its group; repeated rows share their id."""
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    kept = {r.doc_id for r in simhash.keep_first_of_each(docs).collect() if r.doc_id is not None}
    assert kept == set(groups.values())
    assert 60 not in kept and groups[60] == 14
