"""Packed pieces against the ids that the tokenizers library gives."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from barflow.llm import packing


def test_ids_are_those_of_the_tokenizer(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {100: "a <|endoftext|> b<|endoftext|>", 101: "Übung  macht\tden\n\nMeister 12345 🙂 it's"}
    texts |= {row[0]: row[1] for row in rows if row[0] is not None}
    more = spark.createDataFrame([(i, texts[i]) for i in (100, 101)], "doc_id bigint, text string")
    found = packing.pack_documents(docs.select("doc_id", "text").union(more), packing.read_tokenizer(path))
    pieces = found.where("doc_id is not null").distinct().collect()
    assert {piece.doc_id for piece in pieces} == set(texts)
    for piece in pieces:
        ids = tokenizer.encode(texts[piece.doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        part = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert len(part) == piece.length and zlib.crc32(part.tobytes()) == piece.ids_crc32
