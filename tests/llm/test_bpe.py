from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderwell.llm.bpe import Vocabulary, decode, encode
from tests.llm.corpus import SCHEMA, odd_texts, rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_text_match_the_tokenizers_library():
    r = random.Random(4)
    letters = "abcdefghij  ABC'st.,!?\n\t  \x1céÉßΣσΩİкЖ漢字1२½²🙂👍🏽́-_<|>"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(80))) for _ in range(3000)]
    texts += ["<|endoftext|>a<|startoftext|> <|EndOfText|>", "aaaaaaaaa aaaa", "it's we'll I'D ''s", "=" * 3000, "", None]
    texts += odd_texts()
    vocabulary, library = Vocabulary.load(PATH), Tokenizer.from_file(PATH)
    ids = vocabulary.encode(pa.array(texts))
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in ids.to_pylist()] == expected
    assert vocabulary.decode(ids).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in expected]


def test_columns_of_a_table(spark):
    vocabulary = Vocabulary.load(PATH)
    docs = spark.createDataFrame(rows(["Hello  World", None, ""]), SCHEMA)
    found = docs.select("doc_id", encode(vocabulary, "text").alias("ids")).withColumn("text", decode(vocabulary, "ids"))
    assert {r.doc_id: r.text for r in found.collect()} == {0: "hello</w> world</w>", 1: "", 2: ""}
    assert docs.limit(0).select(encode(vocabulary, "text")).isEmpty()
