import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from trackwise.llm import bpe, jobs


@pytest.fixture(scope="module")
def path():
    return jobs.word_tokenizer()


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def odd_texts():
    """Made-up texts: special tokens spelled out, odd white space, letters
    whose lower case depends on context, long runs."""
    r = random.Random(3)
    return [None, "", " \n\t ", "ΑΣ ΣΑΣ İstanbul ǅ é ́a a\x1cb", "a<|startoftext|>b<|endoftext|>'s 'S don't",
            "日本語 テスト ①½ 123", "ab" * 3000, *("a" * n for n in range(1, 70)), *("." * n for n in range(1, 40)),
            *("".join(r.choice("abcdefeeteinthanar") for _ in range(r.randint(1, 80))) for _ in range(3000))]


def test_encoder_agrees_with_the_library(path, library):
    with open(path, encoding="utf-8") as f:
        encoder = bpe.WordEncoder(f.read())
    texts = [t or "" for t in odd_texts()]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)] == expected
    encoder.known.clear()
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts[::-1])] == expected[::-1]


def test_columns_encode_and_decode(spark, path, library):
    rows = [(i, t, "clash") for i, t in enumerate(odd_texts()[:20])]
    tokenizer = bpe.load_tokenizer(spark, path)
    df = spark.createDataFrame(rows, "id long, text string, token_ids_of string")
    got = df.withColumn("ids", bpe.encode("text", tokenizer)).withColumn("decoded", bpe.decode("ids", tokenizer))
    for row in got.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert list(row.ids) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert df.limit(0).select(bpe.encode("text", tokenizer)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_of_stored_documents(spark, library, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(repr, map(tuple, jobs.token_digests(spark, tables).collect()))) == sorted(map(repr, expected))
