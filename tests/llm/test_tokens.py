import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flatstar.llm.packing import BLOCK, pack, unpack
from flatstar.llm.token_counts import document_token_counts
from flatstar.llm.token_files import WordwiseEncoder, document_token_ids

# Made up for the test: odd spacing, special strings, several scripts.
TEXTS = [
    None, "", " ", "\n\n", "word", " word  two\n three\n\nfour ", "It's 42 km,\tisn't it?", "<|endoftext|> a<|startoftext|>b",
    "Ünïcödé é x  y\x1cz ΣΑΣ İ", "a" * 5000, "日本語 テキスト 🙂", "tab\t tab \t", "one two " * 3000, "x\r\n y\x85z", "word",
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(i * 3 % 16, t, "source") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/none/documents.parquet")
    return folder, {i: t or "" for i, t, _ in rows}


def load(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_equal_the_library(spark, data):
    folder, texts = data
    tokenizer = load("word_bpe_49k.json")
    for row in document_token_counts(spark, folder).collect():
        text = texts[row.doc_id]
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 2048), text[:50]
    assert document_token_counts(spark, f"{folder}/none").count() == 0


def test_files_give_back_every_id_in_order(spark, data):
    folder, texts = data
    tokenizer, start = load("byte_bpe_50k.json"), 0
    rows = sorted(document_token_ids(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(texts, key=lambda x: -1 if x is None else x)
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert document_token_ids(spark, f"{folder}/none").count() == 0


def test_wordwise_ids_equal_the_library():
    tokenizer = load("byte_bpe_50k.json")
    encoder = WordwiseEncoder(tokenizer.to_str())
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**32])
@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, 5 * BLOCK + 7])
def test_packing_is_exact(n, top):
    random = np.random.default_rng(n)
    ids = random.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
    ids[::97] = top - 1
    blocks, starts = pack(ids)
    assert np.array_equal(unpack(blocks, starts, n), ids)
    assert len(starts) == -(-n // BLOCK)
