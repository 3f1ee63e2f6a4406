"""Count the tokens of texts without moving their words between machines.

A tokenizer that drops white space gives a word the same tokens wherever it
stands, so a text's count is the sum over its words. Counts are looked up in
two tiers. The first is a table sent to every worker: the words that the
vocabulary lists whole, which are the frequent ones of the text it was made
from. It has fewer rows than the vocabulary. The second is each worker's own
memory of the words it has encoded so far, of bounded size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.words import Remembered, coded, each, words_of
from flatstar.sources.tables import read_table

TOKEN_LIMIT = 2048


def frequent_words(tokenizer_json: str) -> dict[bytes, int]:
    """Token counts of the words that the vocabulary lists whole."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    words = [w.removesuffix(suffix) for w in tokenizer.get_vocab(False) if w.endswith(suffix) and w.isascii()]
    words = [w for w in words if len(w.split()) == 1]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return {w.encode(): len(e.ids) for w, e in zip(words, encoded)}


def token_count(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """Tokens of each text under a `tokenizers` file that drops white space; 0 for null.

    Nothing is added, cut or padded. The file is read once and sent to the
    workers, so they need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    shared = spark.sparkContext.broadcast((tokenizer_json, frequent_words(tokenizer_json)))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        own_json, frequent = shared.value
        tokenizer = Tokenizer.from_str(own_json)

        def look_up(word: bytes) -> int:
            found = frequent.get(word)
            return len(tokenizer.encode(word.decode(), add_special_tokens=False).ids) if found is None else found

        counts = Remembered(look_up)
        for batch in batches:
            yield pa.array([int(coded(words_of(t), counts, np.int32).sum(dtype=np.int64)) for t in each(batch)], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 2,048 tokens.

    Null and empty texts have 0 of each. Every row is counted by itself.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, path, F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
