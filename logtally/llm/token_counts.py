"""Token counts of whole texts by a trained tokenizer."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import prefer_small_batches
from logtally.shipping import ship_by_value

ship_by_value(__name__)

BATCH_CHARS = 1 << 20
"""Texts, and words for the tokenizer, are taken in batches of about this many characters."""

KNOWN_WORDS = 400_000


def batches_by_size(texts: Iterator[str], most: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Lists of texts that end once they hold ``most`` characters."""
    batch, held = [], 0
    for text in texts:
        batch.append(text)
        held += len(text)
        if held >= most:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class TokenCounter:
    """Counts tokens; texts are split at spaces, where no token, character or special string goes on."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [text.split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for words in batches_by_size(iter(set(chain.from_iterable(split)).difference(self.known))):
            coded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            self.known.update(zip(words, map(len, coded), strict=True))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def token_counter(spark: SparkSession, tokenizer_path: str):
    """Column function from a text to its number of tokens.

    ``tokenizer_path`` names a tokenizer file of the ``tokenizers`` library (``.json``)
    that drops white space between words. Nothing is added to, cut off or padded in the
    texts; strings of special tokens inside them count as the library treats them by
    default. Null and empty texts have 0 tokens. Only lengths leave the encoding step.
    """
    prefer_small_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"definition": file.read()})

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "counter" not in shared.value:  # a Python worker keeps it, with the words it knows, for its next task
            shared.value["counter"] = TokenCounter(shared.value["definition"])
        counter = shared.value["counter"]
        for texts in columns:
            whole = (text.as_py() or "" for text in texts)
            yield pa.array([n for batch in batches_by_size(whole) for n in counter.count(batch)], pa.int64())

    return F.arrow_udf(count, "long")
