"""Count tokens without materializing them, as the number of initial symbols minus the BPE merges."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ambulytics.llm.arrays import lengths_to_offsets
from ambulytics.llm.documents import text_or_empty
from ambulytics.llm.tokenizer import (
    ChunkCache,
    Vocabulary,
    broadcast_tokenizer,
    split_distinct_chunks,
)
from ambulytics.llm.workers import apply_chunked_udf


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``n_tokens`` column using the tokenizer file at ``tokenizer_path``, without a shuffle.

    BOS and EOS tokens are not added, but a special token that appears in the text counts as one token.
    Null or empty texts have 0 tokens, long texts are not truncated, and all input rows and columns
    are preserved.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _build_token_counter(definition.value).count(batch["text"])

    counts = apply_chunked_udf(
        docs.sparkSession, count_batch, "long", text=text_or_empty()
    )
    return docs.withColumn("n_tokens", counts)


class TokenCounter:
    """Counts tokens for batches of texts, caching counts so that frequent words are merged only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._of_chunks = ChunkCache(
            lambda chunks: list(map(self._count_chunk, chunks))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, indices, offsets = split_distinct_chunks(texts)
        counts = np.array(self._of_chunks(chunks), np.int64)
        return np.diff(lengths_to_offsets(counts[indices])[offsets])

    def _count_chunk(self, chunk: bytes) -> int:
        return sum(map(self._count_word, self._vocabulary.words(chunk)))

    def _count_word(self, word: str | int) -> int:
        if isinstance(word, int):
            return 1
        ids = self._vocabulary.ids
        symbols = [
            *map(ids.__getitem__, word[:-1]),
            ids[word[-1] + self._vocabulary.word_end],
        ]
        return len(symbols) - self._vocabulary.merges.apply(symbols)


@lru_cache(maxsize=1)
def _build_token_counter(definition: bytes) -> TokenCounter:
    return TokenCounter(Vocabulary(definition))
