"""Subword tokenization of a corpus, materialized once and reused across model passes."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame

from haulview.llm.arrays import binary_array, offsets_from_lengths
from haulview.llm.documents import row_key, text_or_empty
from haulview.llm.tasks import apply_iterator_udf
from haulview.llm.word_cache import MemoizedWordFunction
from haulview.llm.words import Words, to_padded_buffer, encode_utf8
from haulview.sources.scratch import materialize

# Matches a word and its leading space. Long words are chunked because encoding is quadratic.
_WORD_PATTERN = r" ?[^ ]{1,64}"


class SubwordTokenizer:
    """Byte-level BPE tokenizer. The end-of-text token takes the id after the highest rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.end = max(ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.end)
        self.opens_word = np.zeros(self.end + 1, bool)
        self.opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.BinaryArray]:
        """Lowercase each text and encode it as packed token ids, appending an end-of-text token."""
        encoding = tiktoken.Encoding(
            "words",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        encode_words = MemoizedWordFunction(partial(self._encode_words, encoding))
        for texts in batches:
            words = Words.split(texts, lower=True)
            offsets, ids = unpack_ids(encode_words(words.spellings()), self.id_type)
            offsets = offsets[words.offsets]
            ids = np.insert(ids, offsets[1:], self.end)
            yield _pack_ids(offsets + np.arange(len(offsets)), ids)

    def _encode_words(
        self, encoding: tiktoken.Encoding, words: pa.BinaryArray
    ) -> pa.BinaryArray:
        text = b" ".join([b"", *encode_utf8(words)]).decode(errors="replace")
        ids = encoding.encode_to_numpy(text, disallowed_special=()).astype(self.id_type)
        return _pack_ids(np.append(np.flatnonzero(self.opens_word[ids]), len(ids)), ids)


@dataclass(frozen=True)
class EncodedCorpus:
    """Document texts and their token ids."""

    subwords: SubwordTokenizer
    texts: DataFrame
    """``doc_id, text``, with null texts replaced by empty strings."""
    ids: DataFrame
    """``doc_id, key, ids`` for each row of ``texts``. Read the ids with ``unpack_ids``."""

    @classmethod
    def of(cls, docs: DataFrame, ranks: Mapping[bytes, int]) -> Self:
        """Tokenize each text in full. The ids stay materialized until the application ends."""
        tokenizer = SubwordTokenizer(ranks)
        texts = docs.select("doc_id", text_or_empty())
        ids = apply_iterator_udf(tokenizer.encode, "binary", "text").alias("ids")
        return cls(
            tokenizer, texts, materialize(texts.select("doc_id", row_key(), ids))
        )

    def where(self, condition: Column) -> Self:
        """Filter the corpus by a condition on ``doc_id``."""
        return replace(
            self, texts=self.texts.where(condition), ids=self.ids.where(condition)
        )


def unpack_ids(
    packed: pa.BinaryArray, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into row offsets and a flat array of token ids."""
    buffer, starts, lengths = to_padded_buffer(packed)
    offsets = offsets_from_lengths(lengths // id_type.itemsize)
    return offsets, np.frombuffer(
        buffer, id_type, offsets[-1], starts[0] if len(starts) else 0
    )


def _pack_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    return binary_array(offsets * ids.itemsize, ids)
