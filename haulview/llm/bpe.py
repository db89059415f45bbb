"""Byte-level byte-pair encoding (BPE), run as DuckDB queries within each partition.

A regex pre-tokenizes texts into words. Words missing from the task's cache are exploded to one row
per byte. A recursive query joins these rows to the merge table and merges each word's leftmost
lowest-rank pair until no merges remain. Decoding joins ids to their bytes and concatenates them in
order. No shuffle is required.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from haulview.functions.columns import ColumnOrName, as_column
from haulview.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    offsets_from_parent_indices,
    offsets_from_lengths,
    parent_indices_from_offsets,
    concat_ranges,
    find_run_offsets,
    struct_array,
)
from haulview.llm.tasks import apply_iterator_udf
from haulview.llm.word_cache import MemoizedWordFunction
from haulview.llm.words import encode_utf8
from haulview.plain_sql import load_statement

# Matches contractions, letters, digits, symbols and whitespace. A word includes one leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging one pair per step is quadratic, so longer words merge repeats of a pair in a single step.
LONG_WORD_BYTES = 128

# Bound task memory by limiting the text encoded per batch and the bytes merged per query.
BATCH_BYTES = 2**22
QUERY_BYTES = 2**19

_MERGE_LEFTMOST_SQL = load_statement(__package__, "contract_leftmost_pairs")
_MERGE_REPEATED_SQL = load_statement(__package__, "contract_repeated_pairs")
_DECODE_SQL = load_statement(__package__, "spell_tokens")

# Each task has one core and must not spill to the executor's local disk.
_DATABASE_SETTINGS = {"threads": 1, "temp_directory": ""}

Database = duckdb.DuckDBPyConnection
BatchFunction = Callable[[pa.Array], pa.Array]


class BytePairTokenizer:
    """Encodes and decodes columns using a trained vocabulary's ranks, without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "content": pa.array(list(ranks)),
            }
        )
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        self._merges = pa.table(list(columns), names=["token", "follower", "merged"])

    def encode(self, text: ColumnOrName, packed: bool = False) -> Column:
        """Encode text as token ids. Empty or null text yields no tokens.

        Returns an array or, with ``packed``, the little-endian 32-bit binary format that training
        data loaders read. Invalid UTF-8 is encoded as the replacement character.
        """
        text = as_column(text).cast("string")
        if packed:
            return _map_with_duckdb(self._packing_encoder, "binary", text, BATCH_BYTES)
        return _map_with_duckdb(self._encoder, "array<int>", text, BATCH_BYTES)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode packed or unpacked token ids to bytes. Null yields empty bytes.

        An out-of-vocabulary id fails the job.
        """
        return _map_with_duckdb(self._decoder, "binary", ids, BATCH_BYTES // 4)

    def encode_and_check(self, text: ColumnOrName) -> Column:
        """Return ``token_ids`` and a ``round_trip`` flag, true if they decode to the input bytes.

        This needs one Python worker per task, whereas chaining ``encode`` and ``decode`` needs two.
        """
        schema = "token_ids array<int>, round_trip boolean"
        text = as_column(text).cast("string")
        return _map_with_duckdb(self._checking_encoder, schema, text, BATCH_BYTES // 2)

    def _encoder(self, database: Database) -> BatchFunction:
        database.register("given", self._merges)
        database.execute("CREATE TABLE merges AS SELECT * FROM given")
        encode_words = partial(self._contract, database)
        encode_chunks = MemoizedWordFunction(
            partial(_encode_parts, _words, encode_words)
        )
        return partial(_encode_parts, _split_chunks, encode_chunks)

    def _decoder(self, database: Database) -> BatchFunction:
        database.register("given", self._tokens)
        database.execute(
            "CREATE TABLE spellings AS SELECT token, hex(content) spelling FROM given"
        )
        return partial(_decode_tokens, database)

    def _packing_encoder(self, database: Database) -> BatchFunction:
        encode = self._encoder(database)
        return lambda texts: _pack_ids(encode(texts))

    def _checking_encoder(self, database: Database) -> BatchFunction:
        encode = self._encoder(database)
        decode = self._decoder(database)

        def encode_and_check(texts: pa.Array) -> pa.StructArray:
            ids = encode(texts)
            original = texts.cast(pa.binary()).fill_null(b"")
            return struct_array(
                token_ids=ids, round_trip=pc.equal(decode(ids), original)
            )

        return encode_and_check

    def _contract(self, database: Database, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each word."""
        dict_array = words.dictionary_encode()
        words = dict_array.dictionary
        lengths = pc.binary_length(dict_array.dictionary).to_numpy()
        order = np.argsort(lengths, kind="stable")
        is_long = lengths[order] > LONG_WORD_BYTES
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for start, stop in pairwise(
            find_run_offsets(is_long, np.cumsum(lengths[order]) // QUERY_BYTES)
        ):
            database.register(
                "single_bytes", self._single_bytes(words.take(order[start:stop]))
            )
            statement = _MERGE_REPEATED_SQL if is_long[start] else _MERGE_LEFTMOST_SQL
            merged = database.execute(statement).fetchnumpy()
            offsets = offsets_from_parent_indices(merged["word"], stop - start)
            encoded.append(list_array(offsets, merged["token"]))
        return (
            pa.concat_arrays(encoded).take(np.argsort(order)).take(dict_array.indices)
        )

    def _single_bytes(self, words: pa.Array) -> pa.Table:
        """Explode words to one row per byte. ``follower`` is -1 for a word's last byte."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = offsets_from_lengths(lengths)
        tokens = self._byte_ids[np.frombuffer(b"".join(encode_utf8(words)), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_idx = parent_indices_from_offsets(offsets).astype(np.int32)
        pos = concat_ranges(0, lengths).astype(np.int32)
        return pa.table(
            {"word": word_idx, "place": pos, "token": tokens, "follower": next_tokens}
        )


def _map_with_duckdb(
    setup: Callable[[Database], BatchFunction],
    schema: str,
    column: ColumnOrName,
    batch_bytes: int,
) -> Column:
    """Apply the batch function that ``setup`` builds on a per-partition DuckDB connection."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config=_DATABASE_SETTINGS) as database:
            yield from map(setup(database), batches)

    return apply_iterator_udf(map_batches, schema, column, batch_bytes)


def _decode_tokens(database: Database, sequences: pa.Array) -> pa.BinaryArray:
    """Decode each sequence of token ids to bytes."""
    offsets, ids = _unpack_ids(sequences)
    seq_idx = parent_indices_from_offsets(offsets).astype(np.int32)
    pos = np.arange(len(ids), dtype=np.int32)
    token_table = pa.table({"sequence": seq_idx, "place": pos, "token": ids})
    database.register("placed_tokens", token_table)
    decoded = database.sql(_DECODE_SQL).to_arrow_table()
    if num_unknown := len(ids) - decoded["known"].to_numpy().sum():
        raise ValueError(f"{num_unknown} token ids are not in the vocabulary")
    row_indices = pc.index_in(
        np.arange(len(sequences), dtype=np.int32), decoded["sequence"]
    )
    return decoded["content"].combine_chunks().take(row_indices).fill_null(b"")


def _split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries, detected from ASCII bytes alone.

    Chunks repeat and can be cached, so the slow regex only runs on the few cache misses.
    """
    parts = encode_utf8(texts)
    content = np.frombuffer(b"".join(parts), np.uint8)
    offsets = offsets_from_lengths(list(map(len, parts)))
    is_visible = (content > 0x20) & (content < 0x7F)
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = True
    # Split before a word's leading space (in the same text), after letters, after a lone newline.
    is_boundary[:-2] |= (content[:-1] == ord(" ")) & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[2:-1] |= is_visible[:-2] & (content[1:-1] == ord("\n")) & is_visible[2:]
    boundaries = np.flatnonzero(is_boundary)
    return list_array(
        np.searchsorted(boundaries, offsets), binary_array(boundaries, content)
    )


def _words(chunks: pa.Array) -> pa.ListArray:
    """Pre-tokenize each chunk with ``SPLIT_PATTERN``."""
    split = regex.compile(SPLIT_PATTERN).findall
    matches = [split(chunk.decode(errors="replace")) for chunk in encode_utf8(chunks)]
    return pa.array(matches, pa.list_(pa.binary()))


def _encode_parts(
    cut: BatchFunction, encode: BatchFunction, texts: pa.Array
) -> pa.ListArray:
    """Split each text with ``cut``, encode the parts and concatenate their token ids."""
    part_offsets, parts = flatten_lists(cut(texts))
    offsets, ids = flatten_lists(encode(parts))
    return list_array(offsets[part_offsets], ids)


def _pack_ids(sequences: pa.ListArray) -> pa.BinaryArray:
    offsets, ids = flatten_lists(sequences)
    return binary_array(4 * offsets, ids.to_numpy().astype("<u4"))


def _unpack_ids(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray | pa.Array]:
    """Return the offsets and flattened token ids of a list or packed binary column."""
    if pa.types.is_list(sequences.type):
        return flatten_lists(sequences)
    id_arrays = [np.frombuffer(packed, "<i4") for packed in encode_utf8(sequences)]
    return offsets_from_lengths([len(ids) for ids in id_arrays]), np.concatenate(
        id_arrays
    )
