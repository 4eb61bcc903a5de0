"""BPE tokenization as column functions. No shuffle is needed, and task memory does not grow with partition size."""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from flatlake.llm.arrays import to_list_array, lengths_to_offsets, slice_by_size
from flatlake.llm.bpe.merging import MergeTable
from flatlake.llm.bpe.splitting import Splitter, split_into_chunks
from flatlake.llm.texts import Bytes, text_slices, sanitize_text

ID_BYTES = 4

_SLICE_BYTES = 4 * 2**20
_DECODE_BATCH_SIZE = 2**18

# Each task clears its cache of encoded chunks once it exceeds this size.
_MAX_CACHE_BYTES = 32 * 2**20
_CACHE_SCHEMA = pa.schema({"chunk": pa.string(), "ids": pa.large_binary()})

# A byte-level vocabulary maps these bytes to themselves and all others to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class BytePairCodec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Produces the same IDs as the ``tokenizers`` library with special token insertion, truncation and padding disabled.
    Special token strings in the input are encoded as those tokens. The tokenizer file is read on the driver and
    rejected if it uses unsupported settings.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self._encoder = _Encoder(config)
        self._decoder = _Decoder(config)

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token IDs, with no text or word length limit. Null is treated as empty."""
        return self._encode_as(text, "array<int>", _to_id_lists)

    def encode_binary(self, text: Column | str) -> Column:
        """Encode each text as packed little-endian uint32 token IDs, the binary format that trainers read."""
        return self._encode_as(text, "binary", Bytes.to_arrow)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token IDs to text, including special tokens.

        Null and unknown IDs are skipped, and a null array is treated as empty. Invalid UTF-8 sequences become the
        replacement character. If the tokenizer has no decoder, the raw token strings are joined with spaces.
        """
        decoder = self._decoder

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in slice_by_size(
                    _list_offsets(id_lists), _DECODE_BATCH_SIZE
                ):
                    yield decoder.decode(id_lists[row_slice])

        return sanitize_text(decode_batches(ids))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the encoded ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        decoder = self._decoder

        def add_decoded_text(ids: Bytes) -> pa.StructArray:
            id_lists = _to_id_lists(ids)
            return pa.StructArray.from_arrays(
                [id_lists, decoder.decode(id_lists)], ["ids", "decoded"]
            )

        result = self._encode_as(
            text, "struct<ids: array<int>, decoded: binary>", add_decoded_text
        )
        return struct(
            result["ids"].alias("ids"),
            sanitize_text(result["decoded"]).alias("decoded"),
        )

    def _encode_as(
        self, text: Column | str, return_type: str, convert: Callable[[Bytes], pa.Array]
    ) -> Column:
        encoder = self._encoder

        @arrow_udf(return_type)
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slices = (
                text_slice
                for texts in batches
                for text_slice in text_slices(texts, _SLICE_BYTES)
            )
            yield from map(convert, encoder.encode(slices))

        return encode_batches(sanitize_text(text))


class _Encoder:
    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        options = [
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if model["type"] != "BPE" or any(options):
            raise ValueError(
                "the tokenizer must be plain BPE, with added tokens that match literally"
            )
        self._splitter = Splitter(config)

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        self._merges = MergeTable(*merges.reshape(-1, 3).T)
        self._inner_symbols = np.array(
            [vocab[char] for char in _build_byte_alphabet()], np.int32
        )
        self._final_symbols = np.array(
            [vocab[char + suffix] for char in _build_byte_alphabet()], np.int32
        )

        self._special_ids = {
            token["content"]: token["id"].to_bytes(ID_BYTES, "little")
            for token in added_tokens
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_within_words = self._splitter.is_one_word(
            pa.array(longest_first, pa.string())
        ).any()

    def encode(self, slices: Iterator[pa.Array]) -> Iterator[Bytes]:
        """Yield the packed token IDs for each slice of texts, encoding chunks only on a cache miss."""
        cache = _CACHE_SCHEMA.empty_table()
        for texts in slices:
            if cache.nbytes > _MAX_CACHE_BYTES:
                cache = _CACHE_SCHEMA.empty_table()
            chunks, chunk_offsets = split_into_chunks(texts)
            dict_encoded = chunks.dictionary_encode()
            indices = pc.index_in(cache["chunk"], dict_encoded.dictionary)
            hits = indices.drop_null().to_numpy()
            cached_ids = cache["ids"].filter(indices.is_valid()).combine_chunks()
            misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
            new_chunks = dict_encoded.dictionary.take(misses)
            new_ids = self._encode_chunks(new_chunks)
            cache = pa.concat_tables(
                [cache, pa.table([new_chunks, new_ids], schema=_CACHE_SCHEMA)]
            )
            ids = Bytes.of(
                _scatter_arrays([hits, misses], [cached_ids, new_ids]).take(
                    dict_encoded.indices
                )
            )
            yield Bytes(ids.data, ids.offsets[chunk_offsets])

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.LargeBinaryArray:
        """Encode single-word chunks (the common case) in bulk, splitting only the remaining chunks individually."""
        is_word = self._splitter.is_one_word(chunks) & ~self._special_within_words
        word_ids = (
            self._encode_words(chunks.filter(is_word))
            .to_arrow()
            .cast(pa.large_binary())
        )
        mixed_chunks = chunks.filter(~is_word).to_numpy(zero_copy_only=False).tolist()
        mixed_ids = pa.array(self._encode_mixed(mixed_chunks), pa.large_binary())
        return _scatter_arrays(
            [np.flatnonzero(is_word), np.flatnonzero(~is_word)], [word_ids, mixed_ids]
        )

    def _encode_mixed(self, chunks: list[str]) -> list[bytes]:
        if not self._special.search("".join(chunks)):
            return self._encode_ordinary(chunks)
        split_chunks = [self._special.split(chunk) for chunk in chunks]
        ordinary_parts = list({part for parts in split_chunks for part in parts[::2]})
        ids_by_part = (
            dict(zip(ordinary_parts, self._encode_ordinary(ordinary_parts)))
            | self._special_ids
        )
        return [b"".join(ids_by_part[part] for part in parts) for parts in split_chunks]

    def _encode_ordinary(self, chunks: list[str]) -> list[bytes]:
        words, word_offsets = [], [0]
        for chunk in chunks:
            words += self._splitter.words(chunk)
            word_offsets.append(len(words))
        ids = self._encode_words(pa.array(words, pa.string()))
        return (
            Bytes(ids.data, ids.offsets[word_offsets])
            .to_arrow()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _encode_words(self, words: pa.StringArray) -> Bytes:
        word_bytes = Bytes.of(words)
        symbols = self._inner_symbols[word_bytes.data]
        last_indices = word_bytes.offsets[1:] - 1
        symbols[last_indices] = self._final_symbols[word_bytes.data[last_indices]]
        tokens, counts = self._merges.apply(symbols, word_bytes.lengths)
        return Bytes(
            tokens.astype("<u4").view(np.uint8), lengths_to_offsets(counts) * ID_BYTES
        )


class _Decoder:
    def __init__(self, config: dict):
        decoder_type = config["decoder"] and config["decoder"]["type"]
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError("the tokenizer must have a byte-level decoder or none")
        codepoint_to_byte = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        vocab = (
            (
                token_id,
                (
                    token.translate(codepoint_to_byte).encode("latin-1")
                    if decoder_type
                    else token.encode()
                ),
            )
            for token, token_id in config["model"]["vocab"].items()
        )
        tokens = dict(
            chain(
                vocab,
                (
                    (token["id"], token["content"].encode())
                    for token in config["added_tokens"]
                ),
            )
        )
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 2)], pa.binary()
        )
        self._separator = b"" if decoder_type else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._tokens) - 1)
        )
        in_vocab = self._tokens.is_valid().to_numpy(zero_copy_only=False)[ids]
        offsets = _list_offsets(id_lists)
        counts = np.diff(offsets - np.searchsorted(np.flatnonzero(~in_vocab), offsets))
        return pc.binary_join(
            to_list_array(self._tokens.take(ids[in_vocab]), counts), self._separator
        )


def _to_id_lists(ids: Bytes) -> pa.ListArray:
    return to_list_array(ids.data.view("<i4"), ids.lengths // ID_BYTES)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _scatter_arrays(indices: list[np.ndarray], values: list[pa.Array]) -> pa.Array:
    """Scatter several arrays into one. Together, ``indices`` must cover each output position exactly once."""
    return pa.concat_arrays(values).take(
        np.argsort(np.concatenate(indices), kind="stable")
    )


def _build_byte_alphabet() -> list[str]:
    unused_codepoints = iter(range(256, 512))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(unused_codepoints))
        for byte in range(256)
    ]
