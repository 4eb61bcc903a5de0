"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file."""

from flatlake.llm.bpe.codec import BytePairCodec, tokenizer_path

__all__ = ["BytePairCodec", "tokenizer_path"]
