"""Pack tokenized documents into fixed-capacity training sequences."""

from flatlake.llm.packing.job import Packing, cut_pieces, join_sequences, pack_pieces

__all__ = ["Packing", "cut_pieces", "join_sequences", "pack_pieces"]
