"""Pack tokenized documents into training sequences using cutting-stock column generation."""

from sitemerge.llm.packing.sequences import assemble_sequences, pack_documents

__all__ = ["assemble_sequences", "pack_documents"]
