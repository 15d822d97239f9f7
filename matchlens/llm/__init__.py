"""Operators for preparing text corpora: fingerprints, duplicates, licences, archives, chat, mixing, packing, quality."""
