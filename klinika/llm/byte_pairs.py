"""Byte-pair vocabularies as merge ranks.

A tokenizer file's vocabulary can be applied by a library that merges bytes
by rank, several times as fast. Both give the same ids if ids follow the order
of the merges.
"""

from __future__ import annotations

import json

from tokenizers import Tokenizer


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible ones stand for themselves, others follow from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def merge_ranks(tokenizer: Tokenizer, end: bytes = b"") -> dict[bytes, int]:
    """Id of each entry's bytes; ``end`` stands for the vocabulary's mark of a word's end."""
    model, alphabet = json.loads(tokenizer.to_str())["model"], byte_alphabet()
    merged = [model["vocab"]["".join(m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids of the vocabulary must follow the order of its merges")
    suffix, ranks = model["end_of_word_suffix"] or "", {}
    for entry, k in model["vocab"].items():
        last = bool(suffix) and entry.endswith(suffix)
        letters = entry.removesuffix(suffix) if last else entry
        if set(letters) <= alphabet.keys():
            ranks[bytes(map(alphabet.__getitem__, letters)) + last * end] = k
    return ranks
