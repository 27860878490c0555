"""Encode whole texts with a tokenizer file of the ``tokenizers`` library at several times its speed."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import tiktoken

#: How byte-level BPE cuts texts before merging, written with possessive runs, which never backtrack.
PIECES = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: White space as the pattern above reads it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The branch before the last one does backtrack, and gives up after about a million characters. Runs from this length on are cut.
LONG_RUN = 100_000
BEFORE_LAST_SPACE = re.compile(f"(?<![{SPACE}])[{SPACE}]{{{LONG_RUN},}}+(?=[^{SPACE}])")


def parts(text: str) -> list[str]:
    """The text, cut before the last character of each long run of white space that a word follows.

    The pattern cuts there too, so the parts encode to the ids of the whole.
    """
    if len(text) <= LONG_RUN:
        return [text]
    cuts = [0, *[m.end() - 1 for m in BEFORE_LAST_SPACE.finditer(text)], len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes stand for themselves, the rest follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts to the ids that the tokenizer file gives when nothing is put around them.

    The file must hold a byte-level BPE without a normalizer whose ids rise in
    the order of its merges; then the ids are merge ranks, which a rank-based
    encoder needs nothing else for. The file's added tokens keep their own ids
    wherever a text holds them. Each of the ``control`` strings is a token of
    its own too, numbered from the end of the vocabulary.
    """

    def __init__(self, tokenizer_file: str, control: Sequence[str] = ()):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters, cut = byte_letters(), spec["pre_tokenizer"] or {}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in spec["model"]["merges"]]
        if spec["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or merged != sorted(merged) or any(
                t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
        first_free = 1 + max([*spec["model"]["vocab"].values(), *special.values()])
        numbered = special | {text: first_free + i for i, text in enumerate(control)}
        core = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=numbered)._core_bpe
        self._encode = (lambda text: core.encode(text, set(numbered))) if numbered else core.encode_ordinary
        #: Bytes of text that each id stands for.
        self.lengths = np.zeros(first_free + len(control), dtype=np.int64)
        for token, i in [*ranks.items(), *[(text.encode(), i) for text, i in numbered.items()]]:
            self.lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text as little-endian unsigned 32-bit integers."""
        return np.concatenate([np.array(self._encode(part), dtype="<u4") for part in parts(text)])

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and for each the characters where it begins and ends; tokens that share a character both hold it."""
        ids = self.encode(text)
        character = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)  # of each byte, counted from 1
        ends = np.cumsum(self.lengths[ids])
        return ids, np.column_stack([character[ends - self.lengths[ids]] - 1, character[ends - 1]])
