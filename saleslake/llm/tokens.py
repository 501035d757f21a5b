"""Fast exact encoding of whole texts with a byte-level BPE vocabulary file of the tokenizers library.

The pre-tokeniser of these vocabularies never joins what stands before a single space to what
follows it, so a text can be cut there and its parts encoded alone, with the same ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

#: How byte-level vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space beside other white space is no safe place to cut, one between other characters is.
UNSAFE, SAFE = re.compile(r" \s|\s "), re.compile(r"(?<=\S)(?= \S)")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read once where the job is planned and sent along with its functions."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Token ids of texts as the tokenizers library gives them, special strings inside the text included."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, pre = spec["model"], spec["pre_tokenizer"]
        plain = pre["type"] == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] and not spec["normalizer"]
        if model["type"] != "BPE" or not plain:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.pieces = {bytes(map(byte_of.__getitem__, k)): i for k, i in model["vocab"].items() if k not in self.special}
        self.core = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=self.pieces, special_tokens=self.special)

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit numbers; long texts are encoded in portions."""
        parts = [self.core.encode_to_numpy(part, allowed_special="all") for part in portions(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def portions(text: str, size: int = 1 << 18) -> Iterator[str]:
    """Cut a long text at safe places into portions of about ``size`` characters."""
    at = 0
    while len(text) - at > 2 * size and (cut := SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def words(text: str) -> list[str]:
    """The stretches of a text between safe places, as keys: a space marks the first, which has none before it."""
    if UNSAFE.search(text):
        first, *rest = SAFE.split(text)
        return [" " + first, *[w[1:] for w in rest]]
    found = text.split(" ")
    found[0] = " " + found[0]
    return found


def stretch(word: str) -> str:
    """The stretch of text that a key of ``words`` stands for."""
    return word[1:] if word[:1] == " " else " " + word
