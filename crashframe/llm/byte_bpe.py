"""Token ids by a byte-level BPE tokenizer, each word encoded once.

Such a tokenizer joins a blank to the word after it and never to the word before
it. A text may therefore be cut before every blank that follows a visible
character, and the parts encoded one by one give the ids of the whole. Parts are
looked up among those already met; only new ones reach the tokenizer.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable

import numpy as np

#: Parts kept per Python worker, some 150 bytes each; beyond that the store starts anew.
KNOWN_PARTS = 1_200_000
#: Longer parts are encoded each time.
KNOWN_CHARS = 40

_CUT = re.compile(r"(?<=\S)(?= )")
_WORD = re.compile(r" ?\S+")
#: A mark after one of these letters always begins a token of its own.
_MARKED = re.compile(r" ?\S*[A-Za-zÀ-ÖØ-öø-ɏ][,.;:!?]")


def _parts(text: str) -> list[str]:
    """The text cut before every blank that follows a visible character."""
    # Blanks and line feeds are the only white space of most texts; if no blank follows any, every blank is a cut.
    if "  " in text or "\n " in text or not text.replace("\n", "").isprintable():
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


class WordEncoder:
    """Encodes texts as ``tokenizer`` does, without added special tokens."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        self.line_feed = tokenizer.encode("\n", add_special_tokens=False).ids

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _learn(self, parts: list[str]) -> None:
        """Encode all plain words in one text with line feeds between them, which never join a word."""
        words = [p for p in parts if _WORD.fullmatch(p)]
        rest = [p for p in parts if not _WORD.fullmatch(p)]
        self.known.update(zip(rest, self._encoded(rest)))
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == self.line_feed[0])
            starts = np.append(0, ends + 1)
            raw = ids.tobytes()
            self.known.update((w, raw[4 * a:4 * b]) for w, a, b in zip(words, starts.tolist(), [*ends.tolist(), len(ids)]))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        cut = [_parts(t) for t in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        new = set().union(*cut).difference(self.known)
        marked = [p for p in new if _MARKED.fullmatch(p)]
        self._learn(list(new.difference(marked).union([p[:-1] for p in marked], ",.;:!?").difference(self.known)))
        self.known.update([(p, self.known[p[:-1]] + self.known[p[-1]]) for p in marked])
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.uint32) for parts in cut]
        for long in [p for p in new if len(p) > KNOWN_CHARS]:
            self.known.pop(long, None)
            self.known.pop(long[:-1], None)
        return found


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids, for the JSON text that defines a tokenizer.

    Tokenizers of another kind than byte-level ones without a prefixed blank
    encode every text whole. The function is kept for the worker's next tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer, settings = Tokenizer.from_str(definition), json.loads(definition)
    before = settings["pre_tokenizer"] or {}
    by_word = (before.get("type") == "ByteLevel" and before.get("use_regex") and not before["add_prefix_space"]
               and settings["normalizer"] is None and not any(t["lstrip"] or t["rstrip"] for t in settings["added_tokens"]))
    if by_word:
        return WordEncoder(tokenizer)
    return lambda texts: [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
