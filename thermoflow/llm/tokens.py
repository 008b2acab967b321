"""Token ids of whole texts, encoded once per distinct word."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

from thermoflow.llm.common import ASCII_LOWER

# Words a process remembers before it starts over; bounds its memory.
REMEMBERED = 1_200_000
WORDS_AT_ONCE = 1000
# Marks between a letter and white space are always a piece of their own.
# A mark stands first in the pattern, so that the search skips to the next one.
CLOSING_MARK = re.compile(rb"[!-/:-@[-`{-~](?<=[a-z].)[!-/:-@[-`{-~]*(?=[ \n]|\Z)")
# a-z and, in UTF-8, the small letters from U+00DF to U+00FF.
SMALL_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never cross white space.

    Texts are cut at spaces and line feeds, and each distinct piece is encoded
    once, which gives the ids of the whole text because the tokenizer drops
    white space and treats the pieces apart.  It also lower-cases, so A-Z are
    folded first and fewer pieces are distinct; texts that could hold a
    special token's literal text are left as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark_id = min(special)
        self.mark = special[self.mark_id].content
        # Nothing in a word of small letters is normalized or cut, so for such words the same merges go without these steps.
        settings = json.loads(self.tokenizer.to_str())
        self.letters = Tokenizer.from_str(json.dumps(settings | {
            "normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
                {"type": "WhitespaceSplit"},
                {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}))
        suffix = settings["model"]["end_of_word_suffix"]
        vocabulary = self.letters.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        packed = ids.tobytes()
        self.known.update(zip(words, [packed[s:e] for s, e in zip((4 * starts).tolist(), (4 * ends).tolist(), strict=True)],
                              strict=True))

    def _learn(self, words: list[bytes]) -> None:
        simple = list(filter(SMALL_LETTERS.fullmatch, words)) if self.ends_word.any() else []
        runs = [simple[i:i + WORDS_AT_ONCE] for i in range(0, len(simple), WORDS_AT_ONCE)]
        texts = [b" ".join(r).decode() for r in runs]
        for run, found in zip(runs, self.letters.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            self._remember(run, ids, np.concatenate([[0], ends[:-1]]), ends)
        words = [w for w in words if w not in self.known]
        plain = [w for w in words if b"<|" not in w]
        runs = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        for run, ids in zip(runs, self._encode([self.mark.join(w.decode() for w in r) for r in runs])):
            cuts = np.flatnonzero(ids == self.mark_id)
            self._remember(run, ids, np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(ids)]]))
        odd = [w for w in words if b"<|" in w]
        self.known.update(zip(odd, (i.tobytes() for i in self._encode([w.decode() for w in odd]))))

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit little-endian numbers."""
        cut = [(t if b"<|" in t else CLOSING_MARK.sub(rb" \g<0>", t.translate(ASCII_LOWER)))
               .replace(b"\n", b" ").split(b" ") for t in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        found = [list(map(known.get, words)) for words in cut]
        gaps = [[i for i, ids in enumerate(text) if ids is None] for text in found]
        self._learn(list({words[i] for words, gap in zip(cut, gaps) for i in gap}))
        for words, text, gap in zip(cut, found, gaps):
            for i in gap:
                text[i] = known[words[i]]
        return [np.frombuffer(b"".join(text), "<u4") for text in found]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder, which later tasks of a Python worker find warm."""
    return WordEncoder(path)
