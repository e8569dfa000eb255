"""Token ids of texts, computed inside tasks with a tokenizer file."""

from __future__ import annotations

import functools
import os
import re
import struct

#: Letters of Latin-1, which lower-casing maps one to one, with closing punctuation.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?]*)")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    The ids of a text are then those of its words in a row, so each distinct
    word is encoded once and remembered, up to ``max_words`` words; the rest
    are encoded again when they return.  Ids are little-endian unsigned 32-bit
    integers.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.max_words = max_words
        self.words: dict[str, bytes] = {"": b""}
        # The model reads letters as the byte symbols that the tokenizer's own pre-tokenizer gives.
        symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {ord(x): symbols.pre_tokenize_str(x)[0][0] for x in map(chr, range(0xC0, 0x100))}

    def _stem_ids(self, stem: str) -> bytes:
        """The ids of lower-case Latin-1 letters, which normalisation leaves alone: the model alone finds them."""
        ids = [x.id for x in self.tokenize(stem.translate(self.symbols))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[str]) -> list[str]:
        """Remembers the words and what they were made from, and returns all that is new.

        Words that differ only by case or closing punctuation are encoded through one stem.
        """
        known, new, rest = self.words, [], []
        for word in words:
            plain = PLAIN_WORD.fullmatch(word)
            if not plain:
                rest.append(word)
                continue
            stem, end = plain[1].lower(), plain[2]
            if stem not in known:
                known[stem] = self._stem_ids(stem)
                new.append(stem)
            if end not in known:
                known[end] = self._ids([end])[0]
            if word not in known:
                known[word] = known[stem] + known[end]
                new.append(word)
        known.update(zip(rest, self._ids(rest)))
        return new + rest

    def _ids(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(x.ids)}I", *x.ids) for x in found]

    def encode(self, texts: list[str | None], end_id: int | None = None) -> list[bytes]:
        """The ids of each text, null as empty, with ``end_id`` appended if given."""
        end = b"" if end_id is None else struct.pack("<I", end_id)
        split = [(x or "").replace("\n", " ").replace("\t", " ").split(" ") for x in texts]
        known = self.words
        new = self._learn([x for x in set().union(*split) if x not in known])
        out = [b"".join(map(known.__getitem__, words)) + end for words in split]
        if len(known) > self.max_words:
            for word in new:
                del known[word]
        return out


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file; its remembered words serve all later tasks."""
    return Encoder(path)
