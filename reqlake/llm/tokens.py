"""Token ids of whole texts, from a ``tokenizers`` vocabulary file.

The vocabulary splits texts at white space, and words into pieces of letters, digits and
signs, before it merges characters, so a piece's ids do not depend on its neighbours.
Arrow finds the distinct pieces of many texts, and each worker keeps the ids of those it has
met, so only new ones reach the library. The result equals ``encode(text,
add_special_tokens=False)`` on the whole text. A text that holds the name of a special token is
given to the library whole.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reqlake.llm.words import split_words

KEPT_PIECES = 250_000  # each takes some 300 bytes in every worker
SLICE_BYTES = 2 << 20  # every byte takes some 40 more while it is encoded
# How the vocabulary file splits normalised text into pieces.
PIECE = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
# Normalising a text of other characters than these changes more than their case.
UNUSUAL = "[^!-~¡-¬®-į]"


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def spaced_pieces(words: pa.Array) -> pa.Array:
    """Each word in lower case with spaces between its pieces; unusual words stay as they are."""
    small = pc.utf8_lower(words)
    plain = pc.replace_substring_regex(small, r"([^\p{L}]+)", r" \1 ")
    mixed = pc.match_substring_regex(small, r"['\p{N}]")  # the full pattern is slow, and only these need it
    parted = pc.if_else(mixed, pc.replace_substring_regex(pc.if_else(mixed, small, ""), PIECE, r"\1 "), plain)
    return pc.if_else(pc.match_substring_regex(words, UNUSUAL), words, parted)


def picked(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of the given rows, end to end, and their offsets."""
    counts = np.diff(offsets)[rows]
    ends = np.concatenate(([0], np.cumsum(counts)))
    return flat[np.repeat(offsets[rows] - ends[:-1], counts) + np.arange(ends[-1])], ends


class TextEncoder:
    """Encodes texts piece by piece, remembering up to ``KEPT_PIECES`` pieces between calls."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(33, 0x130)}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def learn(self, piece: str, unusual: bool) -> int:
        """The new piece's number, under which its ids are stored."""
        if unusual:
            self.ids.extend(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        else:
            self.ids.extend([t.id for t in self.tokenizer.model.tokenize(piece.translate(self.byte_names))])
        self.ends.append(len(self.ids))
        return self.known.setdefault(piece, len(self.known))

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some distinct words, and each word's offsets."""
        pieces, offsets = split_words(spaced_pieces(words))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > KEPT_PIECES:
            self.forget()
        numbers = np.array([self.known.get(piece, -1) for piece in distinct], np.int64)
        unusual = pc.match_substring_regex(coded.dictionary, UNUSUAL).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(numbers < 0):
            numbers[i] = self.learn(distinct[i], unusual[i])
        flat, ends = picked(np.array(self.ids, np.uint32), np.array(self.ends), numbers[coded.indices.to_numpy()])
        return flat, ends[offsets]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids with ``end_id`` after each text, and each text's offsets. A null text is empty."""
        pa.default_memory_pool().release_unused()  # what the texts before took
        named = pc.fill_null(pc.match_substring_regex(texts, self.special), False) if self.special else None
        whole = {} if named is None else {i: texts[i].as_py() for i in np.flatnonzero(named.to_numpy(zero_copy_only=False))}
        words, offsets = split_words(pc.if_else(named, "", texts) if whole else texts)
        coded = words.dictionary_encode()
        flat, ends = picked(*self.word_ids(coded.dictionary), coded.indices.to_numpy())
        ends = ends[offsets]
        if whole:
            lists = [flat[a:b] for a, b in zip(ends, ends[1:])]
            for i, text in whole.items():
                lists[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            flat, ends = np.concatenate(lists), np.concatenate(([0], np.cumsum([len(x) for x in lists])))
        return np.insert(flat, ends[1:], np.uint32(end_id)), ends + np.arange(len(ends))


@functools.lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder: tasks that run in the same process share it."""
    return TextEncoder(vocabulary)
