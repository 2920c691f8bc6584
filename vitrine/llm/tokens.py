"""Fast exact encoding of many texts with byte-level tokenizers of the ``tokenizers`` library.

Byte-pair tokenizers part a text at white space before they merge, so the ids of
a text are those of its words, one after the other. Arrow parts a batch of texts
into words and numbers the distinct ones; each of these is encoded once, and
frequent ones are remembered for later batches.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from vitrine.llm.batches import text_chunks

MOST_WORDS = 300_000     # words that a worker remembers
BATCH_BYTES = 2 << 20    # texts encoded at once
JOINED_WORDS = 500       # plain words that the library gets as one text

_CUT = "\x1f"  # parts words while they are sorted out; a text that has it is encoded whole
# The end of a run of letters before a mark. Not before an apostrophe, which may start a suffix.
_WORD_END = r"(\pL)([!-&(-/:-@\[-`{-~])"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spread(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Encoder:
    """Encodes texts without special tokens.

    Made for byte-level tokenizers that never merge across white space, nor
    across the end of a run of letters, and either drop white space and mark
    each word's end, or keep a space in front of the next word.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.keeps_space = self.full.encode(" a").ids != self.full.encode("a").ids
        # The same merges without normalising and pattern matching, for words that need neither.
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(_CUT, "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab(with_added_tokens=False)
        space = self.full.id_to_token(self.full.encode(" ").ids[0]) if self.keeps_space else ""
        self.at_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.at_edge[number] = token.startswith(space) if self.keeps_space else token.endswith("</w>")
        self.known: dict[str, int] = {}
        self.pool, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Which words are one run of letters, and how they are written once normal."""
        if self.keeps_space:
            return pc.match_substring_regex(words, r"^ \pL+$").to_numpy(zero_copy_only=False), words
        low = pc.utf8_lower(words)
        plain = pc.and_(pc.utf8_is_alpha(words), pc.equal(pc.utf8_normalize(low, "NFC"), low))
        plain = pc.and_not(plain, pc.match_substring(words, "\u0130"))  # its small form has two characters
        return plain.to_numpy(zero_copy_only=False), low

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words, and where those of each begin and how many they are."""
        plain, normal = self._plain_words(words)
        normal = normal.filter(pa.array(plain)).to_pylist()
        joined = [_CUT.join(normal[i:i + JOINED_WORDS]) for i in range(0, len(normal), JOINED_WORDS)]
        found = [np.array(x.ids, np.uint32) for x in self.plain.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, np.uint32)])
        edges = np.flatnonzero(self.at_edge[ids])
        cuts = np.append(edges, len(ids)) if self.keeps_space else np.append(0, edges + 1)
        others = [x.ids for x in self.full.encode_batch_fast(
            words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
        sizes = np.zeros(len(words), np.int64)
        sizes[plain], sizes[~plain] = np.diff(cuts), [len(x) for x in others]
        starts = np.zeros(len(words), np.int64)
        starts[plain], starts[~plain] = cuts[:-1], len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return np.concatenate([ids, *(np.array(x, np.uint32) for x in others)]), starts, sizes

    def _parted(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words and marks of all texts, and for each text how many there are before it."""
        whole = pc.or_(pc.match_substring(texts, _CUT), pc.match_substring(texts, "<|"))  # special tokens
        if self.keeps_space:  # runs of white space whose ids are not those of their parts
            whole = pc.or_(whole, pc.or_(pc.match_substring(texts, "  "), pc.match_substring_regex(texts, r"\s $")))
        else:  # the small form of this letter has two characters, the second of which is no letter
            whole = pc.or_(whole, pc.match_substring(texts, "\u0130"))
        parts = pc.replace_substring_regex(texts, _WORD_END, rf"\1{_CUT}\2")
        if self.keeps_space:
            parts = pc.replace_substring(parts, " ", f"{_CUT} ")
            parts = pc.replace_substring_regex(parts, r"\n(\pL)", f"{_CUT}\n{_CUT}\\1")
        else:
            parts = pc.replace_substring(pc.replace_substring(parts, " ", _CUT), "\n", _CUT)
        parts = pc.split_pattern(pc.if_else(whole, "", parts), _CUT)
        words, cuts = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
        if pc.any(whole).as_py():
            at = np.zeros(len(words), bool)
            at[cuts[:-1][whole.to_numpy(zero_copy_only=False)]] = True
            words = pc.replace_with_mask(words, pa.array(at), texts.filter(whole))
        return words, cuts

    def _remember(self, words: list[str], pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.pool = np.append(self.pool, _spread(pool, starts, sizes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text begins; null is empty."""
        words, cuts = self._parted(texts.fill_null(""))
        numbered = words.dictionary_encode()
        index = numbered.indices.to_numpy()
        distinct = numbered.dictionary.to_pylist()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        pool, new_starts, new_sizes = self._encode_words(numbered.dictionary.take(pa.array(new)))
        starts, sizes = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        old = place >= 0
        starts[old], sizes[old] = self.starts[place[old]], self.sizes[place[old]]
        starts[new], sizes[new] = new_starts + len(self.pool), new_sizes
        each = sizes[index]
        ids = _spread(np.append(self.pool, pool), starts[index], each)
        often = np.flatnonzero((np.bincount(index, minlength=len(distinct))[new] > 1) & (new_sizes < 30))
        often = often[:max(0, MOST_WORDS - len(self.known))]
        self._remember([distinct[i] for i in new[often].tolist()], pool, new_starts[often], new_sizes[often])
        return ids, np.append(0, np.cumsum(each))[cuts]


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def encoded(path: str, batch: pa.RecordBatch):
    """``(name, ids)`` of every row of a batch of names and texts."""
    names, encode = batch.column(0).to_pylist(), encoder(path).encode
    for chunk in text_chunks(batch.column(1), BATCH_BYTES):
        ids, starts = encode(batch.column(1).slice(chunk.first, len(chunk.starts) - 1))
        for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
            yield names[chunk.first + i], ids[a:b]
