"""Byte-level BPE encoding and decoding of text columns.

A text is split into words by the tokenizer's pattern; each word starts as one
symbol per byte.  A segment tree over the ranks of neighbouring pairs keeps the
lowest rank, leftmost first, at its root: every merge reads the root and updates
at most three leaves, so a word of n bytes takes O(n log n) steps however long it
is.  Words repeat, so each worker remembers the ids of recent ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sitepulse.llm.tables import read_table

#: Contractions, then letters, digits and other signs with at most one blank before them, then blanks.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: No word spans a step from a sign to a blank, so a long text can be cut there.
CUT_PATTERN = regex.compile(r"(?<=\S)(?=\s)")
BLANKS_MEET = re.compile(r" \s|\s ")
CHUNK_CHARS = 1 << 20
CACHED_PIECES = 400_000
#: Texts are searched for new words in groups of about so many characters.
LEARN_CHARS = 1 << 21
#: Words up to this length are merged many at a time.
TOGETHER_BYTES = 65
#: Words that are merged in one go, which bounds the memory of their segment trees.
MERGED_AT_ONCE = 8_192
CACHED_CHARS = 40


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


def pair_tree(ranks: list[int], none: int) -> tuple[list[int], int]:
    """A segment tree of minima over the ranks of a word's neighbouring pairs, and its width.

    A leaf holds rank * width + position, so the root tells the lowest rank and
    its leftmost position at once.  Node n has the children 2n and 2n + 1.
    """
    width = 1 << (len(ranks) - 1).bit_length()
    level = [rank * width + i for i, rank in enumerate(ranks)]
    level += [none * width] * (width - len(ranks))
    nodes = level
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes], width


class ByteBpe(dict):
    """A tokenizer read from its JSON file; as a dict, the packed ids of recent words and runs of words."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.none = len(pairs)
        self.rank_of = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        # The same pairs as sorted numbers, to look up many at once.
        keys = np.array([a << 32 | b for a, b in self.rank_of], dtype="int64")
        self.pair_order = np.argsort(keys)
        self.pair_keys = keys[self.pair_order]
        self.merged_ids = np.array(self.merged, dtype="int64")
        self.id_of_byte = [0] * 256
        for letter, byte in letters.items():
            self.id_of_byte[byte] = vocab[letter]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        marks = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.special_pattern = regex.compile(f"({marks})") if marks else None

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids: list[int | None] = [self.id_of_byte[b] for b in word]
        size, none, rank_of = len(ids), self.none, self.rank_of
        if size < 2:
            return ids
        nodes, width = pair_tree([rank_of.get(pair, none) for pair in zip(ids, ids[1:])], none)
        after, before, stop = list(range(1, size + 1)), list(range(-1, size - 1)), none * width
        while (root := nodes[1]) < stop:
            rank, at = divmod(root, width)
            gone = after[at]
            merged = self.merged[rank]
            ids[at], ids[gone] = merged, None
            after[at] = follows = after[gone]
            left = before[at]
            changed = [(at, none)]
            if follows < size:
                before[follows] = at
                changed = [(gone, none), (at, rank_of.get((merged, ids[follows]), none))]
            if left >= 0:
                changed.append((left, rank_of.get((ids[left], merged), none)))
            for position, new_rank in changed:
                node = width + position
                nodes[node] = low = new_rank * width + position
                while node > 1:
                    beside = nodes[node ^ 1]
                    if beside < low:
                        low = beside
                    node >>= 1
                    if nodes[node] == low:
                        break
                    nodes[node] = low
        return [i for i in ids if i is not None]

    def ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranks of many pairs of ids; ``none`` for pairs that do not merge."""
        keys = first << 32 | second
        at = np.searchsorted(self.pair_keys, keys).clip(max=len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_order[at], self.none)

    def merge_together(self, words: list[bytes], width: int) -> list[bytes]:
        """Packed ids of many words with at most ``width`` pairs: one segment tree per row, one merge per step."""
        sizes = np.array([len(w) for w in words])
        ids = np.full((len(words), width + 2), -1, dtype="int64")
        ids[np.arange(width + 2) < sizes[:, None]] = np.array(self.id_of_byte)[np.frombuffer(b"".join(words), np.uint8)]
        places = np.arange(width + 2)
        after, before = np.tile(places + 1, (len(words), 1)), np.tile(places - 1, (len(words), 1))
        stop, nodes = self.none * width, np.empty((len(words), 2 * width), dtype="int64")
        paired = places[:width] < sizes[:, None] - 1
        nodes[:, width:] = np.where(paired, self.ranks(ids[:, :width], ids[:, 1 : width + 1]), self.none) * width + places[:width]
        half = width
        while half > 1:
            nodes[:, half // 2 : half] = np.minimum(nodes[:, half : 2 * half : 2], nodes[:, half + 1 : 2 * half : 2])
            half //= 2
        root = min(1, 2 * width - 1)
        while (row := np.flatnonzero(nodes[:, root] < stop)).size:
            rank, at = np.divmod(nodes[row, root], width)
            gone, merged, left = after[row, at], self.merged_ids[rank], before[row, at]
            follows = after[row, gone]
            ids[row, at], ids[row, gone], after[row, at], before[row, follows] = merged, -1, follows, at
            right_rank = np.where(follows < sizes[row], self.ranks(merged, ids[row, follows]), self.none)
            left_rank = np.where(left >= 0, self.ranks(ids[row, left], merged), self.none)
            inner, led = gone < width, left >= 0
            nodes[row[inner], width + gone[inner]] = stop + gone[inner]
            nodes[row, width + at] = right_rank * width + at
            nodes[row[led], width + left[led]] = (left_rank * width + left)[led]
            for leaf in (np.minimum(gone, width - 1), at, np.maximum(left, 0)):
                node = width + leaf
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    nodes[row, node] = np.minimum(nodes[row, 2 * node], nodes[row, 2 * node + 1])
        kept = ids >= 0
        packed, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)) * 4
        return [packed[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def learn(self, texts: list[str]) -> None:
        """Remember the ids of all short words in some texts."""
        if len(self) >= CACHED_PIECES:
            self.clear()
        pieces = set()
        for text in texts:
            pieces.update(_pieces(text))
        words = {word for piece in pieces.difference(self) for word in WORD_PATTERN.findall(piece)}
        by_width: dict[int, list[str]] = {}
        for word in words.difference(self):
            if 2 <= (size := len(word.encode())) <= TOGETHER_BYTES:
                by_width.setdefault(1 << (size - 2).bit_length(), []).append(word)
        for width, some in by_width.items():
            for start in range(0, len(some), MERGED_AT_ONCE):
                part = some[start : start + MERGED_AT_ONCE]
                self.update(zip(part, self.merge_together([w.encode() for w in part], width)))

    def encode_all(self, texts: Iterable[str | None], special: bool = True) -> list[bytes]:
        """``encode`` for many texts; null counts as empty."""
        out, group, chars = [], [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= LEARN_CHARS:
                self.learn([t for t in group if len(t) <= LEARN_CHARS])
                out += [self.encode(t, special) for t in group]
                group, chars = [], 0
        self.learn([t for t in group if len(t) <= LEARN_CHARS])
        return [*out, *(self.encode(t, special) for t in group)]

    def __missing__(self, piece: str) -> bytes:
        words = WORD_PATTERN.findall(piece)
        if len(words) > 1:
            packed = b"".join(map(self.__getitem__, words))
        else:
            ids = self.merge(piece.encode())
            packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str, special: bool = True) -> bytes:
        """All ids of a text, packed as little-endian unsigned 32-bit integers."""
        special = special and self.special_pattern is not None
        out = []
        for part in self.special_pattern.split(text) if special else [text]:
            if special and part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out += [b"".join(map(self.__getitem__, _pieces(chunk))) for chunk in _chunks(part)]
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        ids = iter(np.frombuffer(packed, dtype="<u4").tolist())
        out = []
        while piece := list(islice(ids, CHUNK_CHARS)):
            out.append(b"".join(map(self.bytes_of.__getitem__, piece)))
        return b"".join(out).decode("utf-8", errors="replace")


def _chunks(text: str) -> Iterator[str]:
    """The text in pieces of about CHUNK_CHARS that end where a word ends."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        cut = CUT_PATTERN.search(text, start + CHUNK_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _pieces(text: str) -> list[str]:
    """The text cut into runs of whole words: before every blank when no two blanks meet, else word by word."""
    if BLANKS_MEET.search(text):
        return WORD_PATTERN.findall(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)] if first else list(map(" ".__add__, rest))


@lru_cache(maxsize=4)
def tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a file, read once in each worker."""
    return ByteBpe(path)


def encode(text: Column, tokenizer_file: str, id_bytes: int = 4, special: bool = True) -> Column:
    """Token ids of a text column as binary: little-endian unsigned integers of ``id_bytes`` bytes, 2 or 4.

    A null text counts as empty; an empty text gives empty binary.  The strings of
    special tokens become their special ids, as the tokenizers library does; with
    ``special`` off they are ordinary characters, so no text can forge a special id.
    ``tokenizer_file`` must be readable under the same path on every executor.
    """

    @pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(tokenizer_file)
        for texts in batches:
            packed = bpe.encode_all(texts, special)
            if id_bytes != 4:
                packed = [np.frombuffer(p, "<u4").astype(f"<u{id_bytes}").tobytes() for p in packed]
            yield pd.Series(packed, dtype=object)

    return ids(text)


def decode(packed_ids: Column, tokenizer_file: str) -> Column:
    """The text of a column that ``encode`` made; null stays null."""

    @pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(tokenizer_file)
        for packed in batches:
            yield pd.Series([None if p is None else bpe.decode(p) for p in packed], dtype=object)

    return text(packed_ids)


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the decoded text.

    Equal digests show that two tokenizer versions or two runs agree without keeping
    the ids.  Repeated rows give repeated results, other columns are ignored, an
    empty table gives an empty result.
    """

    @pandas_udf("ids binary, text string")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(tokenizer_file)
        for texts in batches:
            ids = bpe.encode_all(texts)
            yield pd.DataFrame({"ids": ids, "text": [bpe.decode(packed) for packed in ids]})

    coded = documents.select("doc_id", there_and_back("text").alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """``round_trip`` of every document with the default vocabulary."""
    return round_trip(read_table(spark, path, "documents"), default_tokenizer())
