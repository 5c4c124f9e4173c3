"""SentencePiece encoding and decoding with a Unigram model.

A text is split into the pieces whose log scores add up to the most. All
positions of a batch walk a double-array trie of the pieces at once; the best
path is then found word by word, for all distinct words in parallel.

The white-space marker of the pieces stands for a space. Text starts with an
extra marker, which decoding takes away. A character that no piece covers is
written as its UTF-8 bytes, one byte piece each, so decoding gives back every
text exactly, also one that contains the marker itself.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
#: Score of a character without a piece, below the lowest score.
UNKNOWN_PENALTY = 10.0
#: Characters of text that are encoded at once.
BLOCK = 1 << 20


@dataclass
class PieceModel:
    """The pieces as bytes (marker as space), their log scores, the ids of the 256 byte pieces, and the trie.

    State ``s`` goes to ``base[s] + byte`` if ``check`` holds ``s`` there; ``piece`` holds the id that ends in a state, or -1.
    """

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie: children of a state lie at one offset from its base, without clashes."""
    tree: dict = {}
    for text, number in pieces.items():
        node = tree
        for byte in text:
            node = node.setdefault(byte, {})
        node[-1] = number
    size = 1 << 16
    base, check, piece = (np.full(size, v, np.int32) for v in (0, -1, -1))
    taken = np.zeros(size, bool)
    taken[:256], free, roomy, queue = True, 256, 256, [(0, tree)]
    for state, node in queue:
        piece[state] = node.pop(-1, -1)
        if not node:
            continue
        keys = np.array(sorted(node))
        # A lone child fills the first gap; families look on from where the last one fitted.
        while taken[free]:
            free += 1
        low, start, span = free if len(keys) == 1 else roomy, -1, 64
        while start < 0:
            if low + 4352 > size:
                base, taken = np.r_[base, np.zeros(size, np.int32)], np.r_[taken, np.zeros(size, bool)]
                check, piece = (np.r_[a, np.full(size, -1, np.int32)] for a in (check, piece))
                size *= 2
            starts = low + np.flatnonzero(~taken[low:low + span]) - keys[0]
            fit = np.flatnonzero(~taken[starts[:, None] + keys].any(1))
            start = int(starts[fit[0]]) if len(fit) else -1
            low, span = low + span, min(4096, 4 * span)
        roomy = max(roomy, start) if len(keys) > 1 else roomy
        base[state], taken[start + keys], check[start + keys] = start, True, state
        queue += [(start + int(k), node[int(k)]) for k in keys]
    return base, check, piece


def load_model(path: str | None = None) -> PieceModel:
    """Read the pieces of a SentencePiece file; a folder means its ``piece_bpe_32k.model``.

    ``path`` defaults to the folder that TOKENIZER_DIR names. Files made by pair
    merging hold merge ranks instead of log scores; a piece of rank r then gets
    the log probability that Zipf's law gives to rank r.
    """
    from sentencepiece import SentencePieceProcessor

    path = path or os.environ["TOKENIZER_DIR"]
    file = os.path.join(path, "piece_bpe_32k.model") if os.path.isdir(path) else path
    model = SentencePieceProcessor(model_file=file)
    ids = range(model.piece_size())
    scores = np.array([model.get_score(i) for i in ids], np.float64)
    normal = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    if (scores == np.round(scores)).all():
        ranks = np.clip(-scores, 0, len(scores))
        scores = -np.log((ranks + 1) * np.log(len(scores) + 1))
    return make_model([model.id_to_piece(i) for i in ids], scores, normal, [model.is_byte(i) for i in ids])


def make_model(names: list[str], scores: np.ndarray, normal, is_byte) -> PieceModel:
    byte_ids = np.zeros(256, np.int32)
    pieces = []
    for i, name in enumerate(names):
        if is_byte[i]:
            byte_ids[int(name[3:5], 16)] = i
            pieces.append(bytes([int(name[3:5], 16)]))
        else:
            pieces.append(name.replace(MARKER, " ").encode() if normal[i] else b"")
    usable = {p: i for i, p in enumerate(pieces) if normal[i] and p}
    if any(b" " in p.lstrip(b" ") or b"\n" in p for p in usable):
        raise ValueError("pieces that reach over a word's start or a line's end aren't supported")
    return PieceModel(pieces, np.where(normal, scores, 0), byte_ids, *build_trie(usable))


def encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets): the best pieces of each word, one after the other."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    lengths = np.diff(ends)
    # The words lie one after the other, each followed by a byte that no text and no piece has.
    first = (ends[:-1] - ends[0] + np.arange(len(words))).astype(np.int32)
    text = np.full(len(data) + len(words) + 1, 0xFF, np.uint8)
    text[np.arange(len(data), dtype=np.int32) + np.repeat(np.arange(len(words), dtype=np.int32), lengths)] = data

    # Every edge is a piece that fits from a character on; all characters walk the trie together.
    starts = np.flatnonzero(((text & 0xC0) != 0x80) & (text != 0xFF)).astype(np.int32)
    width = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10, np.int32)[text[starts]]
    covered = np.zeros(len(text), bool)
    at, state, depth, found = starts, np.zeros(len(starts), np.int32), 0, []
    while len(at):
        target = model.base.take(state) + text.take(at + depth)
        on = np.flatnonzero(model.check.take(target) == state)
        at, state, depth = at.take(on), target.take(on), depth + 1
        number = model.piece.take(state)
        hit = np.flatnonzero(number >= 0)
        found.append((at.take(hit), np.full(len(hit), depth, np.int32), number.take(hit)))
    long = np.zeros(len(text), np.int32)
    long[starts] = width
    for begin, size, _ in found[:4]:
        covered[begin[long[begin] == size]] = True
    bare = ~covered[starts]
    found.append((starts[bare], width[bare], np.full(bare.sum(), -1, np.int32)))
    begin, size, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    score = np.append(model.scores, model.scores.min() - UNKNOWN_PENALTY)[piece]

    # Edges that start equally far into their words never end at the same byte, so each round is free of clashes.
    into = np.arange(len(text), dtype=np.int32) - np.repeat(np.append(first, len(text) - 1), np.append(lengths + 1, 1))
    into = into[begin]
    order = np.argsort(into.astype(np.uint16) if lengths.max(initial=0) < 1 << 16 else into, kind="stable")
    begin, piece, score, into, end = begin[order], piece[order], score[order], into[order], (begin + size)[order]
    best, back = np.full(len(text), -np.inf), np.zeros(len(text), np.int32)
    best[first] = 0
    rounds = np.r_[np.flatnonzero(np.diff(into, prepend=-1)), len(into)]
    for low, high in zip(rounds, rounds[1:], strict=False):
        to = end[low:high]
        new = best[begin[low:high]] + score[low:high]
        more = np.flatnonzero(new > best[to])
        best[to[more]] = new[more]
        back[to[more]] = low + more

    word = np.flatnonzero(lengths)
    slot, steps = (first + lengths)[word], []
    while len(word):
        edge = back[slot]
        steps.append((word, edge))
        on = begin[edge] > first[word]
        word, slot = word[on], begin[edge[on]]
    if not steps:
        return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
    word, edge = (np.concatenate(x[::-1]) for x in zip(*steps, strict=True))
    order = np.argsort(word, kind="stable")
    word, edge = word[order], edge[order]
    plain = piece[edge] >= 0
    width = np.where(plain, 1, end[edge] - begin[edge])
    source = np.repeat(begin[edge] - np.cumsum(width) + width, width) + np.arange(width.sum())
    ids = np.where(np.repeat(plain, width), np.repeat(piece[edge], width), model.byte_ids[text[source]])
    return ids.astype(np.int32), np.r_[0, np.cumsum(np.bincount(word, width, len(words)).astype(np.int64))]


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text with its extra first space, cut before runs of spaces and line ends."""
    empty, space = (pa.scalar(x, texts.type) for x in ("", " "))
    spaced = pc.binary_join_element_wise(empty, pc.fill_null(texts, empty), space)
    ends = np.frombuffer(spaced.buffers()[1], np.int64)[:len(texts) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[:ends[-1]]
    begins, blank = data == 0x0A, data == 0x20
    begins[1:] |= blank[1:] & ~blank[:-1]
    begins[ends[:-1]] = True
    first = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(first, ends[-1])), spaced.buffers()[2])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, ends), pa.int32()), words)


def encode(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """The piece ids of every text. A null text has none (null), an empty one only the marker's."""
    lists = _words(texts.cast(pa.large_string()))
    coded = lists.flatten().dictionary_encode()
    ids, ends = encode_words(model, coded.dictionary)
    codes = coded.indices.to_numpy()
    width = np.diff(ends)[codes]
    total = np.r_[0, np.cumsum(width)]
    flat = ids[np.repeat(ends[:-1][codes] - total[:-1], width) + np.arange(total[-1])]
    sizes = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]
    out = pa.ListArray.from_arrays(pa.array(total[sizes], pa.int32()), pa.array(flat, pa.int32()))
    return pc.if_else(texts.is_valid(), out, pa.scalar(None, out.type)) if texts.null_count else out


def decode(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """The texts of lists of piece ids."""
    parts = pa.array(model.pieces, pa.large_binary()).take(ids.flatten())
    sizes = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), parts), pa.scalar(b"", pa.large_binary()))
    texts = pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def _blocks(column: pa.Array, sizes: np.ndarray, most: int):
    """Slices of a column of about ``most`` units each."""
    low, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield column.slice(low, i - low)
            low, total = i, 0
        total += size
    yield column.slice(low)


def encode_column(text: Column, model: PieceModel) -> Column:
    """The piece ids of a text column: null for null, only the marker's for an empty text, and all of a long one."""

    def of(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        return pa.chunked_array([encode(model, b) for b in _blocks(texts, sizes, BLOCK)], pa.list_(pa.int32())).combine_chunks()

    return F.arrow_udf(of, "array<int>").asNondeterministic()(text)


def decode_column(ids: Column, model: PieceModel) -> Column:
    """The texts of a column of piece ids: null for null, empty for the marker's alone."""

    def of(lists: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        return pa.chunked_array([decode(model, b) for b in _blocks(lists, sizes, BLOCK // 4)], pa.string()).combine_chunks()

    return F.arrow_udf(of, "string").asNondeterministic()(ids)
