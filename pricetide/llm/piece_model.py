"""SentencePiece model vocabulary, stored as NumPy arrays for batched lookups."""

from __future__ import annotations

import os
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pricetide.llm.arrays import GOLDEN_RATIO_64, SortedHashIndex, sizes_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker and the surface form of its unknown piece.
SPACE_MARK = "\u2581"
_UNKNOWN_SURFACE = " \u2047 "

NO_PIECE = 0
_NO_MERGE_RANK = np.iinfo(np.int32).max


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file on the driver, by default from the ``TOKENIZER_DIR`` directory.

    Only lossless BPE and unigram models are supported: byte fallback must be enabled and there
    must be no normalization rules. Other models raise ``ValueError``, because the ids produced
    here would not match SentencePiece's.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = ModelProto.SentencePiece
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or model.pieces[NO_PIECE].type == types.NORMAL
        or any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in model.pieces
        )
    ):
        raise ValueError(f"{path} is not a plain, lossless BPE or unigram model")
    surfaces = []
    scores = {}
    byte_ids = np.zeros(256, np.int32)
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == types.NORMAL:
            surfaces.append(piece.piece.replace(SPACE_MARK, " ").encode())
            scores[piece_id] = piece.score
        elif piece.type == types.BYTE:
            surfaces.append(bytes([int(piece.piece[1:-1], 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        else:
            surfaces.append(
                _UNKNOWN_SURFACE.encode() if piece.type == types.UNKNOWN else b""
            )
    is_bpe = trainer.model_type == TrainerSpec.BPE
    return PieceModel(surfaces, scores, byte_ids, is_bpe, normalizer.add_dummy_prefix)


class PieceModel:
    """A vocabulary indexed by piece id.

    Only pieces with a score can match text, which excludes byte-fallback and control pieces.
    A piece's lookup key is the polynomial hash that ``extend_keys`` computes byte by byte.
    """

    def __init__(
        self,
        surfaces: list[bytes],
        scores: dict[int, float],
        byte_ids: np.ndarray,
        is_bpe: bool,
        adds_space: bool,
    ):
        self.byte_ids = byte_ids
        self.is_bpe = is_bpe
        self.adds_space = adds_space
        self.sizes = np.array([len(surface) for surface in surfaces])
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_starts = sizes_to_offsets(self.sizes)[:-1]
        self.longest = int(self.sizes.max())
        self._id_of = {surfaces[piece_id]: piece_id for piece_id in scores}

        scored_ids = np.array(list(scores))
        self.scores = np.zeros(len(surfaces))
        self.scores[scored_ids] = list(scores.values())
        self._keys = np.zeros(len(surfaces), np.uint64)
        for offset in range(self.longest):
            active = self.sizes > offset
            next_bytes = self.surface_bytes[self.surface_starts[active] + offset]
            self._keys[active] = extend_keys(self._keys[active], next_bytes)
        self._by_key = scored_ids[np.argsort(self._keys[scored_ids])].astype(np.int32)
        self._sorted_keys = SortedHashIndex(self._keys[self._by_key])

        # Adjacent byte pairs that can occur within a piece. Text is safe to split at any other pair.
        self.joinable = np.zeros((256, 256), bool)
        byte_pairs = {
            pair for surface in self._id_of for pair in zip(surface, surface[1:])
        }
        self.joinable[tuple(np.array(list(byte_pairs), np.int64).reshape(-1, 2).T)] = (
            True
        )
        self.joinable[:, 0x80:0xC0] = True
        if is_bpe:
            self._recover_merges()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in the vocabulary, and their piece ids."""
        matches, positions = self._sorted_keys.find(keys)
        return matches, self._by_key[positions]

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces.

        A sequence of pieces is the BPE encoding of its text if and only if this holds for every
        adjacent pair. The check undoes both pieces' merges in reverse order, looking for a merge
        across their boundary that would have taken priority. Rank ties go to the leftmost merge.
        """
        allowed = self._reachable[right]
        pairs = np.flatnonzero(allowed & self._reachable[left])
        left = left[pairs]
        right = right[pairs]
        rank_limit = np.full(len(pairs), _NO_MERGE_RANK)
        while len(pairs):
            matches, merged = self.find(
                self._keys[left] * self._shifts[right] + self._keys[right]
            )
            conflicts = matches[self._ranks[merged] < rank_limit[matches]]
            allowed[pairs[conflicts]] = False
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            undo_left = left_rank > right_rank
            active = undo_left | (right_rank >= 0)
            active[conflicts] = False
            active = np.flatnonzero(active)
            pairs = pairs[active]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._right_parts[left], left)[active]
            right = np.where(undo_left, right, self._left_parts[right])[active]
        return allowed

    def merge(self, word: bytes) -> tuple[list[int], tuple[int, int] | None]:
        """Apply BPE merges to one word and return its ids and the last merged pair, if any."""
        parts = [character.encode() for character in word.decode()] + [b""]
        next_pos = list(range(1, len(parts) + 1))
        prev_pos = list(range(-1, len(parts) - 1))
        heap, last_merge = [], None

        def push_candidate(pos: int) -> None:
            if pos >= 0 and parts[next_pos[pos]]:
                text = parts[pos] + parts[next_pos[pos]]
                if text in self._id_of:
                    heappush(heap, (-self.scores[self._id_of[text]], pos, text))

        for pos in range(len(parts) - 1):
            push_candidate(pos)
        while heap:
            _, pos, text = heappop(heap)
            right_pos = next_pos[pos]
            if (
                parts[pos]
                and parts[right_pos]
                and parts[pos] + parts[right_pos] == text
            ):
                last_merge = self._id_of[parts[pos]], self._id_of[parts[right_pos]]
                parts[pos], parts[right_pos] = text, b""
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        ids_per_part = (
            [self._id_of[p]] if p in self._id_of else self.byte_ids[list(p)]
            for p in parts
            if p
        )
        return [
            piece_id for piece_ids in ids_per_part for piece_id in piece_ids
        ], last_merge

    def _recover_merges(self) -> None:
        """Reconstruct each piece's merge rank and source pair. Single characters have rank -1."""
        vocab_size = len(self.sizes)
        ranks = np.unique(-self.scores, return_inverse=True)[1]
        self._shifts = GOLDEN_RATIO_64 ** self.sizes.astype(np.uint64)
        self._reachable = np.zeros(vocab_size, bool)
        self._ranks = np.full(vocab_size, _NO_MERGE_RANK, np.int32)
        self._left_parts, self._right_parts = np.zeros((2, vocab_size), np.int32)
        for surface, piece_id in self._id_of.items():
            piece_ids, last_merge = self.merge(surface)
            if piece_ids == [piece_id]:
                self._reachable[piece_id] = True
                self._ranks[piece_id] = ranks[piece_id] if last_merge else -1
                self._left_parts[piece_id], self._right_parts[piece_id] = (
                    last_merge or (piece_id, piece_id)
                )
        max_part_ranks = np.maximum(
            self._ranks[self._left_parts], self._ranks[self._right_parts]
        )
        if np.any(self._reachable & (max_part_ranks > self._ranks)):
            raise ValueError("the model ranks a piece before one of its own parts")


def extend_keys(keys: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Update each polynomial hash with one more byte. The empty string hashes to 0."""
    return (keys + (next_bytes.astype(np.uint64) + np.uint64(1))) * GOLDEN_RATIO_64
