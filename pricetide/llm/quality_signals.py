"""Labelling functions and features for the quality classifier's target classes: junk and abuse.

Labelling functions are heuristics that vote 1 (junk or abusive), -1 (clean) or 0 (abstain). They
overlap by design, since the label model learns from their agreement. Features are hashed tokens,
one or more per word, and do not depend on the labelling functions' thresholds or word lists.
"""

from __future__ import annotations

import numpy as np

from pricetide.llm.arrays import (
    GOLDEN_RATIO_64,
    SortedHashIndex,
    first_occurrences,
    mix64,
)
from pricetide.llm.words import ALPHANUMERIC, NON_SPACE, Words

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """the of and to a in is that it for with as was on be by this are from
    der die und den von zu das mit ist des im dem ein eine für auf als nicht sich
    de la le et les un une du en que pour dans qui par sur pas est au
    el y los las del se con por una para al lo su no es""".split()

# English insults, and derogatory words that also have non-toxic uses.
INSULTS = """asshole bastard bitch clown cretin dimwit dumbass halfwit idiot idiots imbecile jackass
    jerk loser losers lowlife moron morons nitwit scum scumbag""".split()
DEROGATORY_WORDS = """brainless despicable disgusting dumb filthy garbage idiotic moronic pathetic repulsive
    stupid trash vile worthless""".split()

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)

# The bytes in each character class. Non-ASCII bytes are treated as lowercase letters.
_BYTES_BY_CHAR_CLASS = {
    _SPACE: b" ",
    _LOWER: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b".!?",
    _PAUSE: b",;:'\"()-",
}
_CHAR_CLASS_TABLE = bytes(
    next((k for k, chars in _BYTES_BY_CHAR_CLASS.items() if b in chars), _SYMBOL)
    for b in range(256)
)

# Repetition and vocabulary ratios are unreliable below this word count.
_MIN_WORDS = 12

# Prefix lengths used as approximate stems, so that inflected forms share a token.
_STEM_BYTES = (4, 6)

NO_TOKENS = np.empty(0, np.uint64)


class JunkSignals:
    """Signals for non-prose text: symbol noise, all caps, keyword lists and repetition."""

    def __init__(self, texts: list[bytes]):
        self.words = words = Words(texts, NON_SPACE, fold_case=False)
        self._kinds = words.data.translate(_CHAR_CLASS_TABLE)
        char_classes = np.frombuffer(self._kinds, np.uint8)
        self._first = char_classes[words.starts]
        self._last = char_classes[words.ends - 1]
        self._next_to_last = char_classes[words.ends - 2]
        self._hashes = words.hashes()
        word_keys = self._hashes + words.owners().view(np.uint64) * GOLDEN_RATIO_64
        self._origins = first_occurrences(word_keys)
        self._is_new = self._origins == np.arange(len(words))
        prev_keys = np.roll(word_keys, 1)
        prev_keys[words.bounds[:-1][words.counts > 0]] = 0
        self._stutters = word_keys == prev_keys
        self._pair_is_old = first_occurrences(
            mix64(prev_keys) + word_keys
        ) != np.arange(len(words))

    def votes(self) -> dict[str, np.ndarray]:
        n_words = self.words.counts
        has_min_words = n_words >= _MIN_WORDS
        lower, upper, digits, *punctuation = map(
            self._bytes_of, range(_LOWER, _SYMBOL + 1)
        )
        punct_ratio = sum(punctuation) / np.maximum(
            lower + upper + digits + sum(punctuation), 1
        )
        upper_ratio = upper / np.maximum(lower + upper, 1)
        has_single_end_punct = (self._next_to_last <= _DIGIT) & (self._last != _SYMBOL)
        has_plain_ending = (self._last <= _DIGIT) | has_single_end_punct
        plain_ratio = self._share((self._first != _SYMBOL) & has_plain_ending)
        stop_word_ratio = self._share(_in_word_list(self._hashes, STOP_WORDS))
        dup_bigram_ratio = self._share(self._pair_is_old)
        term_counts = np.bincount(self._origins, minlength=len(self.words))
        overused_ratio = self._share(
            4 * term_counts[self._origins] > np.repeat(n_words, n_words)
        )
        lexical_diversity = self.words.sum_per_text(self._is_new) / np.sqrt(
            np.maximum(n_words, 1)
        )
        adjacent_dup_ratio = self._share(self._stutters)
        low_repetition = (dup_bigram_ratio < 0.4) & (adjacent_dup_ratio < 0.3)
        return {
            "marks": _vote(punct_ratio > 0.2, (punct_ratio < 0.08) & low_repetition),
            "symbols": _vote(self._share(self._last == _SYMBOL) > 0.25),
            "plain_words": _vote(
                plain_ratio < 0.7, (plain_ratio > 0.85) & low_repetition
            ),
            "capitals": _vote((upper_ratio > 0.5) & (n_words > 3)),
            "function_words": _vote(
                has_min_words & (stop_word_ratio < 0.03) & (plain_ratio < 0.85),
                (stop_word_ratio > 0.1) & low_repetition,
            ),
            "stutter": _vote(has_min_words & (adjacent_dup_ratio > 0.3)),
            "repeated_pairs": _vote(
                has_min_words & (dup_bigram_ratio > 0.5),
                (dup_bigram_ratio < 0.3) & (plain_ratio > 0.7),
            ),
            "overused_words": _vote(has_min_words & (overused_ratio > 0.35)),
            "vocabulary": _vote(
                has_min_words & (lexical_diversity < 2.5),
                (lexical_diversity > 5) & (plain_ratio > 0.7),
            ),
        }

    def tokens(self) -> np.ndarray:
        """Return two tokens per word: one for its word shape and one for its repetition pattern."""
        length_bins = np.minimum((self.words.ends - self.words.starts + 2) // 4, 5)
        shapes = (
            (length_bins * 8 + self._first) * 8 + self._next_to_last
        ) * 8 + self._last
        repetition_codes = -1 - (
            4 * self._is_new + 2 * self._stutters + self._pair_is_old
        )
        return np.stack([shapes, repetition_codes]).view(np.uint64) * GOLDEN_RATIO_64

    @staticmethod
    def value(term_counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the square root of the length-normalised term frequency."""
        return np.sqrt(term_counts / np.maximum(n_words, 1))

    def _share(self, flags: np.ndarray) -> np.ndarray:
        return self.words.sum_per_text(flags) / np.maximum(self.words.counts, 1)

    def _bytes_of(self, char_class: int) -> np.ndarray:
        offsets = self.words.text_starts.tolist()
        return np.array(
            [self._kinds.count(char_class, a, b) for a, b in zip(offsets, offsets[1:])],
            np.int64,
        )


class AbuseSignals:
    """Signals for abusive text. ``reported`` holds sorted toxic token hashes in any language."""

    def __init__(self, texts: list[bytes], reported: np.ndarray = NO_TOKENS):
        self.words = words = Words(texts, ALPHANUMERIC, fold_case=True)
        self._tokens = np.stack([words.hashes(), *map(words.stem_hashes, _STEM_BYTES)])
        self._reported = reported

    def votes(self) -> dict[str, np.ndarray]:
        words = self.words
        is_insult = _in_word_list(self._tokens[0], INSULTS)
        is_derogatory = _in_word_list(self._tokens[0], DEROGATORY_WORDS)
        is_reported = SortedHashIndex(self._reported).contains(self._tokens).any(axis=0)
        hits = words.sum_per_text(is_insult | is_derogatory | is_reported)
        return {
            "name_calling": _vote(
                (words.sum_per_text(is_insult) > 0) & (hits > 1), hits == 0
            ),
            "contempt": _vote(
                (words.sum_per_text(is_derogatory) > 0) & (hits > 2), hits == 0
            ),
            "reported": _vote(words.sum_per_text(is_reported) > 1),
            "repeated": _vote(hits > 1, hits < 2),
            "dense": _vote(100 * hits > words.counts, 5000 * hits < words.counts),
        }

    def tokens(self) -> np.ndarray:
        """Return the hashes of each word and its stems."""
        return self._tokens

    @staticmethod
    def value(term_counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Cap term frequency at 3. Length is ignored, as a few words can make any text abusive."""
        return np.minimum(term_counts, 3)


def _vote(
    is_positive: np.ndarray, is_negative: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(is_positive, 1, np.where(is_negative, -1, 0)).astype(np.int8)


def _in_word_list(hashes: np.ndarray, word_list: list[str]) -> np.ndarray:
    list_hashes = Words(
        [word.encode() for word in word_list], NON_SPACE, fold_case=False
    ).hashes()
    return SortedHashIndex(np.sort(list_hashes)).contains(hashes)
