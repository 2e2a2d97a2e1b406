"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each observed character has a few candidate replacements, each with a channel cost: the negative
log probability of that obfuscation. The Viterbi algorithm finds the path through this lattice that
minimizes the channel cost plus the cost under a character language model fitted on the corpus.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.llm.arrays import (
    WHITE_SPACE,
    make_translation_table,
    flatten_bytes,
    list_column,
    slice_by_size,
    split_words,
)
from weektwo.llm.tasks import map_batches, map_column

# Leetspeak characters mapped to the letters they can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "li",
}
# Cyrillic and Greek letters mapped to the Latin letters they resemble in upper or lower case.
CYRILLIC_HOMOGLYPHS = dict(zip("авекмнорстухѕіј", "abekmhopctyxsij"))
CYRILLIC_HOMOGLYPHS |= dict(zip("αβεζικορτχ", "abezikoptx"))
CYRILLIC_HOMOGLYPHS |= {"η": "hn", "μ": "mu", "ν": "nv", "υ": "uy"}
_HOMOGLYPH_CHARS = "".join(CYRILLIC_HOMOGLYPHS)
# The soft hyphen and zero-width characters.
_INVISIBLE_CHAR_PATTERN = "[\u00ad\u200b-\u200d\u2060\ufeff]"
# Circled, full-width and mathematical forms of letters.
_STYLED_CHAR_PATTERN = "[\u24b6-\u24e9\uff21-\uff3a\uff41-\uff5a\U0001d400-\U0001d7ff]"
_PUNCTUATION = ".,;:?\"')[]{}"
_COMMON_EDGE_SYMBOLS = "!#(*+|"

# Channel costs in nats for decoding a lookalike as (letter, space), dropping a repeated character,
# and likely or unlikely replacements of other symbols.
_INSIDE = (1.0, 3.0)
_AT_EDGE = (1.5, 1.5)
_AS_PUNCTUATION = (5.0, 0.3)
_DOUBLED, _STRETCHED = 8.0, 0.3
_LIKELY, _UNLIKELY = 0.3, 3.0
# Cost of leaving a homoglyph unchanged, as in a legitimate mixed-script word.
_MIXED_TOKEN_COST = 8.0

# Model alphabet: the word boundary, a-z, and one shared symbol for all other letters.
_BOUNDARY, _OTHER_LETTER, _SYMBOLS = 0, 27, 28
_CONTEXT_LENGTH = 3
_NUM_CONTEXTS = _SYMBOLS**_CONTEXT_LENGTH
_CODES = {" ": _BOUNDARY} | {letter: n for n, letter in enumerate(ascii_lowercase, 1)}
_BYTE_CODES = bytes(
    _CODES.get(chr(n).lower(), _BOUNDARY) if n < 0x80 else _OTHER_LETTER
    for n in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_TRANSLATION_TABLE = make_translation_table(WHITE_SPACE, lower_case=False)
_GAP_MARKER = "_"
_SINGLE_CHAR_PATTERN = r"(?:[^\W_]|[!$@])"
_SPACED_LETTERS_PATTERN = re.compile(
    rf"(?<![\w'!$@]){_SINGLE_CHAR_PATTERN}(?:[ \t]{{1,3}}{_SINGLE_CHAR_PATTERN}){{2,}}(?![\w$@])"
)
_SPACED_LETTERS_PREFILTER = r"(?:^|\W)\S[ \t]+\S[ \t]+\S(?:\W|$)"
_DOUBLE_LETTER_PATTERN = "|".join(
    2 * char for char in map(chr, range(0x100)) if char.islower()
)
_AMBIGUOUS_WORD_PATTERN = (
    f"{_DOUBLE_LETTER_PATTERN}|[a-z][{_HOMOGLYPH_CHARS}]|[{_HOMOGLYPH_CHARS}][a-z]"
)
_SUSPICIOUS_CHAR_PATTERN = rf"[\W\d_{_HOMOGLYPH_CHARS}]"
_AMBIGUOUS_SPAN_PATTERN = re.compile(
    rf"(?:{_SUSPICIOUS_CHAR_PATTERN}|(.)\1)(?:.*(?:{_SUSPICIOUS_CHAR_PATTERN}|(?<=(.))\2))?",
    re.DOTALL,
)
_REMEMBERED, _LONGEST_REMEMBERED = 1 << 17, 40


class Deobfuscator:
    """Text deobfuscator backed by a character language model built from 4-gram `counts`."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts

    def __reduce__(self) -> tuple:
        return Deobfuscator, (self._counts,)

    @classmethod
    def fit(cls, documents: DataFrame) -> Deobfuscator:
        """Fit the model on the `text` column. The count table has at most 28**4 entries."""
        partial_counts = map_batches(
            documents.select("text"), _count_partition_ngrams, "gram long, n long"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
        counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
        return cls(counts)

    def favouring(self, words: Iterable[str], weight: float = 0.02) -> Deobfuscator:
        """Return a model biased towards `words`, which are expected to be obfuscated.

        Their n-gram counts are scaled to sum to `weight` times the current total, then added.
        """
        boost = count_ngrams(pa.array([" ".join(words)]))
        return Deobfuscator(
            self._counts + boost * weight * self._counts.sum() / max(boost.sum(), 1)
        )

    def restore(self, text: Column | str) -> Column:
        """Return the most likely words of each text, lowercased and separated by single spaces.

        Invisible characters are dropped, as are digits and punctuation that do not represent
        letters. Styled letters are normalized. Cyrillic and Greek homoglyphs can be mapped to Latin
        only in words that also contain Latin letters. Null input returns an empty string.
        """
        return map_column(text, self.restore_batch, "string")

    def restore_batch(self, texts: pa.Array) -> pa.Array:
        texts = _rewrite_matching(
            texts.fill_null(""),
            f"{_INVISIBLE_CHAR_PATTERN}|{_STYLED_CHAR_PATTERN}",
            _normalize_unicode,
        )
        texts = _rewrite_matching(
            texts, _SPACED_LETTERS_PREFILTER, _join_spaced_letters
        )
        raw_tokens, offsets = split_words(texts, _TRANSLATION_TABLE)
        encoded = raw_tokens.dictionary_encode()
        tokens = pc.ascii_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
        # Decode only ambiguous tokens; the others have a single path through the lattice.
        has_non_alpha = pc.invert(pc.utf8_is_alpha(tokens))
        is_ambiguous = pc.or_(
            has_non_alpha, pc.match_substring_regex(tokens, _AMBIGUOUS_WORD_PATTERN)
        )
        ambiguous_tokens = tokens.filter(is_ambiguous).to_numpy(zero_copy_only=False)
        decoded = pa.array(
            [self._restore_token(token) for token in ambiguous_tokens], pa.string()
        )
        restored = pc.replace_with_mask(tokens, is_ambiguous, decoded)
        indices = encoded.indices.to_numpy()
        non_empty = np.flatnonzero(pc.binary_length(restored).to_numpy()[indices])
        words = list_column(
            restored.take(indices[non_empty]), np.searchsorted(non_empty, offsets)
        )
        return pc.binary_join(words, " ")

    def _restore_token(self, token: str) -> str:
        """Decode the token's ambiguous span, including the model's context window on each side."""
        span = _AMBIGUOUS_SPAN_PATTERN.search(token)
        if not span:
            return token
        start = max(0, span.start() - _CONTEXT_LENGTH)
        stop = span.end() + _CONTEXT_LENGTH
        decode = (
            self._remembered if stop - start <= _LONGEST_REMEMBERED else self.decode
        )
        return (token[:start] + decode(token[start:stop]) + token[stop:]).strip()

    def decode(self, token: str) -> str:
        """Return the minimum-cost decoding of a lowercase token, or "" if it has no letters."""
        if not any(map(str.isalpha, token)):
            return ""
        costs = self._costs
        paths: dict[int, tuple[float, tuple | None]] = {_BOUNDARY: (0.0, None)}
        for candidates in build_lattice(token):
            next_paths = {}
            for context, (path_cost, backpointer) in paths.items():
                for candidate, cost in candidates:
                    code = _CODES.get(candidate, _OTHER_LETTER)
                    next_context = context
                    total = path_cost + cost
                    next_backpointer = backpointer
                    if candidate and (code or context):
                        ngram = context * _SYMBOLS + code
                        next_context = ngram % _NUM_CONTEXTS if code else _BOUNDARY
                        total = total + costs[ngram]
                        next_backpointer = (candidate, backpointer)
                    if (
                        next_context not in next_paths
                        or total < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total, next_backpointer
            paths = next_paths
        best = min(
            paths,
            key=lambda ctx: paths[ctx][0] + (costs[ctx * _SYMBOLS] if ctx else 0.0),
        )
        letters, backpointer = [], paths[best][1]
        while backpointer:
            letter, backpointer = backpointer
            letters.append(letter)
        return "".join(reversed(letters))

    def cost(self, text: str) -> float:
        """Return the negative log probability of the text's words under the language model."""
        return float(count_ngrams(pa.array([text])) @ np.asarray(self._costs))

    @cached_property
    def _remembered(self):
        return lru_cache(_REMEMBERED)(self.decode)

    @cached_property
    def _costs(self) -> memoryview:
        """Negative log probability of each 4-gram, smoothed with Witten-Bell interpolation."""
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for context_length in range(_CONTEXT_LENGTH + 1):
            counts = self._counts.reshape(-1, *[_SYMBOLS] * (context_length + 1)).sum(
                axis=0
            )
            n_types = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (counts + n_types * probs) / (
                counts.sum(axis=-1, keepdims=True) + n_types
            )
        return memoryview(-np.log(probs).ravel())


def build_lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidate replacements (letter, space or deletion) and their costs."""
    is_letter = [
        char.isalpha() or unicodedata.category(char)[0] == "M" for char in token
    ]
    first = is_letter.index(True)
    last = len(token) - 1 - is_letter[::-1].index(True)
    all_doubled = len(token) >= 6 and token[::2] == token[1::2]
    has_latin = not set(token).isdisjoint(ascii_lowercase)

    def is_word_char(i: int) -> bool:
        return 0 <= i < len(token) and (is_letter[i] or token[i] in LOOKALIKES)

    for i, char in enumerate(token):
        is_interior = first < i < last
        if has_latin and char in CYRILLIC_HOMOGLYPHS:
            candidates = [(letter, _LIKELY) for letter in CYRILLIC_HOMOGLYPHS[char]] + [
                (char, _MIXED_TOKEN_COST)
            ]
        elif is_letter[i]:
            candidates = [(char, 0.0)]
        elif char in LOOKALIKES:
            edge_costs = _AS_PUNCTUATION if char in _COMMON_EDGE_SYMBOLS else _AT_EDGE
            letter_cost, space_cost = _INSIDE if is_interior else edge_costs
            candidates = [(letter, letter_cost) for letter in LOOKALIKES[char]] + [
                (" ", space_cost)
            ]
            candidates += [("", space_cost)] if is_interior else []
        elif (
            is_word_char(i - 2)
            and is_word_char(i - 1)
            or is_word_char(i + 1)
            and is_word_char(i + 2)
        ):
            candidates = [(" ", _LIKELY), ("", _UNLIKELY)]
        else:
            candidates = [("", _LIKELY), (" ", _UNLIKELY)]
        if is_word_char(i) and i and token[i - 1] == char:
            is_elongated = all_doubled or 3 * char in token[max(0, i - 2) : i + 2]
            candidates.append(("", _STRETCHED if is_elongated else _DOUBLED))
        yield candidates


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character 4-grams, resetting the context at each word boundary."""
    content, _ = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    encoded = bytes(_CONTEXT_LENGTH) + content.tobytes().translate(
        _BYTE_CODES, _CONTINUATION_BYTES
    )
    codes = np.frombuffer(encoded, np.uint8)
    ngrams = codes[_CONTEXT_LENGTH:].astype(np.int32)
    in_word = True
    for lag in range(1, _CONTEXT_LENGTH + 1):
        lagged_codes = codes[_CONTEXT_LENGTH - lag : -lag] * in_word
        ngrams += lagged_codes * np.int32(_SYMBOLS**lag)
        in_word = lagged_codes != _BOUNDARY
    counts = np.bincount(ngrams, minlength=_NUM_CONTEXTS * _SYMBOLS)
    counts[_BOUNDARY] = 0
    return counts


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            counts += count_ngrams(batch["text"][chunk])
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "n": counts[ngrams]})


def _rewrite_matching(
    texts: pa.Array, pattern: str, rewrite: Callable[[str], str]
) -> pa.Array:
    """Apply `rewrite` to the texts that contain a match for `pattern`."""
    mask = pc.match_substring_regex(texts, pattern)
    rewritten = [rewrite(text) for text in texts.filter(mask).to_pylist()]
    return (
        pc.replace_with_mask(texts, mask, pa.array(rewritten, texts.type))
        if rewritten
        else texts
    )


def _normalize_unicode(text: str) -> str:
    return unicodedata.normalize("NFKC", re.sub(_INVISIBLE_CHAR_PATTERN, "", text))


def _join_spaced_letters(text: str) -> str:
    """Join each run of three or more spaced-out characters into one token, marking the gaps."""
    return _SPACED_LETTERS_PATTERN.sub(
        lambda match: _GAP_MARKER.join(match[0].split()), text
    )
