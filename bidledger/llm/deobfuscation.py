"""Deobfuscate leetspeak, letter spacing and character repetition with a noisy channel model.

Each character of a token has several candidate outputs, each with a channel cost. Viterbi decoding finds the
best path through this lattice under a character language model fitted on the corpus. Costs are negative log
probabilities (natural log).
"""

import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.llm.rows import or_empty, iter_slices, spread, configure_arrow_batch_size

# Maps digits and symbols to the letters they commonly replace.
LEETSPEAK = {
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
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "€": "e",
}
LEET_COST = 2.0
# A leading or trailing symbol is usually literal, so decoding it as a letter costs more.
EDGE_SYMBOL_COST = 5.0
DOUBLED_LETTER_COST = 7.0
COLLAPSE_REPEAT_COST = 0.5
KEEP_REPEAT_COST = 5.0
JOINED_COST = 3.0
BREAK_IN_SPACING_COST = 1.0
BREAK_AT_LEET_COST = 4.0
# Per-character costs of treating a token with no letters as a literal number or, less often, literal symbols.
PLAIN_NUMBER_COST = 6.0
PLAIN_SYMBOLS_COST = 8.0

# The model uses 4-grams over an alphabet of the word boundary, a to z, and five buckets for other letters.
SYMBOL_BITS = 5
NGRAM_ORDER = 4
NUM_SYMBOLS = 2**SYMBOL_BITS
NUM_NGRAMS = NUM_SYMBOLS**NGRAM_ORDER
CONTEXT_MASK = NUM_NGRAMS // NUM_SYMBOLS - 1
MAX_CACHED_TOKENS = 400_000
MAX_CACHED_CHARACTERS = 4_000_000
NGRAMS_PER_STEP = 65_536

PUNCTUATION = ".,;:?\"'()[]{}<>«»“”‘’"
NUMBER_SEPARATORS = ".,:"
SPACED_LETTERS = re.compile(r" \S(?: \S){2,}(?=[^\w\s]* )")
REPEATED_CHARACTER = re.compile(r"(.)\1\1")
DOUBLE = re.compile(r"(.)\1")
NUMBER = re.compile(r"[^\d@!|]?\d[\d.,:/-]*[$€%+]?!*")


def fit_character_model(docs_df: DataFrame, text: str = "text") -> np.ndarray:
    """Fit a character n-gram model on unobfuscated words and return the cost of each symbol given each context.

    N-grams are counted per partition and then summed by Spark. The cost table has a fixed size of 4 MB.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    texts_df = spread(
        docs_df.select(F.make_valid_utf8(or_empty(F.col(text))).alias("text"))
    )
    totals = (
        texts_df.mapInArrow(_count_ngrams, "gram long, count long")
        .groupBy("gram")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(NUM_NGRAMS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()

    # Witten-Bell interpolation: weight the lower-order model by the number of distinct symbols after the context.
    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0)
        num_distinct = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + num_distinct * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    return -np.log(probs).astype(np.float32).ravel()


class Deobfuscator(dict):
    """Deobfuscates text with a character model. The token cache is bounded by entry count and total length."""

    def __init__(self, costs: np.ndarray):
        self._costs = array("f", costs.tobytes())
        self._characters = 0

    def restore(self, text: str) -> str:
        """Return the deobfuscated, lowercased words of ``text``, separated by single spaces."""
        return " ".join(filter(None, map(self.__getitem__, _tokenize(text))))

    def __missing__(self, token: str) -> str:
        if len(self) >= MAX_CACHED_TOKENS or self._characters >= MAX_CACHED_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(token)
        word = token.strip(PUNCTUATION)
        if not word.isalpha() or DOUBLE.search(word) and self._may_be_stretched(word):
            word = self._viterbi(word)
        self[token] = word
        return word

    def _may_be_stretched(self, word: str) -> bool:
        """Check for a tripled letter, or a doubled letter whose model cost exceeds the cost of collapsing it."""
        for match in DOUBLE.finditer(word):
            ngram = 0
            for letter in word[max(0, match.end() - NGRAM_ORDER) : match.end()]:
                ngram = ngram << SYMBOL_BITS | _encode_letter(letter)
            if self._costs[ngram] > DOUBLED_LETTER_COST:
                return True
        return bool(REPEATED_CHARACTER.search(word))

    def _viterbi(self, token: str) -> str:
        """Return the minimum-cost decoding. Each state maps a model context to its cost and backpointer chain."""
        has_letter = any(map(str.isalpha, token))
        if not has_letter and LEETSPEAK.keys().isdisjoint(token):
            return ""
        states = {0: (0.0, None)}
        for arcs in (*_build_lattice(token, has_letter), [(" ", 0.0)]):
            next_states = {}
            for output, channel_cost in arcs:
                symbol = _encode_letter(output) if output.strip() else 0
                for context, (cost, backpointer) in states.items():
                    if output and (symbol or context):
                        ngram = context << SYMBOL_BITS | symbol
                        cost = cost + self._costs[ngram]
                        backpointer = (output, backpointer)
                        context = ngram & CONTEXT_MASK if symbol else 0
                    if (
                        context not in next_states
                        or cost + channel_cost < next_states[context][0]
                    ):
                        next_states[context] = (cost + channel_cost, backpointer)
            states = next_states
        letters, (cost, backpointer) = [], states[0]
        while backpointer:
            letter, backpointer = backpointer
            letters.append(letter)
        decoded = "".join(reversed(letters)).strip()
        return decoded if has_letter or cost < _plain_cost(token, decoded) else ""


def _plain_cost(token: str, decoded: str) -> float:
    """Return the cost of treating a token with no letters as a literal number or symbols instead of ``decoded``.

    Short numbers are common, so each word's first character costs the same either way and only the remaining
    characters incur the literal cost.
    """
    char_cost = PLAIN_NUMBER_COST if NUMBER.fullmatch(token) else PLAIN_SYMBOLS_COST
    return sum(LEET_COST + char_cost * (len(word) - 1) for word in decoded.split())


def _tokenize(text: str) -> list[str]:
    """Normalize and split on whitespace, merging runs of single characters into one dot-separated token."""
    padded = f" {' '.join(unicodedata.normalize('NFKC', text).lower().split())} "
    return SPACED_LETTERS.sub(
        lambda match: " " + ".".join(match[0].split()), padded
    ).split()


def _is_letter(char: str) -> bool:
    return unicodedata.category(char)[0] in "LM"


def _encode_letter(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % 5


def _build_lattice(token: str, has_letter: bool) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidate (output, cost) arcs. An output is a letter, a word boundary or empty."""
    alnum_positions = [pos for pos, char in enumerate(token) if char.isalnum()]
    is_spaced = len(token) >= 5 and not any(map(str.isalnum, token[1::2]))
    # Decode a token with no letters in full, except trailing "!", to avoid extracting a word from a longer number.
    leet_stop = 0 if has_letter else len(token.rstrip("!"))
    for pos, char in enumerate(token):
        is_interior = (
            bool(alnum_positions) and alnum_positions[0] < pos < alnum_positions[-1]
        )
        is_repeat = pos > 0 and token[pos - 1] == char
        if _is_letter(char):
            is_triple = is_repeat and pos > 1 and token[pos - 2] == char
            arcs = [(char, KEEP_REPEAT_COST if is_triple else 0.0)]
        elif char in LEETSPEAK and pos < leet_stop:
            arcs = [(letter, LEET_COST) for letter in LEETSPEAK[char]]
        elif char in LEETSPEAK:
            is_likely_leet = is_interior or char.isdigit()
            arcs = [
                (letter, LEET_COST if is_likely_leet else EDGE_SYMBOL_COST)
                for letter in LEETSPEAK[char]
            ]
            arcs.append((" ", BREAK_AT_LEET_COST if is_likely_leet else 0.0))
        elif is_spaced or unicodedata.category(char) == "Cf":
            arcs = [("", 0.0), (" ", BREAK_IN_SPACING_COST)]
        elif not has_letter and char in NUMBER_SEPARATORS:
            arcs = [(" ", 0.0)]
        else:
            arcs = [(" ", 0.0), ("", JOINED_COST)]
        if is_repeat:
            is_elongated = char * 3 in token[max(0, pos - 2) : pos + 2]
            arcs.append(
                ("", COLLAPSE_REPEAT_COST if is_elongated else DOUBLED_LETTER_COST)
            )
        yield arcs


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams. Only the fixed-size count array is kept between slices, bounding memory use."""
    counts = np.zeros(NUM_NGRAMS, np.int64)
    for texts in (texts for batch in batches for texts in iter_slices(batch["text"])):
        _add_ngrams(
            counts, Counter(chain.from_iterable(map(_tokenize, texts.to_pylist())))
        )
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})


def _add_ngrams(counts: np.ndarray, token_counts: Counter) -> None:
    """Add the n-gram counts of unobfuscated words to ``counts`` in place. The context resets for each word."""
    words = ((token.strip(PUNCTUATION), count) for token, count in token_counts.items())
    clean_words = [
        (word, count)
        for word, count in words
        if word.isalpha() and not REPEATED_CHARACTER.search(word)
    ]
    pad = " " * (NGRAM_ORDER - 1)
    padded = pad + "".join([word + pad for word, _ in clean_words])
    weights = np.array([count for _, count in clean_words], np.int32).repeat(
        [len(word) + len(pad) for word, _ in clean_words]
    )
    for start in range(0, len(weights), NGRAMS_PER_STEP):
        stop = start + NGRAMS_PER_STEP
        codes = np.frombuffer(
            padded[start : stop + len(pad)].encode("utf-32-le"), "<i4"
        )
        symbols = np.select(
            [codes == 32, (codes >= 97) & (codes <= 122)],
            [0, codes - 96],
            27 + codes % 5,
        )
        ngrams = sum(
            symbols[len(pad) - lag : len(symbols) - lag] << SYMBOL_BITS * lag
            for lag in range(NGRAM_ORDER)
        )
        in_word = ngrams % NUM_SYMBOLS**2 > 0
        np.add.at(
            counts, ngrams[in_word], weights[start:stop][in_word].astype(counts.dtype)
        )
