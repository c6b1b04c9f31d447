"""Task memory must stay bounded as the number of words processed grows. All test data is synthetic."""

import random
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bidledger.llm import bpe, deobfuscation, recipe
from tests.llm.corpus import generate_text
from tests.llm.test_bpe import make_reference_encoder

MEGABYTE = 1024 * 1024


def random_texts(num_texts, num_words, word_length):
    rng = random.Random(0)
    return [
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=word_length))
            for _ in range(num_words)
        )
        for _ in range(num_texts)
    ]


def measure_memory(func):
    """Call ``func`` and return its result with the retained and peak bytes of Python and NumPy allocations."""
    tracemalloc.start()
    try:
        return func(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def make_batches(texts):
    return [pa.record_batch({"text": pa.array(texts, pa.string())})]


@pytest.mark.parametrize(
    "is_one_word", [False, True], ids=["many words", "one long word"]
)
def test_ngram_counting_has_bounded_peak_memory(is_one_word):
    batches = make_batches(
        ["ab" * 1_000_000] if is_one_word else random_texts(1000, 100, 30)
    )
    _, _, peak_bytes = measure_memory(
        lambda: list(deobfuscation._count_ngrams(batches))
    )
    assert peak_bytes < 40 * MEGABYTE


@pytest.mark.parametrize("rows", [0, 1, 45])
def test_ngrams_are_counted_once_across_batch_and_chunk_boundaries(rows):
    texts = ["", "abc" * 50_000, *(generate_text(n, 5000) for n in range(43))][:rows]
    expected = Counter()
    for word, count in Counter(" ".join(texts).split()).items():
        ngram = 0
        for symbol in (*(ord(letter) - 96 for letter in word), 0):
            ngram = (
                ngram * deobfuscation.NUM_SYMBOLS + symbol
            ) % deobfuscation.NUM_NGRAMS
            expected[ngram] += 2 * count

    (ngram_counts,) = deobfuscation._count_ngrams(make_batches(texts) * 2)

    assert dict(zip(*ngram_counts.to_pydict().values())) == expected


def test_deobfuscator_cache_stays_bounded_for_text_without_spaces():
    deobfuscator = deobfuscation.Deobfuscator(
        np.zeros(deobfuscation.NUM_NGRAMS, np.float32)
    )
    for text in (word + "数据处理" * 2500 for word in generate_text(0, 1200).split()):
        assert deobfuscator.restore(text) == text
    assert sum(map(len, deobfuscator)) < 5_000_000


def test_codec_caches_words_without_per_word_python_objects():
    vocabulary = bpe.load_vocabulary(recipe.RANK_FILE)
    codec = bpe.Codec(*vocabulary)
    texts = random_texts(600, 100, 5)
    codec.encode(texts[:10])

    _, retained_bytes, _ = measure_memory(lambda: codec.encode(texts[:500]))

    assert retained_bytes < MEGABYTE
    encoded = codec.encode(texts[::-1])
    assert encoded.to_pylist() == list(
        map(make_reference_encoder(vocabulary), texts[::-1])
    )
    assert encoded.nbytes > 2 * bpe.BYTES_PER_QUERY
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts[::-1]]
