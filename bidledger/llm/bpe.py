"""Byte-level BPE tokenizer using a rank file vocabulary. Each task encodes and decodes its partition in DuckDB."""

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.llm.rows import map_texts, iter_slices, spread

# Pre-tokenization pattern that the published byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PACKED_ID = np.dtype("<u4")
REMEMBERED_WORDS = 500_000
REMEMBERED_IDS = 4_000_000
BYTES_PER_QUERY = 256 * 1024
LONG_WORD_BYTES = 64

# Each row is a token spanning [start, stop). Words are separated by a one-position gap, so adjacent tokens
# belong to the same word. Each iteration merges every word's leftmost lowest-rank pair, found as the minimum of
# a bit-packed (rank, start, length) key. A word has converged when none of its pairs is in the merge table.
CONTRACT_WORDS = """
WITH RECURSIVE tokens(word, start, stop, id, settled) AS (
    SELECT word, start, start + 1, id, false FROM symbols
    UNION ALL (
        WITH lowest AS (
            SELECT a.word, min((m.rank::BIGINT << 39) | (a.start::BIGINT << 8) | (b.stop - a.start)) AS pair
            FROM tokens a JOIN tokens b ON a.stop = b.start JOIN merges m ON m.head = a.id AND m.tail = b.id
            WHERE NOT a.settled AND NOT b.settled GROUP BY a.word
        ),
        chosen AS (
            SELECT word, (pair >> 39)::INT AS rank, ((pair >> 8) & 2147483647)::INT AS low,
                low + (pair & 255)::INT AS high
            FROM lowest
        )
        SELECT word, start, if(start = low, high, stop), if(start = low, rank, id), rank IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT settled AND (rank IS NULL OR start <= low OR start >= high)
    )
)
SELECT word, id FROM tokens WHERE settled ORDER BY start
"""

# One merge per iteration would take quadratic time on very long words. Later iterations would merge the same
# pair's remaining non-overlapping occurrences from left to right, so this query batches them into one iteration.
# That is unsafe if the merged token can form an even lower-rank pair, so those merges are applied one at a time.
CONTRACT_LONG_WORDS = """
WITH RECURSIVE tokens(word, start, stop, id, settled) AS (
    SELECT word, start, start + 1, id, false FROM symbols
    UNION ALL (
        WITH open AS MATERIALIZED (SELECT * FROM tokens WHERE NOT settled),
        pairs AS MATERIALIZED (
            SELECT a.word, a.start, a.stop AS middle, b.stop, m.rank, m.singly, a.id = b.id AS twins
            FROM open a JOIN open b ON a.stop = b.start JOIN merges m ON m.head = a.id AND m.tail = b.id
        ),
        lowest AS MATERIALIZED (SELECT word, min(rank) AS rank FROM pairs GROUP BY word),
        due AS MATERIALIZED (SELECT * FROM pairs JOIN lowest USING (word, rank)),
        runs AS (
            SELECT *, row_number() OVER (PARTITION BY word ORDER BY start) AS nth FROM due WHERE twins OR singly
        ),
        chosen AS MATERIALIZED (
            SELECT start, middle, stop FROM due WHERE NOT (twins OR singly)
            UNION ALL
            SELECT start, middle, stop FROM runs WHERE nth = 1 OR NOT singly
            QUALIFY row_number() OVER (PARTITION BY word, start - nth * (middle - start) ORDER BY start) % 2 = 1
        )
        SELECT t.word, t.start, coalesce(c.stop, t.stop), if(c.stop IS NULL, t.id, l.rank), l.rank IS NULL
        FROM open t
        ANTI JOIN chosen absorbed ON absorbed.middle = t.start
        LEFT JOIN chosen c ON c.start = t.start
        LEFT JOIN lowest l ON l.word = t.word
    )
)
SELECT word, id FROM tokens WHERE settled ORDER BY start
"""

JOIN_TOKEN_BYTES = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS ids
FROM sequence JOIN spellings USING (id) GROUP BY text
"""


class Vocabulary(NamedTuple):
    """BPE vocabulary: ``tokens`` (id, bytes), ``merges`` (head, tail, rank, singly) and the split ``pattern``."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str


def load_vocabulary(
    file_name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a ``.tiktoken`` rank file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb"
    ) as rank_file:
        entries = (line.split() for line in rank_file if line.strip())
        return build_vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def build_vocabulary(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary, reconstructing the merge table that rank files omit. All 256 bytes must have a rank."""
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    last_merges = ((_last_merge(token, ranks), rank) for token, rank in ranks.items())
    merges = [
        (ranks[pair[0]], ranks[pair[1]], rank) for pair, rank in last_merges if pair
    ]
    left_ids, right_ids, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
    unbatchable_ids = np.concatenate(
        [left_ids[left_ids > merged_ids], right_ids[right_ids > merged_ids]]
    )
    return Vocabulary(
        pa.table(
            {
                "id": pa.array(ranks.values(), pa.int32()),
                "bytes": pa.array(ranks, pa.binary()),
            }
        ),
        pa.table(
            {
                "head": left_ids,
                "tail": right_ids,
                "rank": merged_ids,
                "singly": np.isin(merged_ids, unbatchable_ids),
            }
        ),
        pattern,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``docs``, adding ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    With ``round_trip``, the same task also decodes the IDs into the binary column ``decoded``. There are no
    special tokens, and the input is only shuffled if it is too small to use all cores.

    Null or empty text yields no tokens. Texts and words are never truncated, and ties between pairs merge
    leftmost first. Rows are encoded independently, so duplicates are preserved and empty input yields empty
    output. Other columns pass through unless an output column of the same name overwrites them.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    output_columns = ["token_ids", "decoded"] if round_trip else ["token_ids"]

    def create_encoder():
        codec = Codec(*broadcast_vocab.value)

        def encode_batch(texts: list[str]) -> pa.StructArray:
            packed = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [packed, codec.decode(packed)] if round_trip else [packed],
                output_columns,
            )

        return encode_batch

    encoded = map_texts(
        F.col(text),
        create_encoder,
        ", ".join(f"{name} binary" for name in output_columns),
    )
    doc = F.col("doc").withField(
        "n_tokens", F.expr(f"length(coded.token_ids) DIV {PACKED_ID.itemsize}")
    )
    for name in output_columns:
        doc = doc.withField(name, F.col("coded")[name])
    rows = spread(docs).select(F.struct("*").alias("doc"), encoded.alias("coded"))
    return rows.select(doc.alias("doc")).select("doc.*")


def decode(
    rows: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode packed IDs into the binary column ``decoded``. Null, truncated or unknown IDs yield null."""
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*broadcast_vocab.value)
        for batch in batches:
            yield from map(codec.decode, iter_slices(batch))

    has_valid_length = F.length(token_ids) % PACKED_ID.itemsize == 0
    packed = F.when(has_valid_length, F.col(token_ids)).otherwise(F.lit(b""))
    return rows.withColumn("decoded", F.when(has_valid_length, decode_batches(packed)))


class Codec:
    """Per-task BPE codec with in-process DuckDB vocabulary tables and a bounded cache of encoded words."""

    def __init__(self, tokens: pa.Table, merges: pa.Table, pattern: str):
        self._split = partial(regex.compile(pattern).findall, concurrent=False)
        self._token_bytes = tokens["bytes"].combine_chunks()
        self._token_ids = tokens["id"].to_numpy()
        self._byte_ids = self._whole_tokens(
            pa.array([bytes([value]) for value in range(256)])
        )
        self._joinable = np.zeros((256, 256), bool)
        data, token_idx = _flatten_bytes(self._token_bytes)
        pair_starts = np.flatnonzero(token_idx[:-1] == token_idx[1:])
        self._joinable[data[pair_starts], data[pair_starts + 1]] = True
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # Cardinalities cannot be estimated inside a recursive CTE, so disable join reordering.
        self._db.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        self._db.from_arrow(merges).create("merges")
        self._db.from_arrow(tokens).select("id, hex(bytes) AS hex").create("spellings")
        self._forget()

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Return the packed token IDs for each text. BPE merges run only for uncached words."""
        if (
            len(self._known) > REMEMBERED_WORDS
            or len(self._known.values) > REMEMBERED_IDS
        ):
            self._forget()
        word_to_index = defaultdict(count().__next__)
        indexed_texts = [
            list(map(word_to_index.__getitem__, self._split(text))) for text in texts
        ]
        cache_indices = self._remember(
            pa.array(word_to_index, pa.string()).cast(pa.binary())
        )

        words = self._known.take(
            cache_indices[np.fromiter(chain.from_iterable(indexed_texts), np.int32)]
        )
        ids = words.flatten().to_numpy().astype(PACKED_ID)
        bounds = words.offsets.to_numpy()[
            _offsets([len(word_indices) for word_indices in indexed_texts])
        ]
        return pa.array(
            [ids[start:stop].tobytes() for start, stop in zip(bounds, bounds[1:])],
            pa.binary(),
        )

    def decode(self, packed: pa.Array) -> pa.BinaryArray:
        """Decode each row of packed token IDs to bytes, or null if any ID is unknown."""
        return pa.array(
            [
                text
                for chunk in iter_slices(packed, BYTES_PER_QUERY)
                for text in self._spell(chunk)
            ],
            pa.binary(),
        )

    def _spell(self, packed: pa.Array) -> list[bytes | None]:
        lengths = pc.binary_length(packed).to_numpy() // PACKED_ID.itemsize
        ids = np.frombuffer(b"".join(packed.to_pylist()), PACKED_ID).astype(np.int32)
        text_indices = np.repeat(np.arange(len(packed), dtype=np.int32), lengths)
        positions = np.arange(len(ids), dtype=np.int32)
        self._db.register(
            "sequence",
            pa.table({"text": text_indices, "position": positions, "id": ids}),
        )
        decoded = [None if length else b"" for length in lengths]
        for text_idx, text_bytes, matched_count in self._db.execute(
            JOIN_TOKEN_BYTES
        ).fetchall():
            if matched_count == lengths[text_idx]:
                decoded[text_idx] = text_bytes
        return decoded

    def _remember(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any new ones.

        Cached words are stored in an Arrow array, which uses far less memory than Python strings.
        """
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._known = pa.concat_arrays(
            [
                self._known,
                *map(self._encode_words, iter_slices(new_words, BYTES_PER_QUERY)),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._known = pa.array([], pa.list_(pa.int32()))

    def _whole_tokens(self, words: pa.BinaryArray) -> np.ndarray:
        """Look up each word's token ID, returning -1 for words that are not in the vocabulary."""
        vocab_indices = pc.index_in(words, self._token_bytes).fill_null(-1).to_numpy()
        return np.where(vocab_indices >= 0, self._token_ids[vocab_indices], -1).astype(
            np.int32
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words, seeding the recursive query with one row per byte, or one row for an in-vocabulary word.

        Words are first split between bytes that are never adjacent in any token, since no merge can span them.
        """
        data, word_idx = _flatten_bytes(words)
        is_segment_start = np.append(
            True, (word_idx[:-1] != word_idx[1:]) | ~self._joinable[data[:-1], data[1:]]
        )
        segment_idx = np.cumsum(is_segment_start, dtype=np.int32) - 1
        whole_word_ids = self._whole_tokens(words)[word_idx]
        ids = np.where(whole_word_ids >= 0, whole_word_ids, self._byte_ids[data])
        symbols = pa.table(
            {
                "word": segment_idx,
                "start": np.arange(len(data), dtype=np.int32) + segment_idx,
                "id": ids,
            }
        )
        is_seed_row = (whole_word_ids < 0) | is_segment_start
        is_long = np.bincount(segment_idx)[segment_idx] > LONG_WORD_BYTES
        results = []
        for statement, mask in (
            (CONTRACT_WORDS, is_seed_row & ~is_long),
            (CONTRACT_LONG_WORDS, is_seed_row & is_long),
        ):
            if mask.any():
                self._db.register("symbols", symbols.filter(mask))
                results.append(self._db.sql(statement).to_arrow_table())
        token_segments, ids = (
            column.to_numpy()
            for column in pa.concat_tables(results).sort_by("word").columns
        )
        return pa.ListArray.from_arrays(
            _offsets(np.bincount(word_idx[is_segment_start][token_segments])), ids
        )


def _flatten_bytes(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the index of each byte's source string."""
    data = np.frombuffer(b"".join(strings.to_pylist()), np.uint8)
    return data, np.repeat(
        np.arange(len(strings)), pc.binary_length(strings).to_numpy()
    )


def _offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """Return the pair that merges into ``token``, or None if there is none. The pair is the same in every word."""
    bounds = list(range(len(token) + 1))
    while len(bounds) > 3:
        pairs = (
            (ranks.get(token[start:stop]), mid)
            for start, mid, stop in zip(bounds, bounds[1:], bounds[2:])
        )
        best_pair = min((pair for pair in pairs if pair[0] is not None), default=None)
        if best_pair is None:
            return None
        bounds.remove(best_pair[1])
    return (token[: bounds[1]], token[bounds[1] :]) if len(bounds) == 3 else None
