"""Count tokens per document with a given tokenizer, without returning the tokens themselves."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length

from riskloom.errors import RiskloomError
from riskloom.llm.arrays import offsets
from riskloom.llm.columns import text_or_empty
from riskloom.llm.text import TextBytes, text_slices
from riskloom.sources import storage

MAX_VOCABULARY_BYTES = 64 * 2**20
SPLIT_BYTES = 4 * 2**20
ENCODE_BATCH_BYTES = 2**18
MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 48

# Pre-tokenization regex for byte-level BPE vocabularies in the tiktoken rank file format.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Never split next to other whitespace. These are the lead bytes of multi-byte UTF-8 whitespace and
# the last byte of the SentencePiece space marker (U+2581).
_WIDE_SPACE_FIRST_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE_SIGN_LAST_BYTE = 0x81

# Splitting is disabled for a tokenizer if it changes the token count of this text.
_PROBE_TEXT = (
    "One of the U.S. it's 1 000\nof them.\nA  b\n\nc \u0301e ΑΣ β 日本 語 (x) - y "
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, with no added special tokens, truncation or padding.

    The file extension selects the library: `.json` for tokenizers, `.model` for sentencepiece and
    `.tiktoken` for tiktoken. Texts are split at safe token boundaries, which keeps memory usage low
    for very long texts and avoids re-encoding repeated pieces. No shuffle is required.

    Null text has zero bytes and zero tokens. Rows are processed independently, so ids and
    duplicates do not affect the counts. Empty input returns an empty DataFrame.
    """
    vocabulary = read_vocabulary(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for rows in text_slices(texts, SPLIT_BYTES):
                counts[rows] = counter.count(texts[rows])
            yield pa.array(counts)

    text = text_or_empty(text_col)
    n_bytes = octet_length(text).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": token_count(text)})


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialized with the job so executors do not need a local copy."""

    suffix: str
    content: bytes


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a tokenizer file from any path that Spark can read."""
    suffix = PurePosixPath(path).suffix
    if suffix not in _ENCODERS:
        raise RiskloomError(
            f"A tokenizer file must end in one of {', '.join(_ENCODERS)}: {path}"
        )
    if storage.file_size(spark, storage.require(spark, path)) > MAX_VOCABULARY_BYTES:
        raise RiskloomError(
            f"The tokenizer file has over {MAX_VOCABULARY_BYTES:,} bytes: {path}"
        )
    return Vocabulary(suffix, storage.read_bytes(spark, path))


class TokenCounter:
    """Per-task token counter with a bounded cache of counts for short pieces of text."""

    def __init__(self, vocabulary: Vocabulary):
        self._lengths = _ENCODERS[vocabulary.suffix](vocabulary.content)
        self._known: dict[str, int] = {}
        # SentencePiece prepends a space to every input, replacing the one dropped at a split point.
        self._implies_space = vocabulary.suffix == ".model"
        for separators in (b" " if self._implies_space else b" \n", b""):
            self._separators = separators
            if self.count(pa.array([_PROBE_TEXT])).tolist() == self._lengths(
                [_PROBE_TEXT]
            ):
                break

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces, first_indices = self._split(texts)
        encoded = pieces.dictionary_encode()
        piece_counts = self._count_distinct(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        return np.add.reduceat(piece_counts, first_indices)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before isolated separators. Return the pieces and each text's first piece index."""
        block = TextBytes.of(texts)
        data = block.data
        text_mask = np.zeros(len(data), bool)
        text_mask[block.starts[0] : block.starts[-1] + block.lengths[-1]] = True
        text_mask[block.starts - 1] = False

        splits = np.flatnonzero(text_mask & (data <= ord(" ")))
        before, after = data[splits - 1], data[splits + 1]
        safe = np.isin(data[splits], list(self._separators)) & (
            np.minimum(before, after) > ord(" ")
        )
        safe &= (before != _SPACE_SIGN_LAST_BYTE) & ~np.isin(
            after, _WIDE_SPACE_FIRST_BYTES
        )
        splits = splits[safe]

        text_mask[splits] = not self._implies_space
        starts = np.sort(
            np.concatenate([block.starts, splits + self._implies_space]), kind="stable"
        )
        ends = np.sort(
            np.concatenate([block.starts + block.lengths, splits]), kind="stable"
        )
        buffers = pa.py_buffer(offsets(ends - starts)), pa.py_buffer(data[text_mask])
        pieces = pa.LargeStringArray.from_buffers(len(starts), *buffers)
        return pieces, np.searchsorted(starts, block.starts)

    def _count_distinct(self, pieces: pa.Array) -> np.ndarray:
        counts = np.array(
            [self._known.get(piece, -1) for piece in _to_string_list(pieces)], np.int64
        )
        cache_misses = np.flatnonzero(counts < 0)
        pieces = pieces.take(cache_misses)
        for rows in text_slices(pieces, ENCODE_BATCH_BYTES):
            batch = _to_string_list(pieces[rows])
            counts[cache_misses[rows]] = lengths = self._lengths(batch)
            if len(self._known) < MAX_CACHED_PIECES:
                entries = zip(batch, lengths)
                self._known.update(
                    item for item in entries if len(item[0]) <= MAX_CACHED_PIECE_LENGTH
                )
        return counts


def _to_string_list(pieces: pa.Array) -> list[str]:
    return pieces.to_numpy(zero_copy_only=False).tolist()


def _tokenizers_lengths(content: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        *map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    ]


def _sentencepiece_lengths(content: bytes) -> Callable[[list[str]], list[int]]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: [*map(len, processor.encode(texts, num_threads=1))]


def _tiktoken_lengths(content: bytes) -> Callable[[list[str]], list[int]]:
    from tiktoken import Encoding

    lines = (line.split() for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoder = Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: [len(encoder.encode_ordinary(text)) for text in texts]


_ENCODERS = {
    ".json": _tokenizers_lengths,
    ".model": _sentencepiece_lengths,
    ".tiktoken": _tiktoken_lengths,
}
