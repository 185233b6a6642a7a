"""Count tokens with a pretrained tokenizer, using Arrow functions that return only lengths.

Texts are split at boundaries that no token can span, which keeps encoder memory low regardless of
text length. The pieces in each slice of rows are deduplicated and encoded in batches of roughly
equal byte size. A text's token count is the sum over its pieces.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.frames import slice_by_bytes, with_computed_columns
from heliofeed.llm.text import SPACE, to_binary_array, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# The symbol SentencePiece uses to represent a space.
_WORD_START = "\u2581"

Encoder = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class SplitRules:
    """Rules for splitting a text without changing its tokenization.

    ``separators`` holds the whitespace bytes that are safe to split before, and is empty if none
    are known. ``lead`` is set for tokenizers that add a start-of-text marker. It is a dummy word
    prepended to every piece after the first to absorb the marker; its tokens are then subtracted.
    """

    separators: bytes = b""
    lead: str = ""


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    tokenizer_dir: str | None = None,
    text_column: str = "text",
    slice_bytes: int = 16 << 20,
    batch_bytes: int = 512 << 10,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, without a shuffle.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``
    file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``. The file is broadcast, so
    executors do not need a copy. No special tokens, truncation or padding are applied. Null texts
    are treated as empty, and duplicate rows are preserved. Texts are split for byte-level
    tokenizers and for SentencePiece models whose tokens never span words; other tokenizers receive
    whole texts.
    """
    path = Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], tokenizer_file)
    split_rules = infer_split_rules(path)
    is_json = path.suffix == ".json"
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    encoder_cache = []

    def count_batch(texts: pa.Array) -> list:
        if not encoder_cache:
            encoder_cache.append(
                _load_json_encoder(tokenizer_bc.value)
                if is_json
                else _load_sentencepiece_encoder(tokenizer_bc.value)
            )
        data, text_offsets = flatten_bytes(texts)
        split_offsets = find_safe_split_offsets(
            data, text_offsets, split_rules.separators
        )
        pieces = to_binary_array(data, split_offsets)
        piece_offsets = np.searchsorted(split_offsets, text_offsets)
        token_counts = _count_piece_tokens(
            pieces, encoder_cache[0], split_rules.lead, batch_bytes
        )
        if split_rules.lead:
            first_indices = np.unique(piece_offsets)[:-1]
            token_counts[first_indices] = _count_piece_tokens(
                pieces.take(first_indices), encoder_cache[0], "", batch_bytes
            )
        cumulative_counts = np.concatenate([[0], np.cumsum(token_counts)])
        return [np.diff(text_offsets), np.diff(cumulative_counts[piece_offsets])]

    schema = "n_bytes long, n_tokens long"
    return with_computed_columns(
        docs, F.col(text_column), count_batch, schema, slice_bytes
    )


def infer_split_rules(tokenizer_path: Path) -> SplitRules:
    """Infer from a tokenizer file where texts can be split safely."""
    parsers = {
        ".json": _infer_json_split_rules,
        ".model": _infer_sentencepiece_split_rules,
    }
    if tokenizer_path.suffix not in parsers:
        raise ValueError(f"{tokenizer_path.name} is neither a .json nor a .model file")
    return parsers[tokenizer_path.suffix](tokenizer_path.read_bytes())


def find_safe_split_offsets(
    data: np.ndarray, text_offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return the text offsets plus the offset of every separator guaranteed to start a token.

    A separator is never merged with a preceding non-whitespace character. In UTF-8, any non-ASCII
    character that may count as whitespace starts with the byte C2, E1, E2, E3 or EF.
    """
    may_be_whitespace = (data <= SPACE) | (data == 127)
    may_be_whitespace[1:] |= data[:-1] == 0xC2
    may_be_whitespace[2:] |= ((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)) | (
        data[:-2] == 0xEF
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_split_point[1:-1] |= data[1:] == separator
    is_split_point[1:-1] &= ~may_be_whitespace[:-1]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


def _count_piece_tokens(
    pieces: pa.Array, encode: Encoder, prefix: str, batch_bytes: int
) -> np.ndarray:
    """Count the tokens each piece adds after ``prefix``, encoding each distinct piece once."""
    dict_encoded = pieces.dictionary_encode()
    token_counts = np.zeros(len(dict_encoded.dictionary), np.int64)
    for batch in slice_by_bytes(dict_encoded.dictionary, batch_bytes):
        distinct_pieces = dict_encoded.dictionary[batch].to_pylist()
        token_counts[batch] = encode(
            [prefix + piece.decode(errors="replace") for piece in distinct_pieces]
        )
    return (token_counts - encode([prefix])[0])[dict_encoded.indices.to_numpy()]


def _infer_json_split_rules(content: bytes) -> SplitRules:
    """Allow splitting only if text reaches the ByteLevel pre-tokenizer's regex unmodified."""
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        config.get("normalizer") is not None
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    ):
        return SplitRules()
    # With add_prefix_space, a piece starting with any other whitespace would gain an extra space.
    whitespace = " " if pre_tokenizer.get("add_prefix_space", True) else " \t\n\r"
    added_token_chars = "".join(token["content"] for token in added_tokens)
    return SplitRules(
        "".join(char for char in whitespace if char not in added_token_chars).encode()
    )


def _infer_sentencepiece_split_rules(content: bytes) -> SplitRules:
    """Allow splitting only if spaces occur only at token starts and texts get a dummy prefix."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    spans_words = any(_WORD_START in piece.lstrip(_WORD_START) for piece in pieces)
    adds_dummy_prefix = model.encode("a", out_type=str)[0].startswith(_WORD_START)
    return (
        SplitRules(b" ", "a") if adds_dummy_prefix and not spans_words else SplitRules()
    )


def _load_json_encoder(content: bytes) -> Encoder:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = tokenizers.Tokenizer.from_buffer(content)
    encoder.no_truncation()
    encoder.no_padding()
    return lambda texts: list(
        map(len, encoder.encode_batch_fast(texts, add_special_tokens=False))
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    encoder = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: list(map(len, encoder.encode(texts, num_threads=1)))
