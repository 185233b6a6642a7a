"""Test that token counts summed over text segments match the tokenizer's whole-text counts."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from heliofeed.llm.text import flatten_bytes
from heliofeed.llm.tokens import (
    TOKENIZER_DIR_ENV_VAR,
    infer_split_rules,
    count_tokens,
    find_safe_split_offsets,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'",
]
TEXT_FRAGMENTS += [
    "word",
    "é",
    "語",
    "あ",
    "🙂",
    "12",
    ".",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXT_FRAGMENTS += ["\r\n", "\u2581", "\ufeff", "\u0301", "<s>"]


def make_reference_token_counter(name):
    path = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))), "x")
        for n in range(3000)
    ]
    rows += [
        (None, None, None),
        (-1, "", "x"),
        (-2, generate_text(20_000, 0), "x"),
        rows[1],
    ]
    docs_df = documents(spark, rows, n_tokens="string")
    counts_df = count_tokens(docs_df, name, slice_bytes=20_000, batch_bytes=3000).drop(
        "text"
    )
    reference_counter = make_reference_token_counter(name)
    expected = [
        (n, len((text or "").encode()), reference_counter(text or ""))
        for n, text, _ in rows
    ]
    assert_same_rows(counts_df.collect(), expected)


@pytest.mark.parametrize(
    ("name", "blank"),
    [
        ("byte_bpe_50k.json", " "),
        ("byte_bpe_50k.json", "\n"),
        ("piece_bpe_32k.model", " "),
    ],
)
def test_long_text_is_split_before_every_word(spark, name, blank):
    words = generate_text(30_000, 0).split()
    text = blank.join(words)
    separators = infer_split_rules(
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)
    ).separators
    assert (
        len(find_safe_split_offsets(*flatten_bytes(pa.array([text])), separators))
        == len(words) + 1
    )
    (row,) = count_tokens(documents(spark, [(1, text)]), name).collect()
    assert row.n_tokens == make_reference_token_counter(name)(text)


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert count_tokens(documents(spark, []), "byte_bpe_50k.json").collect() == []
    empty_text_df = documents(spark, [(1, "")])
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        assert count_tokens(empty_text_df, name).collect() == [(1, "", 0, 0)]
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "vocabulary.txt")
