"""Tests that chunked token counts match each tokenizer library's count for the full text."""

import base64
import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers

from riskloom.errors import MissingInputError, RiskloomError
from riskloom.llm import queries
from riskloom.llm.token_counts import RANK_FILE_PATTERN, count_tokens
from riskloom.sources.tables import read_table
from tests.llm import support
from tests.llm.support import make_documents_df, make_edge_case_texts

TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "piece_bpe_32k.model",
]

# Synthetic fragments whose token count changes if the text is split at an unsafe boundary.
FRAGMENTS = [
    *"      \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\ufeff\u0301\u2581\0",
    *"the The 's 'll ' İ ΑΣ ß 12 3 ... ! é e 語 😀".split(),
    *"<|endoftext|> <|startoftext|> <s> </s>".split(),
]


def make_reference_counter(filename):
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    if path.suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if path.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_preserves_token_counts(spark, name):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))) for n in range(4000)
    ]
    rows += make_edge_case_texts()
    docs_df = support.with_conflicting_columns(
        make_documents_df(spark, rows), "n_tokens"
    )
    actual = count_tokens(
        docs_df, os.path.join(os.environ["TOKENIZER_DIR"], name)
    ).collect()
    reference_counter = make_reference_counter(name)
    assert len(actual) == len(rows)
    for row in actual:
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            reference_counter(text),
        ), repr(text)
    support.assert_conflicting_columns_preserved(actual)


def test_handles_empty_table_and_rejects_invalid_tokenizer_files(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    assert (
        count_tokens(
            docs_df, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0])
        ).collect()
        == []
    )
    with pytest.raises(MissingInputError):
        count_tokens(docs_df, str(tmp_path / "absent.json"))
    with pytest.raises(RiskloomError, match="must end in"):
        count_tokens(docs_df, str(tmp_path / "vocabulary.txt"))


def test_query_on_sample_data(spark, tiny_dir):
    reference_counter = make_reference_counter(queries.TOKENIZER_FILE)
    rows = read_table(spark, tiny_dir, "documents").collect()
    expected = [
        (r.doc_id, len(r.text.encode()), (n := reference_counter(r.text)), n > 2048)
        for r in rows
    ]
    assert sorted(queries.document_token_counts(spark, tiny_dir).collect()) == sorted(
        expected
    )
