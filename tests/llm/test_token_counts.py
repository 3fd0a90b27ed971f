"""Tests for token counts against the ``tokenizers`` library."""

import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from gridledger.llm import queries, texts, token_counts
from gridledger.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_pretokens,
)
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"aZéİßΣ7'.,;:!?<|>-_ \n\t\r\x0b\x1c\x00\x85\u00a0\u2003\u3000\u1680\u0301\u212b中😀",
    *"×÷ÀÿÃ#$%&*=(@[`{\u0338",
    "\nA",
    "\né",
    ".\n",
    "'re",
    "'r",
    "'l",
    "  ",
    " the",
    "The",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_token_counts(path: str, strings: list[str | None]) -> list[int]:
    encode = Tokenizer.from_file(path).encode
    return [len(encode(text or "", add_special_tokens=False)) for text in strings]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_on_random_text(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(0)
    samples = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    samples += [f"x{chr(code)}y {chr(code)}. {chr(code)} " for code in range(0x3100)]
    assert TokenCounter(path).count(
        pa.array(samples)
    ).to_pylist() == reference_token_counts(path, samples)


def test_special_tokens_with_punctuation_are_not_split(tmp_path):
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    tokenizer.add_special_tokens(["[PAD]", "<turn:1>"])
    tokenizer.save(path := str(tmp_path / "extended.json"))
    strings = ["a[PAD]b", "say<turn:1>no:1]", "[PAD", "turn:1"]
    assert TokenCounter(path).count(
        pa.array(strings)
    ).to_pylist() == reference_token_counts(path, strings)


def test_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_PIECES", 300)
    path = queries.get_default_tokenizer_path()
    counter = TokenCounter(path)
    strings = [prose(200, seed) for seed in range(8)]
    counts = [counter.count(pa.array([text]))[0].as_py() for text in strings]
    assert counts == reference_token_counts(path, strings)


def test_single_token_pretokens_exclude_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    assert find_single_token_pretokens(tokenizer) == set(vocabulary) - {"abc"}


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    config = json.loads(
        Tokenizer.from_file(queries.get_default_tokenizer_path()).to_str()
    )
    (tmp_path / "other.json").write_text(json.dumps({**config, "pre_tokenizer": None}))
    with pytest.raises(ValueError, match="splits at words"):
        TokenCounter(str(tmp_path / "other.json"))


def test_batch_slices_cover_all_rows_and_isolate_oversized_text(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 4)
    column = pa.array(["skipped", "ab", "", "cd", "e", "too long", "f"])[1:]
    actual = [
        column[row_slice].to_pylist() for row_slice in texts.iter_batch_slices(column)
    ]
    assert actual == [["ab", "", "cd"], ["e"], ["too long"], ["f"]]


def test_token_counts_query_matches_reference(spark, corpus_dir, corpus):
    counts = reference_token_counts(
        queries.get_default_tokenizer_path(), [row.text for row in corpus]
    )
    expected = [
        (row.doc_id, len(row.text.encode()), n, n > 2048)
        for row, n in zip(corpus, counts)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, corpus_dir)) == sorted(
        expected
    )


def test_counts_match_reference_on_edge_case_rows(odd_docs):
    path = queries.get_default_tokenizer_path()
    counts_df = count_tokens(with_conflicting_columns(odd_docs), path)
    rows = counts_df.select("text", "n_tokens").collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert [row.n_tokens for row in rows] == reference_token_counts(
        path, [row.text for row in rows]
    )
    assert_columns_preserved(counts_df, "n_tokens")


def test_empty_input_returns_no_counts(no_docs):
    assert count_tokens(no_docs, queries.get_default_tokenizer_path()).collect() == []
