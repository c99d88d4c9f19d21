import json
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from semblance.llm import bpe, jobs
from semblance.llm.chunking import Chunker
from semblance.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_column_by_id,
    make_dirty_df,
)

FRAGMENTS = [*" \n\t\r.,'!1aZéÀßµ\u0301\u00a0\u2003\u3000\x1c漢🙂"]
FRAGMENTS += ["'s", "'ll", "the", "<|endoftext|>", "  ", "İ", "\u1680"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), min_size=30
).map("".join)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def both(request) -> tuple[str, Tokenizer, Vocabulary]:
    tokenizer_path = tokenizer_file(request.param)
    return (
        str(tokenizer_path),
        Tokenizer.from_file(str(tokenizer_path)),
        Vocabulary(tokenizer_path.read_bytes()),
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_chunked_encoding_matches_full_text_encoding(both, texts):
    _, tokenizer, vocabulary = both
    texts = [text * 3 for text in texts]
    empty_array = pa.array([], pa.binary())
    ids = bpe._Chunks(pa.array(texts), Chunker(64)).assemble(
        empty_array, empty_array, vocabulary
    )["ids"]
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, both):
    tokenizer_path, tokenizer, _ = both
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 150_000)]
    encoded_df = bpe.encode(
        make_dirty_df(make_documents_df(spark, texts)), tokenizer_path, chunk_bytes=64
    )
    result = collect_by_id(
        encoded_df.withColumn("text", bpe.decode(spark, "ids", tokenizer_path))
    )
    assert len(result) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert result[doc_id]["ids"] == ids
        assert result[doc_id]["text"] == tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_reuses_shared_chunks_regardless_of_offset(spark):
    passage = prose(0, 3000)
    texts = [
        prose(1, 50) + passage,
        prose(2, 333) + " " + passage + prose(3, 10),
        prose(4, 3000),
    ]
    result = collect_by_id(bpe.encode(make_documents_df(spark, texts)))
    assert result[0]["n_reused"] == result[1]["n_reused"] > 0.8 * result[0]["n_chunks"]
    assert result[2]["n_reused"] == 0


def test_handles_empty_input_and_null_token_ids(spark):
    assert bpe.encode(make_documents_df(spark, [])).count() == 0
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, 1],)], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(bpe.decode(spark, "ids")).collect()] == [
        None,
        "",
        '! "',
    ]


def test_rejects_tokenizer_that_does_not_encode_words_independently():
    config = json.loads(tokenizer_file("byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="independently"):
        Vocabulary(json.dumps(config).encode())


def test_job_hashes_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(DEFAULT_TOKENIZER)))
    result = collect_by_id(jobs.encoded_documents(spark, data_dir))
    texts = read_column_by_id(data_dir, "documents", "doc_id", "text")
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        row = result[doc_id]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert (
            row["decoded_sha256"]
            == sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest()
        )
