import base64
import os
import pickle
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tableferry.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, detokenize, tokenize
from tableferry.llm.queries import VOCABULARY_FILE
from tests.helpers import assert_rows, frame, get_executed_plan
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, random_text

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(file_name):
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines(),
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.tiktoken"])
def codecs(request):
    codec = BytePairCodec.from_rank_file(
        Path(os.environ["TOKENIZER_DIR"], request.param)
    )
    return codec, make_encoding(load_ranks(request.param))


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.text(st.sampled_from(" \n\t\r\x1c\x85\xa0'stlrehina01-=.é漢字😀\x00"))
    | st.text(st.characters(exclude_categories=["Cn", "Cs"]))
)
def test_token_ids_match_tiktoken(codecs, text):
    codec, encoding = codecs
    assert codec.encode(text) == pack_token_ids(encoding.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(30))
def test_matches_tiktoken_with_unreachable_tokens_and_unordered_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(25)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    codec = BytePairCodec(ranks)
    encoding = make_encoding(ranks)
    for text in ("".join(rng.choices("ab", k=size)) for size in range(60)):
        assert codec.encode(text) == pack_token_ids(encoding.encode_ordinary(text))


def test_round_trips_edge_cases_and_long_texts(spark, codecs):
    codec, encoding = codecs
    long_word = "".join(random.Random(1).choices("etaoin", k=50_000))
    rows = [
        (1, "<|endoftext|>"),
        (2, long_word),
        (3, "=" * 30_001),
        (4, random_text(4, 200_000)),
    ]
    rows += edge_case_rows("It's  so.")
    ids_per_doc = [encoding.encode_ordinary(text or "") for _, text in rows]
    expected = [
        (doc_id, text, len(token_ids), pack_token_ids(token_ids), (text or "").encode())
        for (doc_id, text), token_ids in zip(rows, ids_per_doc)
    ]
    docs = frame(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)
    assert_rows(tokenize(docs, codec, round_trip=True), expected)
    assert_rows(detokenize(tokenize(docs, codec), codec), expected)
    assert "Exchange" not in get_executed_plan(tokenize(docs, codec))


def test_detokenize_returns_empty_bytes_for_null_and_raises_on_unknown_ids(spark):
    codec = BytePairCodec(BYTE_RANKS)
    assert_rows(
        detokenize(frame(spark, "token_ids binary", [(None,)]), codec), [(None, b"")]
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        detokenize(
            frame(spark, "token_ids binary", [(pack_token_ids([9999]),)]), codec
        ).collect()


def test_codec_is_picklable_after_use():
    codec = BytePairCodec(BYTE_RANKS)
    assert codec.encode("abc") == pickle.loads(pickle.dumps(codec)).encode("abc")


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
