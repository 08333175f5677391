"""Tests for token counting, BPE and the transducer against the `tokenizers` library."""

import hashlib
import json
import random
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starwright.llm import queries
from starwright.llm.bpe import compile_codec, decode_ids, encode_texts
from starwright.llm.byte_pairs import BytePairRules
from starwright.llm.token_counts import TokenCounter, count_tokens
from starwright.llm.tokenizer_files import resolve_tokenizer_path
from starwright.llm.transducer import Transducer, Words, compile_transducer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    generate_text,
    stored,
)
from tests.support import assert_rows, frame

COUNTING = queries.COUNTING_TOKENIZER
ENCODING = queries.ENCODING_TOKENIZER

# Fragments that exercise edge cases in pre-tokenization, normalisation and BPE merges.
TEXT_FRAGMENTS = (
    *(
        "a",
        "The",
        "ing",
        "e",
        "s",
        "ll",
        "7",
        "2024",
        "½",
        ".",
        "!!",
        "<",
        "|>",
        "=",
        "\x00",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "\u3000",
        "'",
        "'s",
        "'re",
        "'S",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endoftext",
        "İ",
        "Σ",
        "é",
        "語",
        "\U0001f600",
    ),
    *(
        "\u0301",
        "\u0338",
        "\u0316" * 45,
        "\u1112",
        "\u1161",
        "\u11ab",
        "\u0f73",
        "\U000323b0",
    ),
    *("ab" * 70, " " * 90, "!" * 75),
)


def make_edge_case_texts(count, max_fragments):
    rng = random.Random(max_fragments)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def read_tokenizer_definition(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [COUNTING, ENCODING])
@pytest.mark.parametrize("chunk, overlap", [(9, 1), (64, 24), (300, 40)])
def test_chunked_encoding_matches_full_text_encoding(name, chunk, overlap):
    texts = make_edge_case_texts(120, 150)
    counter = TokenCounter(read_tokenizer_definition(name), chunk, overlap)
    chunks_per_text = [list(counter.spliced_ids(text)) for text in texts]
    assert [
        list(chain(*id_chunks)) for id_chunks in chunks_per_text
    ] == encode_with_reference_tokenizer(name, texts)
    assert sum(map(len, chunks_per_text)) > 1.5 * len(texts)


def test_chunk_overlap_expands_to_fit_long_word():
    text = f"{generate_text(1, 40)} {'xy' * 2000} {generate_text(2, 400)}"
    id_chunks = list(
        TokenCounter(read_tokenizer_definition(COUNTING), 100, 30).spliced_ids(text)
    )
    assert [list(chain(*id_chunks))] == encode_with_reference_tokenizer(
        COUNTING, [text]
    ) and len(id_chunks) > 3


@pytest.mark.parametrize("name", [COUNTING, ENCODING])
def test_single_chunk_counts_match_reference(name):
    texts = make_edge_case_texts(400, 30)
    counter = TokenCounter(read_tokenizer_definition(name))
    assert list(map(counter.count, texts)) == list(
        map(len, encode_with_reference_tokenizer(name, texts))
    )


def test_ignores_tokenizer_truncation_config():
    config = json.loads(read_tokenizer_definition(COUNTING))
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    assert TokenCounter(json.dumps(config)).count("one two three four") == 4


def test_counts_tokens_in_edge_case_rows(spark):
    expected_ids = encode_with_reference_tokenizer(
        COUNTING, [text for _, text in EDGE_CASE_ROWS]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(EDGE_CASE_ROWS, expected_ids)
    ]
    assert_rows(
        count_tokens(make_edge_case_docs(spark), resolve_tokenizer_path(COUNTING)),
        expected,
    )
    assert count_tokens(
        make_docs(spark, []), f"file://{resolve_tokenizer_path(COUNTING)}"
    ).isEmpty()


def build_transducer(entries, output_dir):
    path = output_dir / f"{len(entries)}.fst"
    path.write_bytes(compile_transducer(entries))
    return Transducer(str(path))


def test_transducer_returns_ids_for_known_words_only(tmp_path):
    rng = random.Random(0)
    words = list(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randrange(7))) for _ in range(3000)}
    )
    entries = {word: rng.choices(range(3), k=rng.randrange(4)) for word in words[::2]}
    for lexicon in (entries, {}):
        is_known, output = build_transducer(lexicon, tmp_path).translate(
            Words.of(pa.array(words, "large_binary"))
        )
        ids_by_word = {
            words[i]: output.ids[output.words == i].tolist()
            for i in np.flatnonzero(is_known)
        }
        assert ids_by_word == lexicon and is_known[output.words].all()


def test_words_with_different_ids_share_suffix_states(tmp_path):
    entries = {
        bytes([first_byte]) + b"ing": [first_byte, 999] for first_byte in range(200)
    }
    assert [
        build_transducer(lexicon, tmp_path).state_count
        for lexicon in (entries, {b"xing": [1]})
    ] == [6, 6]


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_encoding_matches_reference_for_any_lexicon_size(spark, lexicon_words):
    texts = [
        *make_edge_case_texts(1500, 25),
        "".join(generate_text(3, 3000).split()),
        "a" * 20_001,
    ]
    docs_df = make_docs_from_texts(spark, texts)
    codec = compile_codec(
        docs_df, resolve_tokenizer_path(ENCODING), lexicon_words=lexicon_words
    )
    rows = sorted(
        decode_ids(
            encode_texts(docs_df, codec), codec, keep=["doc_id", "ids"]
        ).collect()
    )
    assert [row.ids for row in rows] == encode_with_reference_tokenizer(ENCODING, texts)
    assert [row.decoded for row in rows] == texts


def test_edge_case_rows_round_trip(spark):
    codec = compile_codec(make_docs(spark, []), resolve_tokenizer_path(ENCODING))
    encoded_df = encode_texts(make_edge_case_docs(spark), codec, keep=["doc_id", "ids"])
    assert_rows(
        decode_ids(encoded_df, codec),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert decode_ids(encode_texts(make_docs(spark, []), codec), codec).isEmpty()

    invalid_rows = [(1, None), (2, [None, -1, 64, 10**6])]
    decoded_df = decode_ids(
        frame(spark, "doc_id int, ids array<int>", invalid_rows), codec
    )
    assert_rows(decoded_df, [(1, ""), (2, "a")])


def test_decoding_arbitrary_ids_matches_reference():
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(ENCODING))
    id_sequences = [
        rng.choices([*range(300), 50_255, 50_256, 60_000], k=12) for _ in range(500)
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert (
        BytePairRules(read_tokenizer_definition(ENCODING)).spell(pa.array(id_sequences))
        == expected
    )


def test_rejects_unsupported_tokenizer_pipeline():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairRules(read_tokenizer_definition(COUNTING))


def test_stored_corpus_counts_and_encodings_match_reference(spark, data_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    dataset_dir = str(data_dir / "sf0.001")
    texts = stored(dataset_dir, "documents", "doc_id", "text")
    counting_reference = zip(
        texts.items(), encode_with_reference_tokenizer(COUNTING, texts.values())
    )
    assert_rows(
        queries.token_counts(spark, dataset_dir),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
            for (doc_id, text), ids in counting_reference
        ],
    )
    encoding_reference = zip(
        texts.items(), encode_with_reference_tokenizer(ENCODING, texts.values())
    )
    assert_rows(
        queries.encoding_digests(spark, dataset_dir),
        [
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
            for (doc_id, text), ids in encoding_reference
        ],
    )
