import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import column, documents, read_rows
from tests.support import assert_same_rows
from tickloom.llm.queries import VOCABULARY_FILE, load_vocabulary, token_digests
from tickloom.llm.tokenization import compile_encoder, decode, encode
from tickloom.llm.transducer import Transducer, compile_transducer
from tickloom.llm.vocabulary import Vocabulary, group_ids_by_word

EDGE_CASE_TEXTS = [
    "It's 2024, ISN'T it?! We'LL see…'s",
    "ΟΔΟΣ İstanbul ǅ ẞ ﬁ Å Å é 한",
    "a<|endoftext|>b <|startoftext|><|endoftext|>\u0301 <|ENDOFTEXT|> <|endoftext|",
    "tabs\tand\x0b\x1c\x85\xa0\u200b\u3000spaces\0",
    "😀👍🏽 日本語のテキスト ٣½²",
    "a" * 3001 + " " + "ab" * 40 + " " + "!" * 70,
    "".join(random.Random(0).choices("etaoinshrü", k=20_000)),
    " ",
    "",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("max_words", [0, 1000])
def test_encode_and_decode_match_reference_tokenizer(
    spark, library, vocabulary, max_words
):
    docs = documents(spark, [*EDGE_CASE_TEXTS, None])
    expected = encode_with_reference(library, [*EDGE_CASE_TEXTS, ""])
    decoded = decode(
        encode(docs, compile_encoder(docs, vocabulary, max_words)), vocabulary
    )
    assert column(decoded, "ids") == expected
    assert column(decoded, "decoded") == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_code_point_encoding_matches_reference_tokenizer(library, vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x20100), *range(0x2F800, 0x2FA20)]
    code_points.remove(ord("\n"))
    texts = [
        f"a{chr(code_point)}\u0323 {chr(code_point)}." for code_point in code_points
    ]
    # Split each text separately: a single character from a recent Unicode version makes the whole
    # batch fall back to the tokenizers library's own tables.
    words_per_text = [vocabulary.split(pa.array([text]))[0] for text in texts]
    word_indices, ids = vocabulary.merge(pa.concat_arrays(words_per_text))
    order = np.argsort(word_indices, kind="stable")
    word_to_text = np.repeat(np.arange(len(texts)), list(map(len, words_per_text)))
    actual = group_ids_by_word(
        word_to_text[word_indices[order]], ids[order], len(texts)
    ).to_pylist()
    expected = encode_with_reference(library, texts)
    assert [hex(cp) for cp, a, e in zip(code_points, actual, expected) if a != e] == []


def test_token_digests_match_reference_tokenizer(spark, library, sample_folder):
    def compute_digests(ids):
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return [hashlib.sha256(text.encode()).hexdigest() for text in texts]

    docs = read_rows(sample_folder)
    encoded = encode_with_reference(library, [doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], len(ids), *compute_digests(ids))
        for doc, ids in zip(docs, encoded)
    ]
    assert_same_rows(token_digests(spark, sample_folder), expected)


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    entries = {"walked": [1, 7], "walking": [1, 8], "talked": [2, 7], "talking": [2, 8]}
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    transducer = Transducer(str(tmp_path / "lexicon"))
    words = [*entries, "walk", "talkeds", "balked", "é"]
    actual = group_ids_by_word(
        *transducer.translate(pa.array(words)), len(words)
    ).to_pylist()
    assert actual == [*entries.values(), [], [], [], []]
    # The initial state, one state after each of "w", "a", "l", "k", "e", "i", "n" and "g",
    # and the final state.
    assert transducer.n_states == 10


def test_decode_skips_null_and_out_of_range_ids(spark, vocabulary):
    values_sql = (
        "(0, array(320, NULL, -1, 99999, 49407)), (1, NULL) AS rows(doc_id, ids)"
    )
    decoded = decode(spark.sql(f"VALUES {values_sql}"), vocabulary)
    assert column(decoded, "decoded") == ["a</w> <|endoftext|>", ""]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
