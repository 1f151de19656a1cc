from hashlib import sha256
from importlib.resources import files
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from pyspark.sql.functions import col, explode, lit
from sentencepiece import SentencePieceProcessor

from matinee.llm import jobs, pieces
from matinee.llm.piece_model import PieceModel
from matinee.llm.token_counts import PrefixCounter, count_tokens, longest_prefix
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    property_test_settings,
    generate_text,
    read_rows,
    table,
    edge_case_text_strategy,
)


def with_nfkc(model_file, add_dummy_prefix=True, remove_extra_spaces=True):
    """Return the model bytes plus a normaliser spec holding SentencePiece's compiled NFKC map."""

    def encode_proto_field(tag, payload):
        length_varint = bytes(
            len(payload) >> shift & 0x7F | 0x80 * (shift < 14) for shift in (0, 7, 14)
        )
        return bytes([tag]) + length_varint + payload

    nfkc_map = (files("sentencepiece") / "package_data" / "nmt_nfkc.bin").read_bytes()
    spec = encode_proto_field(0x12, nfkc_map) + bytes(
        [0x18, add_dummy_prefix, 0x20, remove_extra_spaces]
    )
    return Path(model_file).read_bytes() + encode_proto_field(0x1A, spec)


@pytest.fixture(
    scope="module", params=[None, *product([True, False], repeat=2)], ids=str
)
def encoders(request, model_file):
    flags = request.param
    model = with_nfkc(model_file, *flags) if flags else Path(model_file).read_bytes()
    return pieces.AlignedEncoder(model), SentencePieceProcessor(model_proto=model)


@property_test_settings
@given(texts=edge_case_text_strategy)
def test_ids_and_spans_match_sentencepiece(encoders, texts):
    encoder, processor = encoders
    for text, actual in zip(
        texts, pa.table(encoder.encode(pa.array(texts))).to_pylist()
    ):
        expected = processor.encode_as_offset_mapping(text.encode())
        assert actual["ids"] == expected["ids"]
        assert actual["bounds"][1:] == [end for _, end in expected["offsets"]]
        assert actual["bounds"] == sorted(actual["bounds"])


def test_spans_map_to_original_text_after_normalisation_and_trimming(model_file):
    text = "  ｔｈｅ   ﬁne café 🫠 "
    encoded = pieces.AlignedEncoder(with_nfkc(model_file)).encode(
        pa.array([text]), end_id=2
    )
    spans = [
        text.encode()[start:end].decode()
        for start, end in pairwise(encoded["bounds"][0].as_py())
    ]
    assert spans == ["ｔｈｅ", "   ﬁne", " café", " ", "", "", "", "🫠", ""]


def test_round_trip_digests_match_sentencepiece(spark, any_corpus, processor):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        ids = processor.encode(text or "", add_eos=True)
        digest_inputs = " ".join(map(str, ids)), processor.decode(ids)
        digests = [sha256(value.encode()).hexdigest() for value in digest_inputs]
        expected.append((doc_id, len(ids), *digests, len((text or "").encode())))
    assert_same_rows(jobs.sentencepiece_round_trip(spark, any_corpus), expected)


def test_decode_handles_invalid_utf8_and_null_ids(spark, model_file):
    # The middle byte is invalid UTF-8 on purpose.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    ids_df = (
        pieces.encode(docs_df, model_file).select("ids").union(spark.sql("SELECT null"))
    )
    assert collect_rows(ids_df.select(pieces.decode(spark, "ids", model_file))) == [
        ("a�b",),
        ("",),
    ]


def test_rejects_unsupported_models(model_file):
    unigram_model = Path(model_file).read_bytes() + bytes([0x12, 2, 0x18, 1])
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(unigram_model)
    with pytest.raises(ValueError, match="rewrite"):
        PrefixCounter(with_nfkc(model_file))


@pytest.fixture(scope="module")
def counter(model_file):
    return PrefixCounter(Path(model_file).read_bytes())


def count_prefix_tokens(processor, text):
    return [len(processor.encode(text[:end])) for end in range(len(text) + 1)]


@property_test_settings
@given(texts=edge_case_text_strategy)
def test_prefix_counts_match_encoding_each_prefix_separately(counter, processor, texts):
    counts, offsets = counter.count(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets)):
        assert counts[start:end].tolist() == count_prefix_tokens(processor, text)


def test_document_token_counts_match_sentencepiece(spark, any_corpus, processor):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        num_tokens = len(processor.encode(text or ""))
        expected.append(
            (doc_id, len((text or "").encode()), num_tokens, num_tokens > 4096)
        )
    assert_same_rows(
        jobs.token_counts(spark, any_corpus).drop("chars_in_limit"), expected
    )


def test_finds_longest_prefix_within_budget_from_stored_counts(
    spark, model_file, processor
):
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        "an international understanding",
        generate_text(1, 30),
        " " * 70,
    ]
    counts = [count_prefix_tokens(processor, text) for text in texts]
    assert any(current < previous for previous, current in pairwise(counts[-3]))

    def get_max_prefix_length(doc_id, budget):
        return max(
            end for end, num_tokens in enumerate(counts[doc_id]) if num_tokens <= budget
        )

    docs_df = spark.createDataFrame(table("documents", list(enumerate(texts))))
    counts_df = count_tokens(docs_df, model_file, limit=3, keep_prefixes=True)
    budgets_df = counts_df.withColumn("budget", explode(lit([0, 1, 2, 9, 1000])))
    for row in budgets_df.withColumn(
        "fits", longest_prefix("prefix_tokens", col("budget"))
    ).collect():
        assert row.fits == get_max_prefix_length(row.doc_id, row.budget)
        assert row.chars_in_limit == get_max_prefix_length(row.doc_id, 3)
        assert row.over_limit == (counts[row.doc_id][-1] > 3)
