import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

from cartilha.llm import pieces
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, generate_words, count_rows_by


def test_token_ids_and_decoded_text_match_sentencepiece(spark):
    rng = random.Random(1)
    parts = [*"  ▁\n\r;é𝔘7", "  ", " " * 19, "the", "ing", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=n % 25)) for n in range(1500)]
    texts += [" ".join(generate_words(1, 60_000)), "x" * 50_000, " " * 5000]
    rows = [(n, text, None) for n, text in enumerate(texts)] + EDGE_CASE_DOCUMENTS
    encoded_df = pieces.encode(
        frame(spark, rows), with_decoded=True, block_bytes=40_000
    )

    tokenizer = SentencePieceProcessor(model_file=pieces.default_model_path())
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_bos=True, add_eos=True)
        expected[doc_id, len(ids), tuple(ids), tokenizer.decode(ids)] += 1
    actual = encoded_df.collect()
    assert (
        Counter((n, size, tuple(ids), text) for n, size, ids, text in actual)
        == expected
    )
    decoded = pieces.decode(encoded_df).collect()
    assert count_rows_by(decoded, "doc_id", "decoded") == count_rows_by(
        actual, "doc_id", "decoded"
    )


def test_missing_token_ids_decode_to_empty_string(spark):
    rows = [(1, None), (2, []), (None, [1, None, 2])]
    encoded_df = frame(spark, rows, "doc_id long, token_ids array<int>")
    assert set(pieces.decode(encoded_df).collect()) == {(1, ""), (2, ""), (None, "")}


def test_handles_empty_input_and_null_text(spark):
    assert pieces.encode(frame(spark, [])).collect() == []
    assert pieces.encode(frame(spark, [(1, None)]), packed=True).collect() == [
        (1, 2, b"\x01\0\0\0\x02\0\0\0")
    ]
