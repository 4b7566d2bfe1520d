"""Packing, pieces, surrogates, archives and vector search on small rows built here."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldlens.llm import packing, pieces, surrogates, vector_search, warc

TEXTS = [
    None, "", " ", "Plain words, plain WORDS.", "it's <|endoftext|> here", "a\x1cb", "ΣΑΣ Straße İi", "x" * 5_000,
    "tabs\tand\n\nlines  with   spaces ", "word " * 3_000, "emoji 😀 漢字 é", "1234.5, (quoted), \"end.\"",
]


def _table(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_packed_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack(packing.tokenize(_table(spark), definition, 64), tasks=1, size=64).collect()
    for number, text in enumerate(TEXTS):
        own = sorted((row for row in rows if row.doc_id == number), key=lambda row: row.piece)
        ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in own])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(row.length == 64 for row in own[:-1]) and [row.start for row in own] == list(range(0, len(ids), 64))
    for sequence in {row.sequence_id for row in rows}:
        end = 0
        for row in sorted((row for row in rows if row.sequence_id == sequence), key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
        assert end <= 64


def test_sum_of_squares_fills_sequences_nearly_full():
    lengths = sorted(np.random.default_rng(1).integers(1, 101, 5_000).tolist(), reverse=True)
    packer = packing.SumOfSquares(100)
    for length in lengths:
        packer.place(length)
    assert packer.used <= 1.03 * sum(lengths) / 100


def test_pieces_equal_the_librarys_and_decode_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, vocabulary = SentencePieceProcessor(model_file=path), pieces.read_vocabulary(path)
    encoded = pieces.encode(F.col("text"), vocabulary).alias("encoded")
    rows = _table(spark).select("doc_id", "text", encoded).select("*", pieces.decode(F.col("encoded.ids"), vocabulary).alias("back")).collect()
    for row in rows:
        assert row.encoded.ids == model.encode(row.text or "")
        assert row.encoded.decodes and row.back == (row.text or "")


def test_pieces_are_found_with_few_trials():
    transducer = pieces.PieceTransducer(pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    # Letters drawn at random for the test, so that no word is a piece.
    text = " ".join("".join(map(chr, word)) for word in np.random.default_rng(2).integers(97, 123, (300, 12)))
    ids = transducer.encode(text)
    assert 2 * len(transducer._neighbours) < 3 * len(ids)


def test_pieces_stand_apart_as_in_the_library_without_merging_each_pair():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, vocabulary, lookups = SentencePieceProcessor(model_file=path), pieces.read_vocabulary(path), []

    class Counted(dict):
        def get(self, *key):
            lookups.append(key)
            return super().get(*key)

    neighbours = pieces._Neighbours(Counted(vocabulary.scores))
    words = [piece for piece in vocabulary.pieces if len(piece) > 7 and piece.isascii() is False and piece[1:].isalpha()][:60]
    pairs = [(left, right[1:]) for left in words for right in words if right[1:] in vocabulary.pieces]
    pairs += [(left, right) for left in words for right in ("s", "ing", "ation", "er")]
    for left, right in pairs * 2:
        assert neighbours[left, right] == (model.encode(left[1:] + right, out_type=str) == [left, right])
    assert len(pairs) > 200 and len(lookups) < 60 * len(pairs)


def test_surrogates_keep_form_and_identity_and_leave_the_rest(spark):
    # All personal data and secrets below are made up for the test.
    texts = [
        "Write to ann.lee@mail.example.com or ann.lee@mail.example.com, not bob@mail.example.com.",
        "Card 4111111111111111, host 10.0.200.7, call +1 (212) 555-0147 now",
        "Ask Mr John Smith and Mrs Mary Smith; password=hunter22secret",
        "Nothing to see in 2024, at 10:30 or for 3.14 euros.",
        None,
        "",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    replaced = surrogates.replace_entities(table, "key", report="pairs").orderBy("doc_id")
    rows = replaced.collect()
    assert [row.text for row in rows[3:]] == texts[3:]
    pairs = {pair.original: pair.surrogate for row in rows for pair in row.pairs or []}
    assert len(set(pairs.values())) == len(pairs) == 8
    for original, new in pairs.items():
        assert original != new
        assert all(original not in (row.text or "") for row in rows)
    assert rows[0].text.count(pairs["ann.lee@mail.example.com"]) == 2
    assert pairs["bob@mail.example.com"].endswith(".com")
    digits = [int(digit) for digit in pairs["4111111111111111"][::-1]]
    assert sum(digit if place % 2 == 0 else sum(divmod(2 * digit, 10)) for place, digit in enumerate(digits)) % 10 == 0
    assert all(0 <= int(part) < 256 for part in pairs["10.0.200.7"].split("."))
    assert pairs["+1 (212) 555-0147"].startswith("+1 (")
    assert pairs["John Smith"].split()[0] in surrogates.GIVEN_NAMES[0]
    assert pairs["Mary Smith"].split()[0] in surrogates.GIVEN_NAMES[1]
    assert surrogates.collisions(replaced, "pairs").count() == 0


def test_secrets_are_found_after_keywords_of_any_case_and_prefix(spark):
    # All secrets below are made up for the test.
    secrets = {
        'SET TOKEN = "9233A8ECF7C5B09F" NOW': "9233A8ECF7C5B09F",
        "access_token=kqwertyuiop": "kqwertyuiop",
        "DB_PASSWORD: hunter-secret": "hunter-secret",
        "Api_Key='Zyxwvuts'": "Zyxwvuts",
    }
    table = spark.createDataFrame(list(enumerate(secrets)), "doc_id long, text string")
    rows = surrogates.replace_entities(table, "key", report="pairs").orderBy("doc_id").collect()
    for row, (text, secret) in zip(rows, secrets.items(), strict=True):
        assert [pair.original for pair in row.pairs] == [secret]
        assert row.text == text.replace(secret, row.pairs[0].surrogate) != text
    assert set(rows[0].pairs[0].surrogate) <= set("0123456789ABCDEF")


def test_phone_numbers_end_before_the_next_number(spark):
    # All personal data below is made up for the test.
    texts = {
        "+1 (826) 555-4081 190.137.223.204": ["+1 (826) 555-4081", "190.137.223.204"],
        "+1 826 555 4081 2024 was it": ["+1 826 555 4081"],
        "+44 20 7946 0958 10.20.30.40": ["+44 20 7946 0958", "10.20.30.40"],
        "+44 20 7946 0958 2024": ["+44 20 7946 0958"],
        "+45 12 34 56 78 4111 1111 1111 1111": ["+45 12 34 56 78", "4111 1111 1111 1111"],
        "+45 12 34 56 78 212-555-0147": ["+45 12 34 56 78", "212-555-0147"],
        "+46 70-123 45 67 +49.30.12.34.56.78": ["+46 70-123 45 67", "+49.30.12.34.56.78"],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = table.select("text", surrogates.entities(F.col("text")).alias("found")).collect()
    assert {row.text: row.found for row in rows} == texts


def test_every_mention_of_a_found_name_is_replaced(spark):
    # Made-up sentences; the last one names nobody.
    texts = [
        "Mr John Smith arrived. Later John Smith left, and Smith's son John called Smithson (smith).",
        "Dr Ivanova met Frau Müller-Lüdenscheidt. Müller-Lüdenscheidt, Ivanova!",
        "John Smith arrived.",
        None,
    ]
    table = spark.createDataFrame([(number, text) for number, text in enumerate(texts)], "doc_id long, text string")
    rows = [row.text for row in surrogates.replace_entities(table, "key").orderBy("doc_id").collect()]
    given, family = rows[0].split()[1:3]
    family = family.rstrip(".")
    assert given in surrogates.GIVEN_NAMES[0] and given != "John" and family != "Smith"
    assert rows[0] == texts[0].replace("Smithson", "#").replace("Smith", family).replace("John", given).replace("#", "Smithson")
    met, guest = re.fullmatch(r"Dr (\S+) met Frau (\S+)\. \2, \1!", rows[1]).groups()
    assert met != "Ivanova" and guest != "Müller-Lüdenscheidt"
    assert rows[2:] == texts[2:]


def test_session_key_is_set_or_random(spark):
    assert surrogates.session_key(spark) != surrogates.session_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "mine")
    try:
        assert surrogates.session_key(spark) == "mine"
    finally:
        spark.conf.unset(surrogates.KEY_SETTING)


def test_addresses_with_leading_zeros_get_surrogates_of_their_own(spark):
    addresses = ["1.2.3.4", "1.2.3.04", "01.2.3.4", "01.2.3.04"]
    table = spark.createDataFrame([(address,) for address in addresses], "text string")
    rows = table.select("text", surrogates._octets("key", F.col("text")).alias("new")).collect()
    assert len({row.new for row in rows} - set(addresses)) == len(addresses)
    for row in rows:
        padded = [[len(part) > 1 and part[0] == "0" for part in address.split(".")] for address in row]
        assert padded[0] == padded[1]


def test_archives_give_back_every_capture(spark, scratch_dir):
    page = "<p>WARC/1.1\r\nWARC-Type: response\r\n\r\nno header</p>\r\n\r\n"
    rows = [(1, "http://a.example/x?y=1", page), (2, None, page), (3, "http://b.example", None), (4, "odd url\n", ""), (5, "u", "é" * 9_000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(table, f"{scratch_dir}/warc", f"{scratch_dir}/revisits")
    found = warc.assemble(warc.read_records(spark, f"{scratch_dir}/warc")).collect()
    by_page = {int(row.metadata.fields["page-id"]): row for row in found}
    assert len(found) == len(by_page) == 5
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = by_page[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.type == ("revisit" if page_id in (1, 3) else "response")
        assert row.payload is None if row.type == "revisit" else bytes(row.payload) == payload
        assert row.request is not None
    assert by_page[1].refers_to == by_page[2].record_id


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    random_numbers = np.random.default_rng(2)
    vectors = np.round(random_numbers.normal(size=(120, 40)), 1)
    vectors[50:60] = vectors[3]
    rows = [(number, vector.tolist()) for number, vector in enumerate(vectors)]
    odd = [None, [float("nan")] * 40, [None] * 40, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(200 + 10 * place, vector) for place, vector in enumerate(odd)], "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, F.col("vec_id") % 10 == 0, k=7).collect()
    whole = np.floor(1024 * vectors)
    expected = []
    for query in range(0, 120, 10):
        scores = whole @ whole[query]
        order = [place for place in np.lexsort((np.arange(120), -scores)) if place != query][:7]
        expected += [(query, rank + 1, place, int(scores[place])) for rank, place in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
