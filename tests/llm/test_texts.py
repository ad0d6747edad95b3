"""Passages, secrets, personal data and tokens in texts, against plain Python or the library."""

import base64
import json
import os
import random
import time

import pytest
import sentencepiece
from brute import PERSONAL, SECRETS, contamination, spans

from restock.llm import decontamination, personal_data, pieces, secrets

RANDOM = random.Random(7)
WORDS = ["the", "of", "and", "mill", "ford", "Glen", "été", "x9"]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def test_contamination(spark, documents):
    items = [(k, prose(RANDOM.choice([5, 13, 14, 40]))) for k in range(12)] + [(50, None), (51, "-"), (52, "glen"), (53, "mill, FORD"), (2, "rare pair")]
    rows = [(k, prose(RANDOM.randint(0, 60)) + " - ".join(["", RANDOM.choice(items)[1] or "", ""]) + prose(RANDOM.randint(0, 900))) for k in range(40)]
    rows += [(100, None), (101, ""), (102, items[1][1].upper()), (103, "rare. pair"), (104, "word " * 30_000 + items[2][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(documents(rows), benchmark).collect()
    want = contamination(rows, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == want
    clean = decontamination.drop_contaminated(documents(rows), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, w in want.items() if not w[3])


def test_passages_anywhere_in_a_long_text(spark, documents):
    items = [(1, prose(13)), (2, "rare pair"), (3, prose(20))]
    long = " ".join(f"{RANDOM.choice(items)[1]} {prose(RANDOM.randint(0, 9))}" for _ in range(40_000))
    rows = [(1, long), (2, "short"), (3, "word " * 500_000 + items[0][1])]
    assert len(long) > 2 << 20
    found = decontamination.contamination(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == contamination(rows, items)


def test_contamination_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.contamination(documents([(1, "a b"), (2, None)]), none).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in found) == [(1, 2, 0, False), (2, 0, 0, False)]
    assert decontamination.contamination(documents([]), none).count() == 0


# Made-up credentials and contacts, put together at random for this test.
SECRET_PARTS = ["password", "Api_Key", "token", "=", ": ", '"', " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef" * 2, "abc", "s3cr3tvalue", "ſ", "é"]
PERSONAL_PARTS = ["a.b", "@", "mail", ".", "-", " ", "+1 (555) ", "555-0100", "10.0.0.255", "256", "4111111111111111", "4111 1111 1111 1112", "é", "000", "+"]


@pytest.mark.parametrize(("parts", "patterns", "find"), [
    (SECRET_PARTS, SECRETS, secrets.secrets_in),
    (PERSONAL_PARTS, PERSONAL, lambda text: personal_data.personal_data_in(text, None)),
])
def test_pattern_spans(parts, patterns, find):
    for _ in range(3000):
        text = "".join(RANDOM.choices(parts, k=RANDOM.randint(0, 9)))
        assert [s for s in find(text) if s[0] in patterns] == spans(text, patterns), text


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)) + content


def test_encoded_secrets_are_confirmed_by_structure():
    # Keys and a token made up for the test: right structure, meaningless numbers.
    number = der(2, bytes(range(1, 120)))
    rsa = der(0x30, der(2, b"\0") + number * 8)
    sound, broken = base64.b64encode(rsa).decode(), base64.b64encode(rsa[:-3]).decode()
    head, claims = (base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256"}, {"sub": "test"}))
    text = f"{sound} {broken} {rsa.hex()} {head}.{claims}.c2ln {claims}.{head}.c2ln"
    found = [(kind, text[a:b]) for kind, a, b in secrets.secrets_in(text) if kind not in secrets.PATTERNS]
    assert found == [("private_key", sound), ("private_key", rsa.hex()), ("signed_token", f"{head}.{claims}.c2ln")]


def test_private_key_with_escaped_line_breaks():
    # A key made up for the test: right structure, meaningless numbers.
    body = base64.encodebytes(der(0x30, der(2, b"\0") + der(2, bytes(range(1, 120))) * 8)).decode()
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{body}-----END RSA PRIVATE KEY-----"
    for written in (key, key.replace("\n", "\r\n"), json.dumps(key)[1:-1], json.dumps(key.replace("\n", "\r\n"))[1:-1], json.dumps(json.dumps(key))[3:-3]):
        text = f'{{"key": "{written}"}}'
        assert [text[a:b] for kind, a, b in secrets.secrets_in(text) if kind == "private_key"] == [written]


def test_malformed_keys_are_skipped():
    # Key blocks made up for the test, with stray padding, cut bodies and random characters.
    for body in ["AB=CDE", "=", "A", "A===", "MII" * 7, *("".join(RANDOM.choices("AZaz09+/= \n\\", k=RANDOM.randint(1, 40))) for _ in range(500))]:
        text = f"-----BEGIN PRIVATE KEY-----{body}-----END PRIVATE KEY----- {body * 20} eyJ{body * 2}.{body}.{body}"
        assert not [s for s in secrets.secrets_in(text) if s[0] not in secrets.PATTERNS], body


def test_long_unbroken_texts_take_seconds():
    many = 1_000_000
    model = personal_data.fit([f"write to {name}@mail.example or {name}, {k} times" for k, name in enumerate(map(chr, range(97, 123))) for _ in range(9)])
    texts = ["1" * many, "a" * many + " b@c", "b@c " + "a" * many, "1." * (many // 2), "a@" * (many // 2), "a." * (many // 2) + "@", "10.0.0.1 " * (many // 9)]
    began = time.perf_counter()
    for text in texts:
        personal_data.personal_data_in(text, model)
        secrets.secrets_in(text)
    assert time.perf_counter() - began < 60


def test_learnt_spans_follow_format_and_context():
    # Made-up numbers: cards with right check digits teach the format, one that a phone number runs into is missed by the patterns.
    def card() -> str:
        body = "4" + "".join(RANDOM.choices("0123456789", k=14))
        return next(body + d for d in "0123456789" if any(s[0] == "card" for s in personal_data.strict(body + d)))

    texts = [f"paid with {card()} in full, order {RANDOM.randint(1000000, 9999999)} of {RANDOM.randint(1, 9)}" for _ in range(300)]
    model = personal_data.fit(texts)
    hidden = card()
    text = f"+1 (555) 555-0100 {hidden} today"
    at = text.index(hidden)
    assert any(kind == "likely" and a <= at and at + 16 <= b for kind, a, b in personal_data.personal_data_in(text, model))
    assert personal_data.personal_data_in(texts[0], model) == personal_data.strict(texts[0])


def test_national_and_mistyped_forms_are_found():
    # Made-up numbers. Loose forms are as common as strict ones in the texts that teach the format.
    def number(form: str) -> str:
        return "".join(RANDOM.choice("23456789") if c == "0" else c for c in form)

    def card(right: bool) -> str:
        body = number("4" + "0" * 14)
        return next(body + d for d in "0123456789" if bool(personal_data.strict(body + d)) == right)

    loose = ["(000) 000-0000", "000-000-0000"]
    texts = [f"call {a} or pay with {b} by 2024-05-{RANDOM.randint(10, 28)}, order {number('0000000')} then"
             for _ in range(200) for a, b in ((number("+1 (000) 000-0000"), card(True)), (number(RANDOM.choice(loose)), card(False)))]
    model = personal_data.fit(texts)
    for hidden in [*map(number, loose), card(False)]:
        text = f"call {hidden} by 2024-05-11, order {number('0000000')} then"
        assert personal_data.personal_data_in(text, model) == [("likely", 5, 5 + len(hidden))], text


def test_every_text_teaches(documents):
    # Made-up numbers, in so few texts that a part of the table would not teach their formats.
    texts = [f"call +1 ({k + 200}) 555-0{k + 100} by 2024-05-11, order {k + 1000000} then" for k in range(40)]
    trees, least = personal_data.train(documents([(k, texts[k // 1500] if k % 1500 == 0 else "nothing to see") for k in range(60_000)]))
    for hidden in ("(212) 555-0123", "212-555-0123"):
        text = f"call {hidden} by 2024-05-11, order 1234567 then"
        assert personal_data.personal_data_in(text, (trees, least)) == [("likely", 5, 5 + len(hidden))]


def test_null_empty_and_long_texts_have_rows(documents):
    rows = documents([(1, None), (2, ""), (None, "a@b.example " * 20_000)])
    for found in (secrets.find_secrets(rows), personal_data.find_personal_data(rows, personal_data.train(rows))):
        assert {r.doc_id: len(r.spans) for r in found.collect()}.keys() == {1, 2, None}
    assert personal_data.train(documents([])) is None or personal_data.find_personal_data(documents([]), None).count() == 0


def test_encoding_equals_the_library(documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    pool = ["the ", "  ", "\n", "▁", "Über", "été", ".", "_", "²", "漢字", "🙂", "<s>", "\x00", "q" * 40, "123", "\t"]
    rows = [(k, "".join(RANDOM.choices(pool, k=RANDOM.randint(0, 30)))) for k in range(400)] + [(900, None), (901, "ab" * 20_000), (902, " " * 500)]
    found = {r.doc_id: (r.n_tokens, r.ids) for r in pieces.encode(documents(rows), file).collect()}
    want = {i: library.encode(t or "", add_bos=True, add_eos=True) for i, t in rows}
    assert found == {i: (len(ids), ids) for i, ids in want.items()}
