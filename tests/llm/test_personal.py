"""Personal data against plain patterns; all names, addresses and numbers are made up."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innkeep.llm.personal import BASE, find_personal_data, has_luhn_digit, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digits(text):
    return re.sub("[^0-9]", "", text)


VALID = {
    "email": lambda m: True,
    "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
    "card": lambda m: 16 <= len(digits(m)) <= 19 and has_luhn_digit(digits(m)),
    "phone": lambda m: 8 <= len(digits(m)) <= 15,
}


def by_patterns(text):
    return [(kind, *m.span()) for kind in BASE for m in re.finditer(PATTERNS[kind], text) if VALID[kind](m.group())]


PARTS = ["@", "a", "b.c", "x@y.de", ".", "..", "-", " ", "+", "1", "25", "256", "1.2.3.4", "0001.2.3.4", "4111 1111 1111 1111",
         "4111-1111-1111-1112", "+49 (30) 123-456", "(", ")", "%", "é", "٣", "\n", "http://", "iban", "account no 1234567 "]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_base_kinds_equal_plain_patterns(text):
    assert [s for s in personal_spans(text) if s[0] in BASE] == by_patterns(text)


@pytest.mark.parametrize("text,kind,found", [
    ("see https://made.up/users/ann.", "link", ["https://made.up/users/ann"]),
    ("see https://made.up/rooms/12, or www.made.up", "link", []),
    ("IBAN: DE89 3704 0044 0532 0130 00 OK", "account", ["DE89 3704 0044 0532 0130 00"]),
    ("IBAN: DE88 3704 0044 0532 0130 00 OK", "account", []),
    ("her account no. 12345-678 is", "account", ["12345-678"]),
    ("on account of 3 rivers, accounts 1234567", "account", []),
])
def test_links_and_accounts(text, kind, found):
    assert [text[a:b] for k, a, b in personal_spans(text) if k == kind] == found


def test_rows_and_masked_texts(spark):
    long = "word " * 300_000 + "ann@made.up" + " 9" * 100_000
    texts = [None, "", "ann@made.up or +49 30 1234567", "ann@made.up or +49 30 1234567", long, "漢 ann@made.up"]
    rows = spark.createDataFrame([(7 if t else None, t, "x", 1) for t in texts],
                                 "doc_id long, text string, spans string, masked int")
    got = find_personal_data(rows).collect()
    assert [r.masked for r in got[:4]] == [None, "", "[email] or [phone]", "[email] or [phone]"]
    assert [(s.kind, s.start, s.end) for s in got[4].spans] == [("email", 1_500_000, 1_500_011)]
    assert [(s.kind, s.start, s.end) for s in got[5].spans] == [("email", 2, 13)]
    assert find_personal_data(rows.where("doc_id < 0")).count() == 0
