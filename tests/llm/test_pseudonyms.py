"""Pseudonyms keep formats, link equal values and can be undone. All numbers and addresses are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landgate.llm import pseudonyms as p

KEY = b"made up for the test"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 256, 1000])
def test_permutation_is_one_to_one(size):
    out = [p.permute(i, size, KEY, "t") for i in range(size)]
    assert sorted(out) == list(range(size))
    assert [p.permute(x, size, KEY, "t", undo=True) for x in out] == list(range(size))


CASES = {
    "card": ["4539 1488 0343 6467", "4539148803436467"], "iso_date": ["1984-02-29"], "day_date": ["31/12/1999"], "dot_date": ["25.12.2024", "3.10.1990", "3. 7. 1990"], "ip": ["192.0.2.7"],
    "phone": ["+1 (136) 555-7479", "(212) 555-0100", "+34 612 345 678", "+49 30 1234567", "+49 (0)30 1234567", "+44 (20) 7946 0958", "+33612345678",
              "521-555-6210", "521.555.6210", "06 12 34 56 78", "612 34 56 78", "91 123 45 67", "030 1234567", "0171/1234567", "(030) 123 45 67"],
    "ssn": ["078-05-1120"], "email": ["Ann.Lee7"],
    "secret": ["0b96a8c8d79c4a5085c919698889f59b", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "9233a8ECF7C5B09fE5949719B6B82BC4"],
}


@pytest.mark.parametrize("kind,value", [(k, v) for k, vs in CASES.items() for v in vs])
def test_format_is_kept_and_undone(kind, value):
    new = p.pseudonym(kind, value, KEY)
    shape = lambda s: "".join("9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c for c in s)
    assert new != value and p.pseudonym(kind, new, KEY, undo=True) == value
    if kind not in ("ip", "secret"):
        assert shape(new) == shape(value)
    if kind == "card":
        digits = new.replace(" ", "")
        assert p.check_digit(digits[:-1]) == digits[-1] and digits[0] == "4"
    if kind == "iso_date":
        dt.date.fromisoformat(new)


def test_texts(spark):
    text = 'Pay 4539-1488-0343-6467 on 1984-02-29, call +1 (136) 555-7479, write to ann.lee7@mail.example.com or 192.0.2.7; token = "0b96a8c8d79c4a5085c919698889f59b"!'
    clean = "Chapter 4.0 of 2020, 1234567890123456 items, 2021-13-45, 999.1.1.1, v1.2.3"
    rows = [(1, text, "x"), (2, "Again 4539148803436467.", "x"), (3, clean, None), (4, None, None), (5, "", None), (None, text, None)]
    found = {r.doc_id: r for r in p.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string, key string"), KEY).collect()}
    assert found[1].n_values == 6 and "4539" not in found[1].text and "@mail.example.com" in found[1].text
    digits = lambda r: ["".join(filter(str.isdigit, v.value)) for v in r.pseudonyms if v.kind == "card"]
    assert digits(found[1]) == digits(found[2])
    assert (found[3].text, found[4].text, found[5].text) == (clean, None, "")
    assert p.replace_values(found[1].text, KEY, undo=True)[0] == text


@pytest.mark.parametrize("before,card,after", [
    ("", "4111111111111111", " 123"), ("", "4111111111111111", " 12/27"), ("", "4111 1111 1111 1111", " 12/27"),
    ("2024 ", "4111-1111-1111-1111", " 12 27 123"), ("123 ", "4111111111111111", ""), ("no. 77 ", "3782 822463 10005", " 1234"),
])
def test_card_numbers_beside_other_digits(before, card, after):
    text, found = p.replace_values(before + card + after, KEY)
    assert text == before + p.pseudonym("card", card, KEY) + after and len(found) == 1


def test_values_right_after_a_card_number():
    values = [("card", "4111 1111 1111 1111"), ("ip", "55.148.143.52"), ("card", "4539148803436467"), ("iso_date", "1984-02-29"),
              ("card", "4111111111111111"), ("card", "4539148803436467"), ("ssn", "078-05-1120")]
    text, found = p.replace_values(" ".join(v for _, v in values), KEY)
    assert found == [(k, p.pseudonym(k, v, KEY)) for k, v in values] and text == " ".join(v for _, v in found)


@pytest.mark.parametrize("kind,value", [(k, v) for k, vs in CASES.items() for v in vs if k != "email"])
def test_every_form_is_found_in_a_text(kind, value):
    quote = '"' if kind == "secret" else ""
    for after in (".", ", 12 times", " 55.148.143.52", " 4111 1111 1111 1111"):
        if (kind, after) == ("card", " 4111 1111 1111 1111"):
            continue
        text = f"see {quote}{value}{quote}{after}"
        new, found = p.replace_values(text, KEY)
        assert found[0] == (kind, p.pseudonym(kind, value, KEY)) and len(found) == 1 + (len(after) > 10)
        assert p.replace_values(new, KEY, undo=True)[0] == text


def test_one_number_in_several_forms():
    own = {"".join(filter(str.isdigit, p.pseudonym("phone", v, KEY)))[-9:] for v in ("+49 30 1234567", "+4930 123 45 67", "030 1234567", "+49 (0)30 1234567")}
    assert len(own) == 1


def test_capitals_stay_capitals():
    new = p.pseudonym("secret", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", KEY)
    assert set(new) <= set("0123456789ABCDEF")


def test_lookalikes_stay():
    for text in ("31.2.2024", "1.2.3.2024", "version 10.12.24", "121-555-6210", "01 02 03 04 05 06 07 08", "+999", "1 + 234 567", "12 345 678"):
        assert p.replace_values(text, KEY) == (text, [])


def test_tables_of_small_numbers_stay():
    table = " ".join(str(i * 37 % 100) for i in range(2_000))
    assert p.replace_values(table, KEY) == (table, [])


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("0123456789-/ .@a+()"), max_size=60))
def test_any_text_can_be_restored_in_length(text):
    assert len(p.replace_values(text, KEY)[0]) == len(text) or "." in text
