import pytest

from crashlens.llm.pseudonyms import permute, pseudonymise, with_pseudonyms
from tests.llm.helpers import empty_documents, odd_documents

# Made-up personal data: reserved domains, test card numbers and fictional phone numbers.
VALUES = [
    "jo.doe7@example.com", "192.0.2.17", "2021-02-28", "31.12.1999", "12/31/1999", "123-45-6789",
    "+1 (415) 555-0134", "415-555-0134", "4111111111111111", "5500 0000 0000 0004",
]
INVALID = ["4111111111111112", "999.1.1.1", "2021-02-30", "000-12-3456", "(115) 555-0134", "1.2.3", "a@b"]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_and_its_inverse(size):
    out = [permute(k, size, b"key") for k in range(size)]
    assert sorted(out) == list(range(size))
    assert [permute(k, size, b"key", undo=True) for k in out] == list(range(size))


def test_format_stays_and_the_key_undoes_it():
    text = "; ".join(VALUES + INVALID)
    new, found = pseudonymise(text, b"key")
    assert sum(found.values()) == len(VALUES)
    parts = new.split("; ")
    assert parts[len(VALUES) :] == INVALID
    shape = lambda x: "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in x)
    for old, changed in zip(VALUES, parts):
        assert old != changed
        assert shape(old.split("@")[0]) == shape(changed.split("@")[0]) or old.count(".") == 3
    assert pseudonymise(new, b"key", undo=True) == (text, found)
    assert pseudonymise(text, b"other")[0] != new


def test_phone_numbers_with_country_code_outside_the_dialling_plan():
    # Made-up numbers: no area code or exchange starts with 0 or 1.
    for area, exchange in [("017", "555"), ("199", "999"), ("000", "000"), ("200", "199"), ("415", "055"), ("999", "000")]:
        text = f"+1 ({area}) {exchange}-7713 or +1 {area}-{exchange}-7713"
        new, found = pseudonymise(text, b"key")
        first, second = new.split(" or ")
        assert found["phone"] == 2 and f"({area}) {exchange}-7713" not in new
        assert [c for c in first if c.isdigit()] == [c for c in second if c.isdigit()]
        assert first[4] < "2" or first[9] < "2"
        assert pseudonymise(new, b"key", undo=True) == (text, found)


def test_equal_values_stay_linked(spark):
    docs = odd_documents(spark, ["call +1 (415) 555-0134 now", "or +1 (415) 555-0134, 4111111111111111"])
    rows = {r.doc_id: r for r in with_pseudonyms(docs, b"key", out_col="found").collect()}
    assert rows[0].text[5:22] == rows[1].text[3:20] != "+1 (415) 555-0134"
    assert (rows[1].found.phone, rows[1].found.card, rows[2].text, rows[3].text) == (1, 1, None, "")
    assert with_pseudonyms(empty_documents(spark), b"key").count() == 0
