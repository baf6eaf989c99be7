import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from meteoflow.llm import personal_data
from tests.llm.rows import ODD, documents, text

# Made up: parts of addresses, numbers and credentials that belong to nobody.
PARTS = [*"0123456789", *" .-+@()aZ%_é", "4111 1111 1111 1111", "555-0199", "+1 (", "192.168.0.1", "a@b.c", "://u:p1@h.org/x", "token = ", "\n", "255", "256"]


def digits(found):
    return re.sub("[^0-9]", "", found)


def luhn(found):
    total = 0
    for place, digit in enumerate(reversed(digits(found))):
        double = int(digit) * (1 + place % 2)
        total += double - 9 * (double > 9)
    return total % 10 == 0


def expected(body):
    """Spans told by their form, by one regular expression per kind over the whole text."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 13 <= len(digits(found)) <= 19 and luhn(found)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
    }
    return [(kind, *match.span()) for kind, (pattern, valid) in rules.items() for match in re.finditer(pattern, body) if valid(match[0])]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=40).map("".join))
def test_forms_equal_regular_expressions(body):
    assert [span for span in personal_data.find_spans(body) if span[0] in personal_data.FORMS] == expected(body)


def test_long_runs_take_linear_time():
    for part in ("a", "1", ".", "1.", "@", "+1", " ", "a@", "+1 ", "1 "):
        personal_data.find_spans(part * 200_000)


def test_announced_data_and_redaction(spark):
    # Made-up credentials and a textbook account number.
    cases = {
        'x token = "0a1b2c3d4e5f" y': 'x token = "[secret]" y',
        "IBAN: GB82 WEST 1234 5698 7654 32.": "IBAN: [account].",
        "IBAN: GB83 WEST 1234 5698 7654 32.": "IBAN: GB83 WEST 1234 5698 7654 32.",
        "Account no. 12345678, please": "Account no. [account], please",
        "see https://joe:pw1@host.org/a now": "see https://joe:[email]/a now",
        "see https://joe:pw1@localhost/a now": "see [url] now",
        "see https://host.org/a, password rules": "see https://host.org/a, password rules",
        "é +1 (555) 010-9999 a.b@mail.example.com": "é [phone] [email]",
    }
    texts = [*cases, *ODD]
    frame = documents(spark, texts)
    clean = personal_data.redact(frame)
    assert clean.columns == frame.columns
    assert [row.text for row in clean.orderBy("doc_id").collect()] == [*cases.values(), *ODD]


def test_spans_of_whole_tables(spark):
    draw = random.Random(4)
    texts = [*ODD, *[text(k).replace(" ", " " + draw.choice(PARTS), 9) for k in range(40)]]
    frame = documents(spark, texts)
    rows = personal_data.find_personal_data(frame.union(frame)).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert [tuple(span) for span in row.spans if span.kind in personal_data.FORMS] == expected(texts[row.doc_id] or "")
    assert personal_data.find_personal_data(frame.limit(0)).count() == 0
