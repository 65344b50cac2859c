"""All addresses, numbers and names here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from prosopo.llm.personal_data import find_personal_data, learnt_forms, mask_personal_data, personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _expected(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                    or (kind == "card" and 16 <= len(digits) <= 19 and _luhn(digits)) or (kind == "phone" and 8 <= len(digits) <= 15)):
                out.append((kind, m.start(), m.end()))
    return out


TEXTS = [
    None, "", "no data", "é🙂 ann.b+c@mail.example.com, then 10.0.0.255 and 10.0.0.256!", "a@b a@b.c.d%x@y.zz @ @@x.y",
    "1.2.3.4.5.6.7.8 001.002.003.0255 1.2.3", "4111 1111-1111 1111 and 4111111111111112", "+1 (555) 010-9999 +12 +123456789012345678",
    "+49 30 1234567-4111111111111111", "9" * 60_000, "a" * 60_000, "x@" * 20_000, "1.1.1.1 " * 3000, "mail a@b.co\nmail\ta@b.co",
]


def test_known_forms_equal_those_of_plain_patterns(spark):
    rng = random.Random(6)
    noise = ["".join(rng.choice("ab0129.@+-% ()é\n") for _ in range(200)) for _ in range(300)]
    texts = TEXTS + noise
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.known] for r in personal_data(docs).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}


def test_contexts_reveal_unusual_forms(spark):
    rows = [(i, f"Please write to contact: user{i}@mail{i}.example.com today. Seen 3 times on page {i}.") for i in range(30)]
    rows += [(100, "Write to contact: jürgen@localhost now"), (101, "the ratio was a@b in the table")]
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = rows[30][1]
    assert [(s.kind, text[s.start:s.end], s.known) for s in found[100]] == [("email", "jürgen@localhost", False)]
    assert not found[101]
    assert all(len(found[i]) == 1 for i in range(30))


def test_only_valid_identifiers_teach(spark):
    rows = []
    for i in range(30):
        rows += [f"call me at +49 30 12345{i:02} today", f"from host 10.0.{i}.7 came", f"mail to user{i}@site{i}.example.com please", f"in year {1950 + i} it was"]
    unusual = {"call me at (030) 1234567 today": ("phone", "(030) 1234567"), "from host 2001:db80::12:1 came": ("ip", "2001:db80::12:1"),
               "mail to user12@localhost please": ("email", "user12@localhost"), "in year 1234.1234.1234.1234 it was": None}
    docs = spark.createDataFrame(list(enumerate([*rows, *unusual])), "doc_id long, text string")
    found = {r.doc_id - len(rows): r.spans for r in personal_data(docs).collect()}
    for i, (text, want) in enumerate(unusual.items()):
        assert [(s.kind, text[s.start:s.end]) for s in found[i]] == ([want] if want else [])


def test_learning_goes_on_while_it_finds_anything(spark):
    # In every context most addresses are known from the one before, and a few are new.
    new = [[f"user{i}@site.example.com" for i in range(16)], *([f"u{stage}x{i}@localhost" for i in range(n)] for stage, n in enumerate((8, 4, 2, 1, 1)))]
    rows = [f"{'abcde'[stage]} {address}" for stage in range(5) for address in new[stage] + new[stage + 1]]
    texts = spark.createDataFrame(list(enumerate(rows)), "row long, text string")
    found = {rows[r.row][r.start:r.end] for r in learnt_forms(texts, support=0.05, trust=0.05).collect()}
    assert found == {address for stage in new[1:] for address in stage}


def test_masking_keeps_everything_else(spark):
    texts = ["to a@b.co or +49 30 1234567 end", None, "", "plain é", "10.0.0.1"]
    docs = spark.createDataFrame([(i % 2, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = mask_personal_data(docs)
    assert got.columns == docs.columns
    assert sorted((str(r.text), r.row) for r in got.collect()) == [
        ("", "s"), ("<ip>", "s"), ("None", "s"), ("plain é", "s"), ("to <email> or <phone> end", "s")]
    assert mask_personal_data(docs.filter(F.lit(False))).count() == 0
    assert personal_data(docs.filter(F.lit(False))).count() == 0


def test_digest_of_known_forms(spark, tmp_path):
    docs = [(i, t) for i, t in enumerate(TEXTS[:8])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in find_personal_data(spark, str(tmp_path)).collect():
        spans = ",".join(f"{k}:{a}:{b}" for k, a, b in _expected(TEXTS[row.doc_id]))
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert row.spans == spans
