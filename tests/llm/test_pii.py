import re

from pyspark.sql import functions as F

from haulmetrics.llm import pii

# personal data made up for this test
TEXTS = ["Mr. John Smith met Mrs Anna Smith, and Dr Smith wrote to A.b@mail.org; call (212) 555-1234 or +1 212-555-1234.",
         "Госпожа Анна Иванова, 4111 1111 1111 1111, 10.1.2.3", None, "", "Nothing to see in 2026.", "a.B@mail.org",
         'token = "' + "0a" * 20 + '"']


def replaced(spark, texts, key="k"):
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, mentions int, known int")
    out = pii.replace_personal_data(df, key)
    assert out.columns == df.columns
    return [r.text for r in out.orderBy("doc_id").collect()]


def test_surrogates_keep_form_and_belong_together(spark):
    new = replaced(spark, TEXTS)
    assert new[2:5] == TEXTS[2:5]
    names = re.match(r"Mr\. (\w+) (\w+) met Mrs (\w+) (\w+), and Dr (\w+) wrote to (\S+); call \((\d{3})\) (\d{3})-(\d{4}) "
                     r"or \+1 (\d{3})-(\d{3})-(\d{4})\.$", new[0]).groups()
    assert names[1] == names[3] == names[4] != "Smith" and names[0] != names[2]
    assert names[5] == new[5] and names[6:9] == names[9:12] != ("212", "555", "1234")
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+на [А-Я][а-я]+, \d{4} \d{4} \d{4} \d{4}, \d+\.\d+\.\d+\.\d+", new[1])
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[6]) and "0a0a" not in new[6]
    assert replaced(spark, TEXTS, "another key")[0] != new[0]


def test_secrets_are_found_in_texts_without_digits(spark):
    # secrets made up for this test
    texts = [f'{name} = "correct-horse-battery"' for name in ("token", "secret", "password", "api_key")]
    texts += ["key " + "abcdef" * 6, "key " + "ABCDEF" * 6, "Mr Smith", "Госпожа Иванова", "a@b.org"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert df.where(F.col("text").rlike(pii.ANY)).count() == df.where(F.col("text").rlike(pii.HINT)).count() == len(texts)
    assert not set(replaced(spark, texts)) & set(texts)


def test_phone_numbers_of_many_countries(spark):
    # numbers made up for this test; those of one row are the same number
    same = [("+14155550123", "4155550123", "(415) 555-0123"), ("+44 20 7946 0958", "020 7946 0958", "+44 (0)20 7946 0958"),
            ("+49 30 901820", "030 901820", "030/901820", "(030) 901820"), ("+33 6 12 34 56 78", "06 12 34 56 78", "0612345678"),
            ("+34 612 345 678", "612 345 678", "612 34 56 78", "612345678"), ("+4915123456789", "0151 23456789", "015123456789")]
    new = replaced(spark, [f"Tel: {number}." for numbers in same for number in numbers])
    for numbers in same:
        found = [new.pop(0) for _ in numbers]
        for number, text in zip(numbers, found):
            assert re.sub("[0-9]", "0", text) == re.sub("[0-9]", "0", f"Tel: {number}.") and number not in text
        assert len({re.sub("[^0-9]", "", text)[-8:] for text in found}) == 1
    plain = ["On 01-02-2026 and 2026-01-02 at 10:30.", "It has 700 000 000 and 1 612 345 678 grains.", "Pages 100-200, 3.14159265"]
    assert replaced(spark, plain) == plain


def test_every_mention_of_a_name_is_replaced(spark):
    # people made up for this test
    texts = ["Mr. John Smith came. Smith left. John Smith paid, and SMITH's smithy closed.", "Mr McDonald met Mrs O'Neill; O'Neill left McDonald.",
             "Dr Anne-Marie Smith. Anne-Marie wrote.", "Herr von Braun und Frau Dr. Eva Maria Klein; Eva Klein", "Mr. J. R. Miller, Miller & Sons",
             "Smith is no name here.", "Mr Smith\nThe mill stands."]
    new = replaced(spark, texts)
    real = "John|Smith|SMITH|McDonald|O'Neill|Neill|Anne|Marie|Braun|Eva|Maria|Klein|Miller"
    for text, old in zip(new[:5], texts):
        assert not re.search(rf"\b(?:{real})\b", text), text
        frame = lambda t: re.sub(r"\b[A-Z][a-z]{3,}\b", "_", t)
        assert frame(text) == frame(re.sub(rf"\b(?:Anne-Marie|O'Neill|{real})\b", "Name", old))
    john, smith = re.match(r"Mr\. (\w+) (\w+) came", new[0]).groups()
    assert new[0] == f"Mr. {john} {smith} came. {smith} left. {john} {smith} paid, and {smith}'s smithy closed."
    assert new[5] == texts[5] and new[6] == f"Mr {smith}\nThe mill stands."


def test_bank_accounts_and_long_addresses_are_replaced_whole(spark):
    # numbers made up for this test
    texts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "2001:db8::8a2e:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"]
    for old, text in zip(texts, replaced(spark, [f"See {t}." for t in texts])):
        form = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)))
        assert form(text) == form(f"See {old}.") and not set(re.findall(r"\w{3,}", old)) & set(re.findall(r"\w{3,}", text))
    plain = ["At 10:30:45 std::add(a::b) ran on 00:1a:2b:3c:4d:5e.", "THE 50 STATES AND ROUTE US50 WEST"]
    assert replaced(spark, plain) == plain


def test_surrogates_are_distinct_even_where_few_exist(spark):
    names = [f"given-latin-f:n{i}" for i in range(3000)]  # more than half as many as there are names of three syllables
    known = spark.createDataFrame([(n,) for n in names], "identity string")
    rows = pii.surrogates(known, "k").collect()
    assert {r.identity for r in rows} == set(names) and len({r.surrogate for r in rows}) == len(names)
    assert not {r.surrogate for r in rows} & set(names)


def test_no_documents(no_docs):
    assert pii.replace_personal_data(no_docs, "k").count() == 0


def test_without_a_setting_the_key_is_new_each_time(spark):
    assert pii.surrogate_key(spark) != pii.surrogate_key(spark)
    spark.conf.set(pii.KEY_SETTING, "made up for this test")
    try:
        assert pii.surrogate_key(spark) == "made up for this test"
    finally:
        spark.conf.unset(pii.KEY_SETTING)
