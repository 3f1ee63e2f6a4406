import re

from flatstar.llm import surrogates as s

# Made up for the test: nobody has these names, numbers and addresses.
TEXTS = [
    None, "", "clean text, version 1.2.3 of 2024", "write to jo.doe+x@mail7.example.com or jo.doe+x@mail7.example.com!", "call +1 (784) 555-8120, (784) 555-8121 now",
    "host 10.0.255.1 and 192.168.0.12.", "Mrs Anna Lopez met Mr. John Smith and Dr Zyx. Г-жа Анна пришла", "É a@b.co\n" + "x" * 100_000 + " a@b.co",
]


def test_surrogates_keep_type_and_identity(spark, tmp_path):
    rows = [(i, t, "e") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], None)]
    spark.createDataFrame(rows, "doc_id long, text string, entities string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in s.pseudonymized_documents(spark, str(tmp_path)).collect()}
    assert [got[i].text for i in range(3)] == TEXTS[:3]
    assert got[None].text == got[3].text
    a, b = re.findall(r"\S+@\S+\.com", got[3].text)
    assert a == b != "jo.doe+x@mail7.example.com" and re.fullmatch(r"[a-z]{2}\.[a-z]{3}\+[a-z]@[a-z]{4}\d\.[a-z]{7}\.com", a)
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}, \(\d{3}\) \d{3}-\d{4} now", got[4].text) and "555-812" not in got[4].text
    assert (got[4].n_phone, got[5].n_address, got[6].n_name, got[7].n_email) == (2, 2, 4, 2)
    assert all(int(x) < 256 for x in re.findall(r"\d+", got[5].text)) and "10.0.255.1" not in got[5].text
    female, male, russian = (re.search(p, got[6].text)[1] for p in (r"Mrs (\w+)", r"Mr\. (\w+)", r"Г-жа (\w+)"))
    assert female in s.GIVEN_NAMES[0] and male in s.GIVEN_NAMES[1] and russian in s.GIVEN_NAMES[2]
    assert (female, male, russian) != ("Anna", "John", "Анна")
    assert len(got[7].text) == len(TEXTS[7])


def test_payment_cards_get_numbers_that_pass_the_same_check(spark):
    # Well-known test numbers of card brands, and made-up numbers that fail the check.
    text = "pay 4111 1111 1111 1111, 5555555555554444 or 3782-822463-10005; order 4111111111111112 and 1234 5678 9012 3456."
    got = s.pseudonymized(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first()
    new = re.fullmatch(r"pay (41\d\d \d{4} \d{4} \d{4}), (55\d{14}) or (37\d\d-\d{6}-\d{5}); order 4111111111111112 and 1234 5678 9012 3456\.", got.text)
    assert [e.kind for e in got.entities] == ["card"] * 3 and not set(new.groups()) & {e.value for e in got.entities}
    for number in new.groups():
        digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
        assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_a_person_keeps_one_surrogate_throughout_a_text(spark):
    # Made up for the test.
    text = "Mr John Smith came. Mr Smith sat. John Smith and Smith's dog left; Smithson stayed."
    got = s.pseudonymized(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first().text
    given, surname = re.match(r"Mr (\w+) (\w+) came", got).groups()
    assert {given, surname}.isdisjoint({"John", "Smith"})
    assert got == f"Mr {given} {surname} came. Mr {surname} sat. {given} {surname} and {surname}'s dog left; Smithson stayed."


def test_one_surrogate_in_any_spelling(spark):
    # Made up for the test, but for the card brand's well-known test number.
    text = "4111 1111 1111 1111 = 4111111111111111, +44 20 7946 0958 = +44-20-7946-0958 = +442079460958, (784) 555-8121 = +1 784 555 8121, jo@x.org = Jo@X.org"
    got = s.pseudonymized(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first()
    assert len({e.value for e in got.entities}) == len({e.surrogate for e in got.entities}) == 9
    card, phone, local, email = ([re.sub(r"[ ()-]", "", x).lower() for x in part.split(" = ")] for part in got.text.split(", "))
    assert len(set(card)) == len(set(phone)) == len(set(email)) == 1 and local[1] == "+1" + local[0]
    assert phone[0].startswith("+44") and not {card[0], phone[0], email[0]} & set(re.sub(r"[ -]", "", text).replace(",", "=").split("="))
    assert re.search(r"= [A-Z][a-z]@[A-Z]\.org$", got.text)


def test_names_without_titles_get_names(spark):
    # Made up for the test.
    text = "Yesterday João Conceição met John Smith and Мария Иванова; Maria sang. John Zyxel left Paul."
    got = s.pseudonymized(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first().text
    names = re.fullmatch(r"Yesterday (\w+) (\w+) met (\w+) (\w+) and (\w+) (\w+); Maria sang\. (\w+) (\w+) left Paul\.", got).groups()
    given, family = s.GIVEN_NAMES, s.FAMILY_NAMES
    assert all(name in names_of for name, names_of in zip(names, (given[1], family[0], given[1], family[0], given[2], family[1], given[1])))
    assert names[6] == names[2] != "John" and re.fullmatch(r"[B-Z][a-z]+", names[7]) and names[7] != "Zyxel"


def test_no_two_values_share_a_surrogate(spark):
    numbers = spark.range(4_000).selectExpr("id", "concat('+1 ', 2000000 + id * 7, ' a', id, '@x.org 10.1.', id div 250, '.', id % 250) AS text")
    entities = s.pseudonymized(numbers, "k").selectExpr("inline(entities)")
    assert entities.select("value").distinct().count() == 12_000
    assert entities.select("surrogate").distinct().count() == 12_000
    assert s.collisions(entities).count() == 0
    twice = spark.createDataFrame([("name", "A", "C"), ("name", "B", "C")], "kind string, value string, surrogate string")
    assert s.collisions(twice).count() == 1
