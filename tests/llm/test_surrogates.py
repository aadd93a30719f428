"""Surrogates for personal data; every name, number and credential here is made up."""

import re

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import surrogates

TEXTS = [
    "Write to ana.lo@mail.example.org or ANA.LO@MAIL.EXAMPLE.ORG, call (974) 555-3436 or +1 974-555-3436.",
    "Card 4539578763621486, again 4539 5787 6362 1486, host 10.20.30.40, token deadbeefdeadbeefdeadbeefdeadbeef.",
    "Мария Иванова and Иван Иванов met James Smith and Mary Smith.",
    "Version 1.2.3 of 2024-01-02 costs 1,000.00; nothing private here.",
    None,
    "",
]


@pytest.fixture(scope="module")
def replaced(spark):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    return {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}


def test_form_stays_and_data_goes(replaced):
    form = lambda text: re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))
    assert form(replaced[0].text) == form(TEXTS[0]) and replaced[0].n_replaced == 4
    assert not re.search("(?i)ana.lo|555-3436|974", replaced[0].text)
    assert not re.search("4539|10.20.30.40|deadbeef", replaced[1].text) and replaced[1].n_replaced == 4


def test_one_entity_has_one_surrogate(replaced):
    mail = re.findall(r"\S+@[\w.]+\w", replaced[0].text, re.A)
    assert mail[0] == mail[1].lower()
    phones = [re.sub(r"\D", "", x)[-10:] for x in re.search("call (.*) or (.*)[.]", replaced[0].text).groups()]
    assert phones[0] == phones[1]
    cards = re.search(r"Card (\d+), again ([\d ]+),", replaced[1].text).groups()
    assert cards[0] == cards[1].replace(" ", "")


def test_names_keep_script_gender_and_family(replaced):
    woman, man, first, second = re.fullmatch(
        r"(\w+ \w+) and (\w+ \w+) met (\w+ \w+) and (\w+ \w+)[.]", replaced[2].text
    ).groups()
    names = surrogates.GIVEN_NAMES
    assert woman.split()[0] in names["cyrillic", "female"] and man.split()[0] in names["cyrillic", "male"]
    assert woman.split()[1] == man.split()[1] + "а"
    assert first.split()[0] in names["latin", "male"] and second.split()[0] in names["latin", "female"]
    assert first.split()[1] == second.split()[1] != "Smith"


def test_clean_texts_stay(replaced):
    assert [replaced[i].text for i in (3, 4, 5)] == TEXTS[3:]


def test_odd_ids_keep_their_rows(spark):
    """Null and repeated ids; a missing text has no count if its id has entities elsewhere."""
    mail = "ana.lo@mail.example.org"
    rows = [(1, f"To {mail}"), (1, f"{mail}, {mail}"), (1, "clean"), (1, "clean"), (1, None), (None, mail), (None, "clean"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, "key").collect()
    assert not any(mail in (r.text or "") for r in found)
    shown = [(r.doc_id, r.n_replaced, r.text if r.text in ("clean", "", None) else "new") for r in found]
    expected = [(1, 1, "new"), (1, 2, "new"), (1, 0, "clean"), (1, 0, "clean"), (1, None, None)]
    expected += [(None, 1, "new"), (None, 0, "clean"), (2, 0, None), (3, 0, "")]
    assert sorted(shown, key=str) == sorted(expected, key=str)


def test_clean_texts_are_not_shuffled(spark, scratch, capsys):
    """The given texts are read by a branch of the plan that has no exchange."""
    spark.createDataFrame([(0, TEXTS[0]), (3, TEXTS[3])], "doc_id long, text string").write.parquet(f"{scratch}/given")
    surrogates.replace_personal_data(spark.read.parquet(f"{scratch}/given"), "key").explain()
    lines = capsys.readouterr().out.splitlines()
    given = next(i for i, line in enumerate(lines) if "FileScan" in line and "/given]" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, level = [], depth(lines[given])
    for line in reversed(lines[:given]):
        if depth(line) < level:
            above, level = [*above, line], depth(line)
    assert any("Union" in line for line in above) and not any("Exchange" in line or "Join" in line for line in above)


def test_the_common_pattern_finds_what_the_single_ones_find(spark):
    """Also where an entity follows a letter, a digit, a mark or another entity."""
    entities = ["a.lo@mail.example.org", "deadbeef" * 4, "10.20.30.40", "4539 5787 6362 1486", "+1 974-555-3436", "(974) 555-3436"]
    entities += ["Mary Smith", "Иван Иванов"]
    before = ["", " ", "\n", "x", "я", "7", "_", ".", "+", "-", "(", "\u00a0", "\U0001d400", "e\u0301", *entities]
    docs = spark.createDataFrame([(f"{a}{b} {b}{a}",) for a in before for b in entities], "text string")
    found = [F.regexp_extract_all("text", F.lit(f"({p})"), 1) for p in (surrogates.ENTITY, "|".join(surrogates.PATTERNS.values()))]
    rows = docs.select(*found).collect()
    assert all(together == single for together, single in rows) and sum(bool(x) for x, _ in rows) > len(rows) / 2


def test_distinct_entities_stay_distinct(spark):
    """Two-letter addresses and their surrogates fill much of the space, so draws collide."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [("email", f"{a}@{b}.org") for a in letters for b in letters[:20]]
    table = surrogates.surrogate_table(spark.createDataFrame(rows, "kind string, plain string"), "key").collect()
    assert len(table) == len({r.alias for r in table}) == len(rows)
    assert not {r.alias for r in table} & {plain for _, plain in rows}
