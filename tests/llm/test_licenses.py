"""Licence notices against a plain search, in texts made up for these tests."""

import random
import re

import pytest

from yardstick.llm import licenses
from yardstick.llm.queries import license_notices

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
       "documentation files, to deal in the software.")


def _plain(text):
    """Places of the four names, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    places = sorted((at, template.label) for template in licenses.NAMES for at in range(len(words))
                    if words[at:at + len(template.text.split())] == template.text.split())
    return words, places


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["GNU", "General", "Public", "License", "Apache", "cc", "BY", "MIT", "license", "by", "été", "İ", "x1", "\n", "--", "é-MIT"]
    made = [rng.choice(["", " ", "\n"]) + " ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    return made + [None, "", "...", "mit license " * 20_000, MIT, MIT.replace("person", "body"), "free of charge", "granted free of charge",
                   "hereby granted free of charge to any person obtaining a copy of this software"]


def test_names_are_found_wherever_a_plain_search_finds_them(spark, texts, tmp_path):
    rows = [(i // 2, text, "clash", i) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, words string, places long").write.parquet(f"{tmp_path}/documents.parquet")
    found = license_notices(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text, *_ in rows:
        words, places = _plain(text)
        starts = [start for start, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in places}))))
    key = lambda row: tuple(str(value) for value in row)
    assert sorted((tuple(row)[:6] for row in found), key=key) == sorted(want, key=key)
    assert all(set(row.base_labels.split(",")) <= set(row.labels.split(",")) and (row.score == 1) >= (row.n_base > 0) for row in found if row.n_base)
    assert all(row.score == 0 for row in found if not row.labels)


def test_notices_may_differ_outside_their_key_phrase(spark, texts):
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts[-5:])), "doc_id long, text string")).orderBy("doc_id").collect()
    notices = [[(place.label, place.start) for place in row.places] for row in found]
    assert notices == [[("mit", 0)], [("mit", 0)], [], [], [("mit", -2)]]
    assert found[0].places[0].share == 1 > found[1].places[0].share > found[4].places[0].share - 1


def test_no_texts_have_no_notices(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_an_entry_is_the_rarest_word_of_the_corpus(spark):
    docs = spark.createDataFrame([(1, "MIT mit"), (2, "mit license"), (3, None)], "doc_id long, text string")
    assert licenses.word_frequencies(docs, ["mit", "license", "gnu"]) == {"": 3, "mit": 2, "license": 1, "gnu": 0}
