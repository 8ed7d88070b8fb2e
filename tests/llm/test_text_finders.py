import random
import re
import time

import pytest

from tessera.llm import decontamination
from tessera.llm.decontamination import find_benchmark
from tessera.llm.licence_notices import NOTICES
from tessera.llm.licence_scan import SIGNS, scan_licences
from tessera.llm.personal_data import find_personal_data, luhn, mark_personal_data, mod97, redact
from tests.llm.conftest import prose

ITEMS = "item_id string, text string, n_hit int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def judged(texts, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(item)
    out = []
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(own[at : at + n])]
        out.append((i, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return out


@pytest.mark.parametrize("at_once", [4, 100_000])
def test_benchmark_passages(spark, odd_docs, odd_texts, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    long = odd_texts[6].split()
    items = [("a", " ".join(long[50:80]).upper()), ("b", ", ".join(long[60:75])), ("b", ", ".join(long[60:75])), ("c", "same SAME"), ("d", "one"), ("e", ""), ("f", None), ("g", "日本"), ("h", prose(random.Random(1), 30))]
    benchmark = spark.createDataFrame([(*x, 1) for x in items], ITEMS)
    found = find_benchmark(odd_docs, benchmark)
    rows = sorted((x["doc_id"], x["n_words"], x["n_hit"], x["item_ids"], x["contaminated"]) for x in found.collect())
    assert rows == judged(odd_texts, items)


def test_empty_benchmark_and_no_documents(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], ITEMS)
    assert not any(x["contaminated"] for x in find_benchmark(odd_docs, none).collect())
    assert find_benchmark(no_docs, spark.createDataFrame([("a", "some text", 0)], ITEMS)).collect() == []


# All personal data below is made up for the tests.
@pytest.mark.parametrize(
    "text, spans",
    [
        ("a@b.c%d@e.fg x@y", [("email", 0, 5), ("email", 5, 12)]),
        ("1.2.3.4.5.6.7.8.9 300.1.1.1 001.02.3.255", [("ip", 0, 7), ("ip", 8, 15), ("ip", 28, 40)]),
        ("4111 1111 1111 1111, 4111111111111112", [("card", 0, 19)]),
        ("é +49 (30) 1234567 and +1 23", [("phone", 2, 18)]),
        ("IBAN DE89 3704 0044 0532 0130 00", [("iban", 5, 32)]),
        ("DE88 3704 0044 0532 0130 00", []),
        ("IBAN: ES91 2100 0418 4502 0005 1332 BIC CAIXESBBXXX", [("iban", 6, 35)]),
        ("BE68 5390 0754 7034 KBC ES91 2100 0418 4502 0005 1332 BE68539007547034", [("iban", 0, 19), ("iban", 24, 53), ("iban", 54, 70)]),
        ("invoice: pay to DE89 3704 0044 0532 0130 00", [("iban", 16, 43)]),
        ("call 030 1234 5678" + "." * 40 + "order 030 1234 5679", [("local_phone", 5, 18)]),
        ("", []),
        (None, []),
    ],
)
def test_spans(text, spans):
    assert [(x.kind, x.start, x.end) for x in find_personal_data(text)] == spans


def test_long_runs_are_read_once():
    assert find_personal_data("x" * 300_000 + " " + "1" * 300_000 + " " + "a." * 100_000) == []


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")


def test_redacted_text(spark, odd_docs):
    docs = spark.createDataFrame([(1, "mail a@b.cd now", "x"), (2, None, "y")], "doc_id long, text string, redacted_text string")
    found = {x["doc_id"]: x["redacted_text"] for x in mark_personal_data(docs).collect()}
    assert found == {1: "mail [email] now", 2: None}
    assert redact("12345678", find_personal_data("12345678")) == "12345678"
    assert mark_personal_data(odd_docs).count() == odd_docs.count()


def test_licence_notices(spark, odd_docs, no_docs):
    texts = ["free text\nReleased under the MIT License.\nmore", "It is licensed under CC BY-NC 4.0.", "a license to sell software", "ALL RIGHTS RESERVED\nall rights reserved.", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x["doc_id"]: (x["licences"], [n["line"] for n in x["notices"]]) for x in scan_licences(docs).collect()}
    none = ([], [])
    assert found == {0: (["MIT"], [1]), 1: (["CC-BY-NC-4.0"], [0]), 2: none, 3: (["All rights reserved"], [0, 1]), 4: none, 5: none}
    assert all(not x["licences"] for x in scan_licences(odd_docs).collect())
    assert scan_licences(no_docs).collect() == []


def test_other_licences_are_not_mistaken(spark):
    texts = ["licensed under CC BY 3.0", "licensed under CC BY-ND 4.0", "Apache License, Version 1.1", "BSD 2-Clause License", "Eclipse Public License, version 2.0", "ISC License",
             "Licensed under the GNU General Public License, version 3.0", "Released under the BSD 3-Clause License.",
             "Licensed under the GNU Lesser General Public License, version 3.", "Licensed under the GNU Affero General Public License, version 3.", "licensed under the GNU General Public License, version 2.0"]
    found = {x["doc_id"]: x["licences"] for x in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: [] for i in range(6)} | {6: ["GPL-3.0"], 7: ["BSD-3-Clause"], 8: ["LGPL-3.0"], 9: ["AGPL-3.0"], 10: ["GPL-2.0"]}


def test_every_known_notice_has_a_sign():
    signs = re.compile(rf"\b(?:{'|'.join(SIGNS)})\b", re.IGNORECASE)
    assert all(signs.search(text) for texts in NOTICES.values() for text in texts)


def test_long_contact_lists_take_little_time():
    # Made-up addresses and numbers.
    text = "".join(f"name{i}@example.com call 0301 555 {i % 9000 + 1000}\n" for i in range(45_000))
    start = time.process_time()
    found = find_personal_data(text)
    assert len(text) > 1_800_000 and len(found) == 90_000 and time.process_time() - start < 30


APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
    'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
    "either express or implied. See the License for the specific language governing permissions and limitations under the License."
)
GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
PROSE = (
    "We wrote this program over one summer, and any person with a copy may use it to publish notes or sell prints of their own work. "
    "Every file has a form of its own, the source of each map is named, and the terms we use are explained at the end of the first part. "
)


def test_licence_notices_in_long_lines(spark):
    texts = [APACHE, PROSE * 3 + "Released under the MIT License.", PROSE + GPL + " " + PROSE, PROSE * 3, PROSE + "Released under the MIT License. " + PROSE + "The text is licensed under CC BY 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x["doc_id"]: x["licences"] for x in scan_licences(docs).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["MIT"], 2: ["GPL-3.0"], 3: [], 4: ["CC-BY-4.0", "MIT"]}
