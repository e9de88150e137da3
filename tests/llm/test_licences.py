import textwrap
from importlib.resources import files

from shelfwise.llm.licences import HEADERS, NOTICES, TEXTS, scan_licences


def test_notices_are_found_in_any_sentence(spark, documents):
    texts = ["Some prose. Released under the MIT License. More prose.", None, "", "The licence of the poet is old.",
             "x\nThis work is licensed under the GNU General Public License, version 3. y", "word " * 50000]
    found = {r.doc_id: [m.licence for m in r.licences] for r in scan_licences(documents(texts)).collect()}
    assert found == {0: ["MIT"], 1: [], 2: [], 3: [], 4: ["GPL-3.0"], 5: []}


def test_every_notice_names_its_own_licence(spark, documents):
    found = {r.doc_id: [m.licence for m in r.licences] for r in scan_licences(documents([n for _, n in NOTICES])).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(NOTICES)}


def test_full_texts_and_wrapped_headers(spark, documents):
    full = [(files("shelfwise.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8") for name in TEXTS]
    headers = [textwrap.fill(f"some code {text} more code", 60, initial_indent=" * ", subsequent_indent=" * ") for _, text in HEADERS]
    found = {r.doc_id: {m.licence for m in r.licences} for r in scan_licences(documents(full + headers)).collect()}
    assert found == {i: {name} for i, name in enumerate([*TEXTS, *(name for name, _ in HEADERS)])}
