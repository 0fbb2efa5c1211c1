"""Web pages, token counts, license notices and the whole pipeline."""

import hashlib
import io
import os
import zipfile

import brute
import pytest
from hand_labelled_pages import PAGES
from samples import CLASHING, documents, frame, rows_of, tables

from spendtrail.llm import license_scan, main_text, token_counts, web_archive

LONG = "<p>" + "long text " * 40 + "</p>"
PAGE_ROWS = [(3, "http://a/", LONG), (1, None, LONG), (1, "http://b/\r\n\"ü", LONG), (2, "u", ""), (4, "u", None), (5, "u", "short"), (6, "u", "short"),
             (None, "u", LONG), (7, "u", "é" * 50), (8, "u", "é" * 50), (9, "u", LONG + "\r\n\r\n"), (None, None, None)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGE_ROWS, "page_id: bigint, url: string, html: string")


def test_archive_round_trip(spark, pages, tmp_path):
    first, expected = {}, []
    for page, _, html in sorted(PAGE_ROWS, key=lambda r: (r[0] is None, r[0] or 0)):
        payload = (html or "").encode()
        digest, large = hashlib.sha256(payload).hexdigest(), len(payload) >= 100
        repeats = large and digest in first
        expected.append((page, len(payload), digest, "revisit" if repeats else "response", first[digest] if repeats else None))
        if large:
            first.setdefault(digest, page)
    assert rows_of(web_archive.page_archive(spark, tables(spark, tmp_path, pages=pages))) == sorted(expected, key=repr)
    records = web_archive.read_packages(web_archive.write_packages(pages, (tmp_path / "packages").as_uri())).collect()
    assert sorted((r.url for r in records), key=repr) == sorted((r[1] for r in PAGE_ROWS), key=repr)
    assert {bytes(r.payload).decode() for r in records if r.record_type == "response"} == {html or "" for _, _, html in PAGE_ROWS}


def test_archive_keeps_any_id(spark, tmp_path):
    ids = ["a\r\nPage-ID: b", "", 'quoted "c": d', "\\n", None]
    pages = spark.createDataFrame([(i, "u", LONG) for i in ids], "page_id: string, url: string, html: string")
    found = web_archive.page_archive(spark, tables(spark, tmp_path, pages=pages)).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {(i, "revisit", "") if i != "" else ("", "response", None) for i in ids}


def test_archive_of_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id: bigint, url: string, html: string")
    assert web_archive.page_archive(spark, tables(spark, tmp_path, pages=empty)).collect() == []


def test_zip64_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # as if the archive were too large for 32 bits
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    for comment in (b"", b"PK a comment"):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as package:
            package.writestr("first", b"x" * 50)
            package.writestr("folder/second", b"y" * 30)
            package.comment = comment
        raw = data.getvalue()
        members = web_archive.zip_members(len(raw), lambda offset, length: raw[offset : offset + length])
        assert {name: raw[at : at + size] for name, (at, size) in members.items()} == {"first": b"x" * 50, "folder/second": b"y" * 30}


def test_main_text_of_held_out_pages():
    model, right, total = main_text.MainTextModel(), 0, 0
    for html in PAGES:
        page, labels = main_text.PageTree(html), []
        for node in page.nodes:
            labels.append(node.label == "main" if node.label or node.parent < 0 else labels[node.parent])
        odds = model.marginals(page.nodes)
        texts = {at for at, parts in page.blocks if "".join(parts).strip()}
        right += sum((odds[at] > 0) == labels[at] for at in texts)
        total += len(texts)
    assert right >= 0.95 * total


def test_main_text_blocks(spark, pages):
    model = main_text.MainTextModel()
    assert model.main_text("<nav><a>x</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree\n<p>Four<script>no</script></article>") == "A & B\n\nOne two three\n\nFour"
    assert model.main_text("") == ""
    found = main_text.main_texts(pages).collect()
    assert len(found) == len(PAGE_ROWS) and all(r.text is not None for r in found)
    assert main_text.main_texts(pages.limit(0)).collect() == []


@pytest.mark.parametrize("start", ["<body>", "", "<body class=x>\n", "</head>", "</head><body>"])
def test_head_without_end_tag(start):
    head = "<!doctype html><html><head>\n<meta charset=utf-8><title>No text</title><noscript><img src=x>none</noscript><style>p {}</style>\n"
    model = main_text.MainTextModel()
    assert model.main_text(f"{head}{start}<article><h1>A</h1><p>One two three</article>") == "A\n\nOne two three"
    blocks = main_text.PageTree(f"{head}{start}Bare text<p>One").blocks
    assert ["".join(parts).strip() for _, parts in blocks if "".join(parts).strip()] == ["Bare text", "One"]


def test_token_counts_equal_word_by_word_segmentation(spark):
    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    unknown = min(scores.values()) - 10

    def tokens(word):
        text, best = token_counts.SPACE + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            choices = [(best[end - 1][0] + size * unknown, best[end - 1][1] + size)]
            choices += [(best[at][0] + scores[text[at:end]], best[at][1] + 1) for at in range(max(0, end - 64), end) if text[at:end] in scores]
            best.append(max(choices, key=lambda c: c[0]))
        return best[-1][1]

    rows = documents()[:80] + [(900, "a" * 500 + " 漢字 🙂", "en", "a"), (901, None, None, None)]
    words = [(doc, brute.SPACE_WORD.findall(text or "")) for doc, text, *_ in rows]
    known = {w: tokens(w) for _, ws in words for w in ws}
    expected = [(doc, len(ws), sum(known[w] for w in ws)) for doc, ws in words]
    assert rows_of(token_counts.token_counts(frame(spark, rows, CLASHING))) == sorted(expected, key=repr)
    assert token_counts.token_counts(frame(spark, [])).collect() == []


def test_license_notices(spark):
    text = {name: notice for name, notice in license_scan.LICENSES if len(notice) > 200}
    filler = "some words that no notice has at all " * 30
    broken = text["MIT"].split()
    broken[20] = "changed"  # 5 of over 50 shingles
    rows = [(1, filler + text["MIT"] + filler), (2, filler + " ".join(broken)), (3, " ".join(text["MIT"].split()[:25]) + filler), (4, None), (5, ""),
            (6, "Released under the MIT license. " + filler + "LICENSED under CC BY-NC 4.0"), (7, "Released under the BSD License."), (None, "Released under the MIT License.")]
    found = license_scan.license_notices(frame(spark, [(*r, None, None) for r in rows], CLASHING))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "MIT"), (6, "MIT"), (6, "CC-BY-NC-4.0"), (None, "MIT")}
    assert license_scan.license_notices(frame(spark, [])).collect() == []


def test_related_licenses_are_told_apart(spark):
    notices = [(name, " ".join(text.split())) for name, text in license_scan.LICENSES]
    of = {name: text for name, text in notices if len(text) > 200}
    cases = [(text, {name}) for name, text in notices]
    cases += [(f"{of[a]} {of[b]}", {a, b}) for a, b in [
        ("GPL-2.0-or-later", "GPL-3.0-or-later"), ("BSD-2-Clause", "BSD-3-Clause"), ("BSD-3-Clause", "BSD-2-Clause"), ("AGPL-3.0-or-later", "GPL-3.0-or-later")]]
    cases += [(of["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc. nor"), {"BSD-3-Clause"}), (of["BSD-2-Clause"][:140], set())]
    found = license_scan.license_notices(frame(spark, [(i, "Some words before. " * 9 + text + " And after." * 9, None, None) for i, (text, _) in enumerate(cases)]))
    licenses = [set() for _ in cases]
    for row in found.collect():
        licenses[row.doc_id].add(row.license)
    assert licenses == [expected for _, expected in cases]


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline
    from pyspark.sql import functions as F
    docs = frame(spark, documents(), CLASHING).withColumn("n_chars", F.length("text").cast("long"))
    folder = tables(spark, tmp_path, documents=docs, benchmark=spark.createDataFrame([(1, "nothing that occurs")], "item_id: bigint, text: string"))
    kept = docs
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, kept, folder)
        assert result.columns == docs.columns + (["copies"] if i == 4 else []), name
        result.write.parquet(f"{tmp_path}/stage{i}")
        kept = spark.read.parquet(f"{tmp_path}/stage{i}")
    assert rows_of(corpus_pipeline.run(spark, folder)) == rows_of(kept)
    assert kept.count() and kept.where("copies < 1").isEmpty()


TEXTS = "".join(f"<p>Paragraph {i} tells at some length about the ferry and the pier.</p>" for i in range(5))
LINKS = "<ul><li><a>A first link</a></li><li><a>A second link</a></li></ul>"


@pytest.mark.parametrize("html, blocks", [
    (f'<article><h1>Title</h1><svg class="i"/>{TEXTS}</article>', 6), (f'<article><iframe src="x"/>{TEXTS}</article>', 5),
    (f"<article>{TEXTS}{LINKS}</article>", 7), (f"<nav>{LINKS}</nav><article>{TEXTS}{LINKS}</article><footer>Imprint</footer>", 7)])
def test_no_main_text_is_lost(html, blocks):
    assert len(main_text.MainTextModel().main_text(html).split("\n\n")) == blocks


def test_marginals_equal_enumeration():
    from itertools import product
    from math import exp, log

    model = main_text.MainTextModel()
    nodes = main_text.PageTree("<div class=post><h1>One two</h1><ul><li><a>Three</a></li></ul></div><footer>Four</footer>").nodes
    weights = {}
    for labels in product((False, True), repeat=len(nodes)):
        total = sum(model.evidence.get(f, 0.0) for node, main in zip(nodes, labels) if main for f in node.features())
        total += sum(model.given.get(node.kind(), model.given[None])[labels[node.parent]][main] for node, main in zip(nodes[1:], labels[1:]))
        weights[labels] = exp(total)
    expected = [log(sum(w for x, w in weights.items() if x[i]) / sum(w for x, w in weights.items() if not x[i])) for i in range(len(nodes))]
    assert model.marginals(nodes) == pytest.approx(expected)


def test_many_open_elements():
    page = main_text.PageTree("<p><table><tr><td>" + "<div>" * 50_000 + "text" + "</b>" * 50_000)
    assert len(page.nodes) == 50_004 + 1 and "".join(page.blocks[-1][1]) == "text"
