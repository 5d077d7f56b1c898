"""Tests for document ingestion. The inline files are synthetic, and some are deliberately corrupt."""

import os
import re
import zlib
from datetime import UTC
from html.parser import HTMLParser

import pytest

from hearthbook.functions.pdf import pdf_text
from hearthbook.operators.documents import passages
from hearthbook.plans import documents
from tests.builders import pdf, policy_file, revision
from tests.support import (
    assert_tables_equal,
    sorted_rows,
    run_sql,
    require_sample_dir,
    settings,
    table,
    write_tables,
)

VALID_PDF = pdf([b"BT (Page) Tj T* (one) Tj ET", b"BT (two) Tj ET"], compress=True)
FILES = [
    policy_file("loan_purpose/a b+é 100%/credit-score.pdf", VALID_PDF),
    policy_file("copy.pdf", VALID_PDF),
    policy_file("cut_debt_to_income.pdf", VALID_PDF[:-8]),
    policy_file("deep/empty é.pdf"),
    policy_file("blank.pdf", pdf([b""])),
    policy_file("_draft.pdf", VALID_PDF),
    policy_file(".old/_archive/c.pdf", VALID_PDF),
    policy_file("loud.PDF", VALID_PDF),
    policy_file("old.pdf.bak", VALID_PDF),
    policy_file("note.txt", b"\xef\xbb\xbf <b>caf\xc3\xa9</b>\r\n\t&amp; "),
    policy_file("latin.txt", b"caf\xe9"),
    policy_file("page.html", b"<p>a&amp;b</p>"),
    policy_file("empty.html"),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", policy_files=FILES)


@pytest.mark.parametrize(
    "content, text",
    [
        (rb"BT (a \(b\) (c) \\ \351 \200) Tj ET", r"a (b) (c) \ é €"),
        (b"BT (con\\\ntinued) Tj (!) Tj ET", "continued!"),
        (b"BT [(ker) 20 (n) -30 (ed) -400 (gap)] TJ ET", "kerned gap"),
        (b"BT <48 69> Tj (next) ' 1 2 (last) \" ET", "Hi next last"),
        (b"% (comment) Tj\n/Span <</Alt (hidden)>> BDC BT (shown) Tj ET EMC", "shown"),
        (b"BT (endstream endobj 9 0 obj) Tj ET", "endstream endobj 9 0 obj"),
    ],
)
@pytest.mark.parametrize("compress", [False, True])
def test_pdf_text_parses_strings_and_text_operators(content, text, compress):
    assert pdf_text(pdf([content], compress)).split() == text.split()


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"%PDF-1.4\n%%EOF",
        VALID_PDF[:-3],
        VALID_PDF.replace(b"x\x9c", b"xx"),
        VALID_PDF.replace(b"FlateDecode", b"LZWDecode"),
        VALID_PDF.replace(b"/Kids [10 0 R", b"/Kids [2 0 R"),
        VALID_PDF.replace(b"/Info", b"/Encrypt"),
        pdf([b"BT (x) Tj ET"], font=b"/Subtype /Type0"),
    ],
)
def test_pdf_text_rejects_corrupt_or_unsupported_files(content):
    with pytest.raises((ValueError, zlib.error)):
        pdf_text(content)


def test_pdf_text_handles_form_xobjects_and_font_encoding_differences():
    base_pdf = pdf(
        [b"BT /F1 9 Tf (caf\x01 \x02le) Tj ET /X1 Do"],
        font=b"/Encoding << /Differences [1 /eacute /fi] >>",
    )
    resources = (
        b"/Resources << /Font << /F1 3 0 R >> /XObject << /X1 5 0 R >> >> /Parent"
    )
    form = b"5 0 obj\n<< /Subtype /Form >>\nstream\nBT (stamped) Tj ET\nendstream\nendobj\ntrailer"
    pdf_with_form = base_pdf.replace(b"/Parent", resources).replace(b"trailer", form)
    assert pdf_text(pdf_with_form).split() == ["café", "file", "stamped"]


def test_ingest_keeps_unreadable_files_and_infers_category_from_path(spark, data_dir):
    ingested_df = documents.policy_document_ingest(spark, data_dir)
    assert sorted_rows(ingested_df, "doc_filename", "doc_content", "doc_category") == [
        (".old/_archive/c.pdf", "Page one two", None),
        ("_draft.pdf", "Page one two", None),
        ("blank.pdf", "", None),
        ("copy.pdf", "Page one two", None),
        ("cut_debt_to_income.pdf", None, "DTI Thresholds"),
        ("deep/empty é.pdf", None, None),
        (
            "loan_purpose/a b+é 100%/credit-score.pdf",
            "Page one two",
            "Loan Purpose Restrictions",
        ),
    ]


def test_ingest_accepts_custom_extractor(spark, data_dir):
    ingested_df = documents.policy_document_ingest(
        spark,
        data_dir,
        pattern="lat?n.*",
        extractor=lambda content: content.decode("latin-1"),
    )
    assert sorted_rows(ingested_df, "doc_content") == [("café",)]


def test_sample_pdfs_match_regex_reference_parser(spark):
    def extract_reference_text(content: bytes) -> str | None:
        if not content.endswith(b"%%EOF\n"):
            return None
        streams = re.findall(
            rb"(FlateDecode)? >>\nstream\n(.*?)\nendstream", content, re.S
        )
        pages = b"\n".join(
            zlib.decompress(stream) if compressed else stream
            for compressed, stream in streams
        )
        raw_text = b" ".join(re.findall(rb"^\((.*)\) Tj", pages, re.M))
        return " ".join(re.sub(rb"\\(.)", rb"\1", raw_text).decode("cp1252").split())

    data_dir = require_sample_dir("sf0.01")
    files = sorted_rows(
        run_sql("SELECT relative_path, file_bytes FROM policy_files", data_dir)
    )
    expected = {
        path: extract_reference_text(content)
        for path, content in files
        if path.endswith(".pdf")
    }
    assert (
        dict(
            sorted_rows(
                documents.policy_document_ingest(spark, data_dir),
                "doc_filename",
                "doc_content",
            )
        )
        == expected
    )


def test_plain_text_files_are_not_parsed_as_html(spark, data_dir):
    assert dict(sorted_rows(documents.document_text_extract(spark, data_dir))) == {
        "note.txt": "<b>café</b> &amp;",
        "latin.txt": None,
        "page.html": "a&b",
        "empty.html": "",
    }


class HtmlTextExtractor(HTMLParser):
    def __init__(self):
        super().__init__()
        self.parts = []

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.parts.append(data)


def test_sample_text_extraction_matches_stdlib_html_parser(spark):
    def extract_reference_text(path: str, content: bytes) -> str | None:
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            return None
        parser = HtmlTextExtractor()
        parser.feed(text)
        return " ".join(
            (" ".join(parser.parts) if path.endswith(".html") else text).split()
        )

    data_dir = require_sample_dir("sf0.1")
    files = sorted_rows(
        run_sql("SELECT relative_path, file_bytes FROM policy_files", data_dir)
    )
    expected = {
        path: extract_reference_text(path, content)
        for path, content in files
        if path.endswith((".txt", ".html"))
    }
    assert (
        dict(sorted_rows(documents.document_text_extract(spark, data_dir))) == expected
    )


@pytest.mark.parametrize(
    "job", [documents.document_directory_scan, documents.policy_document_ingest]
)
def test_directory_source_matches_table_source(spark, data_dir, tmp_path, job):
    policy_dir = tmp_path / "policy files é"
    for file in FILES:
        path = policy_dir / file["relative_path"]
        mtime = file["last_modified"].replace(tzinfo=UTC).timestamp()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
        os.utime(path, (mtime, mtime))
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_tables_equal(
            job(spark, "", policy_dir=str(policy_dir)), job(spark, data_dir)
        )


def test_chunks_cover_every_word_in_order(spark):
    expected_chunk_counts = {0: 0, 1: 1, 200: 1, 201: 2, 360: 2, 361: 3, 15_000: 94}
    words_by_doc = {
        str(length): [f"w\xa0{index}." for index in range(length)]
        for length in expected_chunk_counts
    }
    revisions = [
        revision(0, name, " \n\t".join(words)) for name, words in words_by_doc.items()
    ]
    documents_df = table(spark, "policy_documents", revisions)
    chunks = sorted(
        sorted_rows(passages(documents_df), "doc_filename", "chunk_no", "chunk_text")
    )
    for name, words in words_by_doc.items():
        doc_chunks = [
            text.split(" ")[40 if chunk_no else 0 :]
            for filename, chunk_no, text in chunks
            if filename == name
        ]
        assert (
            len(doc_chunks) == expected_chunk_counts[int(name)]
            and sum(doc_chunks, []) == words
        )
    with pytest.raises(ValueError, match="overlap"):
        passages(documents_df, size=10, overlap=10)
