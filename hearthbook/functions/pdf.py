"""Text extraction for unencrypted PDFs with single-byte fonts and uncompressed or Flate-compressed pages.

Unsupported PDFs raise an error so that they are recorded as unreadable rather than parsed incorrectly.
For scanned documents or embedded fonts, pass a full-featured extractor to the ingest job instead.
"""

import re
import unicodedata
import zlib
from collections.abc import Iterator
from contextlib import suppress
from html.entities import html5

_OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj\b(.*?)(?:\bendobj|(>>)\s*stream\r?\n)", re.S)
_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
_TOKEN = re.compile(rb"%[^\r\n]*|<<|<[0-9A-Fa-f\s]*>|[(\[\]]|/?[^\s()<>\[\]/%]+")
_STRING_PART = re.compile(rb"\\([0-7]{1,3})|\\(\r\n|.)|[()]|[^\\()]+", re.S)
_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
_MOVE_OPERATORS = {b"BT", b"Td", b"TD", b"Tm", b"T*", b"'", b'"'}
_SHOW_OPERATORS = {b"Tj", b"TJ", b"'", b'"'}
# Within a line, a gap wider than this (in thousandths of the font size) is treated as a word break.
_WORD_GAP_THRESHOLD = 200

PdfObjects = dict[int, tuple[bytes, bytes]]


def _parse_objects(pdf: bytes) -> PdfObjects:
    """Map each object number to its dictionary and raw stream. Later definitions override earlier ones."""
    objects, position = {}, 0
    while match := _OBJECT.search(pdf, position):
        start = position = match.end()
        if match[3]:
            length_match = re.search(rb"/Length\s+(\d+)\b(?!\s+\d+\s+R)", match[2])
            position = pdf.index(
                b"endstream", start + (int(length_match[1]) if length_match else 0)
            )
        objects[int(match[1])] = (match[2], pdf[start:position])
    return objects


def _find_references(dictionary: bytes, key: bytes) -> list[int]:
    values = re.findall(
        rb"/%s(?=[\s\[])\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % re.escape(key), dictionary
    )
    return [
        int(object_id) for value in values for object_id in _REFERENCE.findall(value)
    ]


def _expand_references(objects: PdfObjects, dictionary: bytes, *keys: bytes) -> bytes:
    """Append the dictionaries referenced under each key to ``dictionary``, resolving the keys in order."""
    for key in keys:
        dictionary = b" ".join(
            [
                dictionary,
                *(
                    objects[object_id][0]
                    for object_id in _find_references(dictionary, key)
                ),
            ]
        )
    return dictionary


def _resolve_resources(
    objects: PdfObjects, object_id: int, parent_resources: bytes
) -> bytes:
    return (
        _expand_references(
            objects, objects[object_id][0], b"Resources", b"Font", b"XObject"
        )
        + parent_resources
    )


def _iter_pages(objects: PdfObjects, root_id: int) -> Iterator[tuple[bytes, bytes]]:
    """Yield the content stream and resources of each page."""
    stack = [(node, b"") for node in _find_references(objects[root_id][0], b"Pages")]
    visited = set()
    while stack:
        node, parent_resources = stack.pop()
        if node in visited:
            raise ValueError("the page tree is not a tree")
        visited.add(node)
        resources = _resolve_resources(objects, node, parent_resources)
        stack += [
            (child, resources)
            for child in reversed(_find_references(objects[node][0], b"Kids"))
        ]
        yield b"\n".join(
            _decode_stream(objects, stream_id)
            for stream_id in _find_references(objects[node][0], b"Contents")
        ), resources


def _glyph_to_char(name: str) -> str:
    """Map a glyph name to its character using Unicode and HTML entity names, or to U+FFFD if it is unknown."""
    if len(name) == 1 or name in ("ff", "fi", "fl", "ffi", "ffl"):
        return name
    if re.fullmatch("uni[0-9A-CE-F][0-9A-F]{3}", name):
        return chr(int(name[3:], 16))
    for unicode_name in (name, f"digit {name}", f"{name} sign"):
        with suppress(KeyError):
            return unicodedata.lookup(unicode_name)
    return html5.get(f"{name.replace('dieresis', 'uml')};", "\N{REPLACEMENT CHARACTER}")


def _parse_font_encoding(font: bytes) -> dict[int, str]:
    """Return the byte-to-character mapping for a font."""
    base_chars = bytes(range(256)).decode(
        "mac_roman" if b"/MacRomanEncoding" in font else "cp1252", errors="replace"
    )
    encoding = dict(enumerate(base_chars))
    for differences in re.findall(rb"/Differences\s*\[([^\]]*)", font):
        for code, glyph_names in re.findall(
            r"(\d+)((?:\s*/[^\s/]+)+)", differences.decode("latin-1")
        ):
            encoding.update(
                enumerate(
                    map(_glyph_to_char, glyph_names.replace("/", " ").split()),
                    int(code),
                )
            )
    return encoding


def _decode_stream(objects: PdfObjects, object_id: int) -> bytes:
    dictionary, stream = objects[object_id]
    if dictionary.lstrip().startswith(b"["):
        return b"\n".join(
            _decode_stream(objects, int(stream_id))
            for stream_id in _REFERENCE.findall(dictionary)
        )
    filters = re.findall(rb"/(\w+Decode|Predictor)\b", dictionary)
    if filters not in ([], [b"FlateDecode"]):
        raise ValueError(f"unsupported stream filters {filters}")
    return zlib.decompress(stream) if filters else stream


def _parse_literal_string(content: bytes, start: int) -> tuple[bytes, int]:
    """Parse a literal string from ``start``, just after its opening parenthesis. Return it and its end offset."""
    parts, depth = [], 1
    for match in _STRING_PART.finditer(content, start):
        depth += {b"(": 1, b")": -1}.get(match[0], 0)
        if depth == 0:
            return b"".join(parts), match.end()
        octal, escaped = match.groups()
        parts.append(
            bytes([int(octal, 8) % 256])
            if octal
            else _ESCAPES.get(escaped, escaped or match[0])
        )
    raise ValueError("a string is not closed")


def _extract_content_text(
    objects: PdfObjects, content: bytes, resources: bytes, encoding: dict[int, str]
) -> Iterator[str]:
    """Yield the text of a page or form XObject. A self-referencing form raises ``RecursionError``."""
    operands, in_array, position, name, encoding_cache = [], False, 0, b"", {}
    while match := _TOKEN.search(content, position):
        token, position = match[0], match.end()
        if token == b"(":
            string, position = _parse_literal_string(content, position)
            operands.append(string)
        elif token.startswith(b"<") and token != b"<<":
            digits = b"".join(token[1:-1].split()).decode()
            operands.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif token in (b"[", b"]"):
            in_array = token == b"["
        elif token.startswith(b"/"):
            name = token[1:]
        elif token == b"Tf":
            if name not in encoding_cache:
                font = next(
                    (
                        objects[font_id][0]
                        for font_id in _find_references(resources, name)
                    ),
                    b"",
                )
                encoding_cache[name] = _parse_font_encoding(
                    _expand_references(objects, font, b"Encoding")
                )
            encoding = encoding_cache[name]
        elif token == b"Do":
            xobject_id = _find_references(resources, name)[0]
            if re.search(rb"/Subtype\s*/Form\b", objects[xobject_id][0]):
                form_resources = _resolve_resources(objects, xobject_id, resources)
                yield from _extract_content_text(
                    objects,
                    _decode_stream(objects, xobject_id),
                    form_resources,
                    encoding,
                )
        elif (
            in_array and token.startswith(b"-") and float(token) < -_WORD_GAP_THRESHOLD
        ):
            operands.append(b" ")
        elif token[:1].isalpha() or token in _SHOW_OPERATORS:
            if token in _MOVE_OPERATORS:
                yield " "
            if token in _SHOW_OPERATORS:
                yield b"".join(operands).decode("latin-1").translate(encoding)
            operands = []


def pdf_text(pdf: bytes) -> str:
    """Extract the text of a PDF in page and line order."""
    if not pdf.startswith(b"%PDF-") or not pdf.rstrip(b"\0\t\n\f\r ").endswith(
        b"%%EOF"
    ):
        raise ValueError("not a complete PDF")
    objects = _parse_objects(pdf)
    dictionaries = b" ".join(
        [
            *(dictionary for dictionary, _ in objects.values()),
            pdf[pdf.rindex(b"endobj") :],
        ]
    )
    if re.search(rb"/(Encrypt|Type0)\b", dictionaries):
        raise ValueError("encryption and composite fonts are not supported")
    pages = _iter_pages(objects, _find_references(pdf, b"Root")[-1])
    encoding = _parse_font_encoding(b"")
    return " ".join(
        "".join(_extract_content_text(objects, content, resources, encoding))
        for content, resources in pages
    )
