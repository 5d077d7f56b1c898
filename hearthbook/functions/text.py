"""Decoding, cleaning and splitting text, all inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = r"[\p{L}\p{N}]+"

_TAG_BODY = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?:>|\z)"""
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<(script|style)(?=[\s/>]){_TAG_BODY}.*?(?:</\1\s*>|\z)"
    rf"|<[a-z/!?]{_TAG_BODY}"
)
_NAMED_CHARACTERS = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"'}
_CHARACTER_REFERENCE = "|".join(
    [*_NAMED_CHARACTERS, "&#[0-9]+;", "&#[xX][0-9a-fA-F]+;"]
)
_REPLACEMENT_CHARACTER = 0xFFFD


def tokens(text: Column | str) -> Column:
    """The lower-cased runs of letters and numbers; none for null."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0)
    return F.transform(runs, lambda run: F.lower(run))


def words(text: Column | str) -> Column:
    """The runs without ASCII white space, case and punctuation kept."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def split_sentences(text: Column | str) -> Column:
    """The pieces between sentence ends and blank lines."""
    return F.split(text, r"(?<=[.!?])\s+|\n\s*\n")


def normalize_whitespace(text: Column) -> Column:
    """Each run of ASCII white space as one space, and none at the ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def decode_utf8(content: Column) -> Column:
    """Bytes as text without a leading byte-order mark; null unless they are valid UTF-8."""
    return F.regexp_replace(
        F.try_validate_utf8(content.cast("string")), r"^\x{FEFF}", ""
    )


def _decode_character_reference(reference: Column) -> Column:
    digits = F.regexp_extract(reference, "^&#[xX]?0*([0-9a-fA-F]{1,7});", 1)
    is_hex = reference.rlike("^&#[xX]")
    code = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).try_cast("int")
    is_character = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    code = F.when(is_character, code).otherwise(_REPLACEMENT_CHARACTER)
    numbered = F.decode(F.unhex(F.format_string("0000FEFF%08X", code)), "UTF-32")
    named = [
        F.when(reference == name, character)
        for name, character in _NAMED_CHARACTERS.items()
    ]
    return F.coalesce(*named, numbered)


def html_to_text(html: Column) -> Column:
    """The text of a page: markup becomes spaces, then character references are decoded once."""
    text = F.regexp_replace(html, _MARKUP, " ")
    between = F.split(text, _CHARACTER_REFERENCE)
    decoded = F.transform(
        F.regexp_extract_all(text, F.lit(_CHARACTER_REFERENCE), 0),
        _decode_character_reference,
    )
    return F.array_join(
        F.zip_with(
            between, decoded, lambda plain, character: F.concat_ws("", plain, character)
        ),
        "",
    )
