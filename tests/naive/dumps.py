"""Reference XML dump parser built on the standard library."""

import re
from xml.etree import ElementTree

from tests.naive.terms import clean


def elements(xml_text):
    """Yield each record's root element, or None if the record is truncated or malformed."""
    for fragment in xml_text.split("<page>")[1:]:
        content, close_tag, _ = fragment.partition("</page>")
        try:
            yield ElementTree.fromstring(f"<page>{content}{close_tag}")
        except ElementTree.ParseError:
            yield None


def last_text(element, *path):
    for tag in path:
        element = (
            None if element is None else next(reversed(element.findall(tag)), None)
        )
    return None if element is None else "".join(element.itertext())


def parse_integer(text, bits):
    is_valid = re.fullmatch("-?[0-9]+", text or "") and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def pages(files):
    """Yield (file_name, page_id, ns, title, text) for each valid record."""
    for file in files:
        for page in elements(file["xml_text"]):
            page_id = parse_integer(last_text(page, "id"), 64)
            title = last_text(page, "title")
            if page_id is not None and title is not None:
                ns = parse_integer(last_text(page, "ns"), 32)
                yield file["file_name"], page_id, ns, title, last_text(
                    page, "revision", "text"
                )


def documents(dataset):
    """Return (file_name, page_id, title, stems) for each document in the dataset's dump files."""
    cleaned = (
        (*page[:2], page[3], clean(page[4], dataset.glyphs))
        for page in pages(dataset.rows("dump_files"))
    )
    return [document for document in cleaned if document[3] is not None]


def document_terms(dataset):
    excluded_terms = dataset.stop_words | {""}
    return [
        [term for term in stems.split(" ") if term not in excluded_terms]
        for *_, stems in documents(dataset)
    ]
