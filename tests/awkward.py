"""Small edge-case tables. All data, including the malformed XML and markup, is synthetic."""

from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_REVISION = pa.struct({"summary": _TEXT, "text": _TEXT})
SCHEMAS = {
    "dump_files": {"file_name": _TEXT, "xml_text": _TEXT},
    "wikitext_files": {"file_path": _TEXT, "wikitext": _TEXT},
    "page_snapshot": {
        "page_id": _ID,
        "ns": pa.int32(),
        "title": _TEXT,
        "rev_id": _ID,
        "edited_at": _TIME,
        "revision": _REVISION,
    },
    "page_revisions": {
        "rev_id": _ID,
        "page_id": _ID,
        "ns": pa.int32(),
        "title": _TEXT,
        "edited_at": _TIME,
        "received_at": _TIME,
        "is_deletion": pa.bool_(),
        "revision": _REVISION,
    },
    "articles": {
        "doc_id": _ID,
        "title": _TEXT,
        "text": _TEXT,
        "subject": _TEXT,
        "created_at": _TIME,
    },
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT},
    "pages": {"page_id": _ID, "html": _TEXT},
    "stop_words": {"word": _TEXT},
    "char_entities": {"entity": _TEXT, "glyph": _TEXT},
}


def write_tables(output_dir, tables):
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def at(hours):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def record(page_id, title, text):
    revision = f'<revision><id>77</id><text xml:space="preserve">{escape(text)}</text></revision>'
    return f"<page><title>{escape(title)}</title><ns>0</ns><id>{page_id}</id>{revision}</page>"


def make_revision_row(rev_id, page_id, hours, text, delay=0.0, deletion=False):
    revision = None if deletion and text is None else {"text": text}
    return (
        rev_id,
        page_id,
        0,
        f"Title {rev_id}",
        at(hours),
        at(hours + delay),
        deletion,
        revision,
    )


_PAGES = [
    (
        "Cats",
        "'''Cats''' chase [[mouse|mice]]s.\n== Food ==\n* fish &amp; milk\n{{cite|{{a}}}}[[Category:Pets]]",
    ),
    (
        "Mouse",
        "Mice fear [[cats]] and [[ Cats#Food |them]] [[cats|]].<ref>[http://x.example no]</ref>[[category: pets ]]",
    ),
    ("mouse", "#REDIRECT [[Nowhere]]"),
    ("Empty", ""),
    ("Suppressed", None),
    (
        "Markup",
        "{{only|markup}}<!-- [[Category:Hidden]] {{hidden}} -->{{Only_}}{{#if:x}}{{{1}}}{{ |x}}",
    ),
    ("Stop", "the of 1990 and"),
    ("Mention", "A page about the WtRedirect node. [[Category:Pets]]"),
    (
        "Links",
        "[http://a.example] [//b.example  two words ] [ftp://c.example\t] [[File:p.png|[https://d.example x]]]",
    ),
    (
        "Outline",
        "=== A ===\nx\n== B ==\n=== C<br>c ===\n= D =\n====== &lt; ======\n== ==\r\n<!--\n== no ==\n-->",
    ),
    (
        "Broken",
        "{{open [[never\n{| table <!-- open ]] }} |} --> &#0; &nope; <!-- x [[ {{",
    ),
    ("One", "#redirect:[[two_ #part|label]]"),
    ("Two", " \n#REDIRECT [[three]]"),
    ("Three", "#REDIRECT [[Suppressed]]"),
    ("Self", "#REDIRECT [[self]]"),
    ("Into loop", "#REDIRECT [[Ping]]"),
    ("Ping", "#REDIRECT [[Pong]]"),
    ("Pong", "#REDIRECT [[Ping]]"),
    ("Towards nothing", "#REDIRECT [[Dead end]]"),
    ("Dead end", "#REDIRECT [[#only a section]]"),
    ("Rodent", "#REDIRECT [[Mouse]]"),
    ("Category:Pets", "[[Category:Animals]][[Category:Home|key]][[Category:Ring]]"),
    ("Category:ring", "[[Category:Pets]]"),
    ("Category:Home", "no parent"),
    ("Category:Island", "[[Category:Island]]"),
    ("category:Animals", "[[Category:Not a parent]][[Category: ]]"),
    *(
        (f"Hop {n}", f"#REDIRECT [[Hop {n + 1}]]" if n < 40 else "end of the hops")
        for n in range(41)
    ),
    *((f"Category:Level {n + 1}", f"level [[Category:Level {n}]]") for n in range(19)),
    ("Category:Level 15", "a short cut [[Category:Level 11]]"),
]

_PROSE = [
    ("This was, in 1990, the Ponies! The ponies were running.", "farm", -5),
    ("This was, in 1990, the Ponies! The ponies were running.", "farm", -5),
    ("pony pony pony pony running ones", "Farm", 0),
    (
        "stars orbit stars orbit stars orbit; a star's abc19 Cases 3,000.5",
        "sky",
        -0.001,
    ),
    ("", "silent", 3),
    (" \t\r\n", None, 4),
    (None, "no text", 5),
    ("12 34.5 !!! 😀", "farm", None),
    ("the The of I", None, 700),
    (
        "ΟΔΟΣ İstanbul café cafe\N{COMBINING ACUTE ACCENT} 漢字ひら カタ a\xa0b e.g. don't x_y ² ٣",
        "",
        743.99,
    ),
    ("x" * 255 + " " + "y" * 256 + " " + "𝒶" * 200 + "\r\n\n orbit ｚ", None, 744),
    ("orbit " * 30 + "comet\tstars", "sky", None),
]

TABLES = {
    "stop_words": [
        (word,)
        for word in (
            "the",
            "The",
            "of",
            "and",
            "I",
            "was",
            "this",
            "on",
            "a",
            "in",
            "don't",
        )
    ],
    "char_entities": [
        ("amp", "&"),
        ("lt", "<"),
        ("gt", ">"),
        ("eacute", "é"),
        ("odd", "$1\\"),
        ("no name", "!"),
    ],
    "page_snapshot": [
        *(
            (n, n % 3, title, 100 + n, at(0), {"text": text})
            for n, (title, text) in enumerate(_PAGES, 1)
        ),
        (-1, 9, "No revision", 99, at(0), None),
    ],
    "page_revisions": [
        make_revision_row(1001, 1, 5, "cats now chase dogs"),
        make_revision_row(1000, 1, 5, "same second, lower id"),
        make_revision_row(900, 1, 30, "newest, though with a low id: cats"),
        make_revision_row(1002, 2, -3, "older than the snapshot", delay=200),
        make_revision_row(104, 4, 0, "the snapshot's very own revision"),
        make_revision_row(1003, 6, 1, None, deletion=True),
        make_revision_row(1001, 1, 5, "cats now chase dogs"),
        make_revision_row(1004, 7, 1, "a deletion with text", deletion=True),
        make_revision_row(1005, 7, 2, "restored cats cats", delay=1),
        make_revision_row(1006, 9, 23.9999, None, delay=1.0001),
        make_revision_row(1007, 500, 24, "a new page on dogs"),
        make_revision_row(1008, 500, 25, "#REDIRECT [[Cats]]"),
        make_revision_row(1009, 501, 26, ""),
        make_revision_row(1011, 502, 28, None, deletion=True),
        make_revision_row(1010, 502, 27, "arrives after its deletion", delay=9),
        make_revision_row(1012, 503, -480_000.5, "before the epoch"),
        *(
            make_revision_row(
                2000 + n,
                600,
                40 + n // 4,
                f"sandbox {'abcdefg'[n % 7]}x {'hij'[n % 3]}x",
            )
            for n in range(40)
        ),
        make_revision_row(1001, 1, 5, "cats now chase dogs"),
    ],
    "articles": [
        (
            7 * n - 20,
            None if n == 2 else f"Article {n}",
            text,
            subject,
            None if hours is None else at(hours),
        )
        for n, (text, subject, hours) in enumerate(_PROSE)
    ],
    "documents": [(n, text, subject) for n, (text, subject, _) in enumerate(_PROSE)],
    "pages": [
        (1, None),
        (2, ""),
        (
            3,
            "<!DOCTYPE html><p>a &amp;lt; <b\n>b</b><BR/>\n\n  c&#10;&#32;d<!-- x --> </p><!-- open",
        ),
        (4, " <br> \r\n "),
    ],
    "dump_files": [
        ("empty.xml", ""),
        (
            "no pages.xml",
            "<export><siteinfo><sitename>x</sitename></siteinfo></export>",
        ),
        (
            "a+b 100%.xml",
            "".join(
                record(n, title, text)
                for n, (title, text) in enumerate(_PAGES[:13])
                if text
            ),
        ),
        (
            "damaged.xml",
            "<pages>"
            + record(0, "Cats", " repeated in another file ")
            + "<page><title>Bare</title><id>20</id><revision><text>a & b</text></revision></page>"
            + "<page><title>Interrupted</title><id>21</id>"
            + record(-22, "1984", "")
            + "</page><page><id>23</id></page><page><title>No id</title><revision><id>5</id></revision></page>"
            + "".join(
                record(invalid_id, "Bad id", "x")
                for invalid_id in ("n/a", " 1", "+1", "1\n", "", 2**63)
            )
            + record(2**63 - 1, " Largest ", "&lt;b&gt; largest") * 2
            + "<page><title/><ns>2147483648</ns><id>024</id><redirect title='x'/></page>"
            + "<page><title>a</title><title>b</title><id>25</id><revision><text>one</text></revision><revision/></page>"
            + "<page><title>Cut</title><id>26</id><revision><text>whole but for the end tag</text></revision>",
        ),
        ("ends at a start.xml", record(30, "Last", "ponies running") + "<page>"),
    ],
    "wikitext_files": [
        (
            "Top.wikitext",
            "== "
            + "long heading " * 9
            + "==\r\n"
            + "word " * 40
            + "\r\n----\r\n* item&#32;&#32;two",
        ),
        ("a/Café, 100% v2.0+.wikitext", "#REDIRECT [[Top]]"),
        ("a/b=c/Top.wikitext", ""),
        ("a/Talk%3AX.wikitext.wikitext", "{{gone}}"),
        ("a/Top.wikitext.bak", "skipped"),
        ("a/Top.WIKITEXT", "skipped"),
    ],
}
