import random
import time

import pytest

from tests.naive import terms as naive_terms
from tests.naive import wikitext as naive
from tests.support import apply_column_functions
from topicmill.functions import entities, layout, links, markup, plain_text
from topicmill.functions.words import words

GLYPHS = {"amp": "&", "lt": "<", "gt": ">", "eacute": "é"}


def decode(text):
    return entities.decode_entities(text, GLYPHS)


PLAIN_TEXT_RULES = (
    *plain_text.MARKUP_RULES,
    lambda text: plain_text.blocks_to_text(text, GLYPHS),
)

EXAMPLES = {
    markup.strip_hidden: {
        "a<!-- b\n -->c<!-- open": "ac<!-- open",
        "a<REF name=x>b</ref >c<ref/>d<references />e": "acde",
        "a<ref>b<math>c</math></nowiki>": "a<ref>b</nowiki>",
        "__NOTOC__a\x00\t\x7f\U0000fdd0_\x01_X__": "a\t__X__",
    },
    markup.strip_templates: {
        "a{{t|{{u}}|{x}}}b": "ab",
        "{{a{{b}}c": "{{ac",
        "{a, {{b}} }": "{a,  }",
        "a" + "{{t|" * 300 + "}}" * 300 + "b": "ab",
    },
    markup.strip_inline: {
        "'''b''' ''i'' ''''''": "b i '",
        "a<BR class=x/>b<span\n>c</span> a < 5": "a<br>bc a < 5",
    },
    markup.mask_blocks: {
        " #ReDirect : [[A]] rest": "<WtRedirect /> rest",
        "a{|" + "{|" * 50 + "|}" * 50 + "|}b{| open": "a<WtTable />b{| open",
        "; a\n: b\nc\r: d": "<WtDefinitionList />\nc\r: d",
    },
    links.render_links: {
        "[[T|lab]]s [[T]]s [[T|]]": "labs Ts ",
        "a[[ File :p.jpg|see [[b]]]][[:Category:X]]c": "ac",
        "[http://u.example a] [//u.example] http://u.example": "[1] [2] http://u.example",
        "[[x|" * 100 + "deep" + "]]" * 100: "deep",
    },
    layout.layout_blocks: {
        "=== A ===\n== B ==\ntext\nmore\n* one\n#: two": "1.1. A\n------\n\n1. B\n----\n\ntext more\n\none\ntwo",
        "-----* rest<br>next": "-" * 80 + "\n\n* rest\nnext",
    },
    decode: {
        "caf&#233; caf&#x00E9; caf&eacute; &#128512;": "café café café 😀",
        "&amp;lt; &#38;amp; &#xFEFF;": "&lt; &amp; \N{ZERO WIDTH NO-BREAK SPACE}",
        "&foo; &AMP; &amp &#0; &#xD800; &#1114112; &#99999999999999999999;": None,
    },
    PLAIN_TEXT_RULES: {
        "a<!-- c -->{{t|{{u}}}}[[File:p.jpg|x]]b": "ab",
        "a [[Category:X]] b": "a b",
        "x [http://u.example lab] y": "x [1] y",
        "== &lt;b&gt; ==": "1. <b>\n------",
        "{{hidden}}": "",
    },
}

# Synthetic data: markup fragments that are randomly concatenated into malformed pages.
FRAGMENTS = [
    *"{{ }} { } {| |} | [[ ]] [ ] [[File: [[:category: [http://x [//y < > <!-- --> <ref> </ref> <ref/>".split(),
    *"<math </MATH> <br <br> <br/> /> <b> '' ''' = == === ---- * # : ; & &amp; &#10; &#x41; &lt __A__".split(),
    *"a b7 9 .5 Word é 😀 #REDIRECT".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n",
        "\n",
        "\n\n",
        "\r",
        "\t",
        "\f",
        "\x0b",
        "\x85",
        "\xa0",
        "\N{LINE SEPARATOR}",
    ],
    "x" * 50,
]
ALPHABETS = [
    FRAGMENTS,
    ["{", "}", "{{", "}}", "{{{{{{", "}}}}}}", "|", "{|", "|}", "a"],
    [
        "[",
        "]",
        "[[",
        "]]",
        "[[[[[[",
        "]]]]]]",
        "|",
        "file:",
        "image :",
        ":",
        " ",
        "a",
        "//",
    ],
    [
        "\n",
        "\n",
        "=",
        "==",
        "\n=",
        "=\n",
        " ",
        "\r",
        "*",
        "----",
        "<b''r",
        "<br",
        "<br>",
        "''>",
        "a",
        "a1",
    ],
]


def random_pages(count=1500):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(40)))
        for fragments in ALPHABETS
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "rule", EXAMPLES, ids=lambda rule: getattr(rule, "__name__", "page")
)
def test_examples(spark, rule):
    examples = {
        text: text if expected is None else expected
        for text, expected in EXAMPLES[rule].items()
    }
    assert apply_column_functions(spark, rule, [*examples, "", None]) == [
        *examples.values(),
        "",
        None,
    ]


RULES = {
    "hidden": (markup.strip_hidden, naive.strip_hidden),
    "templates": (markup.strip_templates, lambda text: naive.strip_templates(text)[0]),
    "inline": (markup.strip_inline, naive.strip_inline),
    "blocks": (markup.mask_blocks, naive.mask_blocks),
    "links": (links.render_links, naive.render_links),
    "layout": (layout.layout_blocks, naive.layout),
    "entities": (decode, lambda text: naive.decode(text, GLYPHS)),
    "wrap": (lambda text: layout.wrap(text, 8), lambda text: naive.wrap(text, 8)),
    "title": (links.normalise_title, naive.normal_title),
    "html": (
        lambda text: plain_text.html_to_text(text, GLYPHS),
        lambda text: naive.html_text(text, GLYPHS),
    ),
    "page": (PLAIN_TEXT_RULES, lambda text: naive.plain_text(text, GLYPHS)),
    "wrapped page": (
        (
            *plain_text.MARKUP_RULES,
            lambda text: plain_text.blocks_to_text(text, GLYPHS, wrap_column=80),
        ),
        lambda text: naive.plain_text(text, GLYPHS, wrapped=True),
    ),
    "words without layout": (
        (
            *plain_text.MARKUP_RULES,
            lambda text: plain_text.blocks_to_flat_text(text, GLYPHS),
            words,
        ),
        lambda text: naive_terms.words(naive.plain_text(text, GLYPHS)),
    ),
}


@pytest.mark.parametrize("name", RULES)
def test_random_markup_matches_reference_implementation(spark, name):
    rule, reference_rule = RULES[name]
    pages = random_pages()
    for page, result in zip(
        pages, apply_column_functions(spark, rule, pages), strict=True
    ):
        assert result == reference_rule(page), repr(page)


def test_strip_hidden_matches_reference_on_long_pages(spark):
    rng = random.Random(11)
    padding = "x" * 50_001 + "<nowiki/>" * 2000
    fragments = [
        "<ref>",
        "<REF a>",
        "<ref a/>",
        "<ref/>",
        "</ref >",
        "<math>",
        "</math>",
        "<references>",
        "\n",
        "a",
    ]
    pages = [
        "".join(rng.choices(fragments, k=8) + [padding] + rng.choices(fragments, k=8))
        for _ in range(150)
    ]
    assert apply_column_functions(spark, markup.strip_hidden, pages) == [
        naive.strip_hidden(page) for page in pages
    ]


def test_wrap_breaks_before_column_limit_and_is_idempotent(spark):
    assert apply_column_functions(
        spark, lambda text: layout.wrap(layout.wrap(text, 8), 8), ["aa bbb cccc d ee"]
    ) == ["aa bbb\ncccc d\nee"]
    with pytest.raises(ValueError):
        layout.wrap(None, 1)


def test_large_pathological_pages_do_not_overflow_or_hang(spark):
    # Synthetic data: each page repeats a single markup fragment until it is very large.
    fragments = [
        "{{",
        "[[",
        "<!--",
        "<ref>",
        "<a ",
        "[//",
        "&",
        " ",
        "=",
        "== a ==\n",
        ": a\n",
        "* a\n",
        "a.",
        "y",
        "1,",
    ]
    pages = [fragment * (60_000 // len(fragment)) + " }} ]]" for fragment in fragments]
    start_time = time.monotonic()
    results = apply_column_functions(spark, (*PLAIN_TEXT_RULES, words), pages)
    assert None not in results
    assert time.monotonic() - start_time < 60


def test_bracket_matching_scales_to_large_inputs(spark):
    # Synthetic data: hundreds of thousands of unbalanced or deeply nested brackets.
    pages = [
        fragment * 100_000 + "x}}]]" for fragment in ("{{", "}}", "{|a", "[[a|", "]]")
    ]
    pages += [
        "a" + opener * 50_000 + closer * 50_000
        for opener, closer in (("{{a|", "}}"), ("{a", "}"))
    ]
    start_time = time.monotonic()
    results = apply_column_functions(spark, PLAIN_TEXT_RULES, pages)
    assert time.monotonic() - start_time < 60
    assert [
        result == naive.plain_text(page, GLYPHS) for page, result in zip(pages, results)
    ] == [True] * len(pages)
