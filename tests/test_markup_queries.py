import pytest

from tests.naive import wikitext as naive
from tests.support import assert_rows_equal
from topicmill.queries import markup

PAGE_RULES = {
    markup.strip_hidden_markup: lambda text, _: (naive.strip_hidden(text),),
    markup.strip_templates: lambda text, _: naive.strip_templates(text),
    markup.strip_inline_markup: lambda text, _: (naive.strip_inline(text),),
    markup.mask_unhandled_blocks: lambda text, _: (naive.mask_blocks(text),),
    markup.render_links: lambda text, _: (naive.render_links(text),),
    markup.layout_blocks: lambda text, _: (naive.layout(text),),
    markup.decode_entities: lambda text, glyphs: (naive.decode(text, glyphs),),
    markup.page_plain_text: lambda text, glyphs: (naive.plain_text(text, glyphs),),
}


@pytest.mark.parametrize("query", PAGE_RULES, ids=lambda query: query.__name__)
def test_markup_query_matches_reference_implementation(spark, data, query):
    pages = data.with_text("page_snapshot")
    rule = PAGE_RULES[query]
    assert_rows_equal(
        query(spark, data.path),
        [(page["page_id"], *rule(page["text"], data.glyphs)) for page in pages],
    )


def test_pages_with_text_registers_sql_view(spark, data):
    expected = [
        (page["page_id"], page["title"], page["text"])
        for page in data.with_text("page_snapshot")
    ]
    assert_rows_equal(markup.pages_with_text(spark, data.path), expected)
    assert spark.table(markup.PAGE_VIEW).count() == len(data.rows("page_snapshot"))


def test_html_tags_strip(spark, data):
    rows = data.rows("pages")
    expected = [
        (row["page_id"], row["html"] and naive.html_text(row["html"], data.glyphs))
        for row in rows
    ]
    assert_rows_equal(markup.html_tags_strip(spark, data.path), expected)


def test_wrap_text(spark, data):
    expected = [
        (row["doc_id"], row["text"] and naive.wrap(row["text"]))
        for row in data.rows("articles")
    ]
    assert_rows_equal(markup.wrap_text(spark, data.path), expected)
