import re
from collections import Counter

from tests.naive import terms
from tests.naive import wikitext as naive
from tests.support import assert_rows_equal, grouped
from topicmill.queries import pages


def get_pages_without_comments(data):
    return [
        (page["page_id"], naive.strip_comments(page["text"]))
        for page in data.with_text("page_snapshot")
    ]


def test_section_outline(spark, data):
    expected = []
    for page_id, text in get_pages_without_comments(data):
        levels = []
        for level, title in filter(None, map(naive.heading, text.split("\n"))):
            levels.append(level)
            expected.append(
                (page_id, len(levels), level, naive.outline_number(levels), title)
            )
    assert_rows_equal(pages.section_outline(spark, data.path), expected)


def test_section_documents(spark, data):
    expected = []
    for page_id, text in get_pages_without_comments(data):
        sections = [(None, [])]
        for line in text.split("\n"):
            if heading := naive.heading(line):
                sections.append((heading[1], []))
            else:
                sections[-1][1].append(line)
        for section_no, (title, lines) in enumerate(sections):
            expected.append(
                (
                    page_id,
                    section_no,
                    title,
                    naive.plain_text("\n".join(lines), data.glyphs),
                )
            )
    assert_rows_equal(pages.section_documents(spark, data.path), expected)


def test_external_link_list(spark, data):
    expected = []
    for page in data.with_text("page_snapshot"):
        for link_no, link in enumerate(
            naive.EXTERNAL_LINK.findall(
                naive.render_internal(naive.extract_visible_text(page["text"]))
            ),
            1,
        ):
            url, *label = re.split(r"\s", link[1:-1], maxsplit=1, flags=re.A)
            expected.append(
                (
                    page["page_id"],
                    link_no,
                    url,
                    "".join(label).strip(naive.WHITESPACE) or None,
                )
            )
    assert_rows_equal(pages.external_link_list(spark, data.path), expected)


def test_internal_link_targets(spark, data):
    titles = {naive.normal_title(page["title"]) for page in data.rows("page_snapshot")}
    links_by_target = grouped(
        (
            naive.normal_title(name.split("#")[0]),
            (page_id, label[1:] if label else name),
        )
        for page_id, text in get_pages_without_comments(data)
        for name, label in re.findall(r"\[\[([^\[\]|]*)(\|[^\[\]]*)?\]\]", text)
    )
    expected = []
    for target, links in links_by_target.items():
        if target and not re.match(":?(file|image|category):", target, re.I):
            _, top_label = min(
                (-n, label) for label, n in Counter(label for _, label in links).items()
            )
            expected.append(
                (target, len(links), len(dict(links)), top_label, target in titles)
            )
    assert_rows_equal(pages.internal_link_targets(spark, data.path), expected)


def test_template_usage(spark, data):
    uses = grouped(
        (naive.normal_title(name), page_id)
        for page_id, text in get_pages_without_comments(data)
        for braces, name in re.findall(r"(\{+)([^{}|]+)(?:\||\}\})", text)
        if braces == "{{"
    )
    expected = [
        (name, len(ids), len(set(ids)), max(Counter(ids).values()))
        for name, ids in uses.items()
        if name[:1] not in "#"
    ]
    assert_rows_equal(pages.template_usage(spark, data.path), expected)


def test_markup_residue_report(spark, data):
    expected = []
    for ns, raw_texts in grouped(
        (page["ns"], page["text"]) for page in data.with_text("page_snapshot")
    ).items():
        cleaned = [naive.plain_text(text, data.glyphs) for text in raw_texts]
        n_emptied = sum(
            bool(wikitext) and not text for wikitext, text in zip(raw_texts, cleaned)
        )
        token_groups = ("{{ }} {| |}", "[[ ]]", "<!-- -->")
        residue_counts = [
            sum(any(token in text for token in tokens.split()) for text in cleaned)
            for tokens in token_groups
        ]
        expected.append(
            (
                ns,
                len(raw_texts),
                len("".join(raw_texts)),
                len("".join(cleaned)),
                n_emptied,
                *residue_counts,
            )
        )
    assert_rows_equal(pages.markup_residue_report(spark, data.path), expected)


def test_page_filter_funnel(spark, data):
    def get_funnel_stage(text):
        if text is None or naive.REDIRECT.match(text):
            return 0 if text is None else 1
        return (
            2
            if terms.clean(text, data.glyphs) is None
            else 4 if data.page_terms(text) else 3
        )

    by_namespace = grouped(
        (page["ns"], get_funnel_stage(page["text"]))
        for page in data.rows("page_snapshot")
    )
    expected = [
        (ns, len(stages), *map(stages.count, range(5)))
        for ns, stages in by_namespace.items()
    ]
    assert_rows_equal(pages.page_filter_funnel(spark, data.path), expected)


def group_pages_by_category(data):
    return grouped(
        (name, page)
        for page in data.with_text("page_snapshot")
        for name in naive.categories(page["text"])
    )


def test_category_top_terms(spark, data):
    expected = [
        (category, rank, *row)
        for category, members in group_pages_by_category(data).items()
        for rank, row in enumerate(
            terms.frequencies(data.page_terms(page["text"]) for page in members)[:10], 1
        )
    ]
    assert_rows_equal(pages.category_top_terms(spark, data.path), expected)


def test_category_subcorpora(spark, data):
    def parse_category(page):
        title = page["title"]
        return (
            naive.normal_title(title.removeprefix("Category:"))
            if title.startswith("Category:")
            else None
        )

    members = group_pages_by_category(data)
    expected = []
    for root in set(members) - {
        parse_category(page)
        for category_pages in members.values()
        for page in category_pages
    }:
        depths, level, depth = {}, members[root], 1
        while level := {
            page["page_id"]: page for page in level if page["page_id"] not in depths
        }:
            depths |= dict.fromkeys(level, depth)
            level, depth = [
                child
                for page in level.values()
                for child in members.get(parse_category(page), [])
            ], depth + 1
        expected += [(root, *page_depth) for page_depth in depths.items()]
    assert_rows_equal(pages.category_subcorpora(spark, data.path), expected)


def test_redirect_resolution(spark, data):
    rows = data.rows("page_snapshot")
    by_title = grouped(
        (naive.normal_title(page["title"]), page["page_id"]) for page in rows
    )
    links = {page["page_id"]: naive.REDIRECT.match(page["text"] or "") for page in rows}
    targets = {
        page_id: naive.normal_title(re.split("[#|]", link[1])[0])
        for page_id, link in links.items()
        if link
    }

    def resolve_redirect(page_id):
        visited = []
        while page_id in targets:
            if page_id in visited or targets[page_id] not in by_title:
                return "loop" if page_id in visited else "broken", None, None
            visited.append(page_id)
            page_id = min(by_title[targets[page_id]])
        return "resolved", page_id, len(visited)

    expected = [
        (page_id, target, *resolve_redirect(page_id))
        for page_id, target in targets.items()
    ]
    assert_rows_equal(pages.redirect_resolution(spark, data.path), expected)
