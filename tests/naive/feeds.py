"""Expected results for the edit and article feeds, independent of arrival order."""

from collections import Counter
from datetime import timedelta

from tests.naive import terms
from tests.naive.wikitext import REDIRECT
from tests.support import grouped


def version(row):
    return row["edited_at"], row["rev_id"]


def deduplicate_revisions(dataset):
    return sorted(
        {row["rev_id"]: row for row in dataset.rows("page_revisions")}.values(),
        key=version,
    )


def edits(dataset):
    return [row for row in deduplicate_revisions(dataset) if not row["is_deletion"]]


def merged_pages(dataset):
    snapshot = {
        row["page_id"]: {**row, "outcome": "kept"}
        for row in dataset.rows("page_snapshot")
    }
    pages = dict(snapshot)
    for row in deduplicate_revisions(dataset):
        if row["page_id"] not in pages or version(row) > version(pages[row["page_id"]]):
            pages[row["page_id"]] = {
                **row,
                "outcome": "updated" if row["page_id"] in snapshot else "inserted",
            }
    return [page for page in pages.values() if not page.get("is_deletion")]


def latest_documents(dataset):
    for row in {row["page_id"]: row for row in deduplicate_revisions(dataset)}.values():
        text = terms.clean(row["text"], dataset.glyphs)
        if text is not None and not row["is_deletion"]:
            yield row["page_id"], row["rev_id"], row["title"], row["edited_at"], text


def audit(dataset):
    row_counts = Counter(
        row["edited_at"].date() for row in dataset.rows("page_revisions")
    )
    for day, rows in grouped(
        (row["edited_at"].date(), row) for row in deduplicate_revisions(dataset)
    ).items():
        texts = [row["text"] for row in rows if not row["is_deletion"]]
        n_late = sum(
            row["received_at"] - row["edited_at"] > timedelta(hours=1) for row in rows
        )
        n_redirects = sum(bool(REDIRECT.match(text or "")) for text in texts)
        counts_by_type = (
            len(rows) - len(texts),
            texts.count(None),
            texts.count(""),
            n_redirects,
        )
        yield day, row_counts[day], len(rows), n_late, *counts_by_type


def daily_top_terms(dataset):
    for day, rows in grouped(
        (row["edited_at"].date(), row) for row in edits(dataset)
    ).items():
        pages_by_term = grouped(
            (term, row["page_id"])
            for row in rows
            for term in dataset.page_terms(row["text"])
        )
        ranked = sorted(
            (-len(set(page_ids)), -len(page_ids), term)
            for term, page_ids in pages_by_term.items()
        )
        for rank, (neg_page_count, neg_occurrences, term) in enumerate(ranked[:10], 1):
            yield day, rank, term, -neg_page_count, -neg_occurrences


def term_register(dataset):
    dated_articles = [row for row in dataset.articles if row["created_at"]]
    articles_by_term = grouped(
        (term, (row["created_at"], row["doc_id"]))
        for row in dated_articles
        for term in set(row["terms"])
    )
    return [
        (term, *min(articles), len(articles))
        for term, articles in articles_by_term.items()
    ]


def known_terms_per_edit(dataset):
    term_to_id = terms.term_ids(
        dataset.page_terms(row["text"]) for row in dataset.rows("page_snapshot")
    )
    for row in edits(dataset):
        if terms.clean(row["text"], dataset.glyphs) is not None:
            yield row["rev_id"], row["page_id"], sum(
                term in term_to_id for term in dataset.page_terms(row["text"])
            )
