import numpy as np
import pytest

from tests.naive import feeds, terms, wikitext
from tests.support import assert_rows_equal, collect_dicts, grouped
from tests.topic_checks import assert_top_terms
from topicmill.queries import pages, wiki_topics
from topicmill.topics.carry_over import solve_linear_assignment


@pytest.fixture(scope="session")
def titles(spark, data):
    return collect_dicts(wiki_topics.title_topic_shares(spark, data.path))


def test_redirects_inherit_topic_mixture_of_final_target(spark, data, titles):
    snapshot = {row["page_id"]: row for row in data.rows("page_snapshot")}
    source_ids = {
        page_id: page_id
        for page_id, row in snapshot.items()
        if data.page_terms(row["text"])
    }
    redirects = collect_dicts(pages.redirect_resolution(spark, data.path))
    source_ids |= {
        row["page_id"]: row["final_page_id"]
        for row in redirects
        if row["final_page_id"] in source_ids
    }
    assert sorted((row["page_id"], row["source_page_id"]) for row in titles) == sorted(
        source_ids.items()
    )

    mixtures = {row["page_id"]: row["mixture"] for row in titles}
    for row in titles:
        assert row["title"] == snapshot[row["page_id"]]["title"]
        assert row["mixture"] == mixtures[row["source_page_id"]] and sum(
            row["mixture"]
        ) == pytest.approx(1)


def test_category_topic_shares_average_page_mixtures(spark, data, titles):
    mixtures = {
        row["page_id"]: row["mixture"]
        for row in titles
        if row["page_id"] == row["source_page_id"]
    }
    scored_pages = [
        row for row in data.rows("page_snapshot") if row["page_id"] in mixtures
    ]
    mixtures_by_category = grouped(
        (name, mixtures[row["page_id"]])
        for row in scored_pages
        for name in wikitext.categories(row["text"])
    )
    expected = [
        (
            name,
            topic,
            len(page_mixtures),
            float(np.mean(page_mixtures, 0)[topic]),
            int(sum(np.argmax(page_mixtures, 1) == topic)),
        )
        for name, page_mixtures in mixtures_by_category.items()
        for topic in range(10)
    ]
    assert_rows_equal(wiki_topics.category_topic_shares(spark, data.path), expected)


def test_fits_separate_model_per_root_category(spark, data):
    texts = {row["page_id"]: row["text"] for row in data.rows("page_snapshot")}
    valid_page_ids = [
        page_id
        for page_id, text in texts.items()
        if terms.clean(text, data.glyphs) is not None
    ]
    documents = {page_id: data.page_terms(texts[page_id]) for page_id in valid_page_ids}
    members = [
        row
        for row in collect_dicts(pages.category_subcorpora(spark, data.path))
        if row["page_id"] in documents
    ]
    corpora = grouped(
        (row["root_category"], documents[row["page_id"]]) for row in members
    )
    models = grouped(
        (row["root_category"], row)
        for row in collect_dicts(wiki_topics.category_topic_models(spark, data.path))
    )
    assert set(models) == {root for root, corpus in corpora.items() if any(corpus)}
    for root, rows in models.items():
        assert_top_terms(rows, corpora[root])
        term_counts = {term: n for _, term, n, _ in terms.vocabulary(corpora[root])}
        sizes = {(row["corpus_size"], row["vocabulary_size"]) for row in rows}
        assert sizes == {(len(corpora[root]), len(term_counts))}
        assert all(row["corpus_freq"] == term_counts[row["term"]] for row in rows)


def test_warm_start_updates_vocabulary_and_preserves_topic_ids(spark, data):
    snapshots = data.rows("page_snapshot"), feeds.merged_pages(data)
    old_vocab, new_vocab = (
        terms.term_ids(data.page_terms(page["text"]) for page in snapshot)
        for snapshot in snapshots
    )
    rows = collect_dicts(wiki_topics.topic_model_carry_over(spark, data.path))
    rows.sort(key=lambda row: (row["term"], row["topic"]))
    status = dict.fromkeys(old_vocab, "left") | {
        term: "kept" if term in old_vocab else "entered" for term in new_vocab
    }
    expected = [
        [topic, term, status[term]] for term in sorted(status) for topic in range(10)
    ]
    assert [[*row.values()][:3] for row in rows] == expected

    weights = []
    for column, vocabulary in (
        ("weight_before", old_vocab),
        ("weight_after", new_vocab),
    ):
        assert all(
            row[column] > 0 if row["term"] in vocabulary else row[column] is None
            for row in rows
        )
        weights.append(np.array([row[column] or 0 for row in rows]).reshape(-1, 10))
        assert weights[-1].sum(axis=0) == pytest.approx(float(bool(vocabulary)))
    assert solve_linear_assignment(
        np.sqrt(weights[0]).T @ np.sqrt(weights[1])
    ).tolist() == list(range(10))
