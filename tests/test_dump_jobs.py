import bz2
import gzip
import json
import re
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count_if, expr, spark_partition_id

from tests import awkward
from tests.naive import dumps as naive
from tests.naive import terms, wikitext
from tests.support import (
    assert_rows_equal,
    configured,
    collect_dicts,
    file_listing,
    grouped,
    collect_tuples,
    write_files,
)
from tests.topic_checks import assert_mixtures, assert_top_terms
from topicmill.operators.corpus import Corpus
from topicmill.plans import dump_jobs, file_conversion, resumable_vocabulary, scoring
from topicmill.plans.saved_vocabulary import load_vocabulary
from topicmill.queries import dumps
from topicmill.queries.inputs import wiki_pages
from topicmill.sources.commits import Output
from topicmill.sources.dumps import parse_records, read_records
from topicmill.sources.lexicon import Lexicon
from topicmill.topics.model import partition_deterministically
from topicmill.topics.settings import FAST_LEARNING, TopicSettings


def write_dump_files(data, folder):
    return write_files(
        folder, {row["file_name"]: row["xml_text"] for row in data.rows("dump_files")}
    )


def read_committed_file(spark, output, name):
    return Path(Output(spark, output).current()[-1].path(name)).read_text()


@pytest.fixture
def dump(data, tmp_path):
    return write_dump_files(data, tmp_path / "dump")


def test_ingest_accounts_for_every_record_and_is_idempotent(spark, data, dump, output):
    pages = list(naive.pages(data.rows("dump_files")))
    n_records = sum(row["xml_text"].count("<page>") for row in data.rows("dump_files"))
    for _ in range(2):
        assert_rows_equal(dump_jobs.ingest(spark, dump, output), pages)
        assert dump_jobs.read_quarantine(spark, output).count() == n_records - len(
            pages
        )


def test_quarantine_includes_file_name_and_reason(
    spark, awkward_data, tmp_path, output
):
    dump_jobs.clean_documents(
        spark,
        write_dump_files(awkward_data, tmp_path / "dump"),
        output,
        awkward_data.lexicon,
    )
    quarantined = collect_dicts(dump_jobs.read_quarantine(spark, output))
    assert all(row["record"].startswith("<page>") for row in quarantined)
    assert Counter((row["file_name"], row["reason"]) for row in quarantined) == {
        ("damaged.xml", "cut short"): 2,
        ("damaged.xml", "malformed XML"): 1,
        ("damaged.xml", "no title"): 1,
        ("damaged.xml", "no id"): 1,
        ("damaged.xml", "invalid id"): 6,
        ("ends at a start.xml", "cut short"): 1,
    }


def test_ingest_accepts_well_formed_xml_and_rejects_malformed_xml(
    spark, tmp_path, output
):
    # Synthetic data: well-formed and malformed text content, plus misleading sibling elements.
    texts = [
        "a<![CDATA[<b>&]]>c",
        "a<!-- b -->c",
        "a<?b c?>d",
        "  ",
        "a\r\nb\rc&#13;",
        "null",
        "\x7f\x85",
    ]
    texts += [
        "\x01",
        "&#1;",
        "&#xD800;",
        "&nbsp;",
        "]]>",
        "\ufffe",
        "\uffff",
        "a</text><text>b",
    ]
    revisions = [f"<text>{text}</text>" for text in texts]
    revisions += [
        "<comment>a & b</comment>",
        "<text a='1' a='2'/>",
        "<user><id>4</id><text>no</text></user>",
    ]
    records = [
        f"<page><title/><id>{n}</id><revision>{body}</revision></page>"
        for n, body in enumerate(revisions)
    ]
    file = {"file_name": "a.xml", "xml_text": "".join(records)}
    dump = write_files(tmp_path / "dump", {"a.xml": file["xml_text"]})
    assert_rows_equal(dump_jobs.ingest(spark, dump, output), naive.pages([file]))


def test_ingest_and_audit_match_element_names_exactly(spark, tmp_path, output):
    # Synthetic data: element names similar to the expected ones, and a file that starts mid-record.
    records = [
        "<title>A</title><id>1</id><pageid>9</pageid><page_props/>",
        "<title>B</title><id>2</id><revision><text><![CDATA[<pages a='1'/>]]></text></revision>",
        "<title>C</title><id>3</id><ID>99</ID><Revision><text>no</text></Revision>",
        "<title>D<i>d</i></title><id>4</id><revision><text a='/>'>a<b>c<text/></b>d</text></revision>",
        "<Title>U</Title><ID>5</ID>",
        "<title>E</title><id>6</id><revision><text>a<b>c</text></revision>",
    ]
    xml_text = "<title>Head</title><id>0</id></page>" + "".join(
        f"<page>{record}</page>" for record in records
    )
    dump = write_files(
        tmp_path / "dump", {f"{file_no}.xml": xml_text for file_no in range(17)}
    )
    pages = dump_jobs.ingest(spark, dump, output)
    expected = [
        (1, "A", None),
        (2, "B", "<pages a='1'/>"),
        (3, "C", None),
        (4, "Dd", "acd"),
    ]
    assert_rows_equal(pages.select("page_id", "title", "text"), expected * 17)
    assert dump_jobs.read_quarantine(spark, output).count() == 2 * 17

    tables_dir = awkward.write_tables(tmp_path, {"dump_files": [("a", xml_text)]})
    assert_rows_equal(
        dumps.dump_ingest_audit(spark, str(tables_dir)), [("a", 6, 2, 2, 0, 2, 0)]
    )


def test_large_gzip_dump_is_spread_across_partitions(spark, sample, tmp_path):
    xml_text = "".join(row["xml_text"] for row in sample.rows("dump_files"))
    (tmp_path / "all.xml.gz").write_bytes(gzip.compress(xml_text.encode()))
    partition_counts = collect_tuples(
        read_records(spark, str(tmp_path)).groupBy(spark_partition_id()).count()
    )
    assert len(partition_counts) > 2 and sum(
        count for _, count in partition_counts
    ) == xml_text.count("<page>")


def test_reads_files_globs_and_compressed_files(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.xml": awkward.record(1, "A", "x"), "b.xml": awkward.record(2, "B", "y")},
    )
    (tmp_path / "c.xml.bz2").write_bytes(
        bz2.compress(awkward.record(3, "C", "z").encode())
    )
    for name, ids in {
        "a.xml": [1],
        "*.xml": [1, 2],
        "c.xml.bz2": [3],
        "": [1, 2, 3],
    }.items():
        assert_rows_equal(
            parse_records(read_records(spark, f"{tmp_path}/{name}")).select("page_id"),
            zip(ids),
        )


def test_large_file_is_split_without_losing_records(spark, sample, tmp_path, output):
    large_file = {
        "file_name": "all.xml",
        "xml_text": "".join(row["xml_text"] for row in sample.rows("dump_files")),
    }
    dump = write_files(tmp_path / "dump", {"all.xml": large_file["xml_text"]})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4001}):
        assert read_records(spark, dump).select("block_start").distinct().count() > 50
        assert_rows_equal(
            dump_jobs.ingest(spark, dump, output), naive.pages([large_file])
        )


def test_clean_documents(spark, data, dump, output):
    assert_rows_equal(
        dump_jobs.clean_documents(spark, dump, output, data.lexicon).drop("ns"),
        naive.documents(data),
    )


def corpus_counts(data):
    documents = naive.document_terms(data)
    vocabulary = terms.vocabulary(documents)
    return (
        len(documents),
        len(vocabulary),
        sum(row[3] for row in vocabulary),
        sum(row[2] for row in vocabulary),
    )


def test_corpus_summary(spark, data, dump):
    counts = corpus_counts(data)
    fraction = min(1.0, 0.05 + 1 / counts[0]) if counts[0] else None
    assert_rows_equal(
        dump_jobs.summarise_corpus(spark, dump, data.lexicon), [(*counts, fraction)]
    )


def test_count_vectors(spark, data, dump, output):
    documents = naive.document_terms(data)
    ids = terms.term_ids(documents, 500)
    expected = [
        (*page[1:3], *terms.vectorise_document(doc_terms, ids))
        for page, doc_terms in zip(naive.documents(data), documents)
    ]
    assert_rows_equal(
        dump_jobs.count_vectors(spark, dump, output, data.lexicon, vocabulary_size=500),
        expected,
    )
    assert_rows_equal(
        load_vocabulary(spark, output).table(), terms.vocabulary(documents, 500)
    )
    summary = json.loads(read_committed_file(spark, output, "summary.json"))
    assert summary["total_tokens"] == sum(len(row[2]) for row in expected)


def test_topic_report(spark, data, dump, output):
    rows = collect_dicts(
        dump_jobs.topic_report(spark, dump, output, data.lexicon).table()
    )
    assert_top_terms(rows, naive.document_terms(data))
    counts = corpus_counts(data)[:3]
    assert all(
        (row["corpus_size"], row["vocabulary_size"], row["total_tokens"]) == counts
        for row in rows
    )

    lines_by_topic = grouped(
        (row["topic"], f"{row['term']} {row['weight']}\n") for row in rows
    )
    blocks = "".join(
        f"Topic {topic}:\n{''.join(lines)}\n" for topic, lines in lines_by_topic.items()
    )
    footer = (
        "Training Corpus Size : {}\nVocabulary Size : {}\nTotal Tokens: {}\n".format(
            *counts
        )
    )
    assert read_committed_file(spark, output, "report.txt") == blocks + footer


def test_loaded_model_scores_match_fitted_model(spark, data, dump, output, tmp_path):
    model = dump_jobs.topic_report(
        spark, dump, output, data.lexicon, save_model=True
    ).model
    pages = wiki_pages(spark, data.path)
    scores = scoring.score_pages(pages, output, str(tmp_path / "scores"))
    assert_mixtures(collect_dicts(scores))
    fitted_scores = scoring.SavedModel(model, data.lexicon).score_wikitext(
        pages.repartition(3)
    )
    assert_rows_equal(scores, collect_tuples(fitted_scores.select(scores.columns)))

    ids = terms.term_ids(naive.document_terms(data))
    expected = []
    for page in data.rows("page_snapshot"):
        if terms.clean(page["text"], data.glyphs) is not None:
            is_known = [term in ids for term in data.page_terms(page["text"])]
            expected.append(
                (page["page_id"], is_known.count(True), is_known.count(False))
            )
    assert_rows_equal(scores.select("page_id", "n_known", "n_unknown"), expected)


def test_report_is_independent_of_split_size_and_duplicates_do_not_cause_skew(
    spark, sample, tmp_path, output
):
    duplicates = awkward.record(1, "Sandbox", "ponies running") * 5
    dump = write_files(
        tmp_path / "dump",
        {
            "all.xml": duplicates.join(
                row["xml_text"] for row in sample.rows("dump_files")
            )
        },
    )
    reports = []
    for split_bytes in (100_000, 10_000_000):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            reports.append(
                dump_jobs.topic_report(spark, dump, output, sample.lexicon).text()
            )
    assert reports[0] == reports[1]

    documents = spark.range(9000).selectExpr(
        "array(IF(id % 3 = 0, 'copy', hex(id))) AS terms"
    )
    partitioned = partition_deterministically(
        Corpus.of(documents, key=()), FAST_LEARNING
    )
    partition_counts = partitioned.groupBy(spark_partition_id()).agg(
        count_if(expr("term_ids[0] = 0"))
    )
    duplicate_counts = [count for _, count in collect_tuples(partition_counts)]
    assert sum(duplicate_counts) == 3000 and max(duplicate_counts) < 600


def test_fit_stored_vectors_matches_topic_report_and_preserves_lexicon(
    spark, data, dump, output, tmp_path
):
    settings = TopicSettings(n_topics=4, seed=3)
    vectors_path = str(tmp_path / "vectors")
    expected = dump_jobs.topic_report(
        spark, dump, str(tmp_path / "report"), data.lexicon, settings
    ).text()
    dump_jobs.count_vectors(spark, dump, vectors_path, data.lexicon)
    for file in Path(dump).iterdir():
        file.write_text("")
    assert (
        dump_jobs.fit_stored_vectors(spark, vectors_path, output, settings).text()
        == expected
    )
    saved = scoring.load_model(spark, output)
    assert (saved.model.settings, saved.lexicon) == (settings, data.lexicon)


def test_steps_are_sized_by_bytes_and_dump_is_listed_once(
    spark, tmp_path, output, monkeypatch
):
    page = awkward.record(1, "A", "ponies")
    names = ["a[1].xml", "b{c} *.xml", "d%20.xml", "e/f.xml", "g.xml"]
    dump = write_files(tmp_path / "dump", dict.fromkeys(names, page))
    monkeypatch.setattr(
        resumable_vocabulary,
        "list_files",
        listing_spy := Mock(wraps=resumable_vocabulary.list_files),
    )
    vocabulary = resumable_vocabulary.build_vocabulary(
        spark, dump, output, Lexicon(), bytes_per_step=2 * len(page)
    )
    assert_rows_equal(vocabulary, [(0, "poni", 5, 5)])
    assert (
        listing_spy.call_count,
        len(Output(spark, f"{output}/steps").current()),
    ) == (1, 3)


def test_resumed_vocabulary_build_matches_uninterrupted_build(
    spark, data, dump, output
):
    resumable_vocabulary.count_pending_files(
        spark, dump, output, data.lexicon, bytes_per_step=1, max_steps=2
    )
    processed_files = collect_tuples(
        resumable_vocabulary.read_processed_files(spark, output)
    )
    assert len(processed_files) == min(2, len(data.rows("dump_files")))
    for (path,) in processed_files:
        Path(path.removeprefix("file:")).write_text(
            awkward.record(1, "Proof", "that it is never converted again")
        )

    expected = terms.vocabulary(naive.document_terms(data))
    assert_rows_equal(
        resumable_vocabulary.build_vocabulary(spark, dump, output, data.lexicon),
        expected,
    )
    files_before = file_listing(Path(output))
    assert_rows_equal(
        resumable_vocabulary.build_vocabulary(spark, dump, output, data.lexicon),
        expected,
    )
    assert file_listing(Path(output)) == files_before


def test_uncommitted_step_counts_are_ignored(
    spark, awkward_data, tmp_path, output, die_before_commit
):
    args = (
        spark,
        write_dump_files(awkward_data, tmp_path / "dump"),
        output,
        awkward_data.lexicon,
    )
    with die_before_commit():
        resumable_vocabulary.build_vocabulary(*args)
    assert list(Path(output).rglob("*.parquet"))
    assert_rows_equal(
        resumable_vocabulary.build_vocabulary(*args),
        terms.vocabulary(naive.document_terms(awkward_data)),
    )


def test_ingest_audit(spark, data):
    pages = list(naive.pages(data.rows("dump_files")))
    id_counts = Counter(page[1] for page in pages)
    expected = []
    for file in data.rows("dump_files"):
        file_pages = [page for page in pages if page[0] == file["file_name"]]
        n_records = file["xml_text"].count("<page>")
        texts = [page[4] for page in file_pages]
        counts = (
            n_records - len(file_pages),
            texts.count(None),
            texts.count(""),
            sum(map(bool, texts)),
        )
        expected.append(
            (
                file["file_name"],
                n_records,
                *counts,
                sum(id_counts[page[1]] > 1 for page in file_pages),
            )
        )
    assert_rows_equal(dumps.dump_ingest_audit(spark, data.path), expected)


def test_schema_profile(spark, data):
    def flatten(element, prefix=""):
        for child in element:
            path = prefix + child.tag
            yield path, None if len(child) else child.text or ""
            yield from (
                (f"{path}/@{re.sub('{.*}', 'xml:', name)}", value)
                for name, value in child.items()
            )
            yield from flatten(child, f"{path}/")

    records = [
        page
        for row in data.rows("dump_files")
        for page in naive.elements(row["xml_text"])
        if page is not None
    ]
    expected = []
    for path, per_record in grouped(
        item for page in records for item in grouped(flatten(page)).items()
    ).items():
        values = {value for record_values in per_record for value in record_values} - {
            ""
        }
        is_long = None not in values and all(
            re.fullmatch("-?[0-9]{1,18}", value) for value in values
        )
        value_type = (
            "struct"
            if None in values
            else "empty" if not values else "long" if is_long else "string"
        )
        expected.append((path, len(per_record), max(map(len, per_record)), value_type))
    assert_rows_equal(dumps.dump_schema_profile(spark, data.path), expected)


def test_convert_folder(spark, data, tmp_path, output):
    files = {row["file_path"]: row["wikitext"] for row in data.rows("wikitext_files")}
    pages = {
        path.removesuffix(".wikitext"): text
        for path, text in files.items()
        if path.endswith(".wikitext")
    }
    expected = [
        (
            f"{stem}.wikitext",
            stem.split("/")[-1],
            f"{stem}.text",
            wikitext.plain_text(text, data.glyphs, wrapped=True),
        )
        for stem, text in pages.items()
    ]
    folder = write_files(tmp_path / "an export", files)
    assert_rows_equal(
        file_conversion.convert_folder(spark, folder, output, data.lexicon), expected
    )


def test_converts_file_names_spark_would_skip_or_reject(spark, tmp_path, output):
    paths = ["A", ".NET", "_x", "Talk:B", "_a/.b/c:d/e/f/[g]*", "h.wikitext/i"]
    folder = write_files(
        tmp_path / "export", {f"{path}.wikitext": "''text''" for path in paths}
    )
    converted = file_conversion.convert_folder(spark, folder, output, Lexicon())
    assert_rows_equal(
        converted.drop("file_path"),
        [(path.split("/")[-1], f"{path}.text", "text") for path in paths],
    )
