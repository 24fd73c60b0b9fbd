"""Topic models and text statistics for wiki dumps. Locations are any paths or URIs that Spark can read."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from topicmill import queries
from topicmill.functions.layout import WRAP_COLUMN
from topicmill.operators.vocabulary import VOCABULARY_SIZE
from topicmill.plans import (
    dump_jobs,
    file_conversion,
    page_table,
    resumable_vocabulary,
    scoring,
)
from topicmill.plans.saved_vocabulary import load_vocabulary
from topicmill.plans.term_counts import TermCountStore
from topicmill.sources.lexicon import Lexicon, english_lexicon, read_lexicon
from topicmill.sources.tables import read_texts_at
from topicmill.streaming import (
    daily_terms,
    documents,
    feed_audit,
    runner,
    terms,
    topics,
)
from topicmill.topics.matrix import TOP_TERMS
from topicmill.topics.settings import OPTIMIZERS, TopicSettings

Command = Callable[[SparkSession, Namespace], None]

_ARGUMENTS = {
    "dump": {"help": "an XML dump: a file, a folder or a glob"},
    "export": {"help": "a folder with one TITLE.wikitext file per page"},
    "inbox": {"help": "the folder where new files arrive"},
    "pages": {"help": "Parquet shaped like the table page_snapshot"},
    "edits": {"help": "Parquet shaped like the table page_revisions"},
    "model": {"help": "the output of 'topics', 'fit', 'carry-over' or 'follow-topics'"},
    "vectors": {"help": "the output of 'vectors'"},
    "vocabulary": {"help": "the output of a command that stores a vocabulary"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(queries.get_reports()),
        "metavar": "name",
    },
    "tables": {"help": "a folder of NAME.parquet tables"},
    "output": {"help": "where the result goes"},
    "--snapshot": {
        "help": "start afresh from this Parquet, shaped like the table page_snapshot"
    },
    "--lexicon": {
        "help": "a folder with stop_words.parquet and char_entities.parquet (default: English, XHTML)"
    },
    "--vocabulary-size": {
        "type": int,
        "default": VOCABULARY_SIZE,
        "help": "default: %(default)s",
    },
    "--wrap-column": {
        "type": int,
        "default": WRAP_COLUMN,
        "help": "default: %(default)s",
    },
    "--bytes-per-step": {
        "type": int,
        "default": resumable_vocabulary.BYTES_PER_STEP,
        "help": "default: %(default)s",
    },
    "--top-terms": {
        "type": int,
        "default": TOP_TERMS,
        "help": "terms listed per topic (default: %(default)s)",
    },
    "--n-topics": {
        "type": int,
        "default": TopicSettings.n_topics,
        "help": "default: %(default)s",
    },
    "--iterations": {
        "type": int,
        "default": TopicSettings.iterations,
        "help": "default: %(default)s",
    },
    "--optimizer": {"choices": OPTIMIZERS, "default": TopicSettings.optimizer},
    "--document-prior": {"type": float, "help": "default: automatic"},
    "--topic-prior": {"type": float, "help": "default: automatic"},
    "--learning-offset": {
        "type": float,
        "default": TopicSettings.learning_offset,
        "help": "lower learns faster",
    },
    "--learning-decay": {
        "type": float,
        "default": TopicSettings.learning_decay,
        "help": "default: %(default)s",
    },
    "--seed": {
        "type": int,
        "default": TopicSettings.seed,
        "help": "default: %(default)s",
    },
    "--interval": {
        "help": "keep running at this pace, such as '1 minute' (default: catch up and stop)"
    },
    "--files-per-batch": {"type": int, "help": "default: all that have arrived"},
}
_MODEL_OPTIONS = [
    f"--{field.name.replace('_', '-')}" for field in fields(TopicSettings)
]
_STREAM_OPTIONS = ["--interval", "--files-per-batch"]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    return read_lexicon(spark, args.lexicon) if args.lexicon else english_lexicon()


def _build_topic_settings(args: Namespace) -> TopicSettings:
    return TopicSettings(
        **{field.name: getattr(args, field.name) for field in fields(TopicSettings)}
    )


def _print_record_counts(spark: SparkSession, output_path: str) -> None:
    valid_df = dump_jobs.read_pages(spark, output_path)
    quarantined_df = dump_jobs.read_quarantine(spark, output_path)
    print(
        f"{valid_df.count()} rows stored, {quarantined_df.count()} records quarantined"
    )


@_register_command(
    "topics",
    "dump",
    "output",
    "--lexicon",
    "--vocabulary-size",
    "--top-terms",
    *_MODEL_OPTIONS,
)
def _fit_topics(spark: SparkSession, args: Namespace) -> None:
    """Fit a topic model on a dump, save it and print its report."""
    job_args = (
        spark,
        args.dump,
        args.output,
        _lexicon(spark, args),
        _build_topic_settings(args),
        args.vocabulary_size,
        args.top_terms,
    )
    print(dump_jobs.topic_report(*job_args, save_model=True).text(), end="")


@_register_command("ingest", "dump", "output")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Write a dump's valid pages to a table and quarantine invalid records."""
    dump_jobs.ingest(spark, args.dump, args.output)
    _print_record_counts(spark, args.output)


@_register_command("clean", "dump", "output", "--lexicon")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write a dump's pages as stemmed text, with markup, numbers and redirects removed."""
    dump_jobs.clean_documents(spark, args.dump, args.output, _lexicon(spark, args))
    _print_record_counts(spark, args.output)


@_register_command("summary", "dump", "--lexicon", "--vocabulary-size")
def _print_summary(spark: SparkSession, args: Namespace) -> None:
    """Print the size of a dump's corpus and vocabulary as JSON."""
    summary = dump_jobs.summarise_corpus(
        spark, args.dump, _lexicon(spark, args), args.vocabulary_size
    )
    print(json.dumps(summary.first().asDict()))


@_register_command("vectors", "dump", "output", "--lexicon", "--vocabulary-size")
def _vectors(spark: SparkSession, args: Namespace) -> None:
    """Write a dump's vocabulary and one count vector per document."""
    dump_jobs.count_vectors(
        spark, args.dump, args.output, _lexicon(spark, args), args.vocabulary_size
    )


@_register_command("fit", "vectors", "output", "--top-terms", *_MODEL_OPTIONS)
def _fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a topic model on stored count vectors, save it and print its report."""
    report = dump_jobs.fit_stored_vectors(
        spark, args.vectors, args.output, _build_topic_settings(args), args.top_terms
    )
    print(report.text(), end="")


@_register_command("carry-over", "model", "pages", "output")
def _update_model(spark: SparkSession, args: Namespace) -> None:
    """Warm-start a saved model on newer pages and their vocabulary, preserving topic IDs."""
    scoring.warm_start_on_pages(
        read_texts_at(spark, args.pages, "page_snapshot"), args.model, args.output
    )


@_register_command(
    "vocabulary", "dump", "output", "--lexicon", "--vocabulary-size", "--bytes-per-step"
)
def _build_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Build a dump's vocabulary incrementally; rerun to resume after an interruption."""
    job_args = (spark, args.dump, args.output, _lexicon(spark, args))
    resumable_vocabulary.build_vocabulary(
        *job_args, args.vocabulary_size, args.bytes_per_step
    )


@_register_command("convert", "export", "output", "--lexicon", "--wrap-column")
def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert single-page wikitext files to a table of line-wrapped plain text."""
    file_conversion.convert_folder(
        spark, args.export, args.output, _lexicon(spark, args), args.wrap_column
    )


@_register_command("score", "model", "pages", "output")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score pages with a saved model and write their topic mixtures."""
    scoring.score_pages(
        read_texts_at(spark, args.pages, "page_snapshot"), args.model, args.output
    )


@_register_command("merge-pages", "edits", "output", "--snapshot")
def _merge_pages(spark: SparkSession, args: Namespace) -> None:
    """Merge edits into a stored page table."""
    if args.snapshot:
        page_table.load_snapshot(
            read_texts_at(spark, args.snapshot, "page_snapshot"), args.output
        )
    page_table.merge_edits(
        read_texts_at(spark, args.edits, "page_revisions"), args.output
    )


@_register_command(
    "refresh-counts", "edits", "output", "--snapshot", "--lexicon", "--vocabulary-size"
)
def _refresh_counts(spark: SparkSession, args: Namespace) -> None:
    """Refresh stored term counts and their vocabulary from edits."""
    store = TermCountStore(
        spark, args.output, _lexicon(spark, args), args.vocabulary_size
    )
    if args.snapshot:
        store.load_snapshot(read_texts_at(spark, args.snapshot, "page_snapshot"))
    store.refresh(read_texts_at(spark, args.edits, "page_revisions"))


@_register_command("report", "name", "tables", "output")
def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report and write it as Parquet to a new directory."""
    queries.get_reports()[args.name](spark, args.tables).write.parquet(args.output)


def _read_edit_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return runner.edit_stream(spark, args.inbox, args.files_per_batch)


def _read_article_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return runner.article_stream(spark, args.inbox, args.files_per_batch)


@_register_command("follow-dumps", "inbox", "output", "--lexicon", *_STREAM_OPTIONS)
def _stream_dumps(spark: SparkSession, args: Namespace) -> None:
    """Clean dump files as they arrive and append their documents."""
    records = runner.dump_stream(spark, args.inbox, args.files_per_batch)
    documents.start_dump_cleaning(
        records, args.output, _lexicon(spark, args), args.interval
    ).awaitTermination()


@_register_command("follow-pages", "inbox", "output", "--lexicon", *_STREAM_OPTIONS)
def _stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest cleaned text for each edited page."""
    job_args = (_read_edit_stream(spark, args), args.output, _lexicon(spark, args))
    documents.start_latest_documents(*job_args, args.interval).awaitTermination()


@_register_command("follow-audit", "inbox", "output", *_STREAM_OPTIONS)
def _stream_audit(spark: SparkSession, args: Namespace) -> None:
    """Count redelivered, late and invalid edits per day."""
    feed_audit.start_feed_audit(
        _read_edit_stream(spark, args), args.output, args.interval
    ).awaitTermination()


@_register_command(
    "follow-daily-terms", "inbox", "output", "--lexicon", *_STREAM_OPTIONS
)
def _stream_daily_terms(spark: SparkSession, args: Namespace) -> None:
    """Rank each day's terms by the number of edited pages that contain them."""
    job_args = (_read_edit_stream(spark, args), args.output, _lexicon(spark, args))
    daily_terms.start_daily_top_terms(
        *job_args, interval=args.interval
    ).awaitTermination()


@_register_command("follow-scores", "model", "inbox", "output", *_STREAM_OPTIONS)
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Infer the topic mixture of each incoming edit using a saved model."""
    topics.start_edit_scoring(
        _read_edit_stream(spark, args), args.model, args.output, args.interval
    ).awaitTermination()


@_register_command(
    "follow-vocabulary",
    "inbox",
    "output",
    "--lexicon",
    "--vocabulary-size",
    *_STREAM_OPTIONS,
)
def _stream_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Publish the cumulative article vocabulary after each micro-batch."""
    job_args = (_read_article_stream(spark, args), args.output, _lexicon(spark, args))
    terms.start_vocabulary(
        *job_args, args.vocabulary_size, args.interval
    ).awaitTermination()


@_register_command("follow-new-terms", "inbox", "output", "--lexicon", *_STREAM_OPTIONS)
def _stream_new_terms(spark: SparkSession, args: Namespace) -> None:
    """Record the article in which each term first appeared."""
    job_args = (_read_article_stream(spark, args), args.output, _lexicon(spark, args))
    terms.start_term_registry(*job_args, args.interval).awaitTermination()


@_register_command(
    "follow-topics", "vocabulary", "inbox", "output", "--lexicon", *_STREAM_OPTIONS
)
def _stream_topics(spark: SparkSession, args: Namespace) -> None:
    """Train a topic model incrementally on incoming articles."""
    job_args = (
        _read_article_stream(spark, args),
        args.output,
        load_vocabulary(spark, args.vocabulary),
        _lexicon(spark, args),
    )
    topics.start_topic_training(*job_args, interval=args.interval).awaitTermination()


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = ArgumentParser(prog="topicmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler, command=name)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and other Spark settings come from ``spark-submit`` or Spark's defaults."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topicmill").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"topicmill {args.command}").config(
        "spark.ui.enabled", "false"
    )
    args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)
