"""Import, score, store and explore social-media posts."""

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from zoneinfo import available_timezones

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.functions.geo import NETHERLANDS, Region
from postlens.functions.locales import DUTCH
from postlens.learning.embeddings import DEFAULT_TRAINING_CONFIG, METHODS, Training
from postlens.operators.analysers import Chain
from postlens.operators.cleaning import LINK_RULES, RETWEET_RULES, STRICT, CleaningRules
from postlens.operators.frames import from_records
from postlens.operators.merge import with_arrival_from_id
from postlens.operators.reports import WORDVEC
from postlens.operators.topics import TopicAnalyser
from postlens.plans import (
    deployment,
    imports,
    maintenance,
    purge,
    report_dumps,
    searches,
    training,
)
from postlens.queries import (
    deliveries,
    insights,
    messages,
    models,
    store,
    streams,
    words,
)
from postlens.session import build_session
from postlens.sinks.dumps import write_dump
from postlens.sinks.store import MessageStore
from postlens.sinks.versioned import VersionedTable, read_current
from postlens.sources.exports import DateFormat
from postlens.sources.live import stream_raw_statuses
from postlens.sources.tables import FolderWith, read_stream, read_table
from postlens.streaming import imports as stream_imports
from postlens.streaming import monitors, saver
from postlens.streaming.feed import WRITE_BATCH_SIZE

SECRET_ENV_VAR = "POSTLENS_SECRET"

QUERIES = {
    name: function
    for module in (deliveries, insights, messages, models, store, streams, words)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_MONITORS = {
    "pairing": monitors.AnalysisPairing,
    "profiles": monitors.AuthorProfiles,
    "top": monitors.TopPosts,
    "latest": monitors.LatestFeed,
}

_OPTIONS = {
    "files": {
        "nargs": "+",
        "help": "files, or folders whose subfolders are not entered",
    },
    "inbox": {"help": "the folder in which new files appear"},
    "imported": {"help": "the folder that an import or watch-archives wrote to"},
    "view": {"choices": list(_MONITORS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "as listed by the command 'queries'",
    },
    "table": {"help": "a table that a job keeps current, such as <store>/messages"},
    "tables": {"help": "a folder with one <table>.parquet per table"},
    "--to": {"required": True, "help": "the folder to write to"},
    "--save": {
        "help": "write the rows to this new Parquet folder instead of showing the first"
    },
    "--store": {"required": True, "help": "the message store's folder"},
    "--reports": {"required": True, "help": "the table of report definitions"},
    "--definitions": {
        "nargs": "+",
        "help": "files of report definitions, as (Extended) JSON lines",
    },
    "--vectors": {"help": "a saved word model; needed for topic scores"},
    "--lexicon": {"help": "a sentiment lexicon; needed for the nlp analyser"},
    "--analysers": {
        "nargs": "*",
        "choices": deployment.ANALYSERS,
        "default": [WORDVEC],
    },
    "--models": {
        "help": "the folder that train-predictors wrote; needed for the location and age analysers"
    },
    "--language": {"default": DUTCH, "help": "the language code to admit"},
    "--retweets": {"choices": list(RETWEET_RULES), "default": STRICT.retweets},
    "--links": {"choices": LINK_RULES, "default": STRICT.links},
    "--region": {
        "nargs": 4,
        "type": float,
        "default": NETHERLANDS,
        "metavar": ("WEST", "SOUTH", "EAST", "NORTH"),
    },
    "--step": {
        "type": int,
        "default": 1,
        "help": "read only every STEP-th record of each file",
    },
    "--date-formats": {
        "nargs": "+",
        "default": (),
        "help": "how exports write dates, such as 'dd-MM-yyyy HH:mm'",
    },
    "--zone": {
        "default": "UTC",
        "help": "the time zone of the exports' dates, such as Europe/Amsterdam",
    },
    "--min-score": {"type": float, "default": searches.MIN_SCORE},
    "--top": {
        "type": int,
        "default": searches.TOP_K,
        "help": "how many records to find per report",
    },
    "--between": {
        "nargs": 2,
        "type": datetime.fromisoformat,
        "metavar": ("START", "END"),
        "help": "UTC by default",
    },
    "--urls": {"nargs": "+", "help": "the urls to find"},
    "--url-table": {"help": "a table whose column url holds the urls to find"},
    "--exports": {"nargs": "+", "help": "semicolon-separated files, or their folders"},
    "--archives": {
        "nargs": "+",
        "help": "gzip archives of JSON posts, or their folders",
    },
    "--statuses": {"help": "a Parquet recording of the live feed"},
    "--earlier": {"help": "a table of messages that are already analysed"},
    "--format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--files-per-batch": {"type": int, "default": 100},
    "--batch-size": {
        "type": int,
        "default": WRITE_BATCH_SIZE,
        "help": "the messages per entry of the latest feed",
    },
    "--log": {
        "action": "store_true",
        "help": "also log what each write batch did to the store",
    },
    "--interval": {
        "help": "keep running, with a batch every INTERVAL ('1 minute'); otherwise stop when done"
    },
    "--method": {"choices": METHODS, "default": DEFAULT_TRAINING_CONFIG.method},
}
_CHAIN_OPTIONS = "--store --reports --vectors --lexicon --models --analysers --language --retweets --links"
_STREAM_OPTIONS = "inbox --format --files-per-batch --interval"

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, list[str]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = ArgumentParser(
        "postlens",
        description=__doc__,
        epilog=f"Imports need a secret in ${SECRET_ENV_VAR}.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options:
            name = option.removesuffix("?")
            subparser.add_argument(
                name, **_OPTIONS[name] | ({} if name == option else {"required": False})
            )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    args = parser.parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:26}{function.__doc__}" for name, function in QUERIES.items()
            )
        )
        return
    try:
        args.command(spark or build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"postlens: {error}\n")


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a command with its options; a trailing '?' makes a required option optional."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = " ".join(options).split()
        return command

    return register


@_register_command("--reports --definitions")
def init_reports(spark: SparkSession, args: Namespace) -> None:
    """Create the report table, or upsert its definitions by name."""
    definitions = (
        maintenance.read_definitions(spark, args.definitions)
        if args.definitions
        else ()
    )
    maintenance.initialize_reports(spark, args.reports, definitions)


@_register_command("files --reports")
def import_reports(spark: SparkSession, args: Namespace) -> None:
    """Upsert a dump of report definitions by name, and quarantine invalid lines."""
    report_dumps.import_report_dump(spark, args.files, args.reports)


@_register_command(
    "--exports --archives --statuses --earlier --step --region --date-formats --zone",
    _CHAIN_OPTIONS,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline on files and recorded statuses, and load the results into the store."""
    imports.load_into_store(
        MessageStore(spark, args.store),
        _build_chain(spark, args),
        export_files=args.exports,
        archive_files=args.archives,
        statuses=_read_optional_table(spark, args.statuses, schemas.LIVE_STATUS),
        earlier=_read_optional_table(spark, args.earlier, schemas.STORED_MESSAGE),
        step=args.step,
        region=Region(*args.region),
        dates=_build_date_format(args),
    )


@_register_command("files --to --step --date-formats --zone")
def import_exports(spark: SparkSession, args: Namespace) -> None:
    """Import export files as pseudonymised messages."""
    imports.import_exports(
        spark, args.files, args.to, _secret(), args.step, _build_date_format(args)
    )


@_register_command("files --to --step --language")
def import_archives(spark: SparkSession, args: Namespace) -> None:
    """Import archives as pseudonymised messages."""
    imports.import_archives(
        spark, args.files, args.to, _secret(), args.step, args.language
    )


@_register_command(_STREAM_OPTIONS, "--to --region --language")
def import_live(spark: SparkSession, args: Namespace) -> None:
    """Import a stream of live statuses as pseudonymised messages."""
    statuses = _read_status_stream(spark, args)
    region = Region(*args.region)
    stream_imports.start_live_import(
        statuses, args.to, _secret(), region, args.language, args.interval
    ).awaitTermination()


@_register_command("inbox --to --language --files-per-batch --interval")
def watch_archives(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder, import each new archive, and maintain daily totals."""
    watcher = stream_imports.ArchiveWatcher(spark, args.to, _secret(), args.language)
    watcher.watch(args.inbox, args.files_per_batch, args.interval).awaitTermination()


@_register_command("imported", _CHAIN_OPTIONS)
def store_imported(spark: SparkSession, args: Namespace) -> None:
    """Run the remaining pipeline stages on previously imported messages, and load them into the store."""
    imports.store_imported(
        args.imported, MessageStore(spark, args.store), _build_chain(spark, args)
    )


@_register_command(_STREAM_OPTIONS, _CHAIN_OPTIONS, "--region --batch-size")
def follow_live(spark: SparkSession, args: Namespace) -> None:
    """Update the store from a stream of live statuses."""
    statuses = _read_status_stream(spark, args)
    message_store = MessageStore(spark, args.store)
    pipeline = _build_chain(spark, args)
    region = Region(*args.region)
    saver.start_live_stream(
        statuses, message_store, pipeline, region, args.interval, args.batch_size
    ).awaitTermination()


@_register_command(_STREAM_OPTIONS, _CHAIN_OPTIONS, "--batch-size")
def follow_queue(spark: SparkSession, args: Namespace) -> None:
    """Update the store from a stream of raw messages."""
    incoming = _read_input_stream(spark, args, schemas.INCOMING_MESSAGE)
    message_store = MessageStore(spark, args.store)
    saver.start_queue_stream(
        incoming,
        message_store,
        _build_chain(spark, args),
        args.interval,
        args.batch_size,
    ).awaitTermination()


@_register_command(_STREAM_OPTIONS, "--store --earlier --batch-size --log")
def follow_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Update the store from a stream of analysed messages."""
    analysed = _read_input_stream(spark, args, schemas.DELIVERY)
    existing = _read_optional_table(spark, args.earlier, schemas.STORED_MESSAGE)
    message_store = MessageStore(spark, args.store)
    saver.start_delivery_stream(
        analysed, message_store, existing, args.interval, args.batch_size, args.log
    ).awaitTermination()


@_register_command("view", _STREAM_OPTIONS, "--to")
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Update a dashboard table from a stream of analysed messages."""
    _MONITORS[args.view](spark, args.to).start(
        _read_input_stream(spark, args, schemas.DELIVERY), args.interval
    ).awaitTermination()


@_register_command(_STREAM_OPTIONS, "--to --reports --vectors")
def monitor_hours(spark: SparkSession, args: Namespace) -> None:
    """Update hourly topic counts from a stream of raw messages."""
    job = monitors.HourlyTopicsJob(spark, args.to, _load_topic_analyser(spark, args))
    job.start(
        _read_input_stream(spark, args, schemas.INCOMING_MESSAGE), args.interval
    ).awaitTermination()


@_register_command("files --store")
def import_dump(spark: SparkSession, args: Namespace) -> None:
    """Upsert an Extended JSON dump of messages into the store."""
    imported_messages = imports.import_dump(spark, args.files, args.store)
    MessageStore(spark, args.store).upsert(with_arrival_from_id(imported_messages))


@_register_command("--store --to")
def export_dump(spark: SparkSession, args: Namespace) -> None:
    """Export the store as Extended JSON lines."""
    write_dump(_open_existing_store(spark, args).read(), args.to)


@_register_command("--store")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the store, deduplicated by URL and organised by day."""
    maintenance.compact(_open_existing_store(spark, args))


@_register_command("table")
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the superseded subfolders of a versioned table, which can be deleted."""
    for path in VersionedTable(spark, args.table).superseded():
        print(path)


@_register_command("--store --reports --vectors")
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Add the current word model's results to every stored message."""
    maintenance.rescore(
        _open_existing_store(spark, args), _load_topic_analyser(spark, args)
    )


@_register_command("--store --reports --vectors")
def fill_missing(spark: SparkSession, args: Namespace) -> None:
    """Backfill scores for stored messages that are missing a result for an active report."""
    maintenance.fill_missing(
        _open_existing_store(spark, args), _load_topic_analyser(spark, args)
    )


@_register_command("files --to --method")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train word vectors on an encyclopedia dump, and save them to <to>/model."""
    training.train_model_from_dump(
        spark, args.files, args.to, Training(method=args.method)
    )


@_register_command("tables --to --store?")
def train_predictors(spark: SparkSession, args: Namespace) -> None:
    """Train the models for the location and age analysers."""
    folder = _resolve_tables(spark, args)
    table_names = ("live_statuses", "stored_messages", "annotations", "word_vectors")
    deployment.train_predictors(
        args.to, *(read_table(spark, folder, name) for name in table_names)
    )


@_register_command("tables --to --store? --save")
def purge_deleted(spark: SparkSession, args: Namespace) -> None:
    """Write copies of the store and the raw tables, excluding posts with a delete notice in the archives."""
    _output_result(
        purge.purge_deleted(spark, _resolve_tables(spark, args), args.to), args
    )


@_register_command(
    "--store --reports? --min-score --top --between --urls --url-table --save"
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Search the store for the top-scoring records per report, or for records by time range or URL."""
    inline_urls = (
        from_records(spark, [{"url": url} for url in args.urls], "url string")
        if args.urls
        else None
    )
    table_urls = _read_optional_table(spark, args.url_table, "url string")
    urls = (
        inline_urls.union(table_urls)
        if inline_urls and table_urls
        else inline_urls or table_urls
    )
    message_store = _open_existing_store(spark, args)
    reports = _read_optional_table(spark, args.reports, schemas.REPORT)
    _output_result(
        searches.search_store(
            message_store, reports, args.between, urls, args.min_score, args.top
        ),
        args,
    )


@_register_command("name tables --store? --save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables; --store overrides the stored_messages table."""
    _output_result(QUERIES[args.name](spark, _resolve_tables(spark, args)), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _secret() -> str:
    if not (secret := os.environ.get(SECRET_ENV_VAR)):
        raise ValueError(
            f"Set {SECRET_ENV_VAR} to the secret that pseudonyms are made with."
        )
    return secret


def _resolve_tables(spark: SparkSession, args: Namespace) -> str:
    return (
        FolderWith(
            args.tables, stored_messages=_open_existing_store(spark, args).read()
        )
        if args.store
        else args.tables
    )


def _build_date_format(args: Namespace) -> DateFormat:
    if args.zone not in {"UTC", *available_timezones()}:
        raise ValueError(f"Unknown time zone: {args.zone}")
    return DateFormat(args.zone, args.date_formats)


def _read_optional_table(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame | None:
    return read_current(spark, path, schema) if path else None


def _build_chain(spark: SparkSession, args: Namespace) -> Chain:
    analysers = deployment.load_all_analysers(
        args.analysers,
        read_current(spark, args.reports, schemas.REPORT),
        _read_optional_table(spark, args.vectors, schemas.WORD_VECTOR),
        _read_optional_table(spark, args.lexicon, schemas.LEXICON_WORD),
        args.models,
    )
    return Chain(
        _secret(), analysers, args.language, CleaningRules(args.retweets, args.links)
    )


def _load_topic_analyser(spark: SparkSession, args: Namespace) -> TopicAnalyser:
    if not args.vectors:
        raise ValueError("Topic scores need --vectors.")
    return TopicAnalyser(
        read_current(spark, args.reports, schemas.REPORT),
        training.load_model(spark, args.vectors),
    )


def _read_input_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    return read_stream(spark, args.inbox, schema, args.format, args.files_per_batch)


def _read_status_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "json":
        return stream_raw_statuses(spark, args.inbox, args.files_per_batch)
    return _read_input_stream(spark, args, schemas.LIVE_STATUS)


def _open_existing_store(spark: SparkSession, args: Namespace) -> MessageStore:
    message_store = MessageStore(spark, args.store)
    if not message_store.records.exists():
        raise FileNotFoundError(f"No message store in {args.store}")
    return message_store
