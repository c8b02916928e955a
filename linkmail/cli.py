"""Command-line interface. Run with ``python -m linkmail COMMAND ...`` or ``spark-submit``."""

import argparse
import importlib
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linkmail.functions.urls import VIDEO_MARKER
from linkmail.operators import integrity, profiles, retrieval, search, tags
from linkmail.plans import adhoc_sql, backup, link_changes, mail_ingest, snapshot_ingest
from linkmail.plans.database_dump import export_dump, import_dump
from linkmail.plans.reports import warn_if_empty
from linkmail.schemas import INPUT_TABLES, STORE_TABLES
from linkmail.session import session_builder
from linkmail.sources.files import escape_glob
from linkmail.sources.store import Store
from linkmail.streaming import ingest, views
from linkmail.streaming.sink import run_available_now

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def _init_store(spark: SparkSession, args: Arguments) -> None:
    """Create a store, either empty or from existing tables."""
    if args.tables:
        Store.from_tables(spark, args.store, args.tables)
    else:
        Store.create(spark, args.store)


def _reset_store(spark: SparkSession, args: Arguments) -> None:
    """Truncate all tables in a store without deleting any files."""
    Store(spark, args.store).reset()


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest a snapshot file or folder and report the status of each file."""
    report = snapshot_ingest.ingest_snapshots(Store(spark, args.store), args.source)
    return report.select("path", "status", "tab_count", "group_count")


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Stream existing and new snapshots from a folder into the store."""
    _run_stream(
        ingest.watch_snapshots(Store(spark, args.store), args.source), args.once
    )


def _ingest_mail(spark: SparkSession, args: Arguments) -> None:
    """Ingest recent messages from a JSON Lines file or folder."""
    print(
        mail_ingest.ingest_mail(
            Store(spark, args.store), args.source, args.since, args.days
        )
    )


def _follow_mail(spark: SparkSession, args: Arguments) -> None:
    """Stream existing and new JSON Lines mail files from a folder into the store."""
    writer = ingest.follow_mail(
        Store(spark, args.store), args.source, args.since, report=print
    )
    _run_stream(writer, args.once)


def _open(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the links in a collection, or those matching all of the given tags."""
    links = Store(spark, args.store).links()
    urls = retrieval.get_links_to_open(links, args.name, args.tags, args.merge).select(
        "url"
    )
    return warn_if_empty(
        urls, f"tags {args.tags}" if args.tags else f"name {args.name!r}"
    )


def _list_urls(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the links in a snapshot file without storing them."""
    urls = snapshot_ingest.file_urls(spark, args.file).select("url")
    return warn_if_empty(urls, f"file {args.file}")


def _list_collections(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the collection names."""
    return retrieval.get_group_names(Store(spark, args.store).table("tab_group"))


def _list_tags(spark: SparkSession, args: Arguments) -> DataFrame:
    """List all distinct tags."""
    return tags.get_distinct_tags(Store(spark, args.store).table("tab_group"))


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the latest message per sender domain that matches a term in a given year."""
    matches = search.search_mail(
        Store(spark, args.store).table("email"), args.term, args.year
    )
    return matches.select("sender_domain", "date", "subject", "gmail_link")


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement over the tables and the tag views."""
    store = Store(spark, args.store)
    return adhoc_sql.run_sql(
        store.links(), store.table("email"), args.statement, dict(args.bind)
    )


def _size(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the data size of a table."""
    return profiles.profile_column_sizes(Store(spark, args.store).table(args.table))


def _check_constraints(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report every not-null, unique and foreign-key violation."""
    store = Store(spark, args.store)
    return integrity.find_constraint_violations(
        {name: store.table(name) for name in STORE_TABLES}
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Back up every group as a snapshot document."""
    backup.export_groups(Store(spark, args.store).links(), args.folder)


def _restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restore a backup and list the rejected documents."""
    return backup.restore(Store(spark, args.store), args.folder)


def _dump(spark: SparkSession, args: Arguments) -> None:
    """Write the four tables as text that a relational database can bulk-load."""
    store = Store(spark, args.store)
    export_dump(spark, {name: store.table(name) for name in STORE_TABLES}, args.folder)


def _import_dump(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the four tables from a bulk-load dump."""
    import_dump(Store(spark, args.store), args.folder)


def _ingest_captures(spark: SparkSession, args: Arguments) -> None:
    """Ingest a Parquet table of captured windows, excluding links blocked by the URL rules."""
    captures = _read_input_table(spark, "tab_capture", args.source)
    rules = _read_input_table(spark, "url_rule", args.rules)
    link_changes.ingest_captures(Store(spark, args.store), captures, rules, args.videos)


def _replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replay a Parquet edit log in time order and report the outcome of each edit."""
    edits = _read_input_table(spark, "store_edit", args.source)
    return link_changes.replay_edits(Store(spark, args.store), edits)


def _remove_blocked_links(spark: SparkSession, args: Arguments) -> None:
    """Remove the saved links blocked by a Parquet table of URL rules."""
    rules = _read_input_table(spark, "url_rule", args.rules)
    link_changes.remove_blocked_links(Store(spark, args.store), rules)


def _merge_videos(spark: SparkSession, args: Arguments) -> None:
    """Merge tabs that point to the same video at different playback offsets."""
    link_changes.consolidate_videos(Store(spark, args.store), args.videos)


def _log_saves(spark: SparkSession, args: Arguments) -> None:
    """Log each save that lands in a folder, and whether its content changed."""
    _run_stream(views.save_log(Store(spark, args.store), args.source), args.once)


def _read_input_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(escape_glob(path))


def _run_job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in job, such as history.stale_tabs, over a folder of Parquet tables."""
    return args.job(spark, args.tables)


def _resolve_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"linkmail.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"linkmail.queries has no job {name}"
        ) from None


def _run_stream(writer: DataStreamWriter, once: bool) -> None:
    # Streams are safe to interrupt at any point, so Ctrl-C needs no cleanup or traceback.
    signal.signal(signal.SIGINT, signal.SIG_DFL)
    if once:
        run_available_now(writer)
    else:
        writer.trigger(processingTime="10 seconds").start().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkmail")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *positional: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in positional:
            command.add_argument(argument)
        return command

    init = add_command("init", _init_store, "store")
    init.add_argument(
        "--tables", help="a folder with the four tables as <name>.parquet"
    )
    add_command("reset", _reset_store, "store")
    add_command("ingest", _ingest, "store", "source")
    watch = add_command("watch", _watch, "store", "source")
    ingest_mail = add_command("ingest-mail", _ingest_mail, "store", "source")
    ingest_mail.add_argument(
        "--days", type=int, default=1, help="how far back, without --since"
    )
    follow_mail = add_command("follow-mail", _follow_mail, "store", "source")
    for command in (ingest_mail, follow_mail):
        command.add_argument(
            "--since", type=date.fromisoformat, help="the first day, in UTC"
        )
    for command in (
        watch,
        follow_mail,
        add_command("log-saves", _log_saves, "store", "source"),
    ):
        command.add_argument(
            "--once", action="store_true", help="stop after the backlog"
        )
    open_links = add_command("open", _open, "store")
    open_links.add_argument("name", nargs="?")
    open_links.add_argument(
        "--tags", nargs="+", help="search by tags instead of by name"
    )
    open_links.add_argument(
        "--merge", action="store_true", help="all versions, not the newest"
    )
    add_command("urls", _list_urls, "file")
    add_command("names", _list_collections, "store")
    add_command("tags", _list_tags, "store")
    search_mail = add_command("search", _search, "store")
    search_mail.add_argument("term", nargs="?", default=search.DEFAULT_SEARCH_TERM)
    search_mail.add_argument(
        "year", nargs="?", type=int, default=search.DEFAULT_SEARCH_YEAR
    )
    sql = add_command("sql", _run_sql, "store", "statement")
    sql.add_argument(
        "--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add_command("size", _size, "store").add_argument(
        "--table", choices=STORE_TABLES, default="email"
    )
    add_command("check", _check_constraints, "store")
    add_command("export", _export, "store", "folder")
    add_command("restore", _restore, "store", "folder")
    add_command("dump", _dump, "store", "folder")
    add_command("import-dump", _import_dump, "store", "folder")
    add_command("replay", _replay, "store", "source")
    add_command("block", _remove_blocked_links, "store", "rules")
    ingest_captures = add_command(
        "ingest-captures", _ingest_captures, "store", "source", "rules"
    )
    for command in (
        ingest_captures,
        add_command("merge-videos", _merge_videos, "store"),
    ):
        command.add_argument(
            "--videos", default=VIDEO_MARKER, help="what a video's URL contains"
        )
    job = add_command("job", _run_job)
    job.add_argument("job", type=_resolve_job, metavar="MODULE.JOB")
    job.add_argument("tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linkmail").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        result = args.run(spark, args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"linkmail: {error}") from None
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
        return
    # Fetch one partition at a time so that large results don't have to fit in driver memory.
    for row in result.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")
