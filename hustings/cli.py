"""Run a query, a scheduled job or a stream on a directory of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hustings import catalog, settings
from hustings.plans.contacts.erasure import ERASED_TABLES, erase_deleted
from hustings.plans.contacts.jobs import DATABASE_TABLES, mirror_tables, sync_warehouse
from hustings.plans.contacts.merging import MERGED_TABLES, merge_duplicates
from hustings.plans.geography.jobs import (
    ChangeLedger,
    links_by_contact,
    publish_lookup,
    rebuild_constituencies,
    update_constituencies,
)
from hustings.plans.geography.postcodes import build_lookup
from hustings.plans.handles.jobs import refresh_handle_table, remove_at_signs
from hustings.plans.members import jobs as member_jobs
from hustings.plans.members.autofill import FILLED_TABLES, autofill_roster
from hustings.plans.members.careers import look_up_jobs
from hustings.plans.members.directory import get_raw_member_documents
from hustings.plans.members.export import export_all_fields, load_member_files
from hustings.plans.members.roster import get_sitting_members
from hustings.plans.posts.archive import open_archive
from hustings.plans.posts.index import PostIndex
from hustings.plans.posts.jobs import monitor_posts
from hustings.plans.upkeep.jobs import refresh_all
from hustings.session import build_session
from hustings.sources import files
from hustings.sources.database import Database, DatabaseTable, UploadMode
from hustings.sources.stored import ParquetTable, StoredTable
from hustings.sources.tables import SCHEMAS, Tables
from hustings.sources.warehouse import Warehouse
from hustings.streaming import addresses, capacity, posts, responses
from hustings.streaming.runner import StreamConfig

log = logging.getLogger(__name__)

_WRITERS = {
    "parquet": files.write_parquet,
    "csv": files.write_csv,
    "json": files.write_json,
}
_STREAMS = (
    "first-seen",
    "links",
    "matches",
    "phrases",
    "terms",
    "handles",
    "members",
    "capacity",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command; job reports are logged."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hustings").setLevel(logging.INFO)
    args.command(Tables(build_session(), args.data), args)


def _run_query(tables: Tables, args: argparse.Namespace) -> None:
    query = catalog.QUERIES[args.name]
    options = {name: getattr(args, name) for name in _query_options(query)}
    _write_or_show(query(tables.spark, tables.data_dir, **options), args)


def _run_member_jobs(tables: Tables, args: argparse.Namespace) -> None:
    """Show or save the jobs of sitting MPs, given their member numbers."""
    keys = list(map(str, args.member_numbers))
    requests = files.create_local_dataframe(
        tables.spark, "request_key string", list(zip(keys))
    )
    responses = tables.responses.where(F.col("request_key").isin(keys))
    members = get_sitting_members(tables.roster, tables.contacts)
    jobs = look_up_jobs(requests, members, responses, args.numbered)
    _write_or_show(jobs.orderBy(*jobs.columns), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        _WRITERS[args.format](df, args.output, args.mode)
    else:
        df.show(truncate=60)


def _import_table(tables: Tables, args: argparse.Namespace) -> None:
    """Import a table from the operational database into the input data directory."""
    df = Database(tables.spark, args.url).read_table(
        args.table or args.name, args.split_by
    )
    tables.write(args.name, df, args.mode)


def _upload(tables: Tables, args: argparse.Namespace) -> None:
    """Upload Parquet or CSV files to a table in the operational database."""
    spark, is_csv = tables.spark, args.format == "csv"
    df = (
        files.read_csv_inferred(spark, args.path)
        if is_csv
        else spark.read.parquet(args.path)
    )
    count = Database(spark, args.url).upload(df, args.table, args.mode)
    log.info("uploaded %d rows to %s", count, args.table)


def _load_csv(tables: Tables, args: argparse.Namespace) -> None:
    """Overwrite a warehouse table from CSV files, inferring the schema."""
    _get_warehouse(tables, args).load_csv(args.table, args.path)


def _publish_lookup(tables: Tables, args: argparse.Namespace) -> None:
    """Build and publish the postcode lookup from the national postcode file."""
    publish_lookup(args.path, tables.area_codes, args.output, args.line_breaks)


def _rebuild_constituencies(tables: Tables, args: argparse.Namespace) -> None:
    """Publish the lookup from a new postcode file and rebuild all current links from it."""
    lookup = publish_lookup(args.path, tables.area_codes, args.output, args.line_breaks)
    links = _open_stored_table(tables.links, "id", args.store, args.table)
    rebuild_constituencies(
        tables.addresses,
        lookup,
        links,
        args.run_date,
        args.excluded_prefix,
        args.link_type,
    )


def _record_changes(tables: Tables, args: argparse.Namespace) -> None:
    """Record link changes in the ledger for contacts not processed by a previous run."""
    ledger = ChangeLedger(tables.spark, args.ledger)
    lookup = _build_postcode_lookup(tables)
    ledger.run(
        tables.addresses,
        lookup,
        tables.links,
        args.run_date,
        args.excluded_prefix,
        args.link_type,
    )


def _update_constituencies(tables: Tables, args: argparse.Namespace) -> None:
    """Close outdated constituency links and insert new ones in the stored link table."""
    lookup = _build_postcode_lookup(tables)
    links = _open_stored_table(tables.links, "id", args.store, args.table)
    update_constituencies(
        tables.addresses,
        lookup,
        links,
        args.run_date,
        args.excluded_prefix,
        args.link_type,
    )


def _refresh_handles(tables: Tables, args: argparse.Namespace) -> None:
    """Refresh the stored handle table with handles extracted from MPs' profile pages."""
    handles = _open_stored_table(
        tables.whole("social_handles"), "entity_id", args.store, args.table
    )
    refresh_handle_table(tables.contacts, tables.responses, handles)


def _clean_handles(tables: Tables, args: argparse.Namespace) -> None:
    """Remove at signs and spaces from the stored handle table."""
    remove_at_signs(
        _open_stored_table(
            tables.whole("social_handles"), "entity_id", args.store, args.table
        )
    )


def _sync_warehouse(tables: Tables, args: argparse.Namespace) -> None:
    """Overwrite the warehouse's handle, contact and tag tables."""
    sync_warehouse(
        _get_warehouse(tables, args),
        tables.contacts,
        tables.whole("social_handles"),
        tables.tag_assignments,
        tables.tag_definitions,
    )


def _mirror_tables(tables: Tables, args: argparse.Namespace) -> None:
    """Copy tables to the warehouse with all their columns, and profile the copies."""
    sources = {name: tables.whole(name) for name in args.tables}
    mirror_tables(_get_warehouse(tables, args), sources).show(1_000, truncate=60)


def _merge_duplicates(tables: Tables, args: argparse.Namespace) -> None:
    """Merge duplicate contacts and write the contact tables to the warehouse."""
    warehouse = _get_warehouse(tables, args)
    merge_duplicates(
        _load_initial_tables(tables, warehouse, args, MERGED_TABLES), warehouse
    ).show()


def _autofill_roster(tables: Tables, args: argparse.Namespace) -> None:
    """Correct the roster and contacts, add new MPs, and write both tables to the warehouse."""
    warehouse = _get_warehouse(tables, args)
    roster, contacts = _load_initial_tables(
        tables, warehouse, args, FILLED_TABLES
    ).values()
    autofill_roster(roster, contacts, tables.responses, warehouse)


def _erase_deleted(tables: Tables, args: argparse.Namespace) -> None:
    """Erase deleted contacts and their related rows and posts from the warehouse."""
    warehouse = _get_warehouse(tables, args)
    if args.load:
        source = Tables(tables.spark, args.load)
        warehouse.replace_together({name: source.whole(name) for name in ERASED_TABLES})
    erase_deleted(warehouse)


def _run_full_refresh(tables: Tables, args: argparse.Namespace) -> None:
    """Run the full refresh pipeline, from the postcode lookup to the post search."""
    refresh_all(
        tables, _get_warehouse(tables, args), args.run_date, args.phrases, args.since
    )


def _publish_members(tables: Tables, args: argparse.Namespace) -> None:
    """Validate crawled responses, then publish legislators, their contact entries and jobs."""
    fetched = tables.responses
    roster = tables.roster
    contacts = tables.contacts
    member_jobs.validate_responses(fetched, f"{args.output}/unusable_responses")
    member_jobs.quarantine_malformed_numbers(
        roster, contacts, f"{args.output}/malformed_roster"
    )
    member_jobs.archive_members(fetched, f"{args.output}/archive")
    member_jobs.publish_directory(fetched, f"{args.output}/directory")
    member_jobs.publish_contact_entries(fetched, f"{args.output}/contact_entries")
    if args.all_fields:
        export_all_fields(
            get_raw_member_documents(fetched), f"{args.output}/all_fields"
        )
    members = get_sitting_members(roster, contacts)
    member_jobs.publish_job_table(_get_warehouse(tables, args), members, fetched)


def _export_members(tables: Tables, args: argparse.Namespace) -> None:
    """Export every field of legislators' JSON files to CSV, failing on a malformed file."""
    members = load_member_files(tables.spark, args.path, args.pattern, not args.lines)
    export_all_fields(members, args.output)


def _monitor_posts(tables: Tables, args: argparse.Namespace) -> None:
    """Write tracked authors' matching posts and the resulting word cloud to the warehouse."""
    warehouse = _get_warehouse(tables, args)
    search = (args.phrases, args.since)
    posts_df = (
        PostIndex(tables.spark, args.index).matching(*search)
        if args.index
        else tables.posts
    )
    warehouse.replace(
        "word_cloud", monitor_posts(warehouse, posts_df, tables.social_handles, *search)
    )


def _index_posts(tables: Tables, args: argparse.Namespace) -> None:
    """Add posts from the input data directory to a stored inverted index."""
    PostIndex(tables.spark, args.index, args.buckets).add(tables.posts)


def _search_posts(tables: Tables, args: argparse.Namespace) -> None:
    """Run search queries, such as '"heat pump" OR solar from:ann', against an inverted index."""
    _write_or_show(PostIndex(tables.spark, args.index).answer(args.searches), args)


def _run_stream(tables: Tables, args: argparse.Namespace) -> None:
    """Incrementally update STORE/table as new files arrive in an input table."""
    _start_stream(tables, args).awaitTermination()


def _start_stream(tables: Tables, args: argparse.Namespace) -> StreamingQuery:
    path = f"{args.store}/table"
    config = StreamConfig(f"{args.store}/checkpoint", args.interval)

    def open_sink(*table_args) -> ParquetTable:
        return ParquetTable.with_schema(tables.spark, path, *table_args)

    match args.name:
        case "first-seen":
            return addresses.emit_first_seen(tables.stream("addresses"), path, config)
        case "links":
            links = links_by_contact(path, tables.links, args.buckets)
            return addresses.maintain_links(
                tables.stream("addresses"),
                _build_postcode_lookup(tables),
                links,
                config,
                buckets=args.buckets,
            )
        case "matches":
            handles = tables.social_handles
            archive = open_archive(tables.spark, path)
            return posts.collect_matches(
                tables.stream("posts"),
                handles,
                archive,
                config,
                args.phrases,
                args.since,
            )
        case "phrases":
            counts = open_sink(posts.PHRASE_COUNT_SCHEMA, posts.PHRASE_COUNT_KEY)
            return posts.maintain_phrase_counts(
                tables.stream("posts"), counts, config, args.phrases
            )
        case "terms":
            counts = open_sink(posts.TERM_COUNT_SCHEMA, posts.TERM_COUNT_KEY)
            return posts.maintain_term_counts(
                tables.stream("posts"), counts, config, args.phrases
            )
        case "handles":
            handles = ParquetTable(path, tables.whole("social_handles"), ["entity_id"])
            return responses.maintain_handles(
                tables.stream("responses"), tables.contacts, handles, config
            )
        case "members":
            statuses = open_sink(responses.STATUS_SCHEMA, responses.STATUS_KEY)
            return responses.maintain_member_status(
                tables.stream("responses"), statuses, config
            )
        case _:
            states = open_sink(capacity.STATE_SCHEMA, capacity.STATE_KEY)
            return capacity.maintain_bands(
                tables.stream("disk_reports"), states, config
            )


def _build_postcode_lookup(tables: Tables) -> DataFrame:
    return build_lookup(tables.postcode_directory, tables.area_codes)


def _get_warehouse(tables: Tables, args: argparse.Namespace) -> Warehouse:
    return Warehouse(tables.spark, args.warehouse, args.location)


def _load_initial_tables(
    tables: Tables, warehouse: Warehouse, args: argparse.Namespace, names: Sequence[str]
) -> dict[str, DataFrame]:
    if args.stored:
        return warehouse.read_together(names)
    return {name: tables.whole(name) for name in names}


def _open_stored_table(
    initial_df: DataFrame, key: str, store: str, table: str
) -> StoredTable:
    if store.startswith("jdbc:"):
        return DatabaseTable(Database(initial_df.sparkSession, store), table, key)
    return ParquetTable(f"{store}/{table}", initial_df, [key])


def _query_options(query: catalog.Query) -> dict[str, object]:
    """Return the optional parameters of a query with their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _add_options(parser: argparse.ArgumentParser, **defaults: object) -> None:
    """Add one option per keyword, inferring its ``type`` and ``nargs`` from the default value."""
    for name, default in defaults.items():
        is_list = isinstance(default, tuple)
        value_type = type(default[0] if is_list else default)
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=date.fromisoformat if value_type is date else value_type,
            nargs="+" if is_list else None,
            default=default,
            help="default: "
            + (", ".join(map(str, default)) if is_list else str(default)),
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hustings", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        group,
        name: str,
        command: Callable,
        summary: str | None = None,
        data: bool = True,
    ):
        summary = summary or command.__doc__
        subparser = group.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, data=".")
        if data:
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        return subparser

    def add_report(
        group, name: str, command: Callable, summary: str | None = None, data=True
    ):
        subparser = add_command(group, name, command, summary, data)
        subparser.add_argument("--output", help="folder to write the result to")
        subparser.add_argument(
            "--mode", choices=get_args(files.SaveMode), default="error"
        )
        subparser.add_argument("--format", choices=_WRITERS, default="parquet")
        return subparser

    def add_table_job(name: str, command: Callable, table: str):
        subparser = add_command(commands, name, command)
        subparser.add_argument(
            "--store", required=True, help="JDBC URL or folder of the stored table"
        )
        _add_options(subparser, table=table)
        return subparser

    def add_warehouse_job(name: str, command: Callable, data: bool = True):
        subparser = add_command(commands, name, command, data=data)
        subparser.add_argument(
            "--warehouse", required=True, help="catalog database to publish in"
        )
        subparser.add_argument("--location", help="folder for the warehouse's tables")
        return subparser

    query_parser = commands.add_parser(
        "query", help="Show or save the result of a query."
    )
    queries = query_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in catalog.QUERIES.items():
        _add_options(
            add_report(queries, name, _run_query, query.__doc__),
            **_query_options(query),
        )
    job_lookup = add_report(commands, "member-jobs", _run_member_jobs)
    job_lookup.add_argument("member_numbers", type=int, nargs="+")
    job_lookup.add_argument(
        "--numbered", action=argparse.BooleanOptionalAction, default=True
    )

    import_table = add_command(commands, "import-table", _import_table)
    import_table.add_argument("name", choices=SCHEMAS)
    import_table.add_argument("--url", required=True, help="JDBC URL of the database")
    import_table.add_argument(
        "--table", help="the table's name in the database, if it differs"
    )
    import_table.add_argument(
        "--mode", choices=get_args(files.SaveMode), default="error"
    )
    import_table.add_argument(
        "--split-by", help="integer column by which to read it in parallel"
    )

    upload = add_command(commands, "upload", _upload, data=False)
    upload.add_argument("path", help="file or folder to read")
    upload.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    upload.add_argument("--url", required=True, help="JDBC URL of the database")
    upload.add_argument("--table", required=True)
    upload.add_argument("--mode", choices=get_args(UploadMode), default="fail")

    load = add_warehouse_job("load-csv", _load_csv, data=False)
    load.add_argument("path", help="file or folder to read")
    load.add_argument("--table", required=True)

    rebuild = add_table_job("rebuild-constituencies", _rebuild_constituencies, "links")
    for job in (add_command(commands, "publish-lookup", _publish_lookup), rebuild):
        job.add_argument(
            "path", help="CSV file or folder with the columns pcd and pcon"
        )
        job.add_argument("--output", required=True, help="folder for the lookup")
        job.add_argument(
            "--line-breaks", action="store_true", help="values may hold line breaks"
        )

    link_defaults = {
        "run_date": datetime.now(UTC).date(),
        "excluded_prefix": settings.EXCLUDED_POSTCODE_PREFIX,
        "link_type": settings.CONSTITUENCY_LINK_TYPE,
    }
    update = add_table_job("update-constituencies", _update_constituencies, "links")
    ledger = add_command(commands, "record-changes", _record_changes)
    ledger.add_argument("--ledger", required=True, help="folder of the runs so far")
    for job in (rebuild, update, ledger):
        _add_options(job, **link_defaults)

    search_defaults = {
        "phrases": settings.SEARCH_PHRASES,
        "since": settings.SEARCH_SINCE,
    }
    add_table_job("refresh-handles", _refresh_handles, "social_handles")
    add_table_job("clean-handles", _clean_handles, "social_handles")
    add_warehouse_job("sync-warehouse", _sync_warehouse)
    _add_options(add_warehouse_job("mirror", _mirror_tables), tables=DATABASE_TABLES)
    merge = add_warehouse_job("merge-duplicates", _merge_duplicates)
    for job in (merge, add_warehouse_job("autofill-roster", _autofill_roster)):
        job.add_argument(
            "--stored", action="store_true", help="start from the warehouse's tables"
        )
    erase = add_warehouse_job("erase-deleted", _erase_deleted, data=False)
    erase.add_argument(
        "--load", help="folder of input tables to copy to the warehouse first"
    )
    _add_options(
        add_warehouse_job("refresh", _run_full_refresh),
        run_date=link_defaults["run_date"],
        **search_defaults,
    )
    members = add_warehouse_job("publish-members", _publish_members)
    members.add_argument(
        "--all-fields", action="store_true", help="export undeclared fields too"
    )
    export = add_command(commands, "export-members", _export_members, data=False)
    export.add_argument("path", help="JSON file or folder to read")
    export.add_argument(
        "--pattern", help="read only files with such a name, as in '*.json'"
    )
    export.add_argument(
        "--lines", action="store_true", help="files hold one object per line"
    )
    for job in (members, export):
        job.add_argument(
            "--output", required=True, help="folder for the published files"
        )
    monitor = add_warehouse_job("monitor-posts", _monitor_posts)
    monitor.add_argument(
        "--index", help="word index to search instead of scanning the posts"
    )
    _add_options(monitor, **search_defaults)
    index = add_command(commands, "index-posts", _index_posts)
    search = add_report(commands, "search-posts", _search_posts, data=False)
    search.add_argument("searches", nargs="+")
    for job in (index, search):
        job.add_argument("--index", required=True, help="folder of the word index")

    stream = add_command(commands, "stream", _run_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--store", required=True, help="folder for the table and the checkpoint"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    _add_options(stream, **search_defaults)
    for job in (index, stream):
        job.add_argument(
            "--buckets", type=int, help="parts in which words or links are stored"
        )
    return parser
