"""Exactly-once processing of landed loads.

The tables, sync state and ledgers of a job's loaders are committed atomically. A run that fails
before the commit has no effect, and the same loads remain pending for the next run.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from staymart.functions.sql import literal, is_in
from staymart.ingest.cursors import CURSOR_KEY, INITIAL_CURSOR
from staymart.ingest.merged import MergedTables
from staymart.ingest.quarantine import write_quarantine
from staymart.ingest.records import Landed, read_landed
from staymart.ingest.triage import (
    get_aborted_loads,
    get_failed_requests,
    first_loads,
    validate_pages,
)
from staymart.operators.frames import (
    ObservedMetrics,
    aggregate,
    constant_table,
    empty_table,
    project,
    union_all,
)
from staymart.operators.joins import semi_join
from staymart.session import map_concurrently, run_concurrently
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADS_PER_COMMIT = 200
LEDGER_SCHEMA = "loaded_at TIMESTAMP, load_state STRING, table_rows MAP<STRING, BIGINT>, cursor_after TIMESTAMP"


@dataclass(frozen=True)
class Loader:
    """An ingestion step that merges records from ``endpoints`` into ``sources``.

    ``apply`` returns per-load metrics: rows of ``loaded_at`` with either a ``source`` and its ``inserted`` key count,
    or a ``cursor_after``. ``name`` identifies the ledger, and ``cursor`` is the feed whose cursor is advanced. Loads
    containing only ``superseded`` endpoints are recorded in the ledger as superseded and never read. ``refuse`` runs
    before the merge and returns quarantine rows for the rejected records. If ``follows`` is set, the loader runs
    after the others so that it can read their merged output.
    """

    name: str
    endpoints: tuple[str, ...]
    sources: tuple[str, ...]
    apply: Callable[[Landed, MergedTables], DataFrame]
    refuse: Callable[[Landed, MergedTables], DataFrame]
    cursor: str | None = None
    superseded: tuple[str, ...] = ()
    follows: bool = False


def ledger(warehouse: Warehouse, loader: Loader) -> DataFrame:
    """Return one row per processed load (committed, aborted or superseded) with the resulting row counts and cursor."""
    entries = warehouse.find(f"ledger.{loader.name}")
    return empty_table(warehouse.spark, LEDGER_SCHEMA) if entries is None else entries


def get_pending_loads(
    warehouse: Warehouse,
    pages: DataFrame,
    loader: Loader,
    limit: int = LOADS_PER_COMMIT,
) -> list[datetime]:
    """Return the oldest ``limit`` loads that have pages for the loader and are not yet in its ledger."""
    landed_loads = (
        pages.where(is_in("endpoint", loader.endpoints + loader.superseded))
        .select("loaded_at")
        .distinct()
    )
    return first_loads(
        landed_loads.join(ledger(warehouse, loader), "loaded_at", "left_anti"), limit
    )


def apply_loads(
    tables: MergedTables,
    pages: DataFrame,
    loaders: Sequence[Loader],
    loads_per_commit: int = LOADS_PER_COMMIT,
    quarantine: bool = False,
) -> None:
    """Process all pending loads, oldest first. All of a load's pages must have landed before this is called.

    Batches of up to ``loads_per_commit`` loads are validated, split into records and merged together, producing the
    same tables and ledger as processing them one at a time. Loaders share each parsed batch and run concurrently.
    If ``quarantine`` is set, rejected records are written to quarantine.
    """
    endpoints = sorted(
        {endpoint for loader in loaders for endpoint in loader.endpoints}
    )

    def get_pending(loader: Loader) -> list[datetime]:
        return get_pending_loads(tables.warehouse, pages, loader, loads_per_commit)

    def run_loader(loader: Loader) -> None:
        if loads := [load for load in batch if load in pending[loader]]:
            if quarantine:
                write_quarantine(
                    tables.warehouse,
                    loader.name,
                    loader.refuse(landed.only(loads), tables),
                )
            _commit_loads(
                tables,
                loader,
                _get_load_states(pages, loader, loads, aborted_loads),
                landed.only(loads),
            )

    has_backlog = True
    while has_backlog and any(
        (pending := map_concurrently(tables.spark, get_pending, loaders)).values()
    ):
        batch = sorted(set().union(*pending.values()))[:loads_per_commit]
        landed = read_landed(pages, endpoints, batch)
        landed, aborted_loads = run_concurrently(
            tables.spark,
            landed.stored,
            partial(first_loads, landed.aborted, len(batch)),
        )
        with tables.warehouse.transaction():
            for is_downstream in (False, True):
                map_concurrently(
                    tables.spark,
                    run_loader,
                    [loader for loader in loaders if loader.follows == is_downstream],
                )
        has_backlog = len(batch) == loads_per_commit


def record_unread_loads(
    warehouse: Warehouse, pages: DataFrame, loaders: Sequence[Loader]
) -> None:
    """Record loads that have no pages for any of the loaders in a separate ledger, as unread or aborted."""
    endpoints = [
        endpoint
        for loader in loaders
        for endpoint in loader.endpoints + loader.superseded
    ]
    unread_loads = aggregate(
        pages, ["loaded_at"], is_read=f"bool_or({is_in('endpoint', endpoints)})"
    ).where("NOT is_read")
    ledgers = (
        warehouse.read(name) for name in warehouse.names() if name.startswith("ledger.")
    )
    empty_ledger = empty_table(warehouse.spark, LEDGER_SCHEMA)
    metrics = ObservedMetrics(loads="count(*)")
    unread_loads = materialize(
        metrics(
            unread_loads.join(
                union_all([empty_ledger, *ledgers]), "loaded_at", "left_anti"
            )
        )
    )
    if metrics.values["loads"]:
        aborted_loads = get_aborted_loads(
            get_failed_requests(
                validate_pages(semi_join(pages, unread_loads, ["loaded_at"]))
            )
        )
        load_states = unread_loads.select("loaded_at").join(
            project(aborted_loads, "*", load_state="'aborted'"), "loaded_at", "left"
        )
        _append_to_ledger(
            warehouse, "unread", union_all([empty_ledger, load_states.fillna("unread")])
        )


def _get_load_states(
    pages: DataFrame,
    loader: Loader,
    loads: Sequence[datetime],
    aborted_loads: Sequence[datetime],
) -> dict[datetime, str]:
    loads_to_read = loads
    if loader.superseded:
        loader_pages = pages.where(
            f"{is_in('loaded_at', loads)} AND {is_in('endpoint', loader.endpoints)}"
        )
        loads_to_read = first_loads(loader_pages, len(loads))
    return {
        load: (
            "aborted"
            if load in aborted_loads
            else "committed" if load in loads_to_read else "superseded"
        )
        for load in loads
    }


def _commit_loads(
    tables: MergedTables,
    loader: Loader,
    load_states: Mapping[datetime, str],
    landed: Landed,
) -> None:
    # The baseline query is planned here, so it reads the pre-merge snapshot of the tables.
    tasks = [partial(materialize, _get_baseline_metrics(tables, loader))]
    if "committed" in load_states.values():
        tasks.append(partial(loader.apply, landed, tables))
    metrics = union_all(run_concurrently(tables.spark, *tasks))
    if not tables.warehouse.has(f"ledger.{loader.name}"):
        metrics = _with_initial_row_counts(tables, loader, materialize(metrics))
    _append_to_ledger(
        tables.warehouse, loader.name, _entries(metrics, loader, load_states)
    )
    if superseded_loads := [
        str(load) for load, state in load_states.items() if state == "superseded"
    ]:
        log.warning(
            "The %s loader did not read these superseded loads: %s",
            loader.name,
            ", ".join(superseded_loads),
        )


def _append_to_ledger(warehouse: Warehouse, name: str, entries: DataFrame) -> None:
    """Append entries by rewriting the ledger as a single file, which stays small at one row per load."""
    existing_entries = (
        [warehouse.read(f"ledger.{name}")] if warehouse.has(f"ledger.{name}") else []
    )
    warehouse.replace(
        f"ledger.{name}", union_all([*existing_entries, entries]).coalesce(1)
    )


def _get_baseline_metrics(tables: MergedTables, loader: Loader) -> DataFrame:
    """Return the current row counts and cursor as rows without a ``loaded_at``. Counts come from the ledger, if any."""
    entries = ledger(tables.warehouse, loader)
    row_counts = aggregate(
        entries.selectExpr("explode(table_rows) AS (source, size)"),
        ["source"],
        inserted="max(size)",
    )
    if loader.cursor is None:
        return project(row_counts, "*", cursor_after="timestamp(NULL)")
    saved_cursor = tables.state(loader.cursor).where(
        f"state_key = {literal(CURSOR_KEY)}"
    )
    return union_all(
        [
            row_counts,
            aggregate(
                saved_cursor,
                [],
                cursor_after=f"coalesce(max(cursor_at), {literal(INITIAL_CURSOR)})",
            ),
        ]
    )


def _with_initial_row_counts(
    tables: MergedTables, loader: Loader, metrics: DataFrame
) -> DataFrame:
    """Add a new ledger's initial row counts: the rows after the first merge minus the keys that merge inserted.

    Counting distinct keys in the initial data instead would require a full shuffle.
    """
    current_rows = (
        project(tables.current(name), source=literal(name), size="1L")
        for name in loader.sources
    )
    negated_inserts = project(
        metrics.where("source IS NOT NULL"), "source", size="-inserted"
    )
    return union_all(
        [
            metrics,
            aggregate(
                union_all([*current_rows, negated_inserts]),
                ["source"],
                inserted="sum(size)",
            ),
        ]
    )


def _entries(
    metrics: DataFrame, loader: Loader, load_states: Mapping[datetime, str]
) -> DataFrame:
    """Build ledger rows as running totals of the metrics. The input is only a few rows per load in one commit."""
    state_rows = (
        {"loaded_at": load, "load_state": state} for load, state in load_states.items()
    )
    loads = constant_table(
        metrics.sparkSession, "loaded_at TIMESTAMP, load_state STRING", state_rows
    )
    window = "OVER (ORDER BY loaded_at)"
    row_count_exprs = (
        f"{literal(name)}, sum(IF(source = {literal(name)}, inserted, 0)) {window}"
        for name in loader.sources
    )
    return project(
        union_all([metrics, loads]),
        "loaded_at",
        "load_state",
        table_rows=f"map({', '.join(row_count_exprs)})",
        cursor_after=f"max(cursor_after) {window}",
    ).where("load_state IS NOT NULL")
