"""Publish a job's models using write-audit-publish: write the changes, run quality checks, then commit."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.ingest.changes import PendingChanges
from staymart.jobs.names import declare_views, register_names
from staymart.plans.deltas import TRACKED_VIEWS, ModelChanges
from staymart.plans.models import Models
from staymart.plans.refresh import Refresh, StoredModel
from staymart.quality.checks import Check, run_checks
from staymart.quality.suites import MART_CHECKS, STAGING_CHECKS
from staymart.quality.upkeep import compute_failure_deltas
from staymart.session import run_concurrently
from staymart.sources.calling_codes import CALLING_CODES_TABLE
from staymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RESULTS_NOTE = "checks.failures"


class CheckResult(NamedTuple):
    model: str
    column_name: str
    test: str
    failures: int


class JobResult(NamedTuple):
    """The warehouse after a job, and the results of the job's own checks and any others its changes could affect."""

    warehouse: Warehouse
    checks: list[CheckResult]


class Job(NamedTuple):
    """A job definition: the ``sources`` it merges, its ``staging`` views, and its stored models in ``steps``."""

    name: str
    sources: tuple[str, ...]
    staging: tuple[str, ...]
    steps: tuple[tuple[StoredModel, ...], ...]

    @property
    def note(self) -> str:
        """The key of the warehouse note holding the last build signature. A missing note triggers a full refresh."""
        return f"jobs.{self.name}"

    @property
    def models(self) -> list[StoredModel]:
        return [model for step in self.steps for model in step]

    @property
    def marts(self) -> list[str]:
        """The marts this job builds and checks, excluding those it only updates."""
        return [
            model.name
            for model in self.models
            if model.layer == "marts" and not model.only_amends
        ]

    @property
    def checks(self) -> list[Check]:
        owned_models = {*self.staging, *self.marts}
        return [
            check
            for check in STAGING_CHECKS + MART_CHECKS
            if check.subject.model in owned_models
        ]


class ChecksFailedError(RuntimeError):
    """Raised when a model fails a quality check and the caller chose to stop on failure."""


type Gate = Callable[[str, list[CheckResult]], None]
type Snapshots = Mapping[StoredModel, Callable[[Refresh], object]]


def log_failures(model: str, results: list[CheckResult]) -> None:
    """Log a warning for each failed check and continue. This is the default quality gate."""
    for result in results:
        if result.failures:
            log.warning(
                "%s.%s fails %s %d times",
                model,
                result.column_name,
                result.test,
                result.failures,
            )


def stop_on_failure(model: str, results: list[CheckResult]) -> None:
    """Raise if any check failed. As a quality gate, this leaves the previous marts in place."""
    if failed := [
        f"{result.test} on {result.column_name}"
        for result in results
        if result.failures
    ]:
        raise ChecksFailedError(f"{model} fails {', '.join(failed)}")


def collect_check_results(report_df: DataFrame) -> list[CheckResult]:
    """Collect a ``run_checks`` report, which has one row per check, to the driver."""
    return [CheckResult(*row) for row in report_df.drop("status").collect()]


def read_recorded_failures(warehouse: Warehouse) -> dict[str, int]:
    """Return each check's failure count as of the last publish, keyed by ``model.column.test``."""
    return dict(warehouse.note(_RESULTS_NOTE) or {})


def apply_quality_gate(results: Iterable[CheckResult], gate: Gate) -> None:
    """Call the quality gate once per model with that model's results."""
    for model, model_results in groupby(
        sorted(results), key=lambda result: result.model
    ):
        gate(model, list(model_results))


def publish(
    warehouse: Warehouse,
    job: Job,
    models: Models,
    gate: Gate,
    snapshots: Snapshots,
    full_refresh: bool = False,
    raw_dir: str | None = None,
) -> JobResult:
    """Apply pending source changes to a job's models, run quality checks, and register the models in the catalog.

    Everything is rebuilt on the first run, after a change of settings or calling codes, or with ``full_refresh``.
    With no pending changes, no data is read or written and the gate receives the last recorded results.

    Raw tables and staging views are registered even if checks fail, so failures can be investigated. Once the gate
    passes, the marts are committed atomically with the history that ``snapshots`` write for the changed marts.
    """
    pending = PendingChanges(warehouse)
    signature = _get_build_signature(warehouse, job, models)
    changed = [source for source in job.sources if pending.exist(source)]
    if (
        full_refresh
        or warehouse.note(job.note) != signature
        or any(map(pending.are_everything, changed))
    ):
        changed = None
    register = partial(
        register_names, warehouse.spark, warehouse.root, models.settings.catalog_prefix
    )
    inputs = {
        *(f"raw.{source}" for source in job.sources),
        *(f"staging.{view}" for view in job.staging),
    }
    inputs = inputs | {"ledger", "quarantine"}
    outputs = {"history", *(model.table for model in job.models)}
    if changed == []:
        register(inputs | outputs)
        return JobResult(warehouse, _evaluate_checks(warehouse, job, job.checks, gate))

    def build_and_commit() -> list[CheckResult]:
        # Jobs share marts and read each other's sources, so the lock serializes them and each sees all prior commits.
        with warehouse.locked("marts"), warehouse.transaction():
            results = _evaluate_checks(
                warehouse,
                job,
                _refresh_and_test(warehouse, job, models, changed, snapshots),
                gate,
            )
            warehouse.set_note(job.note, signature)
            for source in job.sources:
                pending.clear(source)
        return results

    declare_views(warehouse, models, job.staging, raw_dir)
    results, _ = run_concurrently(
        warehouse.spark, build_and_commit, partial(register, inputs)
    )
    register(outputs)
    return JobResult(warehouse, results)


def _get_build_signature(warehouse: Warehouse, job: Job, models: Models) -> dict:
    """Return everything a job's tables and check results depend on, other than its sources."""
    calling_code_parts = (
        warehouse.describe(CALLING_CODES_TABLE).parts
        if warehouse.has(CALLING_CODES_TABLE)
        else ()
    )
    return {
        "rules": models.settings.rules,
        "calling_codes": [part.folder for part in calling_code_parts],
        "tables": [model.table for model in job.models],
        "checks": [check.name for check in job.checks],
    }


def _refresh_and_test(
    warehouse: Warehouse,
    job: Job,
    models: Models,
    changed: Collection[str] | None,
    snapshots: Snapshots,
) -> list[Check]:
    """Refresh the models and record failure counts for all affected checks. Return those checks and the job's own."""
    failures, null_counts = read_recorded_failures(warehouse), defaultdict(dict)
    known_checks = [
        check
        for check in STAGING_CHECKS + MART_CHECKS
        if check in job.checks or check.name in failures
    ]
    null_checks = [
        check
        for check in known_checks
        if check in MART_CHECKS and check.test == "not_null"
    ]
    for check in null_checks:
        null_counts[check.subject.model][check.subject.column] = failures.get(
            check.name, 0
        )
    refresh = Refresh(warehouse, models, changed, null_counts)
    refresh.run(job.steps)

    staging_checks = [
        check for check in known_checks if check.models & set(job.staging)
    ]
    mart_checks = [
        check
        for check in known_checks
        if check.models & refresh.written and check not in staging_checks + null_checks
    ]
    if changed is None:
        check_tasks = [
            partial(_count_failures, models, staging_checks),
            partial(_count_mart_failures, warehouse, mart_checks),
        ]
    else:
        # Another job's view changes on every merge, published or not, so its recorded counts are not a safe baseline.
        tracked_views = set(job.staging) & {
            *TRACKED_VIEWS,
            *(model.name for model in job.models),
        }
        full_scan_checks = [
            check for check in staging_checks if not check.models <= tracked_views
        ]
        recorded = {
            check: failures[check.name]
            for check in staging_checks + mart_checks
            if check not in full_scan_checks
        }
        check_tasks = [
            partial(_count_failures, models, full_scan_checks),
            partial(
                _update_failure_counts, ModelChanges(refresh, changed), job, recorded
            ),
        ]
    snapshot_tasks = [
        partial(snapshot, refresh)
        for model, snapshot in snapshots.items()
        if model.name in refresh.written
    ]
    task_results = run_concurrently(warehouse.spark, *check_tasks, *snapshot_tasks)

    failures |= {
        check.name: null_counts[check.subject.model][check.subject.column]
        for check in null_checks
    }
    warehouse.set_note(_RESULTS_NOTE, failures | task_results[0] | task_results[1])
    return [
        check
        for check in known_checks
        if check in job.checks + staging_checks + mart_checks
    ]


def _count_failures(
    models: Models | Mapping[str, DataFrame], checks: Sequence[Check]
) -> dict[str, int]:
    results = collect_check_results(run_checks(models, checks)) if checks else ()
    return {".".join(result[:3]): result.failures for result in results}


def _count_mart_failures(
    warehouse: Warehouse, checks: Sequence[Check]
) -> dict[str, int]:
    names = {model for check in checks for model in check.models}
    return _count_failures(
        {name: warehouse.read(f"marts.{name}") for name in names}, checks
    )


def _update_failure_counts(
    changes: ModelChanges, job: Job, recorded: Mapping[Check, int]
) -> dict[str, int]:
    failure_deltas = compute_failure_deltas(
        list(recorded), changes.deltas(job.staging), changes.rows_of
    )
    return {
        check.name: failures + failure_deltas[check]
        for check, failures in recorded.items()
    }


def _evaluate_checks(
    warehouse: Warehouse, job: Job, checks: Sequence[Check], gate: Gate
) -> list[CheckResult]:
    """Return the recorded results of ``checks`` after applying the gate to the job's staging views, then its marts."""
    failures = read_recorded_failures(warehouse)
    results = [
        CheckResult(*check.subject, check.test, failures[check.name])
        for check in checks
    ]
    for layer in (job.staging, job.marts):
        apply_quality_gate(
            (result for result in results if result.model in layer), gate
        )
    return results
