"""Unique, not-null and relationship checks: run as a suite for failure counts, or individually for the failing keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.functions.sql import literal
from staymart.operators.frames import aggregate, constant_table, project, union_all
from staymart.plans.models import Models


class ModelColumn(NamedTuple):
    model: str
    column: str


class Check(NamedTuple):
    """A single ``test`` on one column. For relationship checks, ``parent`` is the referenced column."""

    subject: ModelColumn
    test: str
    parent: ModelColumn | None = None

    @property
    def name(self) -> str:
        return ".".join([*self.subject, self.test])

    @property
    def models(self) -> set[str]:
        return {self.subject.model, (self.parent or self.subject).model}


def not_null(model: str, *columns: str) -> list[Check]:
    """Return a not-null check for each column."""
    return [Check(ModelColumn(model, column), "not_null") for column in columns]


def primary_key(model: str, column: str) -> list[Check]:
    """Return unique and not-null checks for the column."""
    return [Check(ModelColumn(model, column), "unique"), *not_null(model, column)]


def foreign_key(
    model: str, column: str, parent: ModelColumn, nullable: bool = False
) -> list[Check]:
    """Return a referential integrity check against ``parent``, plus a not-null check unless ``nullable``."""
    return [
        Check(ModelColumn(model, column), "relationships", parent),
        *([] if nullable else not_null(model, column)),
    ]


class Probe(NamedTuple):
    """A column whose values are counted and compared with those of the key column ``domain``.

    If ``domain`` is None, only nulls are counted.
    """

    subject: ModelColumn
    domain: ModelColumn | None

    @classmethod
    def of(cls, check: Check) -> "Probe":
        return cls(
            check.subject,
            None if check.test == "not_null" else check.parent or check.subject,
        )


def collect_probes(checks: Sequence[Check]) -> list[Probe]:
    """Return the distinct probes required by ``checks``, including those for their parent columns."""
    parent_probes = [
        Probe(check.parent, check.parent) for check in checks if check.parent
    ]
    return list(dict.fromkeys([*map(Probe.of, checks), *parent_probes]))


def run_checks(
    models: Models | Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its failure count and a pass or fail status.

    Failures are duplicated values for ``unique``, null rows for ``not_null`` and orphaned rows for
    ``relationships``. Each model is scanned once, regardless of how many checks it has.
    """
    probes = collect_probes(checks)
    values = unpivot_probed_columns(
        {probe.subject.model: models[probe.subject.model] for probe in probes}, probes
    )
    value_counts = aggregate(
        values, ["probe", "domain", "value"], occurrences="count(*)"
    )
    # An unreferenced key can only fail on duplicates, so drop its unique values before the second shuffle.
    parents = {check.parent for check in checks}
    unreferenced_probe_ids = [
        index
        for index, probe in enumerate(probes)
        if probe.domain and probe.domain not in parents
    ]
    # Match child values to parent values with a window; each partition has at most one row per probe.
    value_counts = project(
        value_counts.where(
            (value_counts.occurrences > 1)
            | ~value_counts.probe.isin(unreferenced_probe_ids)
        ),
        "*",
        in_parent="bool_or(probe = domain) OVER (PARTITION BY domain, value)",
    )
    failure_counts = aggregate(
        value_counts,
        ["probe"],
        failures_by_test="""map(
            'unique', count_if(occurrences > 1),
            'not_null', sum(occurrences),
            'relationships', sum(IF(in_parent, 0, occurrences)))""",
    )
    declared_checks = constant_table(
        failure_counts.sparkSession,
        "model STRING, column STRING, test STRING, probe INT",
        (
            {
                **check.subject._asdict(),
                "test": check.test,
                "probe": probes.index(Probe.of(check)),
            }
            for check in checks
        ),
    )
    failures_expr = "coalesce(failures_by_test[test], 0)"
    return project(
        declared_checks.join(failure_counts, "probe", "left"),
        "model",
        "`column` AS column_name",
        "test",
        failures=failures_expr,
        status=f"IF({failures_expr} = 0, 'pass', 'fail')",
    )


def unpivot_probed_columns(
    models: Mapping[str, DataFrame], probes: list[Probe], *extra_cols: str
) -> DataFrame:
    """Unpivot the models' probed columns into ``value``, with ``probe`` and ``domain`` as indexes into ``probes``."""
    stack_args = defaultdict(list)
    for index, ((model, column), domain) in enumerate(probes):
        if domain is None:
            stack_args[model].append(
                f"{index}, {index}, IF({column} IS NULL, '', NULL)"
            )
        else:
            stack_args[model].append(
                f"{index}, {probes.index(Probe(domain, domain))}, string({column})"
            )
    return union_all(
        models[model].selectExpr(
            *extra_cols,
            f"stack({len(args)}, {', '.join(args)}) AS (probe, domain, value)",
        )
        for model, args in stack_args.items()
        if model in models
    ).where("value IS NOT NULL")


def find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return duplicate keys and their row counts, ignoring keys with nulls. Composite keys are joined with ``|``."""
    counts = aggregate(
        df.where(" AND ".join(f"{column} IS NOT NULL" for column in key)),
        key,
        row_count="count(*)",
    )
    return counts.where("row_count > 1").selectExpr(
        f"concat_ws('|', {', '.join(key)}) AS key_value", "row_count"
    )


def find_null_values(df: DataFrame, row_key: str, *columns: str) -> DataFrame:
    """For each column, return the keys of the rows where it is null."""
    stack_args = ", ".join(f"{literal(column)}, {column} IS NULL" for column in columns)
    null_flags = project(
        df,
        f"stack({len(columns)}, {stack_args}) AS (column_name, is_missing)",
        row_key=row_key,
    )
    return aggregate(
        null_flags.where("is_missing"), ["column_name", "row_key"], row_count="count(*)"
    )


def find_orphaned_keys(
    children: Mapping[str, tuple[DataFrame, str]], parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each child's non-null foreign key values that are missing from the parent.

    ``children`` maps each child's name to its DataFrame and foreign key column.
    """
    foreign_keys = union_all(
        project(df, child=literal(child), missing_key=column)
        for child, (df, column) in children.items()
    )
    counts = aggregate(
        foreign_keys, ["child", "missing_key"], row_count="count(missing_key)"
    ).where("row_count > 0")
    orphans = counts.join(
        project(parent, missing_key=parent_key).distinct(), "missing_key", "left_anti"
    )
    return orphans.select(*counts.columns)
