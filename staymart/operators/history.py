"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` until ``valid_to``.

Any number of snapshot runs is merged with a single shuffle. An *observation* is the state of a key in
one run, so a key has at most one row per run and its window is bounded by the number of runs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymart.operators.frames import extend, project, union_all


@dataclass(frozen=True)
class Versioning:
    """Rules for when an observation opens a new version of its ``key``.

    Its ``valid_from`` must always be later than the open version's. With ``tracked`` columns, one of
    them must also differ under null-safe comparison; ``valid_from`` is then the run time. Without them,
    ``valid_from`` is the record's own update time, and ``run`` names the column that orders the runs.
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    run: str = "valid_from"

    @classmethod
    def on_any_change(cls, observations: DataFrame, *key: str) -> "Versioning":
        """Track every column of the observations except the key and ``valid_from``."""
        return cls(
            key,
            tuple(
                name
                for name in observations.columns
                if name not in (*key, "valid_from")
            ),
        )


def changed_versions(
    observations: DataFrame, versioning: Versioning, history: DataFrame | None = None
) -> DataFrame:
    """Return the versions that the observations open and the ``history`` versions that they close.

    Upserting the result on the key and ``valid_from`` extends the history; without ``history``, the
    result is the full history. Previously merged observations produce no rows, and keys that are
    not observed stay open and are not sorted.
    """
    timeline = project(
        observations.where("valid_from IS NOT NULL"), "*", _is_new="TRUE"
    )
    if history is not None:
        open_versions = project(
            history.where("valid_to IS NULL").drop("valid_to"), "*", _is_new="FALSE"
        )
        # Only a plain equi-join can use the history's bucketing, so keys containing a null bypass the join.
        matched = open_versions.join(
            observations.select(*versioning.key), list(versioning.key), "left_semi"
        )
        null_key_rows = open_versions.where(
            " OR ".join(f"{column} IS NULL" for column in versioning.key)
        )
        timeline = union_all([timeline, matched, null_key_rows])

    window = (
        f"PARTITION BY {', '.join(versioning.key)} ORDER BY _is_new, {versioning.run}"
    )
    max_prior_valid_from = f"max(valid_from) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    versions = _keep(timeline, f"coalesce(valid_from > {max_prior_valid_from}, TRUE)")
    if versioning.tracked:
        tracked_struct = f"struct({', '.join(versioning.tracked)})"
        versions = _keep(
            versions, f"NOT {tracked_struct} <=> lag({tracked_struct}) OVER ({window})"
        )
    with_valid_to = extend(versions, valid_to=f"lead(valid_from) OVER ({window})")
    return with_valid_to.where("_is_new OR valid_to IS NOT NULL").drop("_is_new")


def valid_at(timestamp: str) -> str:
    """Return a SQL predicate that selects the versions valid at ``timestamp``."""
    return (
        f"(valid_from <= {timestamp} AND (valid_to IS NULL OR valid_to > {timestamp}))"
    )


def _keep(df: DataFrame, window_condition: str) -> DataFrame:
    return project(df, "*", _keep=window_condition).where("_keep").drop("_keep")
