"""Repair nested objects that a list endpoint returns without an id, using the record's detail response."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymart.functions.json import Json, parse_json
from staymart.ingest.merged import MergedTables
from staymart.ingest.records import (
    LATEST_FIRST_ORDER,
    RECORD_POSITION_COLUMNS,
    RECORD,
    filter_by_endpoints,
)
from staymart.operators.frames import aggregate, project, union_all
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import first_per_key


@dataclass(frozen=True)
class RepairRule:
    """Requires the nested ``field`` of an ``endpoint``'s records to contain ``nested_id``.

    The ``detail_endpoint`` returns the full record, either at the top level or under the ``wrapper`` key.
    """

    endpoint: str
    field: str
    detail_endpoint: str
    wrapper: str
    nested_id: str = "uid"

    @property
    def is_incomplete(self) -> str:
        """SQL predicate for records that have the nested object but not its id. A missing object is valid."""
        nested = RECORD.at(self.field)
        return f"({nested.is_object()} AND {nested.text(self.nested_id)} IS NULL)"


LEAD_ASSIGNEE_RULE = RepairRule("leads", "assignee", "lead_detail", "lead")
PROPERTY_OWNER_RULE = RepairRule("properties", "owner", "property_detail", "property")


def repair_records(
    target_records: DataFrame, all_records: DataFrame, rule: RepairRule
) -> DataFrame:
    """Add ``repaired``, the rule's field as a JSON string after repair, and three repair status flags.

    An incomplete record takes the field from its latest detail response in the same load, even if the
    value is null. A detail response without the field leaves the record unchanged.
    """
    unwrapped = RECORD.pick(
        lambda detail: f"coalesce({detail.value(rule.wrapper)}, {detail.value()})"
    )
    details = project(
        filter_by_endpoints(all_records, rule.detail_endpoint),
        "loaded_at",
        *RECORD_POSITION_COLUMNS,
        uid="parent_uid",
        detail=f"""named_struct(
            'is_filled', cardinality({RECORD.members()}) > 0,
            'has_field', {unwrapped.has(rule.field)},
            'field', {unwrapped.dump(rule.field)})""",
    )
    latest_details = first_per_key(
        details, ["loaded_at", "uid"], LATEST_FIRST_ORDER
    ).drop(*RECORD_POSITION_COLUMNS)
    return project(
        lookup_join(
            project(target_records, "*", is_incomplete=rule.is_incomplete),
            latest_details,
            ["loaded_at", "uid"],
        ),
        "* EXCEPT (detail)",
        got_detail="is_incomplete AND detail.is_filled IS TRUE",
        is_replaced="is_incomplete AND detail.has_field IS TRUE",
        repaired=f"IF(is_incomplete AND detail.has_field, detail.field, {RECORD.dump(rule.field)})",
    )


def build_repair_report(records: DataFrame, *rules: RepairRule) -> DataFrame:
    """Return one row per record of the rules' endpoints, with its repair flags and resulting nested id and type."""
    nested = Json.column("repaired")
    return union_all(
        project(
            parse_json(
                repair_records(
                    filter_by_endpoints(records, rule.endpoint), records, rule
                ),
                "repaired",
            ),
            "page_id",
            "position",
            "endpoint",
            "uid",
            "is_incomplete",
            "got_detail",
            "is_replaced",
            nested_uid=nested.text(rule.nested_id),
            nested_type=nested.text("type"),
        )
        for rule in rules
    )


class EnrichedKeys:
    """Persisted set of an endpoint's uids that received a detail response. For tracking only, never to skip repairs."""

    def __init__(self, tables: MergedTables, endpoint: str):
        self._tables = tables
        self._feed = f"enriched_{endpoint}"

    def read(self) -> DataFrame:
        return project(self._tables.state(self._feed), uid="state_key")

    def additions(self, repaired: DataFrame) -> dict[str, DataFrame]:
        """Return the state to save for the repaired records that received a detail response."""
        return {
            self._feed: project(
                repaired.where("got_detail"), state_key="uid"
            ).distinct()
        }

    def clear(self) -> None:
        self._tables.clear_state(self._feed)


def compute_enrichment_coverage(
    leads: DataFrame, enriched_before: DataFrame, enriched_now: DataFrame
) -> DataFrame:
    """Return one row of counts comparing the enriched keys with the leads. Each input needs only a ``uid`` column."""
    tagged = [
        project(leads, "uid", is_lead="TRUE"),
        project(enriched_before, "uid", was_enriched="TRUE"),
        project(enriched_now, "uid", is_enriched="TRUE"),
    ]
    flags = {
        flag: f"count({flag}) > 0"
        for flag in ("is_lead", "was_enriched", "is_enriched")
    }
    return aggregate(
        aggregate(union_all(tagged), ["uid"], **flags),
        [],
        total_leads="count_if(is_lead)",
        enriched_leads="count_if(is_lead AND is_enriched)",
        not_enriched_leads="count_if(is_lead AND NOT is_enriched)",
        enriched_keys="count_if(is_enriched)",
        newly_enriched="count_if(is_enriched AND NOT was_enriched)",
    )
